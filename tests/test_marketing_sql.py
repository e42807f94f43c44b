"""Marketing jobs agree with their SQL restatement on the sf0.01 and odd tables."""

import os

import pytest

from eventide.plans import marketing as P
from tests.compare import assert_same, duck_connection

CASES = [
    ("canonicalize_lead_fields", P.CANONICALIZE_LEAD_FIELDS_SQL),
    ("exact_identity_matches", P.EXACT_IDENTITY_MATCHES_SQL),
    ("stitch_lead_identities", P.STITCH_LEAD_IDENTITIES_SQL),
    ("identity_merge_impact", P.IDENTITY_MERGE_IMPACT_SQL),
    ("merge_lead_records", P.MERGE_LEAD_RECORDS_SQL),
    ("lead_attribute_history", P.LEAD_ATTRIBUTE_HISTORY_SQL),
    ("lead_stage_history", P.LEAD_STAGE_HISTORY_SQL),
    ("lead_journey", P.LEAD_JOURNEY_SQL),
    ("campaign_hierarchy", P.CAMPAIGN_HIERARCHY_SQL),
    ("email_engagement_attribution", P.EMAIL_ENGAGEMENT_ATTRIBUTION_SQL),
    ("campaign_performance_rollup", P.CAMPAIGN_PERFORMANCE_ROLLUP_SQL),
    ("funnel_stage_distribution", P.FUNNEL_STAGE_DISTRIBUTION_SQL),
    ("email_metrics_by_campaign", P.EMAIL_METRICS_BY_CAMPAIGN_SQL),
    ("engagement_recency", P.ENGAGEMENT_RECENCY_SQL),
    ("ab_test_results", P.AB_TEST_RESULTS_SQL),
    ("rolling_engagement_features", P.ROLLING_ENGAGEMENT_FEATURES_SQL),
    ("mql_threshold_crossings", P.MQL_THRESHOLD_CROSSINGS_SQL),
    ("lead_feature_mart", P.LEAD_FEATURE_MART_SQL),
    ("lead_context_bundle", P.LEAD_CONTEXT_BUNDLE_SQL),
    ("team_view_extract", P.TEAM_VIEW_EXTRACT_SQL),
    ("person_engagement_summary", P.PERSON_ENGAGEMENT_SUMMARY_SQL),
    ("deduplicate_raw_events", P.DEDUPLICATE_RAW_EVENTS_SQL),
    ("incremental_raw_read", P.INCREMENTAL_RAW_READ_SQL),
    ("check_write_expectations", P.CHECK_WRITE_EXPECTATIONS_SQL),
    ("evolve_raw_schema", P.EVOLVE_RAW_SCHEMA_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, folder, name, sql):
    base = os.path.join(data_dir, folder)
    df = getattr(P, name)(spark, base)
    assert_same(df, duck_connection(base), sql)
