"""Topic, ingest and operations jobs agree with their SQL restatement."""

import os

import pytest

from eventide.plans import operations as P
from tests.compare import assert_same, duck_connection

CASES = [
    ("decode_commerce_topics", P.DECODE_COMMERCE_TOPICS_SQL),
    ("topic_revenue_by_category", P.TOPIC_REVENUE_BY_CATEGORY_SQL),
    ("verify_webhook_signatures", P.VERIFY_WEBHOOK_SIGNATURES_SQL),
    ("enforce_webhook_contract", P.ENFORCE_WEBHOOK_CONTRACT_SQL),
    ("schema_drift_report", P.SCHEMA_DRIFT_REPORT_SQL),
    ("mart_freshness", P.MART_FRESHNESS_SQL),
    ("event_totals_by_stream", P.EVENT_TOTALS_BY_STREAM_SQL),
    ("webhook_ingest_raw", P.WEBHOOK_INGEST_RAW_SQL),
    ("consumer_backlog", P.CONSUMER_BACKLOG_SQL),
    ("land_payloads", P.LAND_PAYLOADS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, folder, name, sql):
    base = os.path.join(data_dir, folder)
    df = getattr(P, name)(spark, base)
    assert_same(df, duck_connection(base), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_event_report(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(P.late_event_report(spark, base), duck_connection(base), P.late_event_report_sql(base))
