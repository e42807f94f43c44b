"""Marketing jobs: curated leads, identity, history, journeys and marts.

Each job is a function of ``(spark, base)`` over the raw tables in ``base``.
The ``*_SQL`` constants state the results in SQL over views named after the
tables (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import history as H
from eventide.operators import identity as I
from eventide.operators import marts as M
from eventide.operators import quality as Q
from eventide.operators.dedup import raw_records
from eventide.schemas import TABLES
from eventide.sources.tables import read_table

UTC = dt.timezone.utc
RECENCY_AS_OF = dt.datetime(2026, 3, 2, tzinfo=UTC)
INCREMENT_SINCE = dt.datetime(2026, 2, 1, tzinfo=UTC)
INCREMENT_UNTIL = dt.datetime(2026, 2, 15, tzinfo=UTC)
MQL_THRESHOLD = 100
HISTORY_FIRST_BUILD_BEFORE = dt.datetime(2026, 1, 1, tzinfo=UTC)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def persons(spark: SparkSession, base: str) -> DataFrame:
    return I.stitch(spark, _t(spark, base, "leads_raw"))


# --------------------------------------------------------------------------- jobs


def canonicalize_lead_fields(spark: SparkSession, base: str) -> DataFrame:
    """Lead segment and channel mapped to the data dictionary, unknown values flagged."""
    recs = raw_records(_t(spark, base, "leads_raw"))
    return Q.canonicalize(recs).select("source_id", "event_timestamp", "lead_id", "segment", "channel", "unmapped")


def exact_identity_matches(spark: SparkSession, base: str) -> DataFrame:
    """Lead pairs sharing a normalised email or phone."""
    return I.exact_matches(_t(spark, base, "leads_raw"))


def fuzzy_identity_matches(spark: SparkSession, base: str) -> DataFrame:
    """Scored lead pairs with near-equal names and agreeing contact fields."""
    return I.fuzzy_matches(_t(spark, base, "leads_raw"))


def stitch_lead_identities(spark: SparkSession, base: str) -> DataFrame:
    """One person id per lead: the connected components of the exact matches."""
    return persons(spark, base)


def identity_merge_impact(spark: SparkSession, base: str) -> DataFrame:
    """Persons formed by merging earlier persons once rows ingested from 2026-01-01 arrive."""
    from eventide.functions.timefmt import ts_literal

    leads = _t(spark, base, "leads_raw")
    earlier = leads.where(F.col("_ingested_at") < ts_literal(HISTORY_FIRST_BUILD_BEFORE))
    return I.merged_persons(spark, earlier, leads)


def merge_lead_records(spark: SparkSession, base: str) -> DataFrame:
    """One golden record per person."""
    leads = _t(spark, base, "leads_raw")
    return I.merge_records(leads, I.stitch(spark, leads))


def _built_then_refreshed(spark: SparkSession, job: str, tables: dict[str, DataFrame], build) -> DataFrame:
    """Build from rows ingested before the cut, write it, then rebuild only the leads the later rows touch.

    Each version is written to its own folder and the next is read from it.
    The result equals a single build over all rows.
    """
    from eventide.functions.timefmt import ts_literal
    from eventide.session import run_folder

    folder = run_folder(spark, job)
    cut = ts_literal(HISTORY_FIRST_BUILD_BEFORE)
    build(*[t.where(F.col("_ingested_at") < cut) for t in tables.values()]).write.parquet(f"{folder}/v0")
    new_keys = None
    for t in tables.values():
        k = t.where(F.col("_ingested_at") >= cut).select("lead_id")
        new_keys = k if new_keys is None else new_keys.unionByName(k)
    current = spark.read.parquet(f"{folder}/v0")
    refreshed = H.refresh_touched(current, new_keys, ["lead_id"], lambda keep: build(
        *[t.join(keep, "lead_id", "left_semi") for t in tables.values()]))
    refreshed.write.parquet(f"{folder}/v1")
    return spark.read.parquet(f"{folder}/v1")


def lead_attribute_history(spark: SparkSession, base: str) -> DataFrame:
    """Type 2 history of lead attributes, built and then refreshed for touched leads only."""
    out = _built_then_refreshed(spark, "lead_attribute_history", {"leads_raw": _t(spark, base, "leads_raw")},
                                H.attribute_history)
    return out.select("lead_id", "valid_from", "valid_to", "is_current", *H.TRACKED_LEAD_FIELDS)


def lead_stage_history(spark: SparkSession, base: str) -> DataFrame:
    """Type 2 history of each lead's funnel stage."""
    return H.stage_history(_t(spark, base, "activities_raw"))


def lead_journey(spark: SparkSession, base: str) -> DataFrame:
    """Ordered timeline of every lead's events, built and then refreshed for touched leads only."""
    tables = {t: _t(spark, base, t) for t in ("activities_raw", "email_events_raw")}
    out = _built_then_refreshed(spark, "lead_journey", tables, H.lead_journey)
    return out.select("lead_id", "step", "event_timestamp", "source_id", "source", "event_type", "campaign_id",
                      "score_delta", "seconds_since_previous")


def campaign_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Program, campaign and variant flattened into one row per variant."""
    return M.campaign_hierarchy(_t(spark, base, "campaigns_raw"), _t(spark, base, "programs_raw"))


def email_engagement_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Opens and clicks credited to the latest send within seven days."""
    return M.attribute_engagement(_t(spark, base, "email_events_raw"), 7)


def campaign_performance_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Sends, opens and clicks at every hierarchy level."""
    return M.campaign_performance(_t(spark, base, "email_events_raw"), _t(spark, base, "campaigns_raw"))


def funnel_stage_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Leads by the furthest funnel stage they reached."""
    return M.funnel_distribution(_t(spark, base, "activities_raw"))


def email_metrics_by_campaign(spark: SparkSession, base: str) -> DataFrame:
    """Open and click rates over distinct leads per campaign and variant."""
    return M.email_metrics(_t(spark, base, "email_events_raw"))


def engagement_recency(spark: SparkSession, base: str) -> DataFrame:
    """Days since each lead's last engagement, as of the start of 2026-03-02."""
    return M.engagement_recency(_t(spark, base, "leads_raw"), _t(spark, base, "activities_raw"),
                                _t(spark, base, "email_events_raw"), RECENCY_AS_OF)


def ab_test_results(spark: SparkSession, base: str) -> DataFrame:
    """Variant click rates against control A, with lift and z-score."""
    return M.ab_test(_t(spark, base, "email_events_raw"), "A")


def rolling_engagement_features(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 1/7/30 day event counts and 30 day score per lead and day."""
    return M.rolling_features(_t(spark, base, "activities_raw"), _t(spark, base, "email_events_raw"))


def mql_threshold_crossings(spark: SparkSession, base: str) -> DataFrame:
    """When each lead's running score first reaches the qualification threshold."""
    return M.qualification_crossings(_t(spark, base, "activities_raw"), MQL_THRESHOLD)


def lead_feature_mart(spark: SparkSession, base: str) -> DataFrame:
    """Wide per-lead feature table."""
    leads = _t(spark, base, "leads_raw")
    return M.lead_feature_mart(leads, _t(spark, base, "activities_raw"), _t(spark, base, "email_events_raw"),
                               I.stitch(spark, leads))


def lead_context_bundle(spark: SparkSession, base: str) -> DataFrame:
    """Entity, timeline and metrics per lead for assistants."""
    leads = _t(spark, base, "leads_raw")
    return M.lead_context(leads, _t(spark, base, "activities_raw"), _t(spark, base, "email_events_raw"),
                          I.stitch(spark, leads))


def team_view_extract(spark: SparkSession, base: str) -> DataFrame:
    """The BI team's extract of current small and mid-market leads."""
    return M.team_view(_t(spark, base, "leads_raw"), ("smb", "mid_market"))


def person_engagement_summary(spark: SparkSession, base: str) -> DataFrame:
    """Email engagement per resolved person."""
    leads = _t(spark, base, "leads_raw")
    return M.person_engagement(leads, _t(spark, base, "activities_raw"), _t(spark, base, "email_events_raw"),
                               I.stitch(spark, leads))


def deduplicate_raw_events(spark: SparkSession, base: str) -> DataFrame:
    """Raw email events with redeliveries removed."""
    return Q.dedupe_raw(_t(spark, base, "email_events_raw"))


def incremental_raw_read(spark: SparkSession, base: str) -> DataFrame:
    """Activity rows ingested in (2026-02-01, 2026-02-15]."""
    return Q.raw_increment(_t(spark, base, "activities_raw"), INCREMENT_SINCE, INCREMENT_UNTIL)


def check_write_expectations(spark: SparkSession, base: str) -> DataFrame:
    """Raw lead rows failing each write-time expectation."""
    return Q.expectation_report(_t(spark, base, "leads_raw"), Q.lead_expectations())


def evolve_raw_schema(spark: SparkSession, base: str) -> DataFrame:
    """The new industryCode payload field surfaced as a nullable raw column."""
    recs = raw_records(_t(spark, base, "leads_raw"))
    return Q.payload_field(recs, "industryCode", "industry_code").select(
        "source_id", "event_timestamp", "industry_code"
    )


# --------------------------------------------------------------------------- SQL restatement

def _records(table: str) -> str:
    """One row per (source_id, event_timestamp): earliest delivery, then smallest path, then most complete."""
    fields = [f.name for f in TABLES[table].fields if f.name not in ("source_id", "event_timestamp")
              and not f.name.startswith("_")]
    missing = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in fields)
    return (f"SELECT DISTINCT ON (source_id, event_timestamp) * FROM {table} "
            f"ORDER BY source_id, event_timestamp, _ingested_at, _source_path, {missing}")


def _ts(col: str) -> str:
    return f"make_timestamp(epoch_us({col}))"


CANONICALIZE_LEAD_FIELDS_SQL = f"""
WITH r AS ({_records('leads_raw')}),
m AS (
  SELECT source_id, event_timestamp, lead_id,
    CASE WHEN lower(trim(segment)) IN ('smb', 'mid_market', 'enterprise') THEN lower(trim(segment)) ELSE segment END
      AS segment,
    CASE WHEN lower(trim(channel)) IN ('web_form', 'webinar', 'paid_search', 'referral', 'trade_show', 'list_import')
      THEN lower(trim(channel)) ELSE channel END AS channel,
    segment IS NOT NULL AND lower(trim(segment)) NOT IN ('smb', 'mid_market', 'enterprise') AS su,
    channel IS NOT NULL AND lower(trim(channel)) NOT IN
      ('web_form', 'webinar', 'paid_search', 'referral', 'trade_show', 'list_import') AS cu
  FROM r)
SELECT source_id, {_ts('event_timestamp')} AS event_timestamp, lead_id, segment, channel,
  list_filter([CASE WHEN su THEN 'segment' END, CASE WHEN cu THEN 'channel' END], lambda x: x IS NOT NULL) AS unmapped
FROM m
"""

_CONTACT_KEYS = """
keys AS (
  SELECT DISTINCT lead_id, 'email' AS kind, lower(trim(email)) AS value FROM leads_raw
   WHERE lead_id IS NOT NULL AND length(trim(email)) > 0
  UNION
  SELECT DISTINCT lead_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM leads_raw
   WHERE lead_id IS NOT NULL AND length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
)"""

EXACT_IDENTITY_MATCHES_SQL = f"""
WITH {_CONTACT_KEYS}
SELECT a.lead_id AS lead_a, b.lead_id AS lead_b, bool_or(a.kind = 'email') AS by_email,
       bool_or(a.kind = 'phone') AS by_phone
FROM keys a JOIN keys b ON a.kind = b.kind AND a.value = b.value AND a.lead_id < b.lead_id
GROUP BY 1, 2
"""

STITCH_LEAD_IDENTITIES_SQL = f"""
WITH RECURSIVE {_CONTACT_KEYS.strip()},
edges AS (
  SELECT DISTINCT a.lead_id AS src, b.lead_id AS dst FROM keys a JOIN keys b
    ON a.kind = b.kind AND a.value = b.value AND a.lead_id <> b.lead_id),
reach(lead_id, other) AS (
  SELECT DISTINCT lead_id, lead_id FROM leads_raw WHERE lead_id IS NOT NULL
  UNION
  SELECT r.lead_id, e.dst FROM reach r JOIN edges e ON r.other = e.src)
SELECT lead_id, min(other) AS person_id FROM reach GROUP BY 1
"""

MERGE_LEAD_RECORDS_SQL = f"""
WITH p AS ({STITCH_LEAD_IDENTITIES_SQL}),
r AS (SELECT x.*, p.person_id FROM ({_records('leads_raw')}) x JOIN p USING (lead_id))
SELECT person_id,
  arg_max(name, (event_timestamp, source_id)) FILTER (WHERE length(trim(name)) > 0) AS name,
  arg_max(email, (event_timestamp, source_id)) FILTER (WHERE length(trim(email)) > 0) AS email,
  arg_max(phone, (event_timestamp, source_id)) FILTER (WHERE length(trim(phone)) > 0) AS phone,
  arg_max(company, (event_timestamp, source_id)) FILTER (WHERE length(trim(company)) > 0) AS company,
  arg_max(segment, (event_timestamp, source_id)) FILTER (WHERE length(trim(segment)) > 0) AS segment,
  arg_max(channel, (event_timestamp, source_id)) FILTER (WHERE length(trim(channel)) > 0) AS channel,
  CAST(count(DISTINCT lead_id) AS BIGINT) AS lead_count,
  {_ts('min(event_timestamp)')} AS first_seen, {_ts('max(event_timestamp)')} AS last_seen
FROM r GROUP BY 1
"""

LEAD_ATTRIBUTE_HISTORY_SQL = f"""
WITH r AS ({_records('leads_raw')}),
l AS (SELECT *, lag(struct_pack(name, email, phone, company, segment)) OVER w AS prev,
             struct_pack(name, email, phone, company, segment) AS cur
      FROM r WINDOW w AS (PARTITION BY lead_id ORDER BY event_timestamp, source_id)),
v AS (SELECT * FROM l WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT lead_id, {_ts('event_timestamp')} AS valid_from,
  {_ts('lead(event_timestamp) OVER (PARTITION BY lead_id ORDER BY event_timestamp, source_id)')} AS valid_to,
  lead(event_timestamp) OVER (PARTITION BY lead_id ORDER BY event_timestamp, source_id) IS NULL AS is_current,
  name, email, phone, company, segment
FROM v
"""

LEAD_STAGE_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM ({_records('activities_raw')}) WHERE stage IS NOT NULL),
l AS (SELECT *, lag(stage) OVER (PARTITION BY lead_id ORDER BY event_timestamp, source_id) AS prev FROM r),
v AS (SELECT * FROM l WHERE prev IS NULL OR prev <> stage)
SELECT lead_id, stage, {_ts('event_timestamp')} AS valid_from,
  {_ts('lead(event_timestamp) OVER (PARTITION BY lead_id ORDER BY event_timestamp, source_id)')} AS valid_to,
  lead(event_timestamp) OVER (PARTITION BY lead_id ORDER BY event_timestamp, source_id) IS NULL AS is_current
FROM v
"""

_JOURNEY_EVENTS = f"""
ev AS (
  SELECT lead_id, event_timestamp, source_id, 'activity' AS source, activity_type AS event_type,
         CAST(NULL AS INTEGER) AS campaign_id, score_delta FROM ({_records('activities_raw')})
  UNION ALL
  SELECT lead_id, event_timestamp, source_id, 'email', event_type, campaign_id, CAST(NULL AS INTEGER)
  FROM ({_records('email_events_raw')}))"""

LEAD_JOURNEY_SQL = f"""
WITH {_JOURNEY_EVENTS.strip()}
SELECT lead_id,
  CAST(row_number() OVER (PARTITION BY lead_id ORDER BY event_timestamp, source_id, source) AS INTEGER) AS step,
  {_ts('event_timestamp')} AS event_timestamp, source_id, source, event_type, campaign_id, score_delta,
  CAST(floor(epoch(event_timestamp) - epoch(lag(event_timestamp) OVER (PARTITION BY lead_id
       ORDER BY event_timestamp, source_id, source))) AS BIGINT) AS seconds_since_previous
FROM ev
"""

CAMPAIGN_HIERARCHY_SQL = f"""
WITH c AS (SELECT campaign_id, variant, arg_max(name, (event_timestamp, source_id)) AS name,
                  arg_max(program_id, (event_timestamp, source_id)) AS program_id
           FROM ({_records('campaigns_raw')}) GROUP BY 1, 2),
p AS (SELECT program_id, arg_max(name, (event_timestamp, source_id)) AS name
      FROM ({_records('programs_raw')}) GROUP BY 1)
SELECT c.campaign_id, c.variant, c.name AS campaign_name, c.program_id, p.name AS program_name,
       p.program_id IS NULL AS program_missing
FROM c LEFT JOIN p ON c.program_id = p.program_id
"""

EMAIL_ENGAGEMENT_ATTRIBUTION_SQL = f"""
WITH r AS ({_records('email_events_raw')}),
e AS (SELECT * FROM r WHERE event_type IN ('opened', 'clicked')),
s AS (SELECT * FROM r WHERE event_type = 'sent'),
m AS (
  SELECT e.source_id, e.event_timestamp,
         arg_max(struct_pack(sid := s.source_id, cid := s.campaign_id, var := s.variant),
                 (s.event_timestamp, s.source_id)) AS x
  FROM e JOIN s ON s.lead_id = e.lead_id AND s.event_timestamp <= e.event_timestamp
    AND s.event_timestamp >= e.event_timestamp - INTERVAL 7 day
  GROUP BY 1, 2)
SELECT e.source_id, {_ts('e.event_timestamp')} AS event_timestamp, e.lead_id, e.event_type, e.campaign_id,
       m.x.sid AS send_source_id, m.x.cid AS send_campaign_id, m.x.var AS send_variant,
       m.x IS NOT NULL AS attributed
FROM e LEFT JOIN m ON e.source_id = m.source_id AND e.event_timestamp = m.event_timestamp
"""

CAMPAIGN_PERFORMANCE_ROLLUP_SQL = f"""
WITH prog AS (SELECT campaign_id, arg_max(program_id, (event_timestamp, source_id)) AS program_id
              FROM ({_records('campaigns_raw')}) GROUP BY 1),
e AS (SELECT r.*, prog.program_id FROM ({_records('email_events_raw')}) r LEFT JOIN prog USING (campaign_id)
      WHERE r.campaign_id IS NOT NULL),
g AS (
  SELECT grouping(program_id, campaign_id, variant) AS gid, program_id, campaign_id, variant,
         CAST(count(*) FILTER (WHERE event_type = 'sent') AS BIGINT) AS sends,
         CAST(count(*) FILTER (WHERE event_type = 'opened') AS BIGINT) AS opens,
         CAST(count(*) FILTER (WHERE event_type = 'clicked') AS BIGINT) AS clicks
  FROM e GROUP BY ROLLUP (program_id, campaign_id, variant))
SELECT CASE gid WHEN 0 THEN 'variant' WHEN 1 THEN 'campaign' WHEN 3 THEN 'program' ELSE 'total' END AS level,
       program_id, campaign_id, variant, sends, opens, clicks
FROM g
"""

FUNNEL_STAGE_DISTRIBUTION_SQL = f"""
WITH r AS ({_records('activities_raw')}),
k AS (SELECT lead_id, max(CASE stage WHEN 'new' THEN 1 WHEN 'engaged' THEN 2 WHEN 'mql' THEN 3 WHEN 'sql' THEN 4
                                     WHEN 'opportunity' THEN 5 WHEN 'customer' THEN 6 END) AS rk
      FROM r GROUP BY 1)
SELECT CASE rk WHEN 1 THEN 'new' WHEN 2 THEN 'engaged' WHEN 3 THEN 'mql' WHEN 4 THEN 'sql'
               WHEN 5 THEN 'opportunity' WHEN 6 THEN 'customer' END AS stage,
       CAST(rk AS INTEGER) AS stage_rank, CAST(count(*) AS BIGINT) AS leads
FROM k WHERE rk IS NOT NULL GROUP BY rk
"""

EMAIL_METRICS_BY_CAMPAIGN_SQL = f"""
WITH r AS (SELECT * FROM ({_records('email_events_raw')}) WHERE campaign_id IS NOT NULL),
g AS (SELECT campaign_id, variant,
             CAST(count(DISTINCT lead_id) FILTER (WHERE event_type = 'sent') AS BIGINT) AS sent_leads,
             CAST(count(DISTINCT lead_id) FILTER (WHERE event_type = 'opened') AS BIGINT) AS opened_leads,
             CAST(count(DISTINCT lead_id) FILTER (WHERE event_type = 'clicked') AS BIGINT) AS clicked_leads
      FROM r GROUP BY 1, 2)
SELECT *, CASE WHEN sent_leads = 0 THEN NULL ELSE opened_leads::DOUBLE / sent_leads END AS open_rate,
          CASE WHEN sent_leads = 0 THEN NULL ELSE clicked_leads::DOUBLE / sent_leads END AS click_rate
FROM g
"""

_ENGAGEMENTS = f"""
eng AS (
  SELECT lead_id, event_timestamp FROM ({_records('email_events_raw')}) WHERE event_type IN ('opened', 'clicked')
  UNION ALL
  SELECT lead_id, event_timestamp FROM ({_records('activities_raw')}) WHERE activity_type IN ('form_fill', 'web_visit'))"""

ENGAGEMENT_RECENCY_SQL = f"""
WITH {_ENGAGEMENTS.strip()},
last AS (SELECT lead_id, max(event_timestamp) AS t FROM eng
         WHERE event_timestamp <= TIMESTAMPTZ '2026-03-02 00:00:00+00' GROUP BY 1),
ids AS (SELECT DISTINCT lead_id FROM leads_raw)
SELECT ids.lead_id, {_ts('last.t')} AS last_engagement_at,
       CAST(floor((epoch(TIMESTAMPTZ '2026-03-02 00:00:00+00') - epoch(last.t)) / 86400) AS INTEGER)
         AS days_since_last_engagement
FROM ids LEFT JOIN last USING (lead_id)
"""

AB_TEST_RESULTS_SQL = f"""
WITH r AS (SELECT * FROM ({_records('email_events_raw')}) WHERE campaign_id IS NOT NULL AND variant IS NOT NULL),
per AS (SELECT campaign_id, variant,
               CAST(count(DISTINCT lead_id) FILTER (WHERE event_type = 'sent') AS BIGINT) AS n,
               CAST(count(DISTINCT lead_id) FILTER (WHERE event_type = 'clicked') AS BIGINT) AS c
        FROM r GROUP BY 1, 2),
per2 AS (SELECT * FROM per WHERE n > 0),
tested AS (SELECT campaign_id FROM per2 GROUP BY 1 HAVING count(*) >= 2),
x AS (SELECT p.*, c.n AS na, c.c AS ca, c.c::DOUBLE / c.n AS ra, p.c::DOUBLE / p.n AS rate
      FROM per2 p JOIN tested USING (campaign_id) LEFT JOIN per2 c ON c.campaign_id = p.campaign_id AND c.variant = 'A'),
y AS (SELECT *, (c + ca)::DOUBLE / (n + na) AS pooled,
             variant <> 'A' AND na > 0 AND ra <> 0 AS comparable FROM x)
SELECT campaign_id, variant, n AS sent_leads, c AS clicked_leads, rate AS click_rate,
       CASE WHEN comparable THEN rate / ra - 1 END AS lift,
       CASE WHEN comparable AND sqrt(pooled * (1 - pooled) * (1.0 / n + 1.0 / na)) <> 0
            THEN (rate - ra) / sqrt(pooled * (1 - pooled) * (1.0 / n + 1.0 / na)) END AS z_score
FROM y
"""

ROLLING_ENGAGEMENT_FEATURES_SQL = f"""
WITH ev AS (
  SELECT lead_id, event_timestamp, score_delta FROM ({_records('activities_raw')})
  UNION ALL SELECT lead_id, event_timestamp, NULL FROM ({_records('email_events_raw')})),
d AS (SELECT lead_id, CAST({_ts('event_timestamp')} AS DATE) AS day, count(*) AS n,
             coalesce(sum(score_delta), 0) AS s FROM ev GROUP BY 1, 2)
SELECT a.lead_id, a.day, CAST(a.n AS BIGINT) AS events_1d,
  CAST((SELECT sum(b.n) FROM d b WHERE b.lead_id = a.lead_id AND b.day BETWEEN a.day - 6 AND a.day) AS BIGINT)
    AS events_7d,
  CAST((SELECT sum(b.n) FROM d b WHERE b.lead_id = a.lead_id AND b.day BETWEEN a.day - 29 AND a.day) AS BIGINT)
    AS events_30d,
  CAST((SELECT sum(b.s) FROM d b WHERE b.lead_id = a.lead_id AND b.day BETWEEN a.day - 29 AND a.day) AS BIGINT)
    AS score_30d
FROM d a
"""

MQL_THRESHOLD_CROSSINGS_SQL = f"""
WITH r AS (SELECT * FROM ({_records('activities_raw')}) WHERE score_delta IS NOT NULL),
run AS (SELECT lead_id, event_timestamp, source_id,
               sum(score_delta) OVER (PARTITION BY lead_id ORDER BY event_timestamp, source_id
                                      ROWS UNBOUNDED PRECEDING) AS s FROM r)
SELECT lead_id, {_ts('arg_min(event_timestamp, (event_timestamp, source_id))')} AS crossed_at,
       CAST(arg_min(s, (event_timestamp, source_id)) AS BIGINT) AS score_at_crossing
FROM run WHERE s >= 100 GROUP BY 1
"""

_LATEST_LEAD = f"""
cur AS (SELECT lead_id, arg_max(struct_pack(source_id, event_timestamp, name, email, phone, company, segment,
                                            channel), (event_timestamp, source_id)) AS x
        FROM ({_records('leads_raw')}) GROUP BY 1)"""

LEAD_FEATURE_MART_SQL = f"""
WITH p AS ({STITCH_LEAD_IDENTITIES_SQL}), {_LATEST_LEAD.strip()},
e AS (SELECT lead_id, count(*) FILTER (WHERE event_type = 'sent') AS s, count(*) FILTER (WHERE event_type = 'opened') AS o,
             count(*) FILTER (WHERE event_type = 'clicked') AS c, max(event_timestamp) AS t
      FROM ({_records('email_events_raw')}) GROUP BY 1),
a AS (SELECT lead_id, count(*) AS n, coalesce(sum(score_delta), 0) AS sc, max(event_timestamp) AS t
      FROM ({_records('activities_raw')}) GROUP BY 1)
SELECT cur.lead_id, p.person_id, cur.x.segment AS segment, cur.x.channel AS channel, cur.x.company AS company,
  CAST(coalesce(e.s, 0) AS BIGINT) AS emails_sent, CAST(coalesce(e.o, 0) AS BIGINT) AS emails_opened,
  CAST(coalesce(e.c, 0) AS BIGINT) AS emails_clicked, CAST(coalesce(a.n, 0) AS BIGINT) AS activities,
  CAST(coalesce(a.sc, 0) AS BIGINT) AS total_score,
  {_ts('CASE WHEN e.t IS NULL THEN a.t WHEN a.t IS NULL THEN e.t ELSE greatest(e.t, a.t) END')} AS last_event_at
FROM cur LEFT JOIN p USING (lead_id) LEFT JOIN e USING (lead_id) LEFT JOIN a USING (lead_id)
"""

TEAM_VIEW_EXTRACT_SQL = f"""
WITH {_LATEST_LEAD.strip()}
SELECT lead_id, lower(trim(x.segment)) AS segment, x.channel AS channel, x.company AS company,
       CASE WHEN length(trim(x.email)) > 0 THEN sha256(lower(trim(x.email))) END AS email_hash
FROM cur WHERE lower(trim(x.segment)) IN ('smb', 'mid_market')
"""

PERSON_ENGAGEMENT_SUMMARY_SQL = f"""
WITH p AS ({STITCH_LEAD_IDENTITIES_SQL}), {_ENGAGEMENTS.strip()},
e AS (SELECT p.person_id, count(*) FILTER (WHERE event_type = 'sent') AS s,
             count(*) FILTER (WHERE event_type = 'opened') AS o, count(*) FILTER (WHERE event_type = 'clicked') AS c
      FROM ({_records('email_events_raw')}) r JOIN p USING (lead_id) GROUP BY 1),
l AS (SELECT p.person_id, max(eng.event_timestamp) AS t FROM eng JOIN p USING (lead_id) GROUP BY 1),
n AS (SELECT person_id, count(DISTINCT lead_id) AS leads FROM p GROUP BY 1)
SELECT n.person_id, CAST(n.leads AS BIGINT) AS leads, CAST(coalesce(e.s, 0) AS BIGINT) AS sends,
       CAST(coalesce(e.o, 0) AS BIGINT) AS opens, CAST(coalesce(e.c, 0) AS BIGINT) AS clicks,
       {_ts('l.t')} AS last_engagement_at
FROM n LEFT JOIN e USING (person_id) LEFT JOIN l USING (person_id)
"""

DEDUPLICATE_RAW_EVENTS_SQL = f"""
SELECT source_id, {_ts('event_timestamp')} AS event_timestamp, lead_id, event_type, campaign_id, variant,
       {_ts('_ingested_at')} AS _ingested_at, _source_path, _pipeline_version, _payload
FROM ({_records('email_events_raw')})
"""

INCREMENTAL_RAW_READ_SQL = f"""
SELECT source_id, {_ts('event_timestamp')} AS event_timestamp, lead_id, activity_type, score_delta, stage,
       {_ts('_ingested_at')} AS _ingested_at, _source_path, _pipeline_version, _payload
FROM activities_raw
WHERE _ingested_at > TIMESTAMPTZ '2026-02-01 00:00:00+00' AND _ingested_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00'
"""

CHECK_WRITE_EXPECTATIONS_SQL = """
WITH f AS (
  SELECT
    NOT coalesce(lead_id IS NOT NULL, false) AS lead_id_present,
    NOT coalesce(email IS NULL OR length(trim(email)) = 0
                 OR regexp_matches(trim(email), '^[^@]+@[^@]+\\.[^@]+$'), false) AS email_shape,
    NOT coalesce(segment IS NULL OR segment IN ('smb', 'mid_market', 'enterprise'), false) AS segment_known,
    NOT coalesce(_ingested_at >= event_timestamp, false) AS ingested_after_event,
    NOT coalesce(json_valid(_payload) AND json_type(_payload) = 'OBJECT', false) AS payload_json
  FROM leads_raw)
SELECT 'lead_id_present' AS rule, CAST(count(*) FILTER (WHERE lead_id_present) AS BIGINT) AS failed_rows,
       CAST(count(*) AS BIGINT) AS total_rows FROM f
UNION ALL SELECT 'email_shape', count(*) FILTER (WHERE email_shape), count(*) FROM f
UNION ALL SELECT 'segment_known', count(*) FILTER (WHERE segment_known), count(*) FROM f
UNION ALL SELECT 'ingested_after_event', count(*) FILTER (WHERE ingested_after_event), count(*) FROM f
UNION ALL SELECT 'payload_json', count(*) FILTER (WHERE payload_json), count(*) FROM f
"""

EVOLVE_RAW_SCHEMA_SQL = f"""
SELECT source_id, {_ts('event_timestamp')} AS event_timestamp,
       CASE WHEN json_type(_payload, '$.industryCode') IN ('NULL') THEN NULL
            ELSE json_extract_string(_payload, '$.industryCode') END AS industry_code
FROM ({_records('leads_raw')})
"""

LEAD_CONTEXT_BUNDLE_SQL = f"""
WITH p AS ({STITCH_LEAD_IDENTITIES_SQL}), {_LATEST_LEAD.strip()},
j AS ({LEAD_JOURNEY_SQL}),
t AS (SELECT lead_id, list(struct_pack(event_timestamp := event_timestamp, source := source,
                                       event_type := event_type) ORDER BY step) AS timeline
      FROM j GROUP BY 1),
a AS (SELECT lead_id, coalesce(sum(score_delta), 0) AS sc FROM ({_records('activities_raw')}) GROUP BY 1),
e AS (SELECT lead_id, count(*) FILTER (WHERE event_type = 'clicked') AS c FROM ({_records('email_events_raw')})
      GROUP BY 1),
ids AS (SELECT DISTINCT lead_id FROM leads_raw)
SELECT ids.lead_id, p.person_id, cur.x.email AS email, cur.x.company AS company, cur.x.segment AS segment,
       coalesce(t.timeline, []) AS timeline, CAST(coalesce(a.sc, 0) AS BIGINT) AS total_score,
       CAST(coalesce(e.c, 0) AS BIGINT) AS clicks
FROM ids LEFT JOIN p USING (lead_id) LEFT JOIN cur USING (lead_id) LEFT JOIN t USING (lead_id)
LEFT JOIN a USING (lead_id) LEFT JOIN e USING (lead_id)
"""


def _stitch_sql(where: str) -> str:
    keys = _CONTACT_KEYS.replace("FROM leads_raw", f"FROM leads_raw WHERE {where} AND").replace(
        "WHERE " + where + " AND\n   WHERE", "WHERE " + where + " AND")
    return f"""
WITH RECURSIVE {keys.strip()},
edges AS (
  SELECT DISTINCT a.lead_id AS src, b.lead_id AS dst FROM keys a JOIN keys b
    ON a.kind = b.kind AND a.value = b.value AND a.lead_id <> b.lead_id),
reach(lead_id, other) AS (
  SELECT DISTINCT lead_id, lead_id FROM leads_raw WHERE {where} AND lead_id IS NOT NULL
  UNION
  SELECT r.lead_id, e.dst FROM reach r JOIN edges e ON r.other = e.src)
SELECT lead_id, min(other) AS person_id FROM reach GROUP BY 1
"""


IDENTITY_MERGE_IMPACT_SQL = f"""
WITH before AS ({_stitch_sql("_ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'")}),
now AS ({_stitch_sql("true")}),
j AS (SELECT now.person_id, before.person_id AS earlier FROM now LEFT JOIN before USING (lead_id))
SELECT person_id, list_sort(list_distinct(list(earlier))) AS earlier_person_ids, CAST(count(*) AS BIGINT) AS leads
FROM j GROUP BY 1 HAVING count(DISTINCT earlier) >= 2
"""
