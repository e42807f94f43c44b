"""Ingestion and operations jobs over topic messages, raw tables and refresh logs.

Each job is a function of ``(spark, base)``; ``*_SQL`` constants restate the
deterministic ones in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import jsonval as J
from eventide.functions.money import revenue
from eventide.functions.signing import hmac_pads
from eventide.operators import quality as Q
from eventide.operators.commerce import PLACED
from eventide.operators.dedup import earliest_per_key
from eventide.operators.lateness import late_report
from eventide.operators.windows import tumble
from eventide.schemas import STREAM_ID, STREAM_NAME
from eventide.session import run_folder
from eventide.sources import topics as T
from eventide.sources.landing import land, landed_listing
from eventide.sources.tables import read_in_stored_order, read_table

# Shared secret the webhook source signs payloads with (its documented demo key).
WEBHOOK_KEY = b"demo-webhook-secret-not-real-0001"
UTC = dt.timezone.utc
FRESHNESS_START = dt.datetime(2026, 3, 2, 0, 15, tzinfo=UTC)
FRESHNESS_END = dt.datetime(2026, 3, 9, 0, 0, tzinfo=UTC)


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topic_messages")


def decode_commerce_topics(spark: SparkSession, base: str) -> DataFrame:
    """Commerce topic messages typed, with invalid ones flagged and explained."""
    return T.decode_commerce(_messages(spark, base)).select(*T.DECODED_COLUMNS)


def topic_revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Placed revenue per category and minute, straight from the raw order topic."""
    decoded = T.decode_commerce(_messages(spark, base).where(F.col("topic") == "shop.orders"))
    valid = decoded.where(F.col("valid")).select(
        "partition", "offset", F.col("record_id").alias("order_id"), "amount", "event_time",
        J.get(F.col("_doc"), "status", "string").alias("status"),
        J.get(F.col("_doc"), "category", "string").alias("category"),
    )
    orders = earliest_per_key(valid, ["order_id"], ["partition", "offset"])
    placed = orders.where(F.col("status") == PLACED)
    return placed.groupBy(tumble("event_time", "1 minute").alias("w"), "category").agg(
        F.count(F.lit(1)).alias("num_orders"), revenue("amount").alias("total_revenue")
    ).select(F.col("w.start").alias("window_start"), "category", "num_orders", "total_revenue")


def route_events_to_topics(spark: SparkSession, base: str) -> DataFrame:
    """Commerce rows encoded as JSON messages for their topics."""
    return T.route_events({t: read_table(spark, base, t) for t in STREAM_ID})


def verify_webhook_signatures(spark: SparkSession, base: str) -> DataFrame:
    """HMAC verdict for every webhook message."""
    return T.signature_status(_messages(spark, base), WEBHOOK_KEY)


def enforce_webhook_contract(spark: SparkSession, base: str) -> DataFrame:
    """Accepted or rejected, with the first failing check, for every webhook message."""
    return T.check_webhooks(_messages(spark, base), WEBHOOK_KEY).select(
        "topic", "partition", "offset", "accepted", "reason"
    )


RAW_TARGETS = ("leads_raw", "email_events_raw", "activities_raw")


def new_webhook_records(spark: SparkSession, base: str, messages: DataFrame) -> DataFrame:
    """Accepted webhook records not yet in their raw table, one per (source_id, event_timestamp)."""
    recs = T.webhook_records(T.check_webhooks(messages, WEBHOOK_KEY))
    recs = earliest_per_key(recs, ["source_id", "event_timestamp"], ["partition", "offset"])
    existing = None
    for table in RAW_TARGETS:
        keys = read_table(spark, base, table).select(
            F.lit(table).alias("target_table"), "source_id", "event_timestamp")
        existing = keys if existing is None else existing.unionByName(keys)
    return recs.join(existing, ["target_table", "source_id", "event_timestamp"], "left_anti")


WEBHOOK_RAW_COLUMNS = ["target_table", "source_id", "event_timestamp", "lead_id", "event_type", "campaign_id",
                       "email", "phone", "_source_path", "_payload"]


def webhook_ingest_raw(spark: SparkSession, base: str) -> DataFrame:
    """Validated, deduplicated webhook records that would be appended to the raw tables."""
    return new_webhook_records(spark, base, _messages(spark, base)).select(*WEBHOOK_RAW_COLUMNS)


def land_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Webhook payloads landed by source, date and hour, and the listing of what landed."""
    folder = run_folder(spark, "landing")
    land(T.webhook_messages(_messages(spark, base)), folder)
    return landed_listing(spark, folder)


def schema_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Fields webhook payloads add to or drop from the contract, per topic."""
    return Q.schema_drift(_messages(spark, base))


def dead_letter_flags(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, published_at, invalid`` for commerce and webhook messages."""
    shop = T.decode_commerce(messages).select("topic", "partition", "offset", "published_at",
                                               (~F.col("valid")).alias("invalid"))
    mkt = T.check_webhooks(messages, WEBHOOK_KEY).select("topic", "partition", "offset", "published_at",
                                                         (~F.col("accepted")).alias("invalid"))
    return shop.unionByName(mkt)


def consumer_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Lag and dead letters per consumer group and observation."""
    return Q.backlog(read_table(spark, base, "consumer_offsets"), dead_letter_flags(_messages(spark, base)))


def mart_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Age and staleness of every mart at each 15-minute check."""
    return Q.freshness(read_table(spark, base, "mart_refreshes"), FRESHNESS_START, FRESHNESS_END, 15)


def event_totals_by_stream(spark: SparkSession, base: str) -> DataFrame:
    """Distinct events and first/last event time per commerce stream."""
    out = None
    for table, id_col in STREAM_ID.items():
        agg = read_table(spark, base, table).agg(
            F.count_distinct(id_col).alias("events"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        ).select(F.lit(STREAM_NAME[table]).alias("stream"), "events", "first_event_time", "last_event_time")
        out = agg if out is None else out.unionByName(agg)
    return out


def late_event_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows later than the 5 s watermark allows, per stream and hour."""
    return late_report({STREAM_NAME[t]: read_in_stored_order(spark, base, t) for t in STREAM_ID}, "5 seconds")


# --------------------------------------------------------------------------- SQL restatement

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def _hmac_sql(value: str, key: bytes) -> str:
    inner, outer = hmac_pads(key)
    return f"sha256(unhex('{outer.hex()}') || unhex(sha256(unhex('{inner.hex()}') || encode({value}))))"


DECODE_COMMERCE_TOPICS_SQL = f"""
WITH m AS (
  SELECT *, CASE topic WHEN 'shop.orders' THEN 'order_id' WHEN 'shop.pageviews' THEN 'view_id'
                       ELSE 'event_id' END AS idf,
         CASE WHEN json_valid(value) THEN value END AS j
  FROM topic_messages WHERE topic IN ('shop.orders', 'shop.pageviews', 'shop.cart')),
m2 AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj FROM m),
f AS (
  SELECT *, json_type(j, '$.' || idf) AS id_type,
         json_extract_string(j, '$.' || idf) AS id_value,
         CASE WHEN json_type(j, '$.event_time') = 'VARCHAR'
              AND regexp_matches(json_extract_string(j, '$.event_time'), '{_ISO}')
              THEN try_cast(json_extract_string(j, '$.event_time') AS TIMESTAMPTZ) END AS et,
         json_type(j, '$.quantity') AS qt,
         json_type(j, '$.amount') AS amt_t
  FROM m2),
r AS (
  SELECT *, CASE WHEN NOT obj THEN 'unparseable'
                 WHEN id_type IS DISTINCT FROM 'VARCHAR' OR length(id_value) = 0 THEN 'missing_id'
                 WHEN et IS NULL THEN 'bad_time'
                 WHEN NOT ((qt IS NULL OR qt IN ('NULL', 'BIGINT', 'UBIGINT'))
                           AND (amt_t IS NULL OR amt_t IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))) THEN 'wrong_type'
            END AS reason
  FROM f)
SELECT topic, "partition", "offset",
  CASE WHEN reason IS NULL THEN id_value END AS record_id,
  CASE WHEN reason IS NULL THEN json_extract_string(j, '$.user_id') END AS user_id,
  CASE WHEN reason IS NULL THEN json_extract_string(j, '$.product_id') END AS product_id,
  CASE WHEN reason IS NULL THEN CAST(json_extract_string(j, '$.quantity') AS INTEGER) END AS quantity,
  CASE WHEN reason IS NULL THEN CAST(json_extract_string(j, '$.amount') AS DOUBLE) END AS amount,
  CASE WHEN reason IS NULL THEN make_timestamp(epoch_us(et)) END AS event_time,
  reason IS NULL AS valid, reason
FROM r
"""

TOPIC_REVENUE_BY_CATEGORY_SQL = f"""
WITH d AS ({DECODE_COMMERCE_TOPICS_SQL}),
v AS (
  SELECT d.*, json_extract_string(CASE WHEN json_valid(m.value) THEN m.value END, '$.status') AS status,
         json_extract_string(CASE WHEN json_valid(m.value) THEN m.value END, '$.category') AS category
  FROM d JOIN topic_messages m USING (topic, "partition", "offset")
  WHERE d.valid AND d.topic = 'shop.orders'),
o AS (SELECT DISTINCT ON (record_id) * FROM v ORDER BY record_id, "partition", "offset")
SELECT time_bucket(INTERVAL 1 minute, event_time) AS window_start, category,
       CAST(count(*) AS BIGINT) AS num_orders,
       CAST(round(sum(CAST(amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue
FROM o WHERE status = 'placed' GROUP BY 1, 2
"""

VERIFY_WEBHOOK_SIGNATURES_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN signature IS NULL THEN 'missing'
            WHEN lower(signature) = {_hmac_sql('value', WEBHOOK_KEY)} THEN 'valid' ELSE 'mismatch' END AS status
FROM topic_messages WHERE topic IN ('mkt.lead_change', 'mkt.email_events', 'mkt.form_fill')
"""

ENFORCE_WEBHOOK_CONTRACT_SQL = f"""
WITH m AS (
  SELECT *, coalesce(lower(signature) = {_hmac_sql('value', WEBHOOK_KEY)}, false) AS signed,
         CASE WHEN json_valid(value) THEN value END AS j
  FROM topic_messages WHERE topic IN ('mkt.lead_change', 'mkt.email_events', 'mkt.form_fill')),
m2 AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj FROM m),
f AS (
  SELECT *,
    coalesce(obj AND json_type(j, '$.id') = 'VARCHAR' AND length(json_extract_string(j, '$.id')) > 0
      AND coalesce(json_type(j, '$.leadId') <> 'NULL', false)
      AND coalesce(json_type(j, '$.eventType') <> 'NULL', false)
      AND coalesce(json_type(j, '$.occurredAt') <> 'NULL', false), false) AS complete,
    coalesce(obj AND json_type(j, '$.leadId') IN ('BIGINT', 'UBIGINT')
      AND json_type(j, '$.occurredAt') = 'VARCHAR'
      AND regexp_matches(json_extract_string(j, '$.occurredAt'), '{_ISO}')
      AND try_cast(json_extract_string(j, '$.occurredAt') AS TIMESTAMPTZ) IS NOT NULL
      AND coalesce(json_type(j, '$.campaignId') IN ('NULL', 'BIGINT', 'UBIGINT'), true), false) AS typed
  FROM m2)
SELECT topic, "partition", "offset",
  signed AND obj AND complete AND typed AS accepted,
  CASE WHEN NOT signed THEN 'bad_signature' WHEN NOT obj THEN 'unparseable'
       WHEN NOT complete THEN 'missing_field' WHEN NOT typed THEN 'wrong_type' END AS reason
FROM f
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH m AS (
  SELECT topic, published_at, json_keys(j) AS keys,
         CASE WHEN topic = 'mkt.email_events'
              THEN ['id', 'leadId', 'eventType', 'occurredAt', 'email', 'phone', 'campaignId']
              ELSE ['id', 'leadId', 'eventType', 'occurredAt', 'email', 'phone'] END AS contract
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM topic_messages
        WHERE topic IN ('mkt.lead_change', 'mkt.email_events', 'mkt.form_fill'))
  WHERE coalesce(json_type(j) = 'OBJECT', false)),
a AS (SELECT topic, published_at, unnest(list_distinct(list_filter(keys, lambda k: NOT list_contains(contract, k))))
             AS field, 'added' AS change FROM m),
r AS (SELECT topic, published_at, unnest(list_filter(contract, lambda k: NOT list_contains(keys, k))) AS field,
             'removed' AS change FROM m)
SELECT topic, field, change, CAST(count(*) AS BIGINT) AS messages, make_timestamp(epoch_us(min(published_at)))
       AS first_seen
FROM (SELECT * FROM a UNION ALL SELECT * FROM r) GROUP BY 1, 2, 3
"""

MART_FRESHNESS_SQL = """
WITH marts AS (SELECT DISTINCT mart FROM mart_refreshes),
checks AS (SELECT mart, unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:15:00+00', TIMESTAMPTZ '2026-03-09 00:00:00+00',
                                               INTERVAL 15 minute)) AS checked_at FROM marts),
j AS (SELECT c.mart, c.checked_at, max(r.refreshed_at) AS last_success_at FROM checks c
      LEFT JOIN mart_refreshes r ON r.mart = c.mart AND r.status = 'success' AND r.refreshed_at <= c.checked_at
      GROUP BY 1, 2)
SELECT mart, make_timestamp(epoch_us(checked_at)) AS checked_at, make_timestamp(epoch_us(last_success_at))
       AS last_success_at,
       (epoch_us(checked_at) - epoch_us(last_success_at)) / 60000000.0 AS age_minutes,
       coalesce((epoch_us(checked_at) - epoch_us(last_success_at)) / 60000000.0 >
         CASE WHEN mart IN ('bi.lead_attributes', 'ml.lead_context') THEN 90
              WHEN mart = 'ml.training_daily' THEN 1470 ELSE 30 END, true) AS stale
FROM j
"""

EVENT_TOTALS_BY_STREAM_SQL = """
SELECT 'orders' AS stream, CAST(count(DISTINCT order_id) AS BIGINT) AS events,
       make_timestamp(epoch_us(min(event_time))) AS first_event_time,
       make_timestamp(epoch_us(max(event_time))) AS last_event_time FROM shop_orders
UNION ALL
SELECT 'pageviews', count(DISTINCT view_id), make_timestamp(epoch_us(min(event_time))),
       make_timestamp(epoch_us(max(event_time))) FROM shop_views
UNION ALL
SELECT 'cart', count(DISTINCT event_id), make_timestamp(epoch_us(min(event_time))),
       make_timestamp(epoch_us(max(event_time))) FROM shop_cart
"""

_LATE_ONE = """
SELECT '{name}' AS stream, time_bucket(INTERVAL 1 hour, make_timestamp(epoch_us(event_time))) AS hour_start,
       (epoch_us(max(event_time) OVER (ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
        - epoch_us(event_time)) / 1e6 AS lateness
FROM read_parquet('{{base}}/{table}.parquet', file_row_number = true)"""


def late_event_report_sql(base: str) -> str:
    """SQL restatement of ``late_event_report``; stored order needs the file's row numbers."""
    parts = [_LATE_ONE.format(name=STREAM_NAME[t], table=t).replace("{base}", base) for t in STREAM_ID]
    return f"""
WITH l AS ({' UNION ALL '.join(parts)})
SELECT stream, hour_start, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE lateness > 5) AS BIGINT)
       AS late_rows, max(lateness) FILTER (WHERE lateness > 5) AS max_lateness_seconds
FROM l GROUP BY 1, 2
"""

WEBHOOK_INGEST_RAW_SQL = f"""
WITH c AS ({ENFORCE_WEBHOOK_CONTRACT_SQL}),
a AS (SELECT m.*, CASE WHEN json_valid(m.value) THEN m.value END AS j
      FROM topic_messages m JOIN c USING (topic, "partition", "offset") WHERE c.accepted),
r AS (
  SELECT CASE topic WHEN 'mkt.lead_change' THEN 'leads_raw' WHEN 'mkt.email_events' THEN 'email_events_raw'
                    ELSE 'activities_raw' END AS target_table,
         json_extract_string(j, '$.id') AS source_id,
         CAST(json_extract_string(j, '$.occurredAt') AS TIMESTAMPTZ) AS event_timestamp,
         CAST(json_extract_string(j, '$.leadId') AS BIGINT) AS lead_id,
         json_extract_string(j, '$.eventType') AS event_type,
         CAST(json_extract_string(j, '$.campaignId') AS INTEGER) AS campaign_id,
         json_extract_string(j, '$.email') AS email, json_extract_string(j, '$.phone') AS phone,
         'topic://' || topic || '/' || CAST("partition" AS VARCHAR) AS _source_path, value AS _payload,
         "partition", "offset"
  FROM a),
d AS (SELECT DISTINCT ON (source_id, event_timestamp) * FROM r ORDER BY source_id, event_timestamp, "partition", "offset"),
existing AS (
  SELECT 'leads_raw' AS target_table, source_id, event_timestamp FROM leads_raw
  UNION ALL SELECT 'email_events_raw', source_id, event_timestamp FROM email_events_raw
  UNION ALL SELECT 'activities_raw', source_id, event_timestamp FROM activities_raw)
SELECT target_table, source_id, make_timestamp(epoch_us(event_timestamp)) AS event_timestamp, lead_id, event_type,
       campaign_id, email, phone, _source_path, _payload
FROM d WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.target_table = d.target_table
                         AND e.source_id = d.source_id AND e.event_timestamp = d.event_timestamp)
"""

CONSUMER_BACKLOG_SQL = f"""
WITH shop AS (SELECT topic, "partition", "offset", NOT valid AS invalid FROM ({DECODE_COMMERCE_TOPICS_SQL})),
mkt AS (SELECT topic, "partition", "offset", NOT accepted AS invalid FROM ({ENFORCE_WEBHOOK_CONTRACT_SQL})),
flags AS (SELECT f.*, m.published_at FROM (SELECT * FROM shop UNION ALL SELECT * FROM mkt) f
          JOIN topic_messages m USING (topic, "partition", "offset")),
per AS (
  SELECT o.consumer_group, o.observed_at, o.committed_offset,
         coalesce((SELECT max(f."offset") + 1 FROM flags f WHERE f.topic = o.topic AND f."partition" = o."partition"
                   AND f.published_at <= o.observed_at), 0) AS end_offset,
         (SELECT count(*) FILTER (WHERE f.invalid) FROM flags f WHERE f.topic = o.topic
            AND f."partition" = o."partition" AND f.published_at <= o.observed_at) AS dead
  FROM consumer_offsets o),
g AS (SELECT consumer_group, observed_at, count(*) AS partitions,
             sum(CASE WHEN committed_offset IS NULL THEN end_offset ELSE end_offset - committed_offset END) AS lag,
             max(CASE WHEN committed_offset IS NULL THEN end_offset ELSE end_offset - committed_offset END) AS mx,
             sum(dead) AS dead
      FROM per GROUP BY 1, 2)
SELECT consumer_group, make_timestamp(epoch_us(observed_at)) AS observed_at, CAST(partitions AS BIGINT) AS partitions,
       CAST(lag AS BIGINT) AS lag, CAST(mx AS BIGINT) AS max_partition_lag, lag > 10000 AS lag_alert,
       CAST(dead AS BIGINT) AS dead_letters, dead > 0 AS dead_letter_alert
FROM g
"""

LAND_PAYLOADS_SQL = """
SELECT topic AS source, CAST(make_timestamp(epoch_us(published_at)) AS DATE) AS date,
       CAST(hour(make_timestamp(epoch_us(published_at))) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS messages, CAST(sum(octet_length(encode(value))) AS BIGINT) AS bytes
FROM topic_messages WHERE topic IN ('mkt.lead_change', 'mkt.email_events', 'mkt.form_fill')
GROUP BY 1, 2, 3
"""
