"""Reports that join several tables; the ``*_SQL`` constants state the same results for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import insights as N
from eventide.operators.identity import stitch
from eventide.plans.marketing import STITCH_LEAD_IDENTITIES_SQL
from eventide.plans.operations import DECODE_COMMERCE_TOPICS_SQL
from eventide.sources.tables import read_table
from eventide.sources.topics import decode_commerce


def order_price_audit(spark: SparkSession, base: str) -> DataFrame:
    """Placed orders charged another price than the price list held, with the amount to refund or claim."""
    return N.price_differences(read_table(spark, base, "shop_orders"), read_table(spark, base, "shop_prices"))


def also_bought_products(spark: SparkSession, base: str) -> DataFrame:
    """For each product the ten others that most of its buyers also bought."""
    return N.bought_together(read_table(spark, base, "shop_orders"))


def campaign_conversion_credit(spark: SparkSession, base: str) -> DataFrame:
    """Email campaigns credited with sales-qualified persons who engaged with them in the thirty days before."""
    leads = read_table(spark, base, "leads_raw")
    return N.campaign_credit(stitch(spark, leads), read_table(spark, base, "activities_raw"), read_table(spark, base, "email_events_raw"))


def result_latency_report(spark: SparkSession, base: str) -> DataFrame:
    """Per commerce topic and minute: how soon its result can be final, and the events that miss it."""
    decoded = decode_commerce(read_table(spark, base, "topic_messages")).where("valid")
    first = F.min_by(F.struct("event_time", "published_at"), F.struct("published_at", "partition", "offset"))
    return N.result_latency(decoded.groupBy("topic", "record_id").agg(first.alias("e")).select("topic", "e.*"))


ORDER_PRICE_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, product_id, event_time, quantity, amount FROM shop_orders
           WHERE status = 'placed' AND quantity IS NOT NULL AND amount IS NOT NULL),
p AS (SELECT DISTINCT product_id, valid_from, price FROM shop_prices)
SELECT order_id, user_id, o.product_id, make_timestamp(epoch_us(event_time)) AS event_time, quantity, amount, price AS list_price,
       round(CAST(CAST(amount AS DECIMAL(18, 2)) - price * quantity AS DOUBLE), 2) AS difference
FROM o ASOF LEFT JOIN p ON o.product_id = p.product_id AND o.event_time >= p.valid_from
WHERE price IS NULL OR CAST(amount AS DECIMAL(18, 2)) <> price * quantity
"""

ALSO_BOUGHT_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT user_id, product_id FROM shop_orders WHERE status = 'placed' AND user_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT a.product_id, c.product_id AS other_product_id, count(*) AS buyers
      FROM b a JOIN b c ON a.user_id = c.user_id AND a.product_id <> c.product_id GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY buyers DESC, other_product_id) AS INTEGER) AS rank,
       other_product_id, buyers, buyers / n AS share
FROM p JOIN n USING (product_id) QUALIFY rank <= 10
"""

CAMPAIGN_CONVERSION_CREDIT_SQL = f"""
WITH s AS ({STITCH_LEAD_IDENTITIES_SQL}),
a AS (SELECT DISTINCT ON (source_id, event_timestamp) * FROM activities_raw
      ORDER BY source_id, event_timestamp, _ingested_at, _source_path),
e AS (SELECT DISTINCT ON (source_id, event_timestamp) * FROM email_events_raw
      ORDER BY source_id, event_timestamp, _ingested_at, _source_path),
q AS (SELECT coalesce(person_id, a.lead_id) AS person, min(event_timestamp) AS qualified_at FROM a LEFT JOIN s ON a.lead_id = s.lead_id
      WHERE stage IN ('sql', 'opportunity', 'customer') GROUP BY 1),
c AS (SELECT DISTINCT q.person, campaign_id FROM e LEFT JOIN s ON e.lead_id = s.lead_id JOIN q ON q.person = coalesce(person_id, e.lead_id)
      WHERE event_type IN ('opened', 'clicked') AND campaign_id IS NOT NULL
        AND event_timestamp BETWEEN qualified_at - INTERVAL 720 HOUR AND qualified_at),
n AS (SELECT person, count(*) AS n FROM c GROUP BY 1)
SELECT campaign_id, count(*) AS persons, sum(1.0 / coalesce(n, 1)) AS credit
FROM q LEFT JOIN c ON q.person = c.person LEFT JOIN n ON q.person = n.person GROUP BY 1
"""

RESULT_LATENCY_REPORT_SQL = f"""
WITH d AS ({DECODE_COMMERCE_TOPICS_SQL}),
e AS (SELECT DISTINCT ON (d.topic, record_id) d.topic, d.event_time, make_timestamp(epoch_us(published_at)) AS published_at
      FROM d JOIN topic_messages USING (topic, "partition", "offset") WHERE valid
      ORDER BY d.topic, record_id, published_at, "partition", "offset"),
w AS (SELECT topic, date_trunc('minute', event_time) AS window_start, count(*) AS events FROM e GROUP BY ALL),
r AS (SELECT w.topic, window_start, events, min(published_at) AS ready_at
      FROM w LEFT JOIN e ON w.topic = e.topic AND e.event_time >= window_start + INTERVAL 65 SECOND GROUP BY ALL)
SELECT r.topic, window_start, events, ready_at,
       epoch_us(ready_at - (window_start + INTERVAL 1 MINUTE)) / 1e6 AS latency_seconds,
       epoch_us(ready_at - (window_start + INTERVAL 1 MINUTE)) < 10000000 AS within_target,
       count(*) FILTER (WHERE e.published_at > ready_at) AS missed_events
FROM r JOIN e ON r.topic = e.topic AND date_trunc('minute', e.event_time) = window_start GROUP BY ALL
"""
