"""Commerce jobs over the order, page-view and cart tables.

Each job is a function of ``(spark, base)`` where ``base`` is the folder holding
the tables. The ``*_SQL`` constants state the same results in plain SQL over
views named after the tables; the test suite runs them on DuckDB and compares.
In that SQL, ``make_timestamp(epoch_us(t))`` turns a zoned time into a UTC
wall-clock timestamp and sums of money are taken as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import commerce as C
from eventide.sources.tables import read_table


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_orders")


def _views(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_views")


def _cart(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_cart")


# --------------------------------------------------------------------------- jobs


def revenue_by_category_minute(spark: SparkSession, base: str) -> DataFrame:
    """Placed orders and revenue per category and one-minute window."""
    return C.revenue_by_category(_orders(spark, base), "1 minute")


def product_order_counts_sliding(spark: SparkSession, base: str) -> DataFrame:
    """Placed orders per product in five-minute windows sliding by one minute."""
    return C.product_counts(_orders(spark, base), "5 minutes", "1 minute")


def top_products_overall(spark: SparkSession, base: str) -> DataFrame:
    """The five largest sliding-window product counts over all windows."""
    return C.top_products_overall(C.product_counts(_orders(spark, base)), 5)


def top_products_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Top five products in every sliding five-minute window."""
    return C.top_products_per_window(C.product_counts(_orders(spark, base)), 5)


def cart_activity_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Quantity added to and removed from carts per product and five minutes."""
    return C.cart_activity(_cart(spark, base), "5 minutes")


def cart_remove_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of added quantity removed again, per product and five minutes."""
    return C.cart_remove_rate(_cart(spark, base), "5 minutes")


def views_by_category_minute(spark: SparkSession, base: str) -> DataFrame:
    """Page views per category and one-minute window."""
    return C.views_by_category(_views(spark, base), "1 minute")


def lifetime_user_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime placed orders and spend per user."""
    return C.lifetime_metrics(_orders(spark, base))


def unique_buyers_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct buyers and revenue per hour."""
    return C.unique_buyers(_orders(spark, base), "1 hour")


def cumulative_revenue_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Revenue so far within each hour per category, at every minute step."""
    return C.cumulative_revenue(_orders(spark, base), "1 minute", "1 hour")


def cart_to_order_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Every cart add paired with each order of its user and product within ten minutes."""
    return C.cart_conversions(_cart(spark, base), _orders(spark, base), "10 minutes")


def abandoned_product_views(spark: SparkSession, base: str) -> DataFrame:
    """Product views with no order of that user and product in the next ten minutes."""
    return C.abandoned_views(_views(spark, base), _orders(spark, base), "10 minutes")


def enrich_with_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Orders with catalog name, category and recomputed amount."""
    return C.enrich_with_catalog(_orders(spark, base), read_table(spark, base, "shop_products"))


def traffic_vs_orders(spark: SparkSession, base: str) -> DataFrame:
    """Views against placed orders per category and minute."""
    return C.traffic_vs_orders(_views(spark, base), _orders(spark, base), "1 minute")


def conversion_rate_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Share of cart adds per product followed by a matching order within ten minutes."""
    return C.conversion_rate(_cart(spark, base), _orders(spark, base), "10 minutes")


def spend_tiers(spark: SparkSession, base: str) -> DataFrame:
    """Customers by lifetime spend tier, with the time each reached its tier."""
    return C.spend_tiers(_orders(spark, base))


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each user's views grouped into sessions split by 30 idle minutes."""
    return C.user_sessions(_views(spark, base), "30 minutes")


def revenue_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Category minutes whose revenue is far from the preceding hour."""
    return C.revenue_anomalies(_orders(spark, base), span=60, z_limit=3.0)


def approx_unique_viewers_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct viewers per category and hour."""
    return C.approx_unique_viewers(_views(spark, base), "1 hour")


def commerce_funnel_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Product views, cart adds and placed orders per category and hour, with step rates."""
    return C.commerce_funnel(_views(spark, base), _cart(spark, base), _orders(spark, base),
                             read_table(spark, base, "shop_products"), "1 hour")


def session_conversion_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Share of page-view sessions per category that end with an order of a viewed product."""
    return C.session_conversion(_views(spark, base), _orders(spark, base), "30 minutes")


def live_order_feed(spark: SparkSession, base: str) -> DataFrame:
    """The order feed, one row per order, all statuses."""
    return C.live_orders(_orders(spark, base))


# --------------------------------------------------------------------------- SQL restatement

_PLACED_ORDERS = """
orders_once AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
placed AS (
  SELECT *, make_timestamp(epoch_us(event_time)) AS t FROM orders_once WHERE status = 'placed'
)"""

_MONEY = "CAST(round(sum(CAST(amount AS DECIMAL(18,2))), 2) AS DOUBLE)"

REVENUE_BY_CATEGORY_MINUTE_SQL = f"""
WITH {_PLACED_ORDERS}
SELECT time_bucket(INTERVAL 1 minute, t) AS window_start, category,
       CAST(count(*) AS BIGINT) AS num_orders, {_MONEY} AS total_revenue
FROM placed GROUP BY 1, 2
"""

PRODUCT_ORDER_COUNTS_SLIDING_SQL = f"""
WITH {_PLACED_ORDERS},
starts AS (
  SELECT p.*, time_bucket(INTERVAL 1 minute, t) - (k * INTERVAL 1 minute) AS window_start
  FROM placed p, range(0, 5) r(k)
)
SELECT window_start, window_start + INTERVAL 5 minute AS window_end, product_name, category,
       CAST(count(*) AS BIGINT) AS order_count
FROM starts GROUP BY 1, 2, 3, 4
"""

TOP_PRODUCTS_OVERALL_SQL = f"""
WITH counts AS ({PRODUCT_ORDER_COUNTS_SLIDING_SQL})
SELECT product_name, category, order_count FROM counts
ORDER BY order_count DESC, product_name ASC NULLS LAST, category ASC NULLS LAST, window_start ASC
LIMIT 5
"""

TOP_PRODUCTS_PER_WINDOW_SQL = f"""
WITH counts AS ({PRODUCT_ORDER_COUNTS_SLIDING_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start
      ORDER BY order_count DESC, product_name ASC NULLS LAST, category ASC NULLS LAST) AS rn
  FROM counts
)
SELECT window_start, window_end, CAST(rn AS INTEGER) AS rank, product_name, category, order_count
FROM ranked WHERE rn <= 5
"""

CART_ACTIVITY_BY_PRODUCT_SQL = """
WITH cart AS (SELECT DISTINCT ON (event_id) *, make_timestamp(epoch_us(event_time)) AS t FROM shop_cart)
SELECT time_bucket(INTERVAL 5 minute, t) AS window_start, product_name,
       CAST(coalesce(sum(CASE WHEN action = 'add' THEN quantity END), 0) AS BIGINT) AS added,
       CAST(coalesce(sum(CASE WHEN action = 'remove' THEN quantity END), 0) AS BIGINT) AS removed
FROM cart GROUP BY 1, 2
"""

CART_REMOVE_RATE_SQL = f"""
WITH a AS ({CART_ACTIVITY_BY_PRODUCT_SQL})
SELECT *, CASE WHEN added = 0 THEN NULL ELSE removed::DOUBLE / added END AS remove_rate FROM a
"""

VIEWS_BY_CATEGORY_MINUTE_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) *, make_timestamp(epoch_us(event_time)) AS t FROM shop_views)
SELECT time_bucket(INTERVAL 1 minute, t) AS window_start, category, CAST(count(*) AS BIGINT) AS view_count
FROM v GROUP BY 1, 2
"""

LIFETIME_USER_METRICS_SQL = f"""
WITH {_PLACED_ORDERS}
SELECT user_id, CAST(count(*) AS BIGINT) AS lifetime_orders, {_MONEY} AS lifetime_spend
FROM placed GROUP BY 1
"""

UNIQUE_BUYERS_HOURLY_SQL = f"""
WITH {_PLACED_ORDERS}
SELECT time_bucket(INTERVAL 1 hour, t) AS window_start,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_buyers, {_MONEY} AS total_revenue
FROM placed GROUP BY 1
"""

CUMULATIVE_REVENUE_HOURLY_SQL = f"""
WITH {_PLACED_ORDERS},
groups AS (
  SELECT time_bucket(INTERVAL 1 hour, t) AS h, category,
         min(date_diff('minute', time_bucket(INTERVAL 1 hour, t), t)) + 1 AS first_k
  FROM placed GROUP BY 1, 2
),
steps AS (SELECT g.h, g.category, k FROM groups g, range(1, 61) r(k) WHERE k >= g.first_k)
SELECT s.h AS window_start, s.h + s.k * INTERVAL 1 minute AS window_end, s.category,
       (SELECT CAST(round(sum(CAST(p.amount AS DECIMAL(18,2))), 2) AS DOUBLE) FROM placed p
         WHERE p.category IS NOT DISTINCT FROM s.category
           AND p.t >= s.h AND p.t < s.h + s.k * INTERVAL 1 minute) AS cumulative_revenue
FROM steps s
"""

ENRICH_WITH_CATALOG_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)
SELECT o.order_id, o.product_id, p.product_name, p.category, o.quantity,
       CAST(round(p.price * o.quantity, 2) AS DOUBLE) AS amount,
       make_timestamp(epoch_us(o.event_time)) AS event_time
FROM o LEFT JOIN shop_products p ON o.product_id = p.product_id
"""

TRAFFIC_VS_ORDERS_SQL = f"""
WITH v AS ({VIEWS_BY_CATEGORY_MINUTE_SQL}), o AS ({REVENUE_BY_CATEGORY_MINUTE_SQL})
SELECT v.window_start, v.category, v.view_count, CAST(coalesce(o.num_orders, 0) AS BIGINT) AS num_orders,
       coalesce(o.num_orders, 0)::DOUBLE / v.view_count AS orders_per_view
FROM v LEFT JOIN o ON v.window_start = o.window_start AND v.category IS NOT DISTINCT FROM o.category
"""

CONVERSION_RATE_BY_PRODUCT_SQL = """
WITH cart AS (SELECT DISTINCT ON (event_id) * FROM shop_cart),
     o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
     adds AS (
       SELECT c.product_id, EXISTS (SELECT 1 FROM o WHERE o.user_id = c.user_id AND o.product_id = c.product_id
         AND o.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 10 minute) AS conv
       FROM cart c WHERE c.action = 'add')
SELECT product_id, CAST(count(*) AS BIGINT) AS adds, CAST(count(*) FILTER (WHERE conv) AS BIGINT) AS converted_adds,
       (count(*) FILTER (WHERE conv))::DOUBLE / count(*) AS conversion_rate
FROM adds GROUP BY 1
"""

SPEND_TIERS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
p AS (SELECT * FROM o WHERE status = 'placed' AND user_id IS NOT NULL),
run AS (
  SELECT user_id, event_time,
         round(sum(CAST(amount AS DECIMAL(18,2))) OVER (PARTITION BY user_id ORDER BY event_time, order_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS r
  FROM p),
tot AS (
  SELECT user_id, round(sum(CAST(amount AS DECIMAL(18,2))), 2) AS spend, min(event_time) AS first_at
  FROM p GROUP BY 1),
tiered AS (
  SELECT *, CASE WHEN coalesce(spend, 0) >= 1000 THEN 'gold' WHEN coalesce(spend, 0) >= 100 THEN 'silver'
                 ELSE 'bronze' END AS tier,
            CASE WHEN coalesce(spend, 0) >= 1000 THEN 1000 WHEN coalesce(spend, 0) >= 100 THEN 100 ELSE 0 END AS bound
  FROM tot)
SELECT t.user_id, CAST(t.spend AS DOUBLE) AS lifetime_spend, t.tier,
       make_timestamp(epoch_us(CASE WHEN t.bound = 0 THEN t.first_at
            ELSE (SELECT min(r.event_time) FROM run r WHERE r.user_id = t.user_id AND r.r >= t.bound) END))
         AS tier_reached_at
FROM tiered t
"""

USER_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) *, make_timestamp(epoch_us(event_time)) AS t FROM shop_views
           WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 minute THEN 1 ELSE 0 END AS s
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY t)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(t) AS session_start, max(t) + INTERVAL 30 minute AS session_end,
       CAST(count(*) AS BIGINT) AS views, CAST(count(*) FILTER (WHERE page_type = 'product') AS BIGINT) AS product_views
FROM n GROUP BY user_id, sid
"""

REVENUE_ANOMALIES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) *, make_timestamp(epoch_us(event_time)) AS t FROM shop_orders),
p AS (SELECT * FROM o WHERE status = 'placed' AND category IS NOT NULL),
m AS (SELECT category, time_bucket(INTERVAL 1 minute, t) AS ws,
             coalesce(sum(CAST(amount AS DECIMAL(18,2))), 0) AS rev FROM p GROUP BY 1, 2),
b AS (SELECT category, min(ws) AS lo, max(ws) AS hi FROM m GROUP BY 1),
grid AS (SELECT b.category, g.ws FROM b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 minute)) AS ws) g),
s AS (SELECT grid.category, grid.ws, CAST(coalesce(m.rev, 0) AS DOUBLE) AS revenue
      FROM grid LEFT JOIN m USING (category, ws)),
st AS (SELECT *, avg(revenue) OVER w AS mean_prev, stddev_samp(revenue) OVER w AS std_prev, count(*) OVER w AS n
       FROM s WINDOW w AS (PARTITION BY category ORDER BY ws ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT ws AS window_start, category, revenue, mean_prev, CASE WHEN n >= 2 THEN std_prev END AS std_prev,
       CASE WHEN n >= 2 AND std_prev <> 0 THEN (revenue - mean_prev) / std_prev END AS z,
       coalesce(CASE WHEN n >= 2 AND std_prev <> 0 THEN abs((revenue - mean_prev) / std_prev) >= 3 END, false)
         AS is_anomaly
FROM st
"""

LIVE_ORDER_FEED_SQL = """
SELECT DISTINCT ON (order_id) order_id, user_id, product_name, amount, status,
       make_timestamp(epoch_us(event_time)) AS event_time
FROM shop_orders
"""

COMMERCE_FUNNEL_HOURLY_SQL = """
WITH v AS (SELECT time_bucket(INTERVAL 1 hour, make_timestamp(epoch_us(event_time))) AS w, category,
                  count(*) AS product_views
           FROM (SELECT DISTINCT ON (view_id) * FROM shop_views) WHERE page_type = 'product' GROUP BY 1, 2),
a AS (SELECT time_bucket(INTERVAL 1 hour, make_timestamp(epoch_us(c.event_time))) AS w, p.category,
             count(*) AS cart_adds
      FROM (SELECT DISTINCT ON (event_id) * FROM shop_cart) c LEFT JOIN shop_products p USING (product_id)
      WHERE c.action = 'add' GROUP BY 1, 2),
o AS (SELECT time_bucket(INTERVAL 1 hour, make_timestamp(epoch_us(event_time))) AS w, category,
             count(*) AS placed_orders
      FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders) WHERE status = 'placed' GROUP BY 1, 2),
k AS (SELECT w, category FROM v UNION SELECT w, category FROM a UNION SELECT w, category FROM o)
SELECT k.w AS window_start, k.category,
       CAST(coalesce(v.product_views, 0) AS BIGINT) AS product_views,
       CAST(coalesce(a.cart_adds, 0) AS BIGINT) AS cart_adds,
       CAST(coalesce(o.placed_orders, 0) AS BIGINT) AS placed_orders,
       CASE WHEN coalesce(v.product_views, 0) = 0 THEN NULL ELSE coalesce(a.cart_adds, 0)::DOUBLE / v.product_views END
         AS view_to_cart_rate,
       CASE WHEN coalesce(a.cart_adds, 0) = 0 THEN NULL ELSE coalesce(o.placed_orders, 0)::DOUBLE / a.cart_adds END
         AS cart_to_order_rate
FROM k
LEFT JOIN v ON v.w = k.w AND v.category IS NOT DISTINCT FROM k.category
LEFT JOIN a ON a.w = k.w AND a.category IS NOT DISTINCT FROM k.category
LEFT JOIN o ON o.w = k.w AND o.category IS NOT DISTINCT FROM k.category
"""

SESSION_CONVERSION_BY_CATEGORY_SQL = """
WITH v AS (SELECT DISTINCT ON (view_id) *, make_timestamp(epoch_us(event_time)) AS t FROM shop_views
           WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 minute THEN 1 ELSE 0 END AS s
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY t)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g),
ss AS (SELECT *, min(t) OVER (PARTITION BY user_id, sid) AS st,
              max(t) OVER (PARTITION BY user_id, sid) + INTERVAL 30 minute AS en FROM n),
viewed AS (SELECT DISTINCT user_id, st, en, product_id, category FROM ss WHERE page_type = 'product'),
o AS (SELECT DISTINCT ON (order_id) *, make_timestamp(epoch_us(event_time)) AS t FROM shop_orders
      WHERE status = 'placed' AND user_id IS NOT NULL),
sess AS (SELECT DISTINCT user_id, st, category FROM viewed),
conv AS (SELECT DISTINCT user_id, st, category FROM viewed vw
         WHERE EXISTS (SELECT 1 FROM o WHERE o.user_id = vw.user_id AND o.product_id = vw.product_id
                       AND o.t BETWEEN vw.st AND vw.en))
SELECT s.category, CAST(count(*) AS BIGINT) AS sessions, CAST(count(c.user_id) AS BIGINT) AS converted_sessions,
       count(c.user_id)::DOUBLE / count(*) AS conversion_rate
FROM sess s LEFT JOIN conv c ON c.user_id = s.user_id AND c.st = s.st AND c.category IS NOT DISTINCT FROM s.category
GROUP BY s.category
"""
