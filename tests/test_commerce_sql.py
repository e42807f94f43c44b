"""Commerce jobs agree with their SQL restatement on the sf0.01 and odd tables."""

import os

import pytest

from eventide.plans import commerce as P
from tests.compare import assert_same, duck_connection

CASES = [
    ("revenue_by_category_minute", P.REVENUE_BY_CATEGORY_MINUTE_SQL),
    ("product_order_counts_sliding", P.PRODUCT_ORDER_COUNTS_SLIDING_SQL),
    ("top_products_overall", P.TOP_PRODUCTS_OVERALL_SQL),
    ("top_products_per_window", P.TOP_PRODUCTS_PER_WINDOW_SQL),
    ("cart_activity_by_product", P.CART_ACTIVITY_BY_PRODUCT_SQL),
    ("cart_remove_rate", P.CART_REMOVE_RATE_SQL),
    ("views_by_category_minute", P.VIEWS_BY_CATEGORY_MINUTE_SQL),
    ("lifetime_user_metrics", P.LIFETIME_USER_METRICS_SQL),
    ("unique_buyers_hourly", P.UNIQUE_BUYERS_HOURLY_SQL),
    ("cumulative_revenue_hourly", P.CUMULATIVE_REVENUE_HOURLY_SQL),
    ("enrich_with_catalog", P.ENRICH_WITH_CATALOG_SQL),
    ("traffic_vs_orders", P.TRAFFIC_VS_ORDERS_SQL),
    ("conversion_rate_by_product", P.CONVERSION_RATE_BY_PRODUCT_SQL),
    ("spend_tiers", P.SPEND_TIERS_SQL),
    ("user_sessions", P.USER_SESSIONS_SQL),
    ("revenue_anomalies", P.REVENUE_ANOMALIES_SQL),
    ("live_order_feed", P.LIVE_ORDER_FEED_SQL),
    ("commerce_funnel_hourly", P.COMMERCE_FUNNEL_HOURLY_SQL),
    ("session_conversion_by_category", P.SESSION_CONVERSION_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, folder, name, sql):
    base = os.path.join(data_dir, folder)
    df = getattr(P, name)(spark, base)
    assert_same(df, duck_connection(base), sql)
