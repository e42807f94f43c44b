"""The live commerce dashboard: every windowed result as its own streaming query.

``start_dashboard`` takes the three typed streams (for example decoded from
the broker topics with ``sources.topics``) and starts one append-mode query
per result, each with its own checkpoint below ``checkpoint_root`` and its
own Parquet sink below ``out_root``. After a backfill over the topics' full
history, starting these from the same offsets continues the results live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventide.streaming import commerce as S
from eventide.streaming.runner import start_to_parquet


def dashboard_queries(orders: DataFrame, views: DataFrame, cart: DataFrame) -> dict[str, DataFrame]:
    """The streaming result of every dashboard panel, by name."""
    return {
        "revenue_by_category_minute": S.revenue_by_category(orders),
        "top_products_per_window": S.top_products_per_window(orders),
        "cart_activity_by_product": S.cart_activity(cart),
        "views_by_category_minute": S.views_by_category(views),
        "unique_buyers_hourly": S.unique_buyers(orders),
        "cumulative_revenue_hourly": S.cumulative_revenue(orders),
        "cart_to_order_conversions": S.cart_conversions(cart, orders),
        "abandoned_product_views": S.abandoned_views(views, orders),
    }


def start_dashboard(orders: DataFrame, views: DataFrame, cart: DataFrame, out_root: str, checkpoint_root: str,
                    processing_time: str | None = "10 seconds") -> dict[str, StreamingQuery]:
    """Start every panel; with ``processing_time=None`` each drains its input and stops."""
    return {
        name: start_to_parquet(df, f"{out_root}/{name}", f"{checkpoint_root}/{name}", "append", processing_time, name)
        for name, df in dashboard_queries(orders, views, cart).items()
    }
