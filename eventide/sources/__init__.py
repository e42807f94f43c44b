"""Readers, decoders and sinks."""

from eventide.sources.tables import (
    read_cart_events,
    read_in_stored_order,
    read_orders,
    read_pageviews,
    read_products,
    read_table,
    register_views,
    table_path,
)

__all__ = [
    "read_cart_events",
    "read_in_stored_order",
    "read_orders",
    "read_pageviews",
    "read_products",
    "read_table",
    "register_views",
    "table_path",
]
