"""Declared schemas of every table the jobs read.

Streams are typed by these schemas on read; nothing is inferred. All fields are
nullable, as in the source DDL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, T, B = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType(), BooleanType()

SHOP_PRODUCTS = _schema(("product_id", S), ("product_name", S), ("category", S), ("price", DecimalType(10, 2)))

SHOP_PRICES = _schema(("product_id", S), ("valid_from", T), ("price", DecimalType(10, 2)))

SHOP_ORDERS = _schema(
    ("order_id", S), ("user_id", S), ("product_id", S), ("product_name", S), ("category", S),
    ("quantity", I), ("amount", D), ("status", S), ("event_time", T),
)

SHOP_VIEWS = _schema(
    ("view_id", S), ("user_id", S), ("product_id", S), ("category", S), ("page_type", S), ("event_time", T),
)

SHOP_CART = _schema(
    ("event_id", S), ("user_id", S), ("product_id", S), ("product_name", S), ("action", S),
    ("quantity", I), ("event_time", T),
)

TOPIC_MESSAGES = _schema(
    ("topic", S), ("partition", I), ("offset", L), ("message_key", S), ("value", S), ("signature", S),
    ("published_at", T),
)

CONSUMER_OFFSETS = _schema(
    ("consumer_group", S), ("topic", S), ("partition", I), ("committed_offset", L), ("observed_at", T),
)

MART_REFRESHES = _schema(("mart", S), ("refreshed_at", T), ("rows_written", L), ("status", S))

_AUDIT = (("_ingested_at", T), ("_source_path", S), ("_pipeline_version", S), ("_payload", S))
_KEY = (("source_id", S), ("event_timestamp", T))

LEADS_RAW = _schema(
    *_KEY, ("lead_id", L), ("name", S), ("email", S), ("phone", S), ("company", S), ("segment", S),
    ("channel", S), *_AUDIT,
)

ACTIVITIES_RAW = _schema(
    *_KEY, ("lead_id", L), ("activity_type", S), ("score_delta", I), ("stage", S), *_AUDIT,
)

EMAIL_EVENTS_RAW = _schema(
    *_KEY, ("lead_id", L), ("event_type", S), ("campaign_id", I), ("variant", S), *_AUDIT,
)

CAMPAIGNS_RAW = _schema(
    *_KEY, ("campaign_id", I), ("program_id", I), ("name", S), ("variant", S), *_AUDIT,
)

PROGRAMS_RAW = _schema(*_KEY, ("program_id", I), ("name", S), *_AUDIT)

TABLES: dict[str, StructType] = {
    "shop_products": SHOP_PRODUCTS,
    "shop_prices": SHOP_PRICES,
    "shop_orders": SHOP_ORDERS,
    "shop_views": SHOP_VIEWS,
    "shop_cart": SHOP_CART,
    "topic_messages": TOPIC_MESSAGES,
    "consumer_offsets": CONSUMER_OFFSETS,
    "mart_refreshes": MART_REFRESHES,
    "leads_raw": LEADS_RAW,
    "activities_raw": ACTIVITIES_RAW,
    "email_events_raw": EMAIL_EVENTS_RAW,
    "campaigns_raw": CAMPAIGNS_RAW,
    "programs_raw": PROGRAMS_RAW,
}

# Record id column and topic of each commerce stream.
STREAM_ID = {"shop_orders": "order_id", "shop_views": "view_id", "shop_cart": "event_id"}
STREAM_NAME = {"shop_orders": "orders", "shop_views": "pageviews", "shop_cart": "cart"}
STREAM_TOPIC = {"shop_orders": "shop.orders", "shop_views": "shop.pageviews", "shop_cart": "shop.cart"}
TOPIC_TABLE = {topic: table for table, topic in STREAM_TOPIC.items()}

# Webhook topics of the marketing platform.
WEBHOOK_TOPICS = ("mkt.lead_change", "mkt.email_events", "mkt.form_fill")
