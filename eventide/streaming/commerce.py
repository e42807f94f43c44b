"""Structured Streaming forms of the windowed commerce jobs.

Every function takes streaming DataFrames typed with the stream schemas and
returns a streaming DataFrame meant for ``outputMode("append")`` (except the
changelog, which emits its own rows). Results are final when written: a
window's row is emitted once the watermark passes its end.

Redeliveries. A redelivered row is an exact copy, same event time included.
``dropDuplicates([id, event_time])`` on a watermarked stream keeps each id in
state until the watermark passes its event time, and from then on Spark drops
any row that old as late. A copy therefore either meets its original in state
or is dropped as late: it can never be counted twice, and a row that is on
time (no older than the largest event time seen minus the delay) is never
dropped.

Filters are written as conditional aggregates (``count_if``) rather than
``where`` before the aggregate, so rows such as cancelled orders still advance
the watermark and close windows.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.money import cents, from_cents
from eventide.operators.commerce import PLACED
from eventide.operators.windows import WATERMARK_DELAY, hop, period_start, seconds, tumble, with_event_time


def unique_events(stream: DataFrame, id_col: str, ts: str = "event_time", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Watermark the stream and drop redelivered copies exactly (see module notes)."""
    return with_event_time(stream, ts, delay).dropDuplicates([id_col, ts])


def _placed():
    return F.col("status") == PLACED


def revenue_by_category(orders: DataFrame, size: str = "1 minute") -> DataFrame:
    o = unique_events(orders, "order_id")
    agg = o.groupBy(tumble("event_time", size).alias("w"), "category").agg(
        F.count_if(_placed()).alias("num_orders"),
        F.sum(F.when(_placed(), cents("amount"))).alias("_c"),
    )
    return agg.where(F.col("num_orders") > 0).select(
        F.col("w.start").alias("window_start"), "category", "num_orders", from_cents("_c").alias("total_revenue")
    )


def cart_activity(cart: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Quantity added and removed per product name and tumbling window, on the cart stream."""
    c = unique_events(cart, "event_id")
    qty = F.coalesce(F.col("quantity").cast("bigint"), F.lit(0))
    agg = c.groupBy(tumble("event_time", size).alias("w"), "product_name").agg(
        F.sum(F.when(F.col("action") == "add", qty).otherwise(F.lit(0))).alias("added"),
        F.sum(F.when(F.col("action") == "remove", qty).otherwise(F.lit(0))).alias("removed"),
    )
    return agg.select(F.col("w.start").alias("window_start"), "product_name", "added", "removed")


def views_by_category(views: DataFrame, size: str = "1 minute") -> DataFrame:
    """Page views per category and tumbling window, on the view stream."""
    v = unique_events(views, "view_id")
    agg = v.groupBy(tumble("event_time", size).alias("w"), "category").agg(F.count(F.lit(1)).alias("view_count"))
    return agg.select(F.col("w.start").alias("window_start"), "category", "view_count")


def unique_buyers(orders: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact distinct buyers per window as two chained aggregates: per (window, user), then per window."""
    o = unique_events(orders, "order_id")
    per_user = o.groupBy(tumble("event_time", size).alias("w"), "user_id").agg(
        F.count_if(_placed()).alias("n"), F.sum(F.when(_placed(), cents("amount"))).alias("c")
    )
    per_window = per_user.groupBy(tumble(F.window_time("w"), size).alias("w2")).agg(
        F.count(F.when((F.col("n") > 0) & F.col("user_id").isNotNull(), 1)).alias("unique_buyers"),
        F.sum("n").alias("_orders"),
        F.sum("c").alias("_c"),
    )
    return per_window.where(F.col("_orders") > 0).select(
        F.col("w2.start").alias("window_start"), "unique_buyers", from_cents("_c").alias("total_revenue")
    )


def cumulative_revenue(orders: DataFrame, step: str = "1 minute", size: str = "1 hour") -> DataFrame:
    """Revenue since the period start, one row per step, emitted as each step closes.

    A hopping window of ``size`` sliding by ``step`` that ends at step end
    ``e`` covers ``[e - size, e)``; restricted to orders of the period ``h``
    that holds ``e``, it covers exactly ``[h, e)``. Grouping by the hopping
    window and the order's own period therefore yields every cumulative step,
    and each closes on its own minute rather than at the end of the period.
    """
    size_s = seconds(size)
    o = unique_events(orders, "order_id")
    agg = o.groupBy(
        hop("event_time", size, step).alias("w"), period_start(F.col("event_time"), size_s).alias("h"), "category"
    ).agg(F.count_if(_placed()).alias("n"), F.sum(F.when(_placed(), cents("amount"))).alias("c"))
    end_of_period = F.col("h") + F.make_dt_interval(secs=F.lit(size_s))
    return agg.where((F.col("n") > 0) & (F.col("w.end") > F.col("h")) & (F.col("w.end") <= end_of_period)).select(
        F.col("h").alias("window_start"), F.col("w.end").alias("window_end"), "category",
        from_cents("c").alias("cumulative_revenue"),
    )


def top_products_per_window(orders: DataFrame, n: int = 5, size: str = "5 minutes",
                            slide: str = "1 minute") -> DataFrame:
    """Top ``n`` products of every hopping window.

    Streams reject ``row_number``, so counts per (window, product) are
    regrouped by window and ranked with a sorted array; the array holds one
    entry per product group of one window, a size bounded by the catalog.
    """
    o = unique_events(orders, "order_id")
    counts = o.groupBy(hop("event_time", size, slide).alias("w"), "product_name", "category").agg(
        F.count_if(_placed()).alias("order_count")
    ).where(F.col("order_count") > 0)
    key = F.struct(
        (-F.col("order_count")).alias("neg"), F.col("product_name").isNull().alias("pn"),
        F.col("product_name").alias("product_name"), F.col("category").isNull().alias("cn"),
        F.col("category").alias("category"), F.col("order_count").alias("order_count"),
    )
    ranked = counts.groupBy(tumble(F.window_time("w"), slide).alias("w2")).agg(
        F.slice(F.sort_array(F.collect_list(key)), 1, n).alias("top")
    )
    size_s = seconds(size)
    return ranked.select("w2", F.posexplode("top").alias("pos", "t")).select(
        (F.col("w2.end") - F.make_dt_interval(secs=F.lit(size_s))).alias("window_start"),
        F.col("w2.end").alias("window_end"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.product_name").alias("product_name"), F.col("t.category").alias("category"),
        F.col("t.order_count").alias("order_count"),
    )


def user_sessions(views: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions of each user's views, emitted once the watermark passes their end.

    A gap of exactly ``gap`` stays in the session, as in the batch job.
    """
    v = unique_events(views, "view_id").where(F.col("user_id").isNotNull())
    gap_us = seconds(gap) * 1_000_000 + 1
    s = v.groupBy("user_id", F.session_window("event_time", f"{gap_us} microseconds").alias("s")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("last_view"),
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("page_type") == "product").alias("product_views"),
    )
    return s.select(
        "user_id", "session_start",
        (F.col("last_view") + F.make_dt_interval(secs=F.lit(seconds(gap)))).alias("session_end"),
        "views", "product_views",
    )


def _within(event_time, order_time, within_s: int):
    # A literal interval lets Spark derive from the condition when join state can be dropped.
    return (order_time >= event_time) & (order_time <= event_time + F.expr(f"INTERVAL {int(within_s)} SECONDS"))


def cart_conversions(cart: DataFrame, orders: DataFrame, within: str = "10 minutes") -> DataFrame:
    """Stream-stream interval join of cart adds to orders of the same user and product."""
    within_s = seconds(within)
    adds = unique_events(cart, "event_id").where(F.col("action") == "add").select(
        F.col("event_id").alias("cart_event_id"), "user_id", "product_id", "event_time"
    )
    o = unique_events(orders, "order_id").select(
        "order_id", F.col("user_id").alias("o_user"), F.col("product_id").alias("o_product"), "amount",
        F.col("event_time").alias("o_time"),
    )
    cond = (adds.user_id == o.o_user) & (adds.product_id == o.o_product) & _within(adds.event_time, o.o_time, within_s)
    return adds.join(o, cond, "inner").select("cart_event_id", "order_id", "user_id", "product_id", "amount")


def abandoned_views(views: DataFrame, orders: DataFrame, within: str = "10 minutes") -> DataFrame:
    """Views with no matching order, emitted once the watermark passes view time + ``within``.

    Streams reject anti joins; a left outer join emits each unmatched view with
    a null order side once no order can match any more, and a global distinct
    on the triple emits it once and never retracts it.
    """
    within_s = seconds(within)
    v = unique_events(views, "view_id").where(F.col("page_type") == "product").select(
        "user_id", "product_id", "category", "event_time"
    )
    o = unique_events(orders, "order_id").select(
        F.col("user_id").alias("o_user"), F.col("product_id").alias("o_product"), F.col("event_time").alias("o_time")
    )
    cond = (v.user_id == o.o_user) & (v.product_id == o.o_product) & _within(v.event_time, o.o_time, within_s)
    unmatched = v.join(o, cond, "left_outer").where(F.col("o_time").isNull())
    return unmatched.select("user_id", "product_id", "category").dropDuplicates(["user_id", "product_id", "category"])


CHANGELOG_SCHEMA = "seq long, op string, user_id string, lifetime_orders long, lifetime_spend double"
_STATE_SCHEMA = "orders long, cents long, has_cents boolean, version long"


def _changelog_rows(key: tuple, batches, state: GroupState):
    (user_id,) = key
    if state.exists:
        orders, total, has_cents, version = state.get
    else:
        orders, total, has_cents, version = 0, 0, False, 0
    before = (orders, total if has_cents else None)
    for pdf in batches:
        orders += len(pdf)
        c = pdf["c"].dropna()
        if len(c):
            total += int(c.sum())
            has_cents = True
    after = (orders, total if has_cents else None)

    def spend(v):
        return None if v is None else v / 100.0

    rows = []
    if version == 0:
        rows.append((1, "+I", user_id, after[0], spend(after[1])))
    else:
        rows.append((2 * version, "-U", user_id, before[0], spend(before[1])))
        rows.append((2 * version + 1, "+U", user_id, after[0], spend(after[1])))
    state.update((orders, total, has_cents, version + 1))
    yield pd.DataFrame(rows, columns=["seq", "op", "user_id", "lifetime_orders", "lifetime_spend"])


def lifetime_changelog(orders: DataFrame) -> DataFrame:
    """Per-user lifetime totals as a changelog of '+I', then '-U'/'+U' pairs.

    A keyed state per user holds the running totals; every micro-batch that
    touches a user emits the previous and the new values. ``seq`` numbers a
    user's rows in order. Changes inside one micro-batch collapse into one pair.
    """
    # Ship the state function by value so executors need not import this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # Totals never close, so a late order still counts: redeliveries are removed
    # with a global dedup whose state holds every order id (use the RocksDB
    # state store for large streams).
    o = orders.dropDuplicates(["order_id"]).where(_placed()).select("user_id", cents("amount").alias("c"))
    return o.groupBy("user_id").applyInPandasWithState(
        _changelog_rows, CHANGELOG_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
