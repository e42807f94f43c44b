"""Commerce metrics over the order, page-view and cart streams.

Every function takes and returns DataFrames and works on batch input; the
windowed ones also run on streams through ``eventide.streaming``. Inputs are
the raw streams: each function drops redelivered copies by record id itself.

Scale notes
-----------
* Aggregates shuffle once on their grouping key after a map-side partial
  aggregate; redelivery dedup is one more hash aggregate keyed by the record id
  and the few columns a job reads, with filters pushed to the scan first.
* The ten-minute joins add a ten-minute bucket to the equality key. A hot
  (user, product) pair then spreads over its buckets, and the candidate pairs
  per key are bounded by ten minutes of activity, never all pairs of the key.
* Top-k per window uses ``row_number() <= k``, which Spark plans as a window
  group limit that trims each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.money import cents, from_cents, revenue, safe_ratio
from eventide.operators.windows import cumulate_step_index, hop, period_start, seconds, tumble

PLACED = "placed"


def placed(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'placed' (a null status is not placed)."""
    return orders.where(F.col("status") == PLACED)


def _unique(df: DataFrame, id_col: str, columns: tuple[str, ...] | None) -> DataFrame:
    # Redelivered rows are exact copies of the original, so one row per id is
    # the distinct rows over the columns a job needs: a hash aggregate keyed by
    # those columns, with copies collapsed map-side before the shuffle.
    cols = [id_col] + [c for c in (columns or df.columns) if c != id_col]
    return df.select(*cols).distinct()


def unique_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order_id (all columns when none are named)."""
    return _unique(orders, "order_id", columns)


def unique_views(views: DataFrame, *columns: str) -> DataFrame:
    return _unique(views, "view_id", columns)


def unique_cart(cart: DataFrame, *columns: str) -> DataFrame:
    return _unique(cart, "event_id", columns)


# --------------------------------------------------------------------------- projections


def live_orders(orders: DataFrame) -> DataFrame:
    """The order feed: one row per order, every status, values unchanged."""
    return unique_orders(orders, "user_id", "product_name", "amount", "status", "event_time")


def enrich_with_catalog(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with name and category from the catalog and amount = price x quantity.

    The catalog is a dimension; Spark broadcasts it when its measured size is
    under the broadcast threshold, and shuffles both sides otherwise.
    """
    catalog = products.select("product_id", "product_name", "category", "price")
    o = unique_orders(orders, "product_id", "quantity", "event_time")
    amount = F.round(F.col("price") * F.col("quantity"), 2).cast("double")
    return o.join(catalog, "product_id", "left").select(
        "order_id", "product_id", "product_name", "category", "quantity", amount.alias("amount"), "event_time"
    )


# --------------------------------------------------------------------------- windowed aggregates


def revenue_by_category(orders: DataFrame, size: str = "1 minute") -> DataFrame:
    """Placed orders and revenue per category in tumbling windows."""
    o = unique_orders(placed(orders), "category", "amount", "event_time")
    return (
        o.groupBy(tumble("event_time", size).alias("w"), "category")
        .agg(F.count(F.lit(1)).alias("num_orders"), revenue("amount").alias("total_revenue"))
        .select(F.col("w.start").alias("window_start"), "category", "num_orders", "total_revenue")
    )


def product_counts(orders: DataFrame, size: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Placed orders per product name and category in hopping windows."""
    o = unique_orders(placed(orders), "product_name", "category", "event_time")
    return (
        o.groupBy(hop("event_time", size, slide).alias("w"), "product_name", "category")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "product_name", "category", "order_count",
        )
    )


def _rank_order() -> list[Column]:
    return [F.desc("order_count"), F.asc_nulls_last("product_name"), F.asc_nulls_last("category")]


def top_products_overall(counts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest window counts across all windows (one limit overall)."""
    return (
        counts.orderBy(*_rank_order(), F.asc("window_start"))
        .limit(n)
        .select("product_name", "category", "order_count")
    )


def top_products_per_window(counts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest counts inside each window, ranked 1..n without shared ranks."""
    w = Window.partitionBy("window_start", "window_end").orderBy(*_rank_order())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("window_start", "window_end", F.col("rank").cast("int").alias("rank"),
                "product_name", "category", "order_count")
    )


def cart_activity(cart: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Quantity added and removed per product name in tumbling windows."""
    c = unique_cart(cart, "product_name", "action", "quantity", "event_time")
    qty = F.coalesce(F.col("quantity").cast("bigint"), F.lit(0))
    added = F.sum(F.when(F.col("action") == "add", qty).otherwise(F.lit(0))).alias("added")
    removed = F.sum(F.when(F.col("action") == "remove", qty).otherwise(F.lit(0))).alias("removed")
    return (
        c.groupBy(tumble("event_time", size).alias("w"), "product_name")
        .agg(added, removed)
        .select(F.col("w.start").alias("window_start"), "product_name", "added", "removed")
    )


def cart_remove_rate(cart: DataFrame, size: str = "5 minutes") -> DataFrame:
    """removed / added per product name and window; null when nothing was added."""
    act = cart_activity(cart, size)
    return act.withColumn("remove_rate", safe_ratio(F.col("removed"), F.col("added")))


def views_by_category(views: DataFrame, size: str = "1 minute") -> DataFrame:
    """Page views per category in tumbling windows, all page types."""
    v = unique_views(views, "category", "event_time")
    return (
        v.groupBy(tumble("event_time", size).alias("w"), "category")
        .agg(F.count(F.lit(1)).alias("view_count"))
        .select(F.col("w.start").alias("window_start"), "category", "view_count")
    )


def lifetime_metrics(orders: DataFrame) -> DataFrame:
    """Placed orders and spend per user over all time (null user is one key)."""
    o = unique_orders(placed(orders), "user_id", "amount")
    return o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lifetime_orders"), revenue("amount").alias("lifetime_spend")
    )


def unique_buyers(orders: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact distinct buyers and revenue of placed orders per tumbling window."""
    o = unique_orders(placed(orders), "user_id", "amount", "event_time")
    return (
        o.groupBy(tumble("event_time", size).alias("w"))
        .agg(F.count_distinct("user_id").alias("unique_buyers"), revenue("amount").alias("total_revenue"))
        .select(F.col("w.start").alias("window_start"), "unique_buyers", "total_revenue")
    )


def cumulative_revenue(orders: DataFrame, step: str = "1 minute", size: str = "1 hour") -> DataFrame:
    """Revenue since the start of each period, reported at every step end.

    Orders are first summed per (period, category, step) - a partial aggregate,
    so the expansion into steps happens on at most size/step rows per group
    instead of once per order. Steps run from the group's first active step to
    the end of the period, quiet steps included.
    """
    step_s, size_s = seconds(step), seconds(size)
    n_steps = size_s // step_s
    o = unique_orders(placed(orders), "category", "amount", "event_time")
    per_step = (
        o.groupBy(
            period_start(F.col("event_time"), size_s).alias("window_start"),
            "category",
            cumulate_step_index(F.col("event_time"), step_s, size_s).alias("k"),
        )
        .agg(F.sum(cents("amount")).alias("c"))
    )
    return running_revenue(per_step, step_s, n_steps)


def running_revenue(per_step: DataFrame, step_s: int, n_steps: int) -> DataFrame:
    """Running sums of ``window_start, category, k, c``: the cents ``c`` of each period's step ``k``, counted from 1."""
    # One row per (period, category) holding its at most n_steps step sums.
    grouped = per_step.groupBy("window_start", "category").agg(
        F.min("k").alias("first_k"), F.collect_list(F.struct("k", "c")).alias("steps")
    )
    expanded = grouped.select(
        "window_start", "category", "steps", F.explode(F.sequence(F.col("first_k"), F.lit(n_steps))).alias("e")
    )
    running = F.aggregate(
        F.filter("steps", lambda s: s["k"] <= F.col("e")),
        F.lit(None).cast("bigint"),
        lambda acc, s: F.when(s["c"].isNull(), acc).otherwise(F.coalesce(acc, F.lit(0)) + s["c"]),
    )
    return expanded.select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(secs=F.col("e") * step_s)).alias("window_end"),
        "category",
        from_cents(running).alias("cumulative_revenue"),
    )


# --------------------------------------------------------------------------- ten-minute joins

_BUCKET_SECONDS = 600


def _bucket(ts: Column, bucket_s: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_s * 1_000_000)).cast("bigint")


def _orders_by_bucket(orders: DataFrame, within_s: int) -> DataFrame:
    """Orders keyed by every bucket of an earlier event that they can follow.

    An event at t matches orders in [t, t + within]; with buckets of ``within``
    such an order is in the event's bucket or the next, so each order is keyed
    under its own bucket and the one before: exactly two rows per order, and
    each (event, order) pair meets under exactly one key.
    """
    b = _bucket(F.col("o_time"), within_s)
    return orders.select(
        F.col("order_id"), F.col("user_id").alias("o_user"), F.col("product_id").alias("o_product"),
        F.col("amount"), F.col("event_time").alias("o_time"),
    ).withColumn("bucket", F.explode(F.array(b, b - 1)))


def _within(event_time: Column, order_time: Column, within_s: int) -> Column:
    return (order_time >= event_time) & (order_time <= event_time + F.make_dt_interval(secs=F.lit(within_s)))


def cart_conversions(cart: DataFrame, orders: DataFrame, within: str = "10 minutes") -> DataFrame:
    """Every (cart add, order) pair of one user and product with the order in [t, t + within].

    Orders of any status count. Two adds matched by one order give two rows.
    """
    within_s = seconds(within)
    adds = unique_cart(cart.where(F.col("action") == "add"), "user_id", "product_id", "event_time").select(
        F.col("event_id").alias("cart_event_id"), "user_id", "product_id", "event_time",
        _bucket(F.col("event_time"), within_s).alias("bucket"),
    )
    o = _orders_by_bucket(unique_orders(orders, "user_id", "product_id", "amount", "event_time"), within_s)
    cond = (
        (adds.user_id == o.o_user) & (adds.product_id == o.o_product) & (adds.bucket == o.bucket)
        & _within(adds.event_time, o.o_time, within_s)
    )
    return adds.join(o, cond, "inner").select("cart_event_id", "order_id", "user_id", "product_id", "amount")


def abandoned_views(views: DataFrame, orders: DataFrame, within: str = "10 minutes") -> DataFrame:
    """Distinct (user, product, category) of product views with no order in [t, t + within].

    A view with a null user or product matches no order, so it is abandoned.
    """
    return product_views(views, orders, "left_anti", within).select("user_id", "product_id", "category").distinct()


def product_views(views: DataFrame, orders: DataFrame, how: str, within: str = "10 minutes") -> DataFrame:
    """Product views followed by an order in [t, t + within] (``left_semi``) or by none (``left_anti``)."""
    within_s = seconds(within)
    v = unique_views(views.where(F.col("page_type") == "product"), "user_id", "product_id", "category", "page_type",
                     "event_time").withColumn("bucket", _bucket(F.col("event_time"), within_s))
    o = _orders_by_bucket(unique_orders(orders, "user_id", "product_id", "amount", "event_time"),
                          within_s).drop("order_id", "amount")
    cond = (
        (v.user_id == o.o_user) & (v.product_id == o.o_product) & (v.bucket == o.bucket)
        & _within(v.event_time, o.o_time, within_s)
    )
    return v.join(o, cond, how).drop("bucket")


def conversion_rate(cart: DataFrame, orders: DataFrame, within: str = "10 minutes") -> DataFrame:
    """Per product: adds, adds followed by a matching order, and their ratio.

    The converted adds come from a semi join (each add at most once however
    many orders match); they are counted alongside all adds in one aggregate
    over the union of both, instead of joining the flags back.
    """
    within_s = seconds(within)
    adds = unique_cart(cart.where(F.col("action") == "add"), "user_id", "product_id", "event_time").select(
        "event_id", "user_id", "product_id", "event_time", _bucket(F.col("event_time"), within_s).alias("bucket")
    )
    o = _orders_by_bucket(unique_orders(orders, "user_id", "product_id", "amount", "event_time"),
                          within_s).drop("order_id", "amount")
    cond = (
        (adds.user_id == o.o_user) & (adds.product_id == o.o_product) & (adds.bucket == o.bucket)
        & _within(adds.event_time, o.o_time, within_s)
    )
    converted = adds.join(o, cond, "left_semi").select("product_id", F.lit(0).alias("a"), F.lit(1).alias("c"))
    every = adds.select("product_id", F.lit(1).alias("a"), F.lit(0).alias("c"))
    counts = every.unionByName(converted).groupBy("product_id").agg(
        F.sum("a").cast("bigint").alias("adds"), F.sum("c").cast("bigint").alias("converted_adds"))
    return counts.withColumn("conversion_rate", safe_ratio(F.col("converted_adds"), F.col("adds")))


def traffic_vs_orders(views: DataFrame, orders: DataFrame, size: str = "1 minute") -> DataFrame:
    """Views and placed orders per window and category, with orders per view.

    Deduplicated views and placed orders are tagged and unioned, then counted
    in one aggregate keyed by (window, category) - no join; null categories
    group together. Windows with orders but no views are dropped.
    """
    v = unique_views(views, "category", "event_time").select(
        tumble("event_time", size).start.alias("window_start"), "category", F.lit(1).alias("v"), F.lit(0).alias("o"))
    o = unique_orders(placed(orders), "category", "event_time").select(
        tumble("event_time", size).start.alias("window_start"), "category", F.lit(0).alias("v"), F.lit(1).alias("o"))
    counts = v.unionByName(o).groupBy("window_start", "category").agg(
        F.sum("v").cast("bigint").alias("view_count"), F.sum("o").cast("bigint").alias("num_orders"))
    return counts.where(F.col("view_count") > 0).select(
        "window_start", "category", "view_count", "num_orders",
        (F.col("num_orders").cast("double") / F.col("view_count").cast("double")).alias("orders_per_view"),
    )


# --------------------------------------------------------------------------- users


def approx_unique_viewers(views: DataFrame, size: str = "1 hour", lg_k: int = 14) -> DataFrame:
    """Estimated distinct viewers per window and category (DataSketches HLL).

    Sketches merge map-side, so the shuffle carries one bounded sketch per
    group and partition whatever the view volume. Small groups stay in the
    sketch's exact list mode, large ones get a relative standard error of
    about 1.04 / sqrt(2 ** lg_k) (0.8% at the default). Repeated rows cannot
    change a distinct estimate, so no dedup pass is needed.
    """
    v = views.where(F.col("user_id").isNotNull())
    return (
        v.groupBy(tumble("event_time", size).alias("w"), "category")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("approx_viewers"))
        .select(F.col("w.start").alias("window_start"), "category", "approx_viewers")
    )


def user_sessions(views: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions of each user's views, split by inactivity longer than ``gap``.

    Built with ``sequence.sessionize``: sessions are cut inside each user and
    hour, then merged across hours per user, so a crawler account with a tenth
    of all views is spread over its hours instead of sorted in one task. A gap
    of exactly ``gap`` stays in the session.
    """
    from eventide.operators.sequence import sessionize

    v = unique_views(views.where(F.col("user_id").isNotNull()), "user_id", "page_type", "event_time")
    gap_s = seconds(gap)
    s = sessionize(v, "user_id", "event_time", gap_s,
                   {"product_views": (F.col("page_type") == "product").cast("bigint")})
    return s.select(
        "user_id", "session_start",
        (F.col("session_last") + F.make_dt_interval(secs=F.lit(gap_s))).alias("session_end"),
        F.col("rows").alias("views"), F.col("product_views").cast("bigint").alias("product_views"),
    )


SPEND_TIERS = (("bronze", 0), ("silver", 100), ("gold", 1000))


def spend_tiers(orders: DataFrame, tiers: tuple[tuple[str, int], ...] = SPEND_TIERS) -> DataFrame:
    """Lifetime placed spend per user, its tier, and when the tier was reached.

    The crossing time needs a running sum in (event_time, order_id) order. It is
    found in two levels so no user's orders meet in one task: hourly sums give
    the hour in which the running total crosses the tier bound (a small window
    over a user's hours), and only that hour's orders are scanned row by row.
    """
    from eventide.operators.sequence import first_crossing

    o = unique_orders(placed(orders).where(F.col("user_id").isNotNull()), "user_id", "amount", "event_time").select(
        "user_id", "order_id", "event_time", cents("amount").alias("c")
    )
    totals = o.groupBy("user_id").agg(
        F.sum("c").alias("spend_c"), F.min("event_time").alias("first_order_at")
    )
    tier = F.lit(tiers[0][0])
    bound = F.lit(tiers[0][1] * 100)
    for name, lower in tiers[1:]:
        tier = F.when(F.coalesce(F.col("spend_c"), F.lit(0)) >= lower * 100, F.lit(name)).otherwise(tier)
        bound = F.when(F.coalesce(F.col("spend_c"), F.lit(0)) >= lower * 100, F.lit(lower * 100)).otherwise(bound)
    totals = totals.withColumn("tier", tier).withColumn("bound", bound)
    crossings = first_crossing(
        o, key="user_id", ts="event_time", tiebreak="order_id", value="c",
        thresholds=[lower * 100 for _, lower in tiers[1:]],
    )
    out = totals.join(crossings, (totals.user_id == crossings.key) & (totals.bound == crossings.threshold), "left")
    reached = F.when(F.col("bound") == 0, F.col("first_order_at")).otherwise(F.col("crossed_at"))
    return out.select(
        totals.user_id, from_cents("spend_c").alias("lifetime_spend"), "tier", reached.alias("tier_reached_at")
    )


def revenue_anomalies(orders: DataFrame, span: int = 60, z_limit: float = 3.0, size: str = "1 minute") -> DataFrame:
    """Minutes whose category revenue lies ``z_limit`` standard deviations from the preceding ``span`` minutes.

    The series per category is dense (quiet minutes are 0). The series is built
    from per-minute sums, so the window functions run over one row per
    category-minute, never over raw orders.
    """
    size_s = seconds(size)
    o = unique_orders(placed(orders).where(F.col("category").isNotNull()), "category", "amount", "event_time")
    per_min = o.groupBy(tumble("event_time", size).alias("w"), "category").agg(
        F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("c")
    ).select(F.col("w.start").alias("window_start"), "category", "c")
    bounds = per_min.groupBy("category").agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    grid = bounds.select(
        "category",
        F.explode(F.sequence("lo", "hi", F.make_dt_interval(secs=F.lit(size_s)))).alias("window_start"),
    )
    series = grid.join(per_min, ["category", "window_start"], "left").select(
        "window_start", "category", from_cents(F.coalesce("c", F.lit(0))).alias("revenue")
    )
    w = Window.partitionBy("category").orderBy("window_start").rowsBetween(-span, -1)
    stats = (
        series.withColumn("mean_prev", F.avg("revenue").over(w))
        .withColumn("std_prev", F.stddev_samp("revenue").over(w))
        .withColumn("n_prev", F.count(F.lit(1)).over(w))
    )
    z = F.when((F.col("n_prev") >= 2) & (F.col("std_prev") != 0),
               (F.col("revenue") - F.col("mean_prev")) / F.col("std_prev"))
    return stats.select(
        "window_start", "category", "revenue",
        F.when(F.col("n_prev") >= 1, F.col("mean_prev")).alias("mean_prev"),
        F.when(F.col("n_prev") >= 2, F.col("std_prev")).alias("std_prev"),
        z.alias("z"),
        F.coalesce(F.abs(z) >= z_limit, F.lit(False)).alias("is_anomaly"),
    )


def commerce_funnel(views: DataFrame, cart: DataFrame, orders: DataFrame, products: DataFrame,
                    size: str = "1 hour") -> DataFrame:
    """Product-page views, cart adds and placed orders per category and window, with step rates.

    Cart events carry no category, so adds take it from the catalog by
    product id. The three deduplicated streams are tagged and unioned, then
    counted in one aggregate keyed by (window, category); a null category is
    a group of its own.
    """
    def tagged(df: DataFrame, kind: str) -> DataFrame:
        return df.select(tumble("event_time", size).start.alias("window_start"), "category",
                         *[F.lit(int(kind == k)).alias(k) for k in ("product_views", "cart_adds", "placed_orders")])

    v = unique_views(views.where(F.col("page_type") == "product"), "category", "event_time")
    catalog = products.select("product_id", "category")
    adds = unique_cart(cart.where(F.col("action") == "add"), "product_id", "event_time").join(
        catalog, "product_id", "left")
    o = unique_orders(placed(orders), "category", "event_time")
    both = tagged(v, "product_views").unionByName(tagged(adds, "cart_adds")).unionByName(tagged(o, "placed_orders"))
    counts = both.groupBy("window_start", "category").agg(
        *[F.sum(k).cast("bigint").alias(k) for k in ("product_views", "cart_adds", "placed_orders")])
    return counts.withColumn("view_to_cart_rate", safe_ratio(F.col("cart_adds"), F.col("product_views"))).withColumn(
        "cart_to_order_rate", safe_ratio(F.col("placed_orders"), F.col("cart_adds")))


def session_conversion(views: DataFrame, orders: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Per category: sessions with a product view in it, and those converted by an order.

    Sessions are those of ``user_sessions``. A session converts in a category
    when its user placed an order of a product the session viewed in that
    category, between the session start and its end (last view + gap).
    Session rows are spread over the days the session spans and orders are
    keyed by their day, so each order only meets the sessions overlapping it.
    """
    from eventide.operators.sequence import DAY, session_of_rows

    gap_s = seconds(gap)
    v = unique_views(views.where(F.col("user_id").isNotNull()), "user_id", "product_id", "category", "page_type",
                     "event_time")
    s = session_of_rows(v, "user_id", "event_time", gap_s).withColumn(
        "session_end", F.col("session_last") + F.make_dt_interval(secs=F.lit(gap_s)))
    viewed = s.where(F.col("page_type") == "product").select(
        "user_id", "session_start", "session_end", "product_id", "category").distinct()
    days = F.sequence(period_start(F.col("session_start"), DAY), period_start(F.col("session_end"), DAY),
                      F.expr("INTERVAL 1 DAY"))
    spread = viewed.withColumn("day", F.explode(days))
    o = unique_orders(placed(orders).where(F.col("user_id").isNotNull()), "user_id", "product_id", "event_time")
    o = o.select(F.col("user_id").alias("o_user"), F.col("product_id").alias("o_product"),
                 F.col("event_time").alias("o_time"), period_start(F.col("event_time"), DAY).alias("o_day"))
    cond = ((spread.user_id == o.o_user) & (spread.product_id == o.o_product) & (spread.day == o.o_day)
            & (o.o_time >= spread.session_start) & (o.o_time <= spread.session_end))
    converted = spread.join(o, cond, "left_semi").select("user_id", "session_start", "category").distinct()
    sessions = viewed.select("user_id", "session_start", "category").distinct()
    tagged = sessions.select("category", F.lit(1).alias("s"), F.lit(0).alias("c")).unionByName(
        converted.select("category", F.lit(0).alias("s"), F.lit(1).alias("c")))
    counts = tagged.groupBy("category").agg(F.sum("s").cast("bigint").alias("sessions"),
                                            F.sum("c").cast("bigint").alias("converted_sessions"))
    return counts.withColumn("conversion_rate", safe_ratio(F.col("converted_sessions"), F.col("sessions")))
