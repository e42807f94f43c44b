"""Backfill the commerce dashboards from the topics' history, then keep them current from the live topics.

History and live messages take the same way. A step takes in a set of messages:
it stores the records not seen before and, for each dashboard, what they add to
or take back from its totals. The backfill is the first step; it also notes the
offset after its last message of every partition, and the live stream starts
there. Open windows, lifetime totals and half-finished ten-minute pairs need no
hand-over of their own, as their totals simply go on growing, and no record is
ever too late. A step takes effect once and as a whole, so a restart in the
middle of one neither loses nor repeats anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.money import cents, from_cents
from eventide.operators import commerce as C
from eventide.operators.windows import period_start
from eventide.schemas import STREAM_ID, TABLES
from eventide.sources import topics as T
from eventide.sources.steps import StepTables

WITHIN = "10 minutes"
BACKFILL = "backfill"
#: Totals of one dashboard key: rows (or a first quantity), cents (or a second one), and rows that have an amount.
TOTALS = ("n", "amount", "n_amounts")
KEYS = ("part", "at", "item", "category", "user_id")
RECORD = ("table string, id string, user_id string, product_id string, product_name string, category string, kind string, "
          "quantity int, amount double, event_time timestamp, day date")
KIND = {"shop_orders": "status", "shop_views": "page_type", "shop_cart": "action"}


def dashboard_tables(spark: SparkSession, root: str) -> StepTables:
    return StepTables(spark, root, {
        "records": RECORD,
        "totals": "part string, at timestamp, item string, category string, user_id string, n bigint, amount bigint, n_amounts bigint",
        "offsets": "topic string, partition int, next_offset bigint",
    })


def commerce_records(messages: DataFrame) -> DataFrame:
    """Valid records of all three topics in one shape, one row per record: its first published message."""
    decoded = T.decode_commerce(messages)
    parts = []
    for table, id_col in STREAM_ID.items():
        rows = T.typed_stream(decoded, table, "published_at", "partition", "offset")
        rows = rows.withColumnsRenamed({id_col: "id", KIND[table]: "kind"}).withColumn("table", F.lit(table))
        parts.append(rows)
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).withColumn("day", F.to_date("event_time"))
    fields = [c.split()[0] for c in RECORD.split(", ")]
    first = F.min_by(F.struct(*[c for c in fields if c not in ("table", "id")]), F.struct("published_at", "partition", "offset"))
    return rows.groupBy("table", "id").agg(first.alias("r")).select("table", "id", "r.*").select(*fields)


def stream_rows(records: DataFrame, table: str) -> DataFrame:
    """Records of one stream under that stream's own column names."""
    rows = records.where(F.col("table") == table).withColumnsRenamed({"id": STREAM_ID[table], "kind": KIND[table]})
    return rows.select(*TABLES[table].names)


def added_totals(records: DataFrame) -> DataFrame:
    """What records add to the totals by minute, by five minutes and by hour."""
    def part(name: str, at: Column | None, n: Column, amount: Column | None = None, **keys: str) -> Column:
        fields = {k: F.col(keys[k]) if k in keys else F.lit(None).cast("string") for k in ("item", "category", "user_id")}
        amount = F.lit(None).cast("bigint") if amount is None else amount
        return F.struct(F.lit(name).alias("part"), at.alias("at"), *[c.alias(k) for k, c in fields.items()],
                        n.cast("bigint").alias("n"), amount.alias("amount"), amount.isNotNull().cast("bigint").alias("n_amounts"))

    start = lambda size: period_start(F.col("event_time"), size)
    one, quantity = F.lit(1), F.coalesce(F.col("quantity"), F.lit(0))
    moved = lambda action: F.when(F.col("kind") == action, quantity).otherwise(0).cast("bigint")
    parts = F.when((F.col("table") == "shop_orders") & (F.col("kind") == C.PLACED), F.array(
        part("revenue", start(60), one, cents("amount"), category="category"),
        part("products", start(60), one, item="product_name", category="category"),
        part("buyers", start(3600), one, cents("amount"), user_id="user_id"),
    )).when(F.col("table") == "shop_cart", F.array(part("cart", start(300), moved("add"), moved("remove"), item="product_name"))
    ).when(F.col("table") == "shop_views", F.array(part("views", start(60), one, category="category")))
    return records.select(F.explode(parts).alias("p")).select("p.*")


def changed_pairs(new: DataFrame, old: DataFrame) -> DataFrame:
    """What new records change about ten-minute pairs: conversions they complete, and views they add or answer."""
    orders, views, cart = (stream_rows(new, t) for t in STREAM_ID)
    old_orders, old_views, old_cart = (stream_rows(old, t) for t in STREAM_ID)
    all_orders = orders.unionByName(old_orders)
    pairs = C.cart_conversions(cart, all_orders, WITHIN).unionByName(C.cart_conversions(old_cart, orders, WITHIN))
    answered = C.product_views(C.product_views(old_views, orders, "left_semi", WITHIN), old_orders, "left_anti", WITHIN)
    total = lambda rows, part, n, *keys: rows.select(F.lit(part).alias("part"), F.col("product_id").alias("item"), *keys,
                                                     F.lit(n).cast("bigint").alias("n"))
    parts = [total(pairs, "conversions", 1), total(answered, "abandoned", -1, "category", "user_id"),
             total(C.product_views(views, all_orders, "left_anti", WITHIN), "abandoned", 1, "category", "user_id")]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in TOTALS])


def take_in(tables: StepTables, messages: DataFrame, step: str) -> None:
    """Add a set of messages to the dashboards, unless the step is already finished.

    Stored records are read for the days of the new ones only, and for ten
    minutes around; a republished copy has its original's event time.
    """
    if tables.finished(step):
        return
    version = tables.new_version()
    arrived = commerce_records(messages).persist()
    days = [r.day for r in arrived.select("day").distinct().collect()]  # bounded by the calendar
    if days:
        span = arrived.agg(F.min("event_time").alias("a"), F.max("event_time").alias("b"))
        margin = F.expr(f"INTERVAL {WITHIN}")
        span = span.select((F.col("a") - margin).alias("a"), (F.col("b") + margin).alias("b"))
        first, last, first_day, last_day = span.select("a", "b", F.to_date("a"), F.to_date("b")).first()
        stored = tables.read("records")
        known = stored.where(F.col("day").isin(days)).select("table", "id")
        tables.append("records", arrived.join(known, ["table", "id"], "left_anti"), version, "day")
        new = tables.read_version("records", version)
        near = stored.where(F.col("day").between(first_day, last_day) & F.col("event_time").between(first, last))
        changes = added_totals(new).unionByName(changed_pairs(new, near), allowMissingColumns=True)
        tables.append("totals", merge_totals(changes), version)
    arrived.unpersist()
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    tables.append("offsets", ends, version)
    tables.finish(step, version)


def backfill(tables: StepTables, history: DataFrame) -> None:
    """Take in the topics' history, once."""
    take_in(tables, history, BACKFILL)


def follow(tables: StepTables, messages: DataFrame, checkpoint: str, processing_time: str | None = "10 seconds") -> StreamingQuery:
    """Take in a stream of messages from where the backfill ended.

    The stream may start anywhere before that: what the backfill holds is
    skipped by its offsets. Without ``processing_time`` it ends when it has read
    what is there.
    """
    ends = tables.read("offsets").join(tables.steps().where(F.col("step") == BACKFILL), "version", "left_semi")
    live = messages.join(ends, ["topic", "partition"], "left").where("next_offset is null or offset >= next_offset")
    writer = live.select(*messages.columns).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: take_in(tables, batch, f"live {number}"))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def dashboard_results(tables: StepTables) -> DataFrame:
    """All dashboards as they stand: ``dashboard, at, item, category, measure, value``."""
    totals = merge_totals(tables.read("totals"))
    part = lambda name: totals.where(F.col("part") == name)
    spent = F.when(F.col("n_amounts") > 0, F.col("amount"))
    revenue = part("revenue").withColumn("amount", spent)
    minute = F.pmod(F.unix_seconds("at"), F.lit(3600)) / 60
    steps = revenue.select(period_start(F.col("at"), 3600).alias("window_start"), "category", (minute + 1).cast("int").alias("k"),
                           F.col("amount").alias("c"))
    in_window = part("products").withColumn("window_start", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(4)), lambda i: F.col("at") - F.make_dt_interval(mins=i))))
    counts = in_window.groupBy("window_start", F.col("item").alias("product_name"), "category").agg(F.sum("n").alias("order_count"))
    top = C.top_products_per_window(counts.withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 5 MINUTES")))
    users = part("buyers").groupBy("user_id").agg(*[F.sum(c).alias(c) for c in TOTALS])
    hours = part("buyers").groupBy("at").agg(F.count("user_id").alias("users"), *[F.sum(c).alias(c) for c in TOTALS[1:]])
    rows = F.count(F.lit(1)).alias("rows")
    panels = {
        "revenue_by_category_minute": (revenue, {"num_orders": "n", "total_revenue": from_cents("amount")}),
        "top_products_per_window": (top.withColumnsRenamed({"window_start": "at", "product_name": "item"}), {"order_count": "order_count"}),
        "cart_activity_by_product": (part("cart"), {"added": "n", "removed": "amount"}),
        "views_by_category_minute": (part("views"), {"view_count": "n"}),
        "lifetime_user_metrics": (users.withColumnRenamed("user_id", "item"), {"lifetime_orders": "n", "lifetime_spend": from_cents(spent)}),
        "unique_buyers_hourly": (hours, {"unique_buyers": "users", "total_revenue": from_cents(spent)}),
        "cumulative_revenue_hourly": (C.running_revenue(steps, 60, 60).withColumnRenamed("window_end", "at"),
                                      {"cumulative_revenue": "cumulative_revenue"}),
        "cart_to_order_conversions": (part("conversions").withColumnRenamed("n", "rows"), {"rows": "rows"}),
        "abandoned_product_views": (part("abandoned").where("n > 0").groupBy("item").agg(rows), {"rows": "rows"}),
    }
    out = []
    for name, (panel, measures) in panels.items():
        key = [F.col(c) if c in panel.columns else F.lit(None).cast(kind).alias(c)
               for c, kind in (("at", "timestamp"), ("item", "string"), ("category", "string"))]
        values = F.array(*[F.struct(F.lit(m).alias("measure"), (F.col(c) if isinstance(c, str) else c).cast("double").alias("value"))
                           for m, c in measures.items()])
        out.append(panel.select(F.lit(name).alias("dashboard"), *key, F.inline(values)))
    return reduce(DataFrame.unionByName, out)
