"""Answers that join several streams: price audits, products bought together, campaign credit, result latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.commerce import placed, unique_orders
from eventide.operators.dedup import raw_records
from eventide.operators.ml import QUALIFIED_STAGES
from eventide.operators.sequence import HOUR, as_of_totals
from eventide.operators.windows import period_start

#: Products of one buyer that one task pairs with all others of that buyer.
BASKET_PART = 64


def price_differences(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Placed orders that were charged another price than the list held at that moment, or had none in force."""
    fields = ("user_id", "product_id", "event_time", "quantity", "amount")
    audited = unique_orders(placed(orders), *fields).where("quantity is not null and amount is not null")
    listed = prices.select("product_id", "valid_from", "price").distinct()
    priced = as_of_totals(listed, audited, ["product_id"], "valid_from", "event_time", {"p": (F.struct("valid_from", "price"), "max")})
    difference = F.round(F.round(F.col("amount") * 100) / 100 - (F.col("p.price") * F.col("quantity")).cast("double"), 2)
    return priced.select("order_id", *fields, F.col("p.price").alias("list_price"), difference.alias("difference")).where(
        "list_price is null or difference <> 0")


def bought_together(orders: DataFrame, n: int = 10) -> DataFrame:
    """For each product the ``n`` others that most of its buyers also bought.

    Buyers' baskets are paired with themselves. A large basket is cut into parts
    that each meet the whole of it, so its pairs are made by several tasks.
    """
    bought = placed(orders).where("user_id is not null").select("user_id", "product_id").distinct()
    size = bought.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / BASKET_PART).cast("int").alias("parts"))
    baskets = bought.join(size, "user_id")
    one = baskets.select("user_id", "product_id", F.pmod(F.xxhash64("product_id"), "parts").cast("int").alias("part"))
    other = baskets.select("user_id", F.col("product_id").alias("other_product_id"),
                           F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = one.join(other, ["user_id", "part"]).where("product_id <> other_product_id").groupBy(
        "product_id", "other_product_id").agg(F.count(F.lit(1)).alias("buyers"))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("buyers"), "other_product_id"))
    best = pairs.withColumn("rank", rank).where(F.col("rank") <= n)
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_buyers"))
    return best.join(buyers, "product_id").select(
        "product_id", "rank", "other_product_id", "buyers", (F.col("buyers") / F.col("n_buyers")).alias("share"))


def campaign_credit(persons: DataFrame, activities: DataFrame, email_events: DataFrame, days: int = 30) -> DataFrame:
    """Each person's first qualification, shared equally among the campaigns they engaged with in the ``days`` before it."""
    def by_person(records: DataFrame) -> DataFrame:
        return records.join(persons, "lead_id", "left").withColumn("person_id", F.coalesce("person_id", "lead_id"))

    qualified = by_person(raw_records(activities).where(F.col("stage").isin(*QUALIFIED_STAGES))).groupBy("person_id").agg(
        F.min("event_timestamp").alias("qualified_at"))
    engaged = by_person(raw_records(email_events).where(F.col("event_type").isin("opened", "clicked") & F.col("campaign_id").isNotNull()))
    before = F.col("event_timestamp").between(F.col("qualified_at") - F.make_dt_interval(days=F.lit(days)), F.col("qualified_at"))
    shares = engaged.join(qualified, "person_id").where(before).select("person_id", "campaign_id").distinct()
    count = shares.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
    credited = qualified.join(count, "person_id", "left").join(shares, "person_id", "left")
    return credited.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("persons"), F.sum(1 / F.coalesce("n", F.lit(1))).alias("credit"))


def result_latency(events: DataFrame, target_s: int = 10, delay_s: int = 5) -> DataFrame:
    """How long after each minute its result can be final: when the watermark first passes it.

    ``events`` has ``topic, event_time, published_at``. The first arrival among
    all events from a moment on is an as-of lookup in reversed time, so a topic's
    events are never sorted in one task.
    """
    reversed_time = lambda micros: F.timestamp_micros(-micros)
    minute = period_start(F.col("event_time"), 60)
    windows = events.groupBy("topic", minute.alias("window_start")).agg(F.count(F.lit(1)).alias("events"))
    end = F.unix_micros("window_start") + 60_000_000
    asked = windows.select("topic", "window_start", "events", reversed_time(end + delay_s * 1_000_000).alias("asked"))
    arrived = events.select("topic", reversed_time(F.unix_micros("event_time")).alias("at"), (-F.unix_micros("published_at")).alias("p"))
    ready = as_of_totals(arrived, asked, ["topic"], "at", "asked", {"p": ("p", "max")}, HOUR).select(
        "topic", "window_start", "events", F.timestamp_micros(-F.col("p")).alias("ready_at"))
    late = events.withColumn("window_start", minute).join(ready.select("topic", "window_start", "ready_at"), ["topic", "window_start"])
    missed = late.where("published_at > ready_at").groupBy("topic", "window_start").agg(F.count(F.lit(1)).alias("missed"))
    latency = (F.unix_micros("ready_at") - end) / F.lit(1_000_000.0)
    return ready.join(missed, ["topic", "window_start"], "left").select(
        "topic", "window_start", "events", "ready_at", latency.alias("latency_seconds"), (latency < target_s).alias("within_target"),
        F.coalesce("missed", F.lit(0)).alias("missed_events"))
