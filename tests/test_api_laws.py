"""Laws of the library helpers that the named jobs do not exercise directly."""

import datetime as dt
import os

from pyspark.sql import functions as F

from eventide.operators import history as H
from eventide.operators import quality as Q
from eventide.schemas import LEADS_RAW, STREAM_ID, TABLES
from eventide.session import run_folder
from eventide.sources import topics as T
from eventide.sources.landing import append_raw
from eventide.sources.tables import read_table, register_views


def test_refresh_history_equals_full_build(spark, data_dir):
    leads = read_table(spark, os.path.join(data_dir, "odd"), "leads_raw")
    cut = F.lit("2025-12-15 00:00:00").cast("timestamp")
    early = H.attribute_history(leads.where(F.col("_ingested_at") < cut))
    late = leads.where(F.col("_ingested_at") >= cut)
    refreshed = H.refresh_attribute_history(early, leads, late)
    full = H.attribute_history(leads)
    assert sorted(map(repr, refreshed.collect())) == sorted(map(repr, full.select(*refreshed.columns).collect()))


def test_upsert_is_idempotent_and_keeps_newer(spark):
    def row(sid, day, name):
        ts = dt.datetime(2025, 10, day)
        return (sid, ts, 1, name, None, None, None, None, None, ts, "s3://x", "v1", "{}")

    cols = list(H.LEAD_COLUMNS)
    first = spark.createDataFrame([row("a", 5, "new")], LEADS_RAW).select(*cols)
    late_old = spark.createDataFrame([row("b", 1, "old")], LEADS_RAW).select(*cols)
    once = H.upsert(H.upsert(None, first), late_old)
    twice = H.upsert(once, late_old)
    assert [r["name"] for r in once.collect()] == ["new"]
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_evolve_schema_adds_nullable_column(spark):
    old = spark.createDataFrame([("s1", "a@x.example")], "source_id string, email string")
    new = spark.createDataFrame([("s2", None, "IC-1")], "source_id string, email string, industry_code string")
    out = Q.evolve_schema(old, new)
    assert out.columns == ["source_id", "email", "industry_code"]
    assert sorted((r["source_id"], r["industry_code"]) for r in out.collect()) == [("s1", None), ("s2", "IC-1")]


def test_topic_folder_and_raw_append(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    root = run_folder(spark, "api_laws")
    msgs = T.route_events({t: read_table(spark, base, t) for t in STREAM_ID})
    T.write_topic_folder(msgs, f"{root}/topics")
    back = spark.read.text(f"{root}/topics")
    assert back.count() == msgs.count()
    assert set(r["topic"] for r in back.select("topic").distinct().collect()) == {
        "shop.orders", "shop.pageviews", "shop.cart"}
    raw = read_table(spark, base, "leads_raw")
    append_raw(raw, f"{root}/raw")
    append_raw(raw.limit(3), f"{root}/raw")
    assert spark.read.schema(TABLES["leads_raw"]).parquet(f"{root}/raw").count() == raw.count() + 3


def test_register_views_makes_tables_queryable(spark, data_dir):
    names = register_views(spark, os.path.join(data_dir, "odd"), ["shop_orders"])
    assert names == ["shop_orders"]
    assert spark.sql("SELECT count(*) FROM shop_orders").first()[0] > 0
