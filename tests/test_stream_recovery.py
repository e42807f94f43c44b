"""Restarting a stream from its checkpoint loses and repeats nothing."""

import os

from pyspark.sql import functions as F

from eventide.operators import commerce as C
from eventide.schemas import SHOP_ORDERS
from eventide.session import run_folder
from eventide.sources.tables import read_in_stored_order, read_table
from eventide.streaming import commerce as S
from eventide.streaming.runner import file_stream, run_to_parquet

COLS = [f.name for f in SHOP_ORDERS.fields]


def _stage(spark, base, folder, parts):
    rows = read_in_stored_order(spark, base, "shop_orders").withColumn("_part", F.col("_row") % parts)
    for k in range(parts):
        rows.where(F.col("_part") == k).select(*COLS).coalesce(1).write.parquet(f"{folder}/batch_{k:03d}")


def _end(spark, folder, k):
    # A made-up order far in the future closes the last windows.
    spark.createDataFrame([("end", "end", "end", "end", "end", 1, 0.0, "placed", None)], SHOP_ORDERS).withColumn(
        "event_time", F.lit("2030-01-01 00:00:00").cast("timestamp")).coalesce(1).write.parquet(
        f"{folder}/batch_{k:03d}")


def test_restart_continues_where_it_stopped(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    root = run_folder(spark, "recovery_test")
    src = f"{root}/in"
    _stage(spark, base, src, 4)
    # First run sees only part of the input, as if the job stopped there.
    first = file_stream(spark, f"{src}/batch_00[01]", SHOP_ORDERS, files_per_batch=1)
    run_to_parquet(S.revenue_by_category(first), f"{root}/out", f"{root}/ck")
    run_to_parquet(S.lifetime_changelog(first), f"{root}/log", f"{root}/ck_log")
    _end(spark, src, 4)
    later = file_stream(spark, f"{src}/batch_00[01]", SHOP_ORDERS, files_per_batch=1)
    # The restarted queries read the same source path, now with the remaining files moved in.
    for k in (2, 3, 4):
        spark.read.parquet(f"{src}/batch_{k:03d}").coalesce(1).write.parquet(f"{src}/batch_00{k % 2}_late{k}")
    later = file_stream(spark, f"{src}/batch_00[01]*", SHOP_ORDERS, files_per_batch=1)
    run_to_parquet(S.revenue_by_category(later), f"{root}/out", f"{root}/ck")
    run_to_parquet(S.lifetime_changelog(later), f"{root}/log", f"{root}/ck_log")

    out = spark.read.parquet(f"{root}/out").where(F.col("category").isNull() | (F.col("category") != "end"))
    keys = out.groupBy("window_start", "category").count()
    assert keys.where("count > 1").count() == 0
    batch = C.revenue_by_category(read_table(spark, base, "shop_orders"))
    got = {(r[0], r[1]): r[2] for r in out.select("window_start", "category", "num_orders").collect()}
    want = {(r[0], r[1]): r[2] for r in batch.select("window_start", "category", "num_orders").collect()}
    assert set(got) <= set(want) and all(got[k] <= want[k] for k in got)

    log = spark.read.parquet(f"{root}/log").where(F.col("user_id").isNull() | (F.col("user_id") != "end"))
    final = {}
    for r in sorted(log.collect(), key=lambda r: (str(r["user_id"]), r["seq"])):
        if r["op"] in ("+I", "+U"):
            final[r["user_id"]] = (r["lifetime_orders"], r["lifetime_spend"])
    want_totals = {r[0]: (r[1], r[2]) for r in C.lifetime_metrics(read_table(spark, base, "shop_orders")).collect()}
    assert final == want_totals


def test_last_cumulative_step_is_the_hour_total(spark, data_dir):
    orders = read_table(spark, os.path.join(data_dir, "odd"), "shop_orders")
    cum = C.cumulative_revenue(orders)
    last = cum.where(F.col("window_end") == F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
    hourly = C.revenue_by_category(orders, "1 hour")
    got = {(r[0], r[1]): r[2] for r in last.select("window_start", "category", "cumulative_revenue").collect()}
    want = {(r[0], r[1]): r[2] for r in hourly.select("window_start", "category", "total_revenue").collect()}
    assert got == want
