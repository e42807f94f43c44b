"""The live dashboard starts every panel and, once input is drained, matches the batch panels."""

import os

from pyspark.sql import functions as F

from eventide.operators import commerce as C
from eventide.schemas import TABLES
from eventide.session import run_folder
from eventide.sources.tables import read_table
from eventide.streaming.dashboard import start_dashboard
from eventide.streaming.runner import file_stream


def test_dashboard_panels(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    root = run_folder(spark, "dashboard_test")
    streams = {}
    for t in ("shop_orders", "shop_views", "shop_cart"):
        df = read_table(spark, base, t)
        df.coalesce(1).write.parquet(f"{root}/in/{t}/batch_0")
        # A made-up row far in the future closes every window.
        end = df.limit(1).withColumn("event_time", F.lit("2030-01-01 00:00:00").cast("timestamp"))
        end = end.withColumn("user_id", F.lit("end"))
        if "category" in end.columns:
            end = end.withColumn("category", F.lit("end"))
        end.coalesce(1).write.parquet(f"{root}/in/{t}/batch_1")
        streams[t] = file_stream(spark, f"{root}/in/{t}/batch_*", TABLES[t], files_per_batch=1)
    queries = start_dashboard(streams["shop_orders"], streams["shop_views"], streams["shop_cart"],
                              f"{root}/out", f"{root}/ck", processing_time=None)
    for q in queries.values():
        q.awaitTermination()
    assert len(queries) == 8
    got = spark.read.parquet(f"{root}/out/views_by_category_minute").where("category <> 'end' OR category IS NULL")
    want = C.views_by_category(read_table(spark, base, "shop_views"))
    assert sorted(map(repr, got.select(*want.columns).collect())) == sorted(map(repr, want.collect()))
