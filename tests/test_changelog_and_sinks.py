"""Snapshot changelogs replay to the new snapshot; streams start into built-in sinks."""

import datetime as dt

from eventide.operators.changelog import snapshot_changelog
from eventide.schemas import SHOP_ORDERS
from eventide.session import run_folder
from eventide.streaming import commerce as S
from eventide.streaming.runner import file_stream, start_to_sink


def test_snapshot_changelog_replays(spark):
    before = spark.createDataFrame([("u1", 1, 10.0), ("u2", 2, None), ("u3", 1, 5.0), (None, 1, 1.0)],
                                   "user_id string, n long, spend double")
    after = spark.createDataFrame([("u1", 1, 10.0), ("u2", 3, None), ("u4", 1, 2.0), (None, 2, 3.0)],
                                  "user_id string, n long, spend double")
    log = snapshot_changelog(before, after, ["user_id"]).collect()
    table = {r["user_id"]: (r["n"], r["spend"]) for r in before.collect()}
    for r in sorted(log, key=lambda r: (str(r["user_id"]), r["seq"])):
        if r["op"] in ("-U", "-D"):
            assert table.pop(r["user_id"]) == (r["n"], r["spend"])
        else:
            assert r["user_id"] not in table
            table[r["user_id"]] = (r["n"], r["spend"])
    assert table == {r["user_id"]: (r["n"], r["spend"]) for r in after.collect()}
    assert sorted((str(r["user_id"]), r["op"]) for r in log) == sorted([
        ("u2", "-U"), ("u2", "+U"), ("u3", "-D"), ("u4", "+I"), ("None", "-U"), ("None", "+U")])


def test_memory_sink(spark):
    root = run_folder(spark, "sink_test")
    rows = [("o1", "u1", "p", "n", "c", 1, 2.5, "placed", dt.datetime(2024, 1, 1, 10, 0, 5)),
            ("o9", "u9", "p", "n", "c", 1, 0.0, "placed", dt.datetime(2024, 1, 1, 12, 0))]
    spark.createDataFrame(rows, SHOP_ORDERS).coalesce(1).write.parquet(f"{root}/in/batch_0")
    stream = file_stream(spark, f"{root}/in/batch_*", SHOP_ORDERS)
    q = start_to_sink(S.revenue_by_category(stream), "memory", f"{root}/ck", name="revenue_sink_test")
    q.awaitTermination()
    got = spark.sql("SELECT num_orders, total_revenue FROM revenue_sink_test").collect()
    assert [(r[0], r[1]) for r in got] == [(1, 2.5)]
