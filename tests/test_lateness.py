"""Stored-order lateness equals a sequential scan, across chunk and file boundaries."""

import random

from eventide.operators.lateness import with_lateness


def test_lateness_matches_scan(spark):
    rng = random.Random(5)
    rows, high = [], None
    want = {}
    for f in ("a.parquet", "b.parquet", "c.parquet"):
        for r in range(300):
            t = 1_700_000_000 + len(rows) * 3 + rng.randint(-40, 5)
            want[(f, r)] = None if high is None else float(high - t)
            high = t if high is None else max(high, t)
            rows.append((f, r, t))
    df = spark.createDataFrame(rows, "_file string, _row long, s long").selectExpr(
        "_file", "_row", "timestamp_seconds(s) AS event_time")
    got = {(r["_file"], r["_row"]): r["lateness_seconds"] for r in with_lateness(df, chunk_rows=7).collect()}
    assert got == want
