"""Two-level ordered computations equal a single ordered pass, on random data
that crosses many small buckets, with ties, negatives and a hot key."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators.sequence import as_of_totals, change_points, first_crossing, numbered_steps

BASE = pd.Timestamp("2024-01-01")


def _rows(seed, n=400):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 9)}"
        ts = BASE + pd.Timedelta(seconds=rng.randint(0, 3600))
        out.append((key, ts.to_pydatetime(), f"id{i:04d}", rng.randint(-20, 40), rng.choice(["a", "b", None])))
    return out


@pytest.fixture(scope="module", params=[1, 2])
def data(spark, request):
    rows = _rows(request.param)
    df = spark.createDataFrame(rows, "k string, ts timestamp, id string, v long, s string")
    pdf = pd.DataFrame(rows, columns=["k", "ts", "id", "v", "s"]).sort_values(["k", "ts", "id"])
    return df, pdf


def test_first_crossing(data):
    df, pdf = data
    got = {(r["key"], r["threshold"]): (r["crossed_at"], r["running_at_crossing"])
           for r in first_crossing(df, "k", "ts", "id", "v", [50, 200], bucket_s=60).collect()}
    want = {}
    for k, g in pdf.groupby("k"):
        run = g["v"].cumsum()
        for thr in (50, 200):
            hit = g[run >= thr]
            if len(hit):
                want[(k, thr)] = (hit["ts"].iloc[0].to_pydatetime(), int(run[run >= thr].iloc[0]))
    assert got == want


def test_numbered_steps(data):
    df, pdf = data
    got = {r["id"]: (r["step"], r["previous_ts"]) for r in numbered_steps(df, "k", "ts", "id", bucket_s=60).collect()}
    want = {}
    for _, g in pdf.groupby("k"):
        prev = None
        for step, row in enumerate(g.itertuples(), 1):
            want[row.id] = (step, prev)
            prev = row.ts.to_pydatetime()
    assert got == want


def test_change_points(data):
    df, pdf = data
    got = sorted((r["k"], r["valid_from"], r["valid_to"], r["s"])
                 for r in change_points(df, "k", "ts", "id", ["s"], bucket_s=60).collect())
    want = []
    for k, g in pdf.groupby("k"):
        opens = []
        last = object()
        for row in g.itertuples():
            s = None if pd.isna(row.s) else row.s
            if s != last:
                opens.append((row.ts.to_pydatetime(), s))
            last = s
        for i, (ts, s) in enumerate(opens):
            want.append((k, ts, opens[i + 1][0] if i + 1 < len(opens) else None, s))
    assert got == sorted(want)


def test_as_of_totals(spark, data):
    df, pdf = data
    probes = spark.createDataFrame(
        [(k, (BASE + pd.Timedelta(seconds=s)).to_pydatetime(), i) for i, (k, s) in
         enumerate([("hot", 0), ("hot", 1800), ("k1", 3600), ("k3", 900), ("zz", 10)])],
        "k string, at timestamp, pid int")
    got = {r["pid"]: (r["total"], r["last"]) for r in as_of_totals(
        df, probes, ["k"], "ts", "at", {"total": ("v", "sum"), "last": (F.struct("ts", "id"), "max")},
        bucket_s=60).collect()}
    for pid, (k, at) in enumerate([("hot", 0), ("hot", 1800), ("k1", 3600), ("k3", 900), ("zz", 10)]):
        g = pdf[(pdf["k"] == k) & (pdf["ts"] <= BASE + pd.Timedelta(seconds=at))]
        total = int(g["v"].sum()) if len(g) else None
        last = (g["ts"].iloc[-1].to_pydatetime(), g["id"].iloc[-1]) if len(g) else None
        got_last = None if got[pid][1] is None else (got[pid][1]["ts"], got[pid][1]["id"])
        assert (got[pid][0], got_last) == (total, last)


def test_sessionize(data):
    from eventide.operators.sequence import sessionize

    df, pdf = data
    got = sorted((r["k"], r["session_start"], r["session_last"], r["rows"], r["v"])
                 for r in sessionize(df, "k", "ts", 90, {"v": "v"}, bucket_s=60).collect())
    want = []
    for k, g in pdf.sort_values(["k", "ts"]).groupby("k"):
        cur = None
        for row in g.itertuples():
            t = row.ts.to_pydatetime()
            if cur is not None and (t - cur[1]).total_seconds() <= 90:
                cur = [cur[0], t, cur[2] + 1, cur[3] + row.v]
            else:
                if cur is not None:
                    want.append((k, *cur))
                cur = [t, t, 1, row.v]
        want.append((k, *cur))
    assert got == sorted(want)


def test_session_of_rows(data):
    from eventide.operators.sequence import session_of_rows

    df, pdf = data
    got = {r["id"]: (r["session_start"], r["session_last"])
           for r in session_of_rows(df, "k", "ts", 90, bucket_s=60).collect()}
    want = {}
    for _, g in pdf.sort_values(["k", "ts", "id"]).groupby("k"):
        sessions, cur = [], []
        for row in g.itertuples():
            t = row.ts.to_pydatetime()
            if cur and (t - cur[-1][1]).total_seconds() > 90:
                sessions.append(cur)
                cur = []
            cur.append((row.id, t))
        sessions.append(cur)
        for sess in sessions:
            for i, _ in sess:
                want[i] = (sess[0][1], max(t for _, t in sess))
    assert got == want
