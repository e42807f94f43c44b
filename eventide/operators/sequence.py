"""Ordered per-key computations that stay spread out under key skew.

Running sums, step numbers, previous-row lookups and change points all need a
key's rows in order. A plain ``Window.partitionBy(key)`` puts every row of a key
in one task, so one account holding a third of all rows would stall the job.
These helpers work in two levels instead:

1. rows are windowed per ``(key, bucket)``, where the bucket is a fixed slice
   of time (an hour or a day), so a hot key spreads over its buckets;
2. each bucket is reduced to a summary row (count, sum, last value), and the
   per-key window runs over those summaries, one row per key and bucket;
3. the summaries are joined back by ``(key, bucket)`` to finish each row.

The result is identical to a single ordered pass over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.windows import period_start

HOUR = 3600
DAY = 86400


def _with_bucket(df: DataFrame, ts: str, bucket_s: int) -> DataFrame:
    return df.withColumn("_b", period_start(F.col(ts), bucket_s))


def first_crossing(df: DataFrame, key: str, ts: str, tiebreak: str, value: str,
                   thresholds: Sequence[int], bucket_s: int = HOUR) -> DataFrame:
    """For each key and threshold, the first row where the running sum reaches it.

    Rows are ordered by ``(ts, tiebreak)``; a null value counts as 0. Values may
    be negative: the bucket summary keeps the highest running total reached
    inside the bucket, so a crossing that is undone within the bucket is still
    found. Returns ``key, threshold, crossed_at, running_at_crossing``.
    """
    rows = _with_bucket(df.select(key, ts, tiebreak, F.coalesce(F.col(value), F.lit(0)).alias("_v")), ts, bucket_s)
    in_bucket = Window.partitionBy(key, "_b").orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local", F.sum("_v").over(in_bucket))
    buckets = rows.groupBy(key, "_b").agg(F.sum("_v").alias("_sum"), F.max("_local").alias("_peak"))
    by_key = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_sum").over(by_key), F.lit(0)))
    thr = F.explode(F.array(*[F.lit(int(t)) for t in thresholds])).alias("threshold")
    candidates = (
        buckets.select(key, "_b", "_before", "_peak", thr)
        .where(F.col("_before") + F.col("_peak") >= F.col("threshold"))
        .groupBy(key, "threshold")
        .agg(F.min_by(F.struct("_b", "_before"), F.col("_b")).alias("_c"))
        .select(key, "threshold", F.col("_c._b").alias("_b"), F.col("_c._before").alias("_before"))
    )
    hits = rows.join(candidates, [key, "_b"]).where(F.col("_before") + F.col("_local") >= F.col("threshold"))
    first = hits.groupBy(key, "threshold").agg(
        F.min_by(F.struct(F.col(ts).alias("crossed_at"), (F.col("_before") + F.col("_local")).alias("running")),
                 F.struct(ts, tiebreak)).alias("_f")
    )
    return first.select(
        F.col(key).alias("key"), "threshold", F.col("_f.crossed_at").alias("crossed_at"),
        F.col("_f.running").alias("running_at_crossing"),
    )


def numbered_steps(df: DataFrame, key: str, ts: str, tiebreak: str, bucket_s: int = DAY) -> DataFrame:
    """Adds ``step`` (1, 2, ... per key in (ts, tiebreak) order) and ``previous_ts``."""
    rows = _with_bucket(df, ts, bucket_s)
    in_bucket = Window.partitionBy(key, "_b").orderBy(ts, tiebreak)
    rows = rows.withColumn("_rn", F.row_number().over(in_bucket)).withColumn("_lag", F.lag(ts).over(in_bucket))
    buckets = rows.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"), F.max(ts).alias("_last"))
    by_key = Window.partitionBy(key).orderBy("_b")
    buckets = buckets.select(
        key, "_b",
        F.coalesce(F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(by_key).alias("_prev_last"),
    )
    out = rows.join(buckets, [key, "_b"])
    return out.select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_rn")).cast("int").alias("step"),
        F.coalesce(F.col("_lag"), F.col("_prev_last")).alias("previous_ts"),
    )


def change_points(df: DataFrame, key: str, ts: str, tiebreak: str, tracked: Sequence[str],
                  bucket_s: int = DAY) -> DataFrame:
    """Type 2 versions: rows whose tracked values differ from the key's previous row.

    Compares null-safely; the first row of a key always opens a version. Returns
    the opening rows with ``valid_from`` (their ``ts``), ``valid_to`` (the next
    version's start, null for the last) and ``is_current``.
    """
    tracked = list(tracked)
    rows = _with_bucket(df, ts, bucket_s).withColumn("_vals", F.struct(*tracked))
    in_bucket = Window.partitionBy(key, "_b").orderBy(ts, tiebreak)
    rows = rows.withColumn("_lag", F.lag("_vals").over(in_bucket)).withColumn(
        "_first_in_bucket", F.row_number().over(in_bucket) == 1
    )
    last_vals = rows.groupBy(key, "_b").agg(F.max_by("_vals", F.struct(ts, tiebreak)).alias("_last_vals"))
    by_key = Window.partitionBy(key).orderBy("_b")
    last_vals = last_vals.select(key, "_b", F.lag("_last_vals").over(by_key).alias("_prev_bucket_vals"))
    rows = rows.join(last_vals, [key, "_b"])
    previous = F.when(F.col("_first_in_bucket"), F.col("_prev_bucket_vals")).otherwise(F.col("_lag"))
    opens = rows.where(previous.isNull() | ~previous.eqNullSafe(F.col("_vals")))
    # Next version start: inside the bucket, else the first version of a later bucket.
    nxt_in_bucket = F.lead(ts).over(Window.partitionBy(key, "_b").orderBy(ts, tiebreak))
    opens = opens.withColumn("_next", nxt_in_bucket)
    firsts = opens.groupBy(key, "_b").agg(F.min(ts).alias("_bucket_first"))
    following = Window.partitionBy(key).orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    firsts = firsts.select(key, "_b", F.first("_bucket_first", ignorenulls=True).over(following).alias("_later"))
    opens = opens.join(firsts, [key, "_b"])
    valid_to = F.coalesce(F.col("_next"), F.col("_later"))
    return opens.select(
        *[c for c in df.columns],
        F.col(ts).alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
    )


def as_of_totals(events: DataFrame, probes: DataFrame, key: Sequence[str], event_ts: str, probe_ts: str,
                 values: dict[str, tuple[object, str]], bucket_s: int = DAY) -> DataFrame:
    """For every probe row, aggregates of the same key's events at or before its time.

    ``values`` maps an output name to ``(event column or expression, "sum" | "max")``;
    ``max`` also works on structs, which gives an as-of join: the greatest
    ``struct(ts, tiebreak, ...)`` at or before the probe is the latest event.
    An event at exactly the probe's time counts. A probe with no earlier event
    gets null. Probe columns are kept; events are never paired with probes, so
    the work is linear in the rows of both sides.
    """
    key = list(key)
    names = list(values)
    ev_cols = [(F.col(c) if isinstance(c, str) else c).alias(n) for n, (c, _) in values.items()]
    ev = events.select(*key, F.col(event_ts).alias("_t"), *ev_cols).withColumn("_tag", F.lit(0))
    probe_cols = [c for c in probes.columns if c not in key]
    pr = probes.select(*key, F.col(probe_ts).alias("_t"), F.struct(*probe_cols).alias("_probe"))
    pr = pr.withColumn("_tag", F.lit(1))
    for n in names:
        pr = pr.withColumn(n, F.lit(None).cast(ev.schema[n].dataType))
    ev = ev.withColumn("_probe", F.lit(None).cast(pr.schema["_probe"].dataType))
    both = _with_bucket(ev.unionByName(pr), "_t", bucket_s)

    def agg(how: str, c):
        return F.sum(c) if how == "sum" else F.max(c)

    summary = both.groupBy(*key, "_b").agg(*[agg(values[n][1], n).alias(n) for n in names])
    before = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*key, "_b", *[agg(values[n][1], n).over(before).alias("_pre_" + n) for n in names])
    local = Window.partitionBy(*key, "_b").orderBy("_t", "_tag").rowsBetween(Window.unboundedPreceding, 0)
    running = both.select(
        *key, "_b", "_tag", "_probe", *[agg(values[n][1], n).over(local).alias("_loc_" + n) for n in names]
    ).where(F.col("_tag") == 1)
    out = running.join(summary, [*key, "_b"])
    results = []
    for n in names:
        pre, loc = F.col("_pre_" + n), F.col("_loc_" + n)
        if values[n][1] == "sum":
            results.append(F.when(pre.isNull() & loc.isNull(), F.lit(None)).otherwise(
                F.coalesce(pre, F.lit(0)) + F.coalesce(loc, F.lit(0))).alias(n))
        else:
            results.append(F.greatest(pre, loc).alias(n))
    return out.select(*key, *[F.col("_probe." + c).alias(c) for c in probe_cols], *results)


def sessionize(df: DataFrame, key: str, ts: str, gap_s: int, sums: dict[str, object],
               bucket_s: int = HOUR) -> DataFrame:
    """Sessions per key: a gap longer than ``gap_s`` seconds starts a new session.

    Rows are first cut into sessions inside each ``(key, bucket)``; those
    partial sessions (start, last time, sums) are then merged per key in time
    order wherever the gap between them is at most ``gap_s``. The per-key pass
    sees one row per partial session, so a key with a huge share of the rows
    is spread over its buckets. ``sums`` maps output names to columns summed
    over a session. Returns ``key, session_start, session_last, rows`` and the sums.
    """
    gap = F.expr(f"INTERVAL {int(gap_s)} SECONDS")
    rows = _with_bucket(df.select(key, ts, *[(F.col(c) if isinstance(c, str) else c).alias(n)
                                             for n, c in sums.items()]), ts, bucket_s)
    in_bucket = Window.partitionBy(key, "_b").orderBy(ts)
    prev = F.lag(ts).over(in_bucket)
    rows = rows.withColumn("_new", F.when(prev.isNull() | (F.col(ts) > prev + gap), 1).otherwise(0))
    rows = rows.withColumn("_sid", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    parts = rows.groupBy(key, "_b", "_sid").agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("rows"),
        *[F.sum(n).alias(n) for n in sums])
    by_key = Window.partitionBy(key).orderBy("_start")
    prev_last = F.max("_last").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("_new", F.when(prev_last.isNull() | (F.col("_start") > prev_last + gap), 1).otherwise(0))
    parts = parts.withColumn("_gid", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    return parts.groupBy(key, "_gid").agg(
        F.min("_start").alias("session_start"), F.max("_last").alias("session_last"),
        F.sum("rows").alias("rows"), *[F.sum(n).alias(n) for n in sums]).drop("_gid")


def session_of_rows(df: DataFrame, key: str, ts: str, gap_s: int, bucket_s: int = HOUR) -> DataFrame:
    """Every row with the ``session_start`` and ``session_last`` of its session (see ``sessionize``)."""
    gap = F.expr(f"INTERVAL {int(gap_s)} SECONDS")
    rows = _with_bucket(df, ts, bucket_s)
    in_bucket = Window.partitionBy(key, "_b").orderBy(ts)
    prev = F.lag(ts).over(in_bucket)
    rows = rows.withColumn("_new", F.when(prev.isNull() | (F.col(ts) > prev + gap), 1).otherwise(0))
    rows = rows.withColumn("_sid", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    parts = rows.groupBy(key, "_b", "_sid").agg(F.min(ts).alias("_start"), F.max(ts).alias("_last"))
    by_key = Window.partitionBy(key).orderBy("_start")
    prev_last = F.max("_last").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("_n", F.when(prev_last.isNull() | (F.col("_start") > prev_last + gap), 1).otherwise(0))
    parts = parts.withColumn("_gid", F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    per_gid = Window.partitionBy(key, "_gid")
    parts = parts.select(key, "_b", "_sid", F.min("_start").over(per_gid).alias("session_start"),
                         F.max("_last").over(per_gid).alias("session_last"))
    return rows.join(parts, [key, "_b", "_sid"]).drop("_b", "_sid", "_new")
