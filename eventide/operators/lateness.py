"""Event-time lateness of rows in the order they were stored (delivered).

A row's lateness is the largest event time among the rows stored before it,
minus its own event time. This is a running maximum over the whole table in
stored order; a single global window would run in one task, so it is computed
in levels: rows are cut into fixed chunks of stored positions, each chunk and
each file is reduced to its maximum, prefix maxima run over a file's chunks
and over the files (one row each), and rows finish with a running maximum
inside their own chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.windows import seconds

CHUNK_ROWS = 1 << 16


def with_lateness(stored: DataFrame, ts: str = "event_time", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Adds ``lateness_seconds`` (null for the first row) to rows carrying ``_file`` and ``_row``.

    Three levels, each window over a bounded partition: rows inside their
    chunk, chunks inside their file, and files in order (one row per file).
    """
    df = stored.withColumn("_chunk", F.floor(F.col("_row") / F.lit(chunk_rows)))
    chunks = df.groupBy("_file", "_chunk").agg(F.max(ts).alias("_cmax"))
    files = chunks.groupBy("_file").agg(F.max("_cmax").alias("_fmax"))
    earlier_files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", F.max("_fmax").over(earlier_files).alias("_before_file"))
    earlier_chunks = Window.partitionBy("_file").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("_file", "_chunk", F.max("_cmax").over(earlier_chunks).alias("_before_chunk")).join(
        files, "_file")
    local = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_before_row", F.max(ts).over(local)).join(chunks, ["_file", "_chunk"])
    high = F.greatest("_before_file", "_before_chunk", "_before_row")
    lateness = (F.unix_micros(high) - F.unix_micros(F.col(ts))) / F.lit(1_000_000.0)
    return df.withColumn("lateness_seconds", lateness).drop(
        "_chunk", "_cmax", "_before_file", "_before_chunk", "_before_row")


def on_time(lateness_col: str = "lateness_seconds", delay: str = "5 seconds"):
    """True when a row is within the watermark delay of the rows stored before it."""
    return F.coalesce(F.col(lateness_col) <= seconds(delay), F.lit(True))


def late_report(frames: dict[str, DataFrame], delay: str = "5 seconds") -> DataFrame:
    """Rows, late rows and largest lateness per stream and hour of event time.

    ``frames`` maps a stream name to its rows read in stored order.
    """
    out = None
    limit = seconds(delay)
    for name, stored in frames.items():
        lat = with_lateness(stored)
        agg = lat.groupBy(F.window("event_time", "1 hour").start.alias("hour_start")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lateness_seconds") > limit).alias("late_rows"),
            F.max(F.when(F.col("lateness_seconds") > limit, F.col("lateness_seconds"))).alias("max_lateness_seconds"),
        ).select(F.lit(name).alias("stream"), "hour_start", "rows", "late_rows", "max_lateness_seconds")
        out = agg if out is None else out.unionByName(agg)
    return out
