"""Event-time windows: tumbling, hopping, cumulative and session.

``tumble`` and ``hop`` are Spark's ``window``; note that Spark takes the size
before the slide. ``cumulate`` has no built-in: a period of ``size`` is cut into
steps of ``step`` and each step reports everything since the period's start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WATERMARK_DELAY = "5 seconds"


def with_event_time(df: DataFrame, column: str = "event_time", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Declare the event-time column and its watermark (a no-op on batch frames)."""
    df = df.withColumn(column, F.col(column).cast("timestamp"))
    return df.withWatermark(column, delay) if df.isStreaming else df


def tumble(ts: Column | str, size: str) -> Column:
    """Disjoint, epoch-aligned windows ``[start, start + size)``."""
    return F.window(ts, size)


def hop(ts: Column | str, size: str, slide: str) -> Column:
    """Windows of ``size`` starting every ``slide``; each event is in size/slide windows."""
    return F.window(ts, size, slide)


def session(ts: Column | str, gap: str) -> Column:
    """Session windows closed by an inactivity gap longer than ``gap``."""
    return F.session_window(ts, gap)


def seconds(interval: str) -> int:
    """Seconds in a simple ``"<n> <unit>"`` duration such as ``"5 minutes"``."""
    amount, unit = interval.split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * factor


def period_start(ts: Column, size_seconds: int) -> Column:
    """Start of the epoch-aligned period of ``size_seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    size = size_seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def cumulate_step_index(ts: Column, step_seconds: int, size_seconds: int) -> Column:
    """1-based index of the first step end after ``ts`` within its period."""
    micros = F.unix_micros(ts)
    offset = F.pmod(micros, F.lit(size_seconds * 1_000_000))
    return (F.floor(offset / F.lit(step_seconds * 1_000_000)) + 1).cast("int")
