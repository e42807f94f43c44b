"""ISO-8601 time parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, optional fraction, optional Z or +hh:mm / -hh:mm offset.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def parse_iso_time(text: Column) -> Column:
    """An ISO-8601 string as a UTC timestamp; null when it is not one.

    A time without an offset is read as UTC (the session zone).
    """
    return F.when(text.rlike(ISO_TIME_PATTERN), F.try_to_timestamp(text))


def format_iso_time(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` in UTC, with a fraction only when it is nonzero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % 1_000_000
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.when(micros == 0, whole).otherwise(F.concat(whole, F.lit("."), frac))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch as a double, microseconds kept."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def ts_literal(value) -> Column:
    """A timestamp literal read in the session zone (UTC), from a datetime or ISO string.

    Aware datetimes are converted to UTC first; naive ones are taken as UTC.
    """
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp")
