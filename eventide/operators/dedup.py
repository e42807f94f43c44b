"""Deduplication and latest-record selection.

Each is one shuffle on the key. None collects a key's rows into one
place: ``dropDuplicates`` and ``max_by`` aggregate partially on the map side,
so a key holding a third of all rows still spreads its work over every task
before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RAW_KEY = ("source_id", "event_timestamp")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Implemented as ``max_by(struct(columns), struct(order))``, a hash aggregate
    with partial aggregation, instead of a sort-based ``row_number`` window.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = F.max_by(F.struct(*columns), order_struct).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_latest." + c).alias(c) for c in columns])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple."""
    columns = [c for c in (columns or df.columns) if c not in keys]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = F.min_by(F.struct(*columns), order_struct).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_first." + c).alias(c) for c in columns])


def raw_records(df: DataFrame) -> DataFrame:
    """Raw rows sharing (source_id, event_timestamp) are deliveries of one record.

    Keeps the delivery with the earliest ``_ingested_at``, then the smallest
    ``_source_path``, then the most complete one. Old records are never dropped for their age, so this is a
    plain aggregate, not a watermarked streaming dedup.
    """
    if "_ingested_at" in df.columns and "_source_path" in df.columns:
        return earliest_per_key(df, RAW_KEY, ["_ingested_at", "_source_path", _missing_fields(df)]).select(*df.columns)
    return df.dropDuplicates(list(RAW_KEY))


def business_columns(df: DataFrame) -> list[str]:
    """Columns of a raw table other than its key and audit columns."""
    return [c for c in df.columns if c not in RAW_KEY and not c.startswith("_")]


def _missing_fields(df: DataFrame) -> Column:
    # Among deliveries with equal audit values, prefer the most complete one.
    cols = business_columns(df)
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0)).alias("_missing")
