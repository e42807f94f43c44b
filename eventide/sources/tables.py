"""Typed batch and stream readers over a folder of Parquet tables.

Each table lives at ``{base}/{name}.parquet``. Readers always pass the declared
schema, so column types never depend on the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.schemas import TABLES
from eventide.session import ensure_utc


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema (session zone pinned to UTC)."""
    ensure_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def read_in_stored_order(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read that also exposes the stored position of every row.

    ``_file`` and ``_row`` (the row index inside its Parquet file) order the
    rows as they were appended, which is the order a stream delivered them in.
    """
    return read_table(spark, base, name).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


def read_orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_orders")


def read_pageviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_views")


def read_cart_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_cart")


def read_products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_products")


def register_views(spark: SparkSession, base: str, names: list[str] | None = None) -> list[str]:
    """Register tables as temporary views so ad hoc SQL can use them by name."""
    names = list(TABLES) if names is None else names
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
    return names
