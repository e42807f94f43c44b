"""Approximate distinct viewers stay within the allowed error of the exact count."""

import os

import pytest
from pyspark.sql import functions as F

from eventide.operators import commerce as C
from eventide.plans import commerce as P
from eventide.sources.tables import read_table


def _errors(approx, exact):
    j = approx.join(exact, (approx.window_start == exact.window_start) & approx.category.eqNullSafe(exact.category),
                    "full")
    return [r[0] for r in j.select(
        (F.abs(F.col("approx_viewers") - F.col("exact")) / F.col("exact")).alias("e")).collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_bound_on_tables(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    views = read_table(spark, base, "shop_views").where(F.col("user_id").isNotNull())
    exact = views.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "category").agg(
        F.count_distinct("user_id").alias("exact"))
    errs = _errors(P.approx_unique_viewers_hourly(spark, base), exact)
    assert None not in errs
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_error_bound_on_a_large_group(spark):
    # Made-up views: 300,000 distinct users, each seen twice, in one hour and category.
    views = spark.range(600_000).select(
        F.lit("v").alias("view_id"), F.concat(F.lit("user_"), (F.col("id") % 300_000).cast("string")).alias("user_id"),
        F.lit("p").alias("product_id"), F.lit("Books").alias("category"), F.lit("product").alias("page_type"),
        F.lit("2024-01-01 10:30:00").cast("timestamp").alias("event_time"))
    (row,) = C.approx_unique_viewers(views).collect()
    assert abs(row["approx_viewers"] - 300_000) / 300_000 <= 0.05
