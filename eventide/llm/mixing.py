"""Mix sources to target weights along a curriculum.

Every source has a weight that moves linearly over training. The weight's
integral is the source's share of all words; the running integral says how much
of the source is due by each moment. Inverting it gives every document copy the
moment at which the running demand reaches it, and documents are sorted by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sources.tables import table_path

#: Mean weights of the sources in code point order, and how each weight leans: from weight * (1 + lean) to weight * (1 - lean).
WEIGHTS = (5.0, 2.0, 1.0)
LEANS = (0.5, 0.0, -0.5)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def _cycle(values: tuple[float, ...], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (number % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], leans: tuple[float, ...], repeats: int) -> DataFrame:
    """One row for each source: its size, target, weight and lean.

    Targets are ``least(repeats * size, level * weight)``: the level at which
    they add up to all words is the largest of the levels that follow from
    capping the sources one by one, in the order in which they reach their cap.
    """
    everything = Window.partitionBy(F.lit(1))  # one row a source
    sources = sizes.groupBy("source_key").agg(F.min("source").alias("source"), F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumns({"weight": _cycle(weights, number), "lean": _cycle(leans, number)})
    cap = repeats * F.col("source_size")
    by_cap = everything.orderBy(cap / F.col("weight"), "source_key")
    capped = F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - capped) / open_weight
    return sources.withColumn("level", level).withColumn("level", F.max("level").over(everything)).select(
        "source_key", "source_size", "lean", F.least(cap.cast("double"), F.col("level") * F.col("weight")).alias("target"))


def moment(due: Column, lean: Column) -> Column:
    """When a source has given the share ``due`` of its words, if its weight goes from 1 + lean to 1 - lean over 0 to 1."""
    root = F.sqrt(F.greatest(F.lit(0.0), (1 + lean) * (1 + lean) - 4 * lean * due))
    return F.when(lean == 0, due).otherwise((1 + lean - root) / (2 * lean))


def plan_mix(docs: DataFrame, folder: str, weights: tuple[float, ...] = WEIGHTS, leans: tuple[float, ...] = LEANS,
             repeats: int = MAX_REPEATS, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """How often, and when in training, each document is taken; one row for each input row.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words the
    source should give), ``taken`` (words taken, repeats counted) and
    ``moments``, the point in training of each copy, from 0 to 1. A source is
    gone through whole as often as its target allows, then once more in part,
    in the order of a hash of the ids, so reruns agree and a source misses its
    target by half a document at most. Sizes are stored below ``folder``.
    Null texts have no words and are never taken; null sources form one source,
    last in order; an empty table gives no rows.
    """
    spark = docs.sparkSession
    text, source = F.col(text_col).cast("string"), F.col(source_col).cast("string")
    docs.select(
        F.col(id_col).alias("doc_id"), source.alias("source"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.col(id_col)).alias("turn"),
    ).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes").withColumn("slice", F.shiftrightunsigned("turn", 52))

    # The running sum of a source is taken in 4,096 slices, so a source of any size spreads over many tasks.
    earlier = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sizes.groupBy("source_key", "slice").agg(F.sum("size").alias("slice_size"))
    slices = slices.select("source_key", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("before"))
    slices = slices.join(source_targets(sizes, weights, leans, repeats), "source_key")
    inside = Window.partitionBy("source_key", "slice").orderBy("turn", "doc_id", "size")
    placed = sizes.withColumn("inside", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(slices, ["source_key", "slice"])

    middle = F.col("before") + F.col("inside") - F.col("size") / 2
    rounds = F.floor(F.try_divide("target", "source_size"))
    partly = (middle < F.col("target") - rounds * F.col("source_size")).cast("bigint")
    copies = F.when(F.col("size") > 0, F.least(F.lit(repeats), rounds + partly)).otherwise(0)
    due = lambda k: F.least(F.lit(1.0), F.try_divide(middle + k * F.col("source_size"), F.col("target")))
    each = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda k: F.struct(k.alias("k"), moment(due(k), F.col("lean")).alias("at")))
    moments = F.transform(F.filter(each, lambda x: x["k"] < F.col("copies")), lambda x: x["at"])
    return placed.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), moments.alias("moments"))


def mix_documents(docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` in training order: each as often as the mix takes it, sorted by the moments it is due.

    ``position`` rises along that order, with gaps, as files may be read back in any order.
    """
    plan = plan_mix(docs, folder).where(F.size("moments") > 0).dropDuplicates(["doc_id"])
    plan = plan.select(F.col("doc_id").alias("planned_id"), "moments")
    rows = docs.select(F.struct("*").alias("row")).join(plan, F.col("row.doc_id").eqNullSafe(F.col("planned_id")))
    return rows.select("row", F.explode("moments").alias("at")).orderBy("at", "row.doc_id").select("row.*").withColumn(
        "position", F.monotonically_increasing_id())


def training_mix(spark: SparkSession, base: str) -> DataFrame:
    """The training mix of all documents, sorted by the moment each is first taken; those never taken come last."""
    plan = plan_mix(spark.read.parquet(table_path(base, "documents")), run_folder(spark, "mix"))
    return plan.orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id")
