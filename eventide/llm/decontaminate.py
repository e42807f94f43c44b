r"""Find the passages of benchmark items in documents.

An item's text is cut into windows of ten words; a shorter item is one window.
A document holds a window only if it holds each of the window's shingles, so the
rarest one is enough to look for: with shingles ordered by how often documents
say them, it is the necessary prefix of the window's set. Where it stands tells
where the window would start, and that must lie within the document. What is
left is confirmed word by word, from the document's shingles around that place:
texts are read where they lie and never sent over the network.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sources.tables import table_path

WINDOW = 10
SHINGLE = 3
#: Words are parted by ASCII characters that are neither digits nor letters.
GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Words of a text, ASCII letters in lower case."""
    said = F.trim(F.regexp_replace(F.translate(text, CAPITALS, CAPITALS.lower()), f"[{GAP}]+", " "))
    return F.array_remove(F.split(said, " "), "")  # of a text without words


def explode_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Each run of ``width`` words of the column ``words``, beside all other columns.

    ``at`` is its place, ``word`` its first word, ``run`` all of them and ``shingle`` a hash.
    """
    shifted = [F.slice("words", 1 + k, 1 << 30).alias(f"w{k}") for k in range(width)]
    others = [c for c in rows.columns if c != "words"]
    runs = rows.select(*others, F.posexplode(F.arrays_zip(*shifted)).alias("at", "run"))
    run = [F.col(f"run.w{k}") for k in range(width)]
    return runs.where(run[-1].isNotNull()).select(
        *others, F.lit(width).alias("width"), "at", F.xxhash64(F.lit(width), *run).alias("shingle"), run[0].alias("word"),
        F.concat_ws(" ", *run).alias("run"))


def item_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(item_id, window, size)``: the windows of each item, as words joined by spaces."""
    said = items.select(F.col(id_col).cast("string").alias("item_id"), words(F.col(text_col).cast("string")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(1)))
    return said.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.array_join(F.slice("words", F.col("start"), WINDOW), " ").alias("window"),
        F.least(F.size("words"), F.lit(WINDOW)).alias("size")).distinct()


def find_passages(docs: DataFrame, items: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where documents repeat windows of benchmark items; one row for each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``hits``, an array of ``start`` and ``size``
    in words for each occurrence, in order and possibly overlapping, and
    ``items``, the ids of items found, as sorted strings. Null and empty texts
    have no words and no hits, and neither have items without words. Items
    without an id give hits but aren't listed. Repeated rows each get the same
    result; rows that share only their id are told apart by their texts. Other
    columns are ignored. Tables between the steps go below ``folder``.
    """
    spark = docs.sparkSession

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def all_shingles(rows: DataFrame) -> DataFrame:
        parts = [explode_shingles(rows, width) for width in widths]
        return reduce(DataFrame.unionByName, parts) if parts else explode_shingles(rows, SHINGLE).limit(0)

    listed = store(item_windows(items, item_id_col, item_text_col), "item_windows")
    windows = listed.select("window", "size", F.least("size", F.lit(SHINGLE)).alias("length")).distinct()
    widths = sorted(r.length for r in windows.select("length").distinct().collect())
    of_windows = all_shingles(windows.withColumn("words", F.split("window", " "))).where("width = length")
    of_windows = store(of_windows.select("window", "size", "at", "shingle"), "window_shingles")

    # The benchmark's shingles, wherever documents say them. Spark broadcasts them if their table is small enough.
    key = [F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(F.col(text_col).cast("string")).alias("version")]
    texts = docs.select(*key, words(F.col(text_col)).alias("words"))
    said = store(all_shingles(texts).join(store(of_windows.select("shingle").distinct(), "shingles"), "shingle"), "said")

    # A window with a shingle that no document says is nowhere; the others are looked for by their rarest one.
    often = said.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarest = of_windows.join(often, "shingle", "left").groupBy("window", "size").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "at")).alias("rare")).where("rare.n > 0")
    asked = store(rarest.groupBy("rare.shingle").agg(
        F.collect_list(F.struct(F.col("rare.at").alias("offset"), "size", "window")).alias("asked")), "asked")

    rows = said.join(asked, "shingle", "left").groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_list(F.struct("width", "at", "word", "run", "asked"))).alias("said"))
    repeated = lambda s, i: (i > 0) & (s["width"] == F.get("said", i - 1)["width"]) & (s["at"] == F.get("said", i - 1)["at"])
    rows = rows.select("doc_id", "version", F.filter("said", lambda s, i: ~repeated(s, i)).alias("said"))
    hits = store(rows.select(F.col("doc_id").alias("id"), F.col("version").alias("of"), places(F.col("said")).alias("hits")), "hits")
    hits = hits.where("size(hits) > 0")

    names = hits.select("id", "of", F.explode(F.array_distinct("hits.window")).alias("window")).join(listed, "window").groupBy(
        "id", "of").agg(F.sort_array(F.collect_set("item_id")).alias("items")).withColumnsRenamed({"id": "id2", "of": "of2"})
    found = hits.join(names, F.col("id").eqNullSafe(F.col("id2")) & (F.col("of") == F.col("of2")))
    n_words = F.size(F.array_remove(F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), f"[{GAP}]+"), ""))
    counted = docs.select(*key, n_words.cast("bigint").alias("n_words"))
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left").select(
        "doc_id", "n_words",
        F.coalesce(F.transform("hits", lambda h: F.struct(h["start"].alias("start"), h["size"].alias("size"))),
                   F.array().cast("array<struct<start: int, size: int>>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def places(said: Column) -> Column:
    """``start``, ``size`` and ``window`` of all windows that a document's shingles, in order, spell out."""

    def at_place(shingle: Column, i: Column) -> Column:
        def spelled(ask: Column) -> Column:
            first, more = i - ask["offset"], ask["size"] - shingle["width"]
            beside = lambda j, n: (F.get(said, j)["width"] == shingle["width"]) & (F.get(said, j)["at"] == shingle["at"] + n)
            firsts = F.transform(F.slice(said, first + 1, more), lambda s: s["word"])
            text = F.array_join(F.array_append(firsts, F.get(said, first + more)["run"]), " ")
            within = beside(first, -ask["offset"]) & beside(first + more, more - ask["offset"])
            return F.when(within, text == ask["window"])

        asked = F.coalesce(shingle["asked"], F.array().cast("array<struct<offset: int, size: int, window: string>>"))
        return F.transform(F.filter(asked, spelled), lambda ask: F.struct(
            (shingle["at"] - ask["offset"]).alias("start"), ask["size"].alias("size"), ask["window"].alias("window")))

    return F.sort_array(F.flatten(F.transform(said, at_place)))


def covered_words(hits: Column) -> Column:
    """Number of words that lie in any of the hits, which come in order of their starts."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))

    def add(so_far: Column, hit: Column) -> Column:
        end = F.greatest(so_far["end"], hit["start"] + hit["size"])
        return F.struct(end.alias("end"), (so_far["n"] + end - F.greatest(so_far["end"], F.least(hit["start"], end))).alias("n"))

    return F.aggregate(hits, zero, add, lambda total: total["n"])


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and which items."""
    docs, items = (spark.read.parquet(table_path(base, name)) for name in ("documents", "benchmark"))
    found = find_passages(docs, items, run_folder(spark, "decontaminate"))
    return found.select(
        "doc_id", "n_words", covered_words(F.col("hits")).alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
