"""Group documents whose word shingles overlap by 80 % or more.

MinHash tables with tensored keys: instead of fresh minhashes for each of
``SKETCHES ** 2`` tables, a document has two small collections of sketches, and
every pair of one from each forms the key of a table. Documents that share a
key are candidates; each link is confirmed on the texts' full shingle sets.

A group of copies never expands into its pairs. Equal sets are one node. In a
table's bucket every node is compared with one hub only. Where a bucket still
holds several connected components after that, an exact filter on the rarest
shingles of its nodes finds all further pairs that can be similar, so no link
between components is missed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.batches import id_and_text, map_rows
from eventide.operators.identity import connected_components
from eventide.session import run_folder
from eventide.sources.tables import table_path

#: Words in a shingle, unless a caller asks for another width.
SHINGLE = 4
#: Least similarity in percent: intersection over union.
SIMILAR = 80
#: Sketches in each of the two collections, and minhashes in each sketch. A pair at 80 % is missed by all tables with a
#: chance of 2 * (1 - 0.8 ** 2) ** 8, under 0.0006.
SKETCHES = 8
MINHASHES = 2

_RANDOM = np.random.default_rng(20_011)
MASKS = _RANDOM.integers(0, 1 << 63, 2 * SKETCHES * MINHASHES, dtype=np.uint64)
FACTORS = _RANDOM.integers(0, 1 << 63, 2 * SKETCHES * MINHASHES, dtype=np.uint64) | np.uint64(1)


def shingles(text: bytes | None, width: int = SHINGLE) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``width`` words, ASCII letters in lower case; a shorter text is one run, an empty one has none."""
    words = (text or b"").lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(width)), strict=False))


def sketch(found: set[tuple[bytes, ...]]) -> tuple[bytes | None, list[int], list[int]]:
    """A digest of the whole set, and its two collections of sketches."""
    if not found:
        return None, [], []
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(b" ".join(s)) for s in found), np.uint64, len(found))
    hashes.sort()
    least = np.full(len(MASKS), np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 4096):
        mixed = (hashes[at : at + 4096, None] ^ MASKS) * FACTORS
        np.minimum(least, (mixed ^ (mixed >> np.uint64(29))).min(0), out=least)
    joined = least[::2]
    for k in range(1, MINHASHES):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) ^ least[k::MINHASHES]
    signed = joined.view(np.int64).tolist()
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(), signed[:SKETCHES], signed[SKETCHES:]


SKETCHED = {"doc_id": "bigint", "n_shingles": "bigint", "digest": "binary", "first": "array<bigint>", "second": "array<bigint>"}


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    def work(ids, texts):
        sets = [shingles(t, width) for t in texts]
        return [ids, list(map(len, sets)), *zip(*map(sketch, sets), strict=True)]

    return map_rows(docs, SKETCHED, lambda: work)


def similar(a: set, b: set, percent: int = SIMILAR) -> bool:
    common = len(a & b)
    return 100 * common >= percent * (len(a) + len(b) - common)


def confirm(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose texts' full shingle sets are similar."""

    def start():
        last: list = [None, set()]

        def work(a, b, text_a, text_b):
            linked = []
            for other, text, hub_text in zip(b, text_a, text_b, strict=True):
                if last[0] != other:
                    last[:] = other, shingles(hub_text, width)
                linked.append(similar(shingles(text, width), last[1]))
            return [[x for x, y in zip(a, linked, strict=True) if y], [x for x, y in zip(b, linked, strict=True) if y]]

        return work

    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return map_rows(both.select("a", "b", "text_a", "text_b"), {"a": "bigint", "b": "bigint"}, start)


def size_allows(a: str, b: str) -> F.Column:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * F.least(a, b) >= SIMILAR * F.greatest(a, b)


def rare_shingles(nodes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``(key, node, size, part, at)``: the shingles that a node must share one of with any node it is similar to.

    With shingles sorted from the rarest to the most common, two similar sets
    meet within the first ``100 - SIMILAR`` % of each, and what follows their
    first common shingle, ``at``, limits what they can share. A passage that
    many documents hold comes late in this order and so makes no candidates of them.
    """
    keys = lambda text: [xxhash.xxh3_64_intdigest(b" ".join(s)) - (1 << 63) for s in shingles(text, width)]
    hashed = lambda ids, found: [ids, list(map(keys, found))]
    sets = map_rows(texts.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"),
                    {"node": "bigint", "keys": "array<bigint>"}, lambda: hashed)
    said = sets.select("node", F.explode("keys").alias("key"))
    shared = said.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    said = said.join(shared, "key").join(nodes, "node")
    # Shingles of one node only come first; they can't be shared, so they only take up places.
    of_node = Window.partitionBy("node")  # the words of one text
    at = F.col("size") - F.count(F.lit(1)).over(of_node) + F.row_number().over(of_node.orderBy("n", "key")) - 1
    return said.withColumn("at", at).where(100 * F.col("at") <= (100 - SIMILAR) * F.col("size")).select(
        "key", "node", "size", "part", "at")


def pairs_across(rows: DataFrame) -> DataFrame:
    """Distinct pairs of nodes that share a key, lie in different components and can be similar.

    Nodes of the key's largest component aren't compared with each other, so a large group of copies costs no pairs.
    """
    counts = rows.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("key").agg(F.max(F.struct("n", "part")).alias("top"), F.count(F.lit(1)).alias("parts"))
    rows = rows.join(largest.where("parts > 1").select("key", F.col("top.part").alias("main")), "key")
    outside = rows.where("part <> main").select("key", *[F.col(c).alias(f"x_{c}") for c in ("node", "size", "part", "at")])
    common = F.least(F.col("x_size") - F.col("x_at"), F.col("size") - F.col("at"))
    possible = (100 + SIMILAR) * common >= SIMILAR * (F.col("x_size") + F.col("size"))
    pairs = outside.join(rows, "key").where((F.col("x_part") != F.col("part")) & possible)
    return pairs.select(F.greatest("x_node", "node").alias("a"), F.least("x_node", "node").alias("b")).distinct()


def link_documents(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                   width: int = SHINGLE) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row; tables between the steps go below ``folder``.

    Texts are compared by their runs of ``width`` words.
    ``component_id`` is the smallest id reachable over links, its own included,
    and ``kept`` marks that document. Null and empty texts have no shingles and
    link with nothing. Rows with equal ids are taken for one document. Rows
    without an id are linked with nothing and kept: their component is null.
    Other columns are ignored.
    """
    spark = docs.sparkSession

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = id_and_text(docs, id_col, text_col)
    sketched = store(sketch_documents(rows, width), "sketches")
    nodes = sketched.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("first").alias("first"),
        F.first("second").alias("second"))
    nodes = store(nodes, "nodes")

    # One key for each pair of sketches; only keys that several nodes share go on.
    places = F.sequence(F.lit(0), F.lit(SKETCHES - 1))
    pairs_of = F.flatten(F.transform(places, lambda i: F.transform(
        places, lambda j: F.xxhash64(i, j, F.get("first", i), F.get("second", j)))))
    keys = nodes.select("node", "size", F.explode(pairs_of).alias("key"))
    hubs = keys.groupBy("key").agg(F.min(F.struct("node", "size")).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = store(keys.join(hubs, "key").select("key", "node", "size", "hub"), "members")

    shared = members.select(F.col("node").alias("doc_id")).distinct()
    texts = store(rows.join(nodes.select(F.col("node").alias("doc_id")).join(shared, "doc_id"), "doc_id", "left_semi")
                  .dropDuplicates(["doc_id"]), "texts")
    tried = members.where((F.col("node") != F.col("hub.node")) & size_allows("size", "hub.size"))
    tried = store(tried.select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct(), "hub_pairs")
    links = store(confirm(tried, texts, width), "hub_links")
    parts = store(components(spark, links), "hub_components")

    # Nodes that share a bucket across components: find every further similar pair by their rarest shingles.
    placed = members.select("key", "node", "size").join(parts, "node", "left").select(
        "key", "node", "size", F.coalesce("component", "node").alias("part"))
    several = placed.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most")
    open_nodes = store(placed.join(several, "key").select("node", "size", "part").distinct(), "open_nodes")
    rare = store(rare_shingles(open_nodes, texts, width), "rare_shingles")
    rest = store(pairs_across(rare).join(tried, ["a", "b"], "left_anti"), "other_pairs")
    links = links.unionByName(store(confirm(rest, texts, width), "other_links"))
    parts = store(components(spark, links), "components")

    owners = nodes.select("digest", "node").join(parts, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketched.select("doc_id", "n_shingles", "digest").join(owners, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` of all nodes that have links."""
    ends = links.select(F.col("a").alias("node")).union(links.select("b"))
    return connected_components(spark, ends, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def drop_near_duplicates(docs: DataFrame, folder: str, width: int = SHINGLE) -> DataFrame:
    """One row for one document of each group, with all its columns, and every row without an id."""
    kept = link_documents(docs, folder, width=width).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that each document belongs to; one of each group is kept."""
    return link_documents(spark.read.parquet(table_path(base, "documents")), run_folder(spark, "near-duplicates"), width=4)
