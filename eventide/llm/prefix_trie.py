"""The trie of conversation beginnings: which conversations share their first turns, and what a shared cache saves.

Conversations are sorted by their turns, so those that share a beginning stand
together. A sparse table answers range-minimum questions over the number of
turns that neighbours have in common. With it, every candidate prefix finds the
left and the right end of its members by a binary search of its own.

The sort is split into ranges and these into blocks of bounded size. Only the
beginnings of a block's first and last conversation can go on in other blocks.
These few are merged afterwards, so a beginning that all conversations share is
never gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGEST = 16  # bytes that stand for a turn
BLOCK_TURNS = 200_000
IDS_PER_ROW = 4096
NO_ENDS = hashlib.sha256(b"").hexdigest()

#: What a block yields: its finished nodes, its part of each node on one of its edges, and ids that end on an edge.
FINISHED, EDGE, ENDS = 0, 1, 2
BLOCK_SCHEMA = pa.schema([
    ("kind", pa.int32()), ("path", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("chars", pa.int64()), ("goes_on", pa.bool_()), ("ends", pa.string()),
])
BLOCK_COLUMNS = ("kind int, path bigint, depth bigint, node binary, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
                 "n_children bigint, n_leaves bigint, saved_tokens bigint, chars bigint, goes_on boolean, ends string")
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class SparseTable:
    """Range minimums in constant time: level k holds the least of each run of 2 ** k values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def right_end(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The last place that every value after ``at`` up to it is at least ``depth``."""
        end, size = at.copy(), len(self.levels[0])
        for k in range(len(self.levels) - 1, -1, -1):
            fits = end + (1 << k) < size
            fits[fits] = self.levels[k][end[fits] + 1] >= depth[fits]
            end[fits] += 1 << k
        return end

    def left_end(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The first place from which on every value up to ``at`` is at least ``depth``, its own value aside."""
        end = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = end - (1 << k) >= 0
            fits[fits] = self.levels[k][end[fits] + 1 - (1 << k)] >= depth[fits]
            end[fits] -= 1 << k
        return end


def common_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two conversations share."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return (size - (differing.bit_length() + 7) // 8) // DIGEST


def joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def batch(kind: int, count: int, **columns) -> pa.RecordBatch:
    """``count`` rows of one kind; columns that aren't given are null."""
    columns["kind"] = np.full(count, kind, np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type) for f in BLOCK_SCHEMA],
        schema=BLOCK_SCHEMA)


def block_nodes(ids: np.ndarray, keys: list[bytes], chars: np.ndarray, path: int) -> Iterator[pa.RecordBatch]:
    """All nodes of a sorted block: finished ones, and its part of those that neighbouring blocks may share.

    ``chars`` holds the text lengths of all turns in a row. ``path`` numbers the
    beginnings of the first conversation, ``path + 1`` those of the last.
    """
    n = len(keys)
    size = np.fromiter((len(k) // DIGEST for k in keys), np.int64, n)
    common = np.full(n, -1)
    common[1:] = [common_turns(a, b) for a, b in zip(keys[:-1], keys[1:], strict=True)]
    table = SparseTable(common)

    # Each conversation brings the nodes below what it shares with the one before. In this order, subtrees are runs.
    first_node = np.concatenate([[0], np.cumsum(size - common)])
    row = np.repeat(np.arange(n), size - common)
    depth = np.arange(len(row)) - first_node[row] + common[row] + 1
    last = table.right_end(row, depth)
    n_convs, least = last - row + 1, SparseTable(ids).least(row, last)
    text = np.where(depth > 0, np.append(chars, 0)[(np.cumsum(size) - size)[row] + depth - 1], 0)
    leaf = size[last] == depth
    branch = table.left_end(np.arange(n), common)
    at_branch = first_node[branch] + common - common[branch] - 1
    parent = np.where(depth - 1 > common[row], np.arange(len(row)) - 1, at_branch[row])

    edge = (row == 0) | (last == n - 1)
    done = np.flatnonzero(~edge)
    n_children = np.bincount(parent[done], minlength=len(row))
    below = lambda values: np.append(0, np.cumsum(np.where(edge, 0, values)))
    in_subtree = lambda sums: sums[first_node[last + 1]] - sums[:-1]
    n_leaves, saved = in_subtree(below(leaf)), in_subtree(below((n_convs - 1) * text))

    # A node where conversations end: the first of them brought it, the others brought nothing.
    new = np.flatnonzero(size > common)
    ends = {node: (a, b) for node, a, b in
            zip((first_node[new + 1] - 1).tolist(), new.tolist(), [*new[1:].tolist(), n], strict=True)}
    above = parent[done]
    yield batch(
        FINISHED, len(done), depth=depth[done], conv_id=least[done], n_convs=n_convs[done], n_children=n_children[done],
        n_leaves=n_leaves[done], saved_tokens=saved[done], path=np.where(row[above] == 0, path, path + 1),
        parent_conv_id=pa.array(least[above], mask=edge[above]),
        ends=[hashlib.sha256(joined(ids[slice(*ends[i])]).encode()).hexdigest() if i in ends else NO_ENDS for i in done.tolist()])

    shared = common_turns(keys[0], keys[-1])
    for number, at in ((path, 0), (path + 1, n - 1)):
        if number > path and size[at] == shared:
            continue  # all of it is on the first path
        digest, names = hashlib.md5(usedforsecurity=False), []
        for d in range(size[at] + 1):
            names.append(digest.digest())
            digest.update(keys[at][d * DIGEST : (d + 1) * DIGEST])
        depths = np.arange(size[at] + 1)
        holder = table.left_end(np.full(len(depths), at), depths)
        node = first_node[holder] + depths - common[holder] - 1
        counted = (number == path) | (depths > shared)
        part = lambda values, node=node, counted=counted: np.where(counted, values[node], 0)
        yield batch(
            EDGE, len(depths), path=np.full(len(depths), number), depth=depths, node=names, conv_id=least[node],
            n_convs=part(n_convs), n_children=part(n_children), n_leaves=part(n_leaves), saved_tokens=part(saved),
            chars=text[node], goes_on=~leaf[node])
        for d in np.flatnonzero(counted).tolist():
            start, stop = ends.get(int(node[d]), (0, 0))
            for i in range(start, stop, IDS_PER_ROW):
                yield batch(ENDS, 1, path=[number], depth=[i], node=[names[d]], ends=[joined(ids[i : min(i + IDS_PER_ROW, stop)])])


def sorted_blocks(block_turns: int):
    """A function for ``mapInArrow`` that cuts a sorted partition of ``conv_id, key, chars`` into blocks."""

    def run(batches):
        path = TaskContext.get().partitionId() << 40
        ids, keys, chars, held = [], [], [], 0
        for rows in batches:
            for at in range(0, rows.num_rows, 1024):
                part = rows.slice(at, 1024)
                ids += part.column(0).to_pylist()
                keys += part.column(1).to_pylist()
                chars.append(part.column(2).flatten().to_numpy(zero_copy_only=False))
                held += len(chars[-1]) + part.num_rows
                if held >= block_turns:
                    yield from block_nodes(np.array(ids), keys, np.concatenate(chars), path)
                    path += 2
                    ids, keys, chars, held = [], [], [], 0
        if ids:
            yield from block_nodes(np.array(ids), keys, np.concatenate(chars), path)

    return run


def digest_ends(batches):
    """One digest per node from its ids, which come in order and in pieces; only one piece is held at a time."""
    node, digest = None, None
    for rows in batches:
        nodes, digests = [], []
        for name, ids in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
            if name == node:
                digest.update(b",")
            else:
                if node is not None:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = name, hashlib.sha256()
            digest.update(ids.as_py().encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def merge_edges(edges: DataFrame, ends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole nodes from their parts in several blocks, and ``(path, depth, conv_id)`` of all places on the paths.

    A node belongs to the first path that holds it. A path's own nodes are its
    deepest, so sums from its end upward give what it adds to each node above.
    """
    whole = edges.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.min("path").alias("owner"),
        (F.max("goes_on") == F.lit(False)).alias("leaf"))
    places = edges.drop("conv_id", "parent_conv_id", "n_convs", "goes_on", "ends").join(whole, "node")
    own = (F.col("path") == F.col("owner")).cast("bigint")
    upward = Window.partitionBy("path").orderBy(F.desc("depth"))
    places = places.select(
        "*", F.lag(own, 1, 0).over(upward).alias("own_child"), F.lead("conv_id").over(upward).alias("parent_conv_id"),
        F.sum(own * F.col("leaf").cast("bigint")).over(upward).alias("own_leaves"),
        F.sum(own * (F.col("n_convs") - 1) * F.col("chars")).over(upward).alias("own_saved"))
    nodes = places.groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")],
        F.sum(F.col("n_children") + F.col("own_child")).alias("n_children"),
        F.sum(F.col("n_leaves") + F.col("own_leaves")).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + F.col("own_saved")).alias("saved_tokens"))
    digests = ends.repartition("node").sortWithinPartitions("node", "path", "depth").select("node", "ends").mapInArrow(
        digest_ends, "node binary, ends_sha256 string")
    nodes = nodes.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    return nodes.select(RESULT), places.select("path", "depth", "conv_id")


def conversation_keys(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``(conv_id, key, chars)``: a digest of each turn's role and text, in order, and the texts' lengths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"),
                        F.struct("turn", said.alias("said"), F.length(text).cast("bigint").alias("chars")).alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct(), allowMissingColumns=True)
    held = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return held.select("conv_id", F.unhex(F.array_join("turns.said", "")).alias("key"), F.col("turns.chars").alias("chars"))


def prefix_trie(turns: DataFrame, folder: str, ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    The empty beginning is the root, at depth 0. ``conv_id`` is the smallest
    member, ``n_convs`` the number of members, ``n_leaves`` and ``saved_tokens``
    cover the whole subtree; a node saves the code points of its last text for
    every member but one. ``ends_sha256`` digests the ids of conversations that
    end there. Tables between the steps go below ``folder``.

    Turns are ordered by ``turn``, nulls first, and where that is equal by a
    digest; repeated rows are repeated turns. Null roles and texts count as
    empty, rows without ``conv_id`` are left out, other columns are ignored.
    Conversations that only ``ids`` names have no turns and end at the root.
    Without conversations there are no nodes. One conversation's digests, 24
    bytes a turn, must fit in memory; its texts need not.
    """
    spark = turns.sparkSession
    conversation_keys(turns, ids).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    keys.mapInArrow(sorted_blocks(block_turns), BLOCK_COLUMNS).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    nodes, places = merge_edges(blocks.where(F.col("kind") == EDGE), blocks.where(F.col("kind") == ENDS))
    done = blocks.where(F.col("kind") == FINISHED).withColumnRenamed("ends", "ends_sha256")
    below = done.where("parent_conv_id is null").drop("parent_conv_id").join(
        places.select("path", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id")), ["path", "depth"])
    return done.where("parent_conv_id is not null").select(RESULT).unionByName(below.select(RESULT)).unionByName(nodes)
