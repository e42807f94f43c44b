"""Exact top-k search by BM25 over an inverted index in shards.

Each shard holds the postings of a few thousand documents in one row. Queries
go to the shards in packed blocks, so postings are never shuffled. Whole texts
as queries have hundreds of words, most of them in many documents. So a shard
first estimates the scores of all its documents for many queries at once, from
all words, with a matrix product for the frequent ones; documents that could be
among the best by their estimate are then scored exactly.
Document counts and lengths are taken over all shards, so scores agree between
them and the merged result is exact.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.batches import id_and_text, map_rows, rows_at_once
from eventide.session import run_folder
from eventide.sources.tables import table_path

TERM = re.compile(rb"[a-z0-9\x80-\xff]+")
#: A shard's documents are sorted by id; postings name them by their row.
DOCUMENT = np.dtype([("doc", "<i8"), ("length", "<u4")])
POSTING = np.dtype([("row", "<u2"), ("count", "<u4")])
INDEX = {"n_documents": pa.int64(), "n_words": pa.int64(), "documents": pa.binary(), "terms": pa.list_(pa.binary()),
         "n_docs": pa.list_(pa.int64()), "postings": pa.binary()}
INDEX_SCHEMA = "n_documents bigint, n_words bigint, documents binary, terms array<binary>, n_docs array<bigint>, postings binary"
SHARD_DOCUMENTS = 4096  # under 65,536, the rows that a posting can name
SHARD_BYTES = 16 << 20
#: Documents that are held as Python objects besides those of a shard.
READ_TOGETHER = 256
#: Queries that go through a shard together.
QUERY_BLOCK = 2048
#: Queries of one task, whose best documents it holds.
TASK_QUERIES = 16_384
BLOCK = {"queries": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "asked": pa.list_(pa.int32()),
         "words": pa.list_(pa.binary()), "weights": pa.list_(pa.float64())}
BLOCK_SCHEMA = "queries array<bigint>, sizes array<bigint>, asked array<int>, words array<binary>, weights array<double>"
#: Queries that are scored together. Words in more than one of ``FREQUENT`` documents are scored by a matrix product.
TOGETHER, FREQUENT = 64, 24
#: Estimates add up at most 65,536 single-precision products that aren't negative, and are off by less than this share.
MARGIN = 1 / 128
TOP = 10
K1, B = 1.2, 0.75


def terms(text: bytes | None) -> Counter:
    return Counter(TERM.findall((text or b"").lower()))


def build_shard(ids: list[int], texts: list[bytes | None]) -> pa.RecordBatch:
    """One row of ``INDEX_SCHEMA``: some documents, their terms in byte order, and the postings of one term after the other."""
    order = sorted(range(len(ids)), key=ids.__getitem__)
    number: dict[bytes, int] = {}
    term, count, sizes = [], [], []
    documents = np.empty(len(ids), DOCUMENT)
    documents["doc"] = [ids[k] for k in order]
    for row, k in enumerate(order):
        found = terms(texts[k])
        term += [number.setdefault(t, len(number)) for t in found]
        count += found.values()
        sizes.append(len(found))
        documents["length"][row] = found.total()
    names = sorted(number)
    place = np.empty(len(names), np.int64)
    place[[number[t] for t in names]] = np.arange(len(names))
    term = place[np.array(term, np.int64)]
    postings = np.empty(len(term), POSTING)
    postings["row"] = np.repeat(np.arange(len(ids)), sizes)
    postings["count"] = count
    postings = postings[np.argsort(term, kind="stable")]
    row = [len(ids), sum(count), documents.tobytes(), names, np.bincount(term, minlength=len(number)), postings.tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, INDEX.values(), strict=True)], names=list(INDEX))


def build_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index below ``folder`` and read it back.

    Null texts count as empty. Rows without an id are left out, as no result
    could name them. Rows with equal ids are scored one by one, and the best counts.
    """

    def run(batches):
        ids, texts, size = [], [], 0
        parts = (batch.slice(at, READ_TOGETHER) for batch in batches for at in range(0, batch.num_rows, READ_TOGETHER))
        for part in parts:
            for doc, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                ids.append(doc)
                texts.append(text)
                size += len(text or b"")
                if len(ids) == SHARD_DOCUMENTS or size > SHARD_BYTES:
                    yield build_shard(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield build_shard(ids, texts)

    rows = id_and_text(docs, id_col, text_col).where("doc_id is not null")
    rows.mapInArrow(run, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def pack_queries(batches):
    """Blocks of queries from rows ``(query, said)``: each distinct word and weight once, and their numbers for each query."""
    for batch in batches:
        for at in range(0, batch.num_rows, QUERY_BLOCK):
            part = batch.slice(at, QUERY_BLOCK)
            said = part.column("said")
            flat = said.flatten()
            number: dict[tuple[bytes, float], int] = {}
            pairs = zip(flat.field("term").to_pylist(), flat.field("weight").to_pylist(), strict=True)
            asked = [number.setdefault(p, len(number)) for p in pairs]
            row = [part.column("query").to_pylist(), pc.list_value_length(said).to_pylist(), asked,
                   [t for t, _ in number], [w for _, w in number]]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, BLOCK.values(), strict=True)], names=list(BLOCK))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all spans, one span after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Shard:
    """The documents of one row of ``INDEX_SCHEMA``, ready to be scored for many queries."""

    def __init__(self, row: dict, mean_length: float):
        documents = np.frombuffer(row["documents"].as_py(), DOCUMENT)
        postings = np.frombuffer(row["postings"].as_py(), POSTING)
        self.ids, self.terms = documents["doc"], row["terms"].values
        self.firsts = np.flatnonzero(np.diff(self.ids, prepend=self.ids[0] - 1))  # of rows with equal ids
        count, self.rows = postings["count"], postings["row"].copy()
        self.score = (K1 + 1) * count / (count + K1 * (1 - B + B * documents["length"][self.rows] / mean_length))
        # One more term, without postings, stands for the words that the shard lacks.
        self.sizes = np.append(row["n_docs"].values.to_numpy(), 0)
        self.starts = np.cumsum(self.sizes) - self.sizes
        frequent = np.flatnonzero(self.sizes > len(self.ids) / FREQUENT)
        self.column = np.full(len(self.sizes), -1)
        self.column[frequent] = np.arange(len(frequent))
        self.table = np.zeros((len(frequent), len(self.ids)), np.float32)
        taken = spans(self.starts[frequent], self.sizes[frequent])
        self.table[np.repeat(np.arange(len(frequent)), self.sizes[frequent]), self.rows[taken]] = self.score[taken]
        by_row = np.argsort(postings["row"], kind="stable")
        self.said, self.said_score = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)[by_row], self.score[by_row]
        self.n_said = np.bincount(self.rows, minlength=len(self.ids))
        self.said_at = np.cumsum(self.n_said) - self.n_said
        self.weight = np.zeros(len(self.sizes))

    def estimate(self, query: np.ndarray, term: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
        """The scores of all documents for ``n`` queries, right to ``MARGIN``: frequent words by a matrix product, others by their postings."""
        column = self.column[term]
        often = column >= 0
        width = len(self.table)
        asked = np.bincount(query[often] * width + column[often], weight[often], n * width).reshape(n, width)
        query, term, weight = query[~often], term[~often], weight[~often]
        sizes = self.sizes[term]
        taken = spans(self.starts[term], sizes)
        place = np.repeat(query * len(self.ids), sizes) + self.rows[taken]
        rest = np.bincount(place, self.score[taken] * np.repeat(weight, sizes), n * len(self.ids))
        return asked.astype(np.float32) @ self.table + rest.reshape(n, -1)

    def exact(self, rows: np.ndarray, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The scores of some documents for one query, added up in the order of the terms, so equal documents score the same anywhere."""
        np.add.at(self.weight, term, weight)
        sizes = self.n_said[rows]
        taken = spans(self.said_at[rows], sizes)
        scores = np.bincount(np.repeat(np.arange(len(rows)), sizes), self.weight[self.said[taken]] * self.said_score[taken], len(rows))
        self.weight[term] = 0
        return scores

    def search(self, block: dict, best: dict[int, list[tuple[float, int]]], k: int) -> None:
        """Merge this shard's documents into the ``k`` best of each query of a block (``BLOCK_SCHEMA``), as ``(-score, id)``.

        Only documents whose estimate could reach the ``k`` best so far are scored exactly.
        """
        places = pc.index_in(block["words"].values, value_set=self.terms).fill_null(len(self.terms)).to_numpy()
        asked, weights = block["asked"].values.to_numpy(), block["weights"].values.to_numpy()
        queries, sizes = block["queries"].as_py(), block["sizes"].values.to_numpy()
        ends = np.cumsum(sizes)
        for at in range(0, len(queries), TOGETHER):
            n = len(queries[at : at + TOGETHER])
            words = asked[ends[at] - sizes[at] : ends[at + n - 1]]
            term, weight = places[words], weights[words]
            scores = self.estimate(np.repeat(np.arange(n), sizes[at : at + n]), term, weight, n)
            held = [best.setdefault(q, []) for q in queries[at : at + n]]
            floor = np.array([-h[-1][0] if len(h) == k else 0.0 for h in held])
            short = np.flatnonzero(floor == 0)
            if len(self.firsts) > k and len(short):
                one_each = scores[short] if len(self.firsts) == len(self.ids) else np.maximum.reduceat(scores[short], self.firsts, axis=1)
                floor[short] = np.partition(one_each, -k, axis=1)[:, -k]
            hit, rows = np.nonzero((scores >= floor[:, None] * (1 - MARGIN)) & (scores > 0))
            cuts = np.searchsorted(hit, np.arange(n + 1))
            begins = ends[at : at + n] - sizes[at : at + n] - (ends[at] - sizes[at])
            for i in np.flatnonzero(np.diff(cuts)).tolist():
                mine, found = slice(begins[i], begins[i] + sizes[at + i]), rows[cuts[i] : cuts[i + 1]]
                merged: dict[int, float] = {}
                for score, doc in sorted(held[i] + best_documents(self.ids[found], self.exact(found, term[mine], weight[mine]), k)):
                    merged.setdefault(doc, score)
                held[i][:] = [(score, doc) for doc, score in merged.items()][:k]


def best_documents(ids: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[float, int]]:
    """The ``k`` best documents as ``(-score, id)``, best first; of equal scores the smaller ids.

    ``ids`` are sorted; of equal ones the best score counts. Documents without a score are left out.
    """
    firsts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
    if len(firsts) < len(ids):
        ids, scores = ids[firsts], np.maximum.reduceat(scores, firsts)
    found = np.flatnonzero(scores > 0)
    found = found[np.argsort(-scores[found], kind="stable")][:k]
    return list(zip((-scores[found]).tolist(), ids[found].tolist(), strict=True))


def search(index: DataFrame, queries: DataFrame, mean_length: float, k: int = TOP) -> DataFrame:
    """``(query, rank, doc_id, score)``: the ``k`` best documents for each query.

    ``queries`` has rows ``(query, term, weight)``. A query without terms in the
    index has no rows. Rows that repeat count once. Equal scores are ranked by id.
    """

    def answer(batches):
        best: dict[int, list[tuple[float, int]]] = {}
        number, shard = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                if row["shard"] != number:  # a shard's rows follow each other, one for each block
                    shard = None  # before the next takes up memory
                    number, shard = row["shard"], Shard(row, mean_length)
                shard.search(row, best, k)
        found = [(q, doc, -score) for q, held in best.items() for score, doc in held]
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
            names=["query", "doc_id", "score"])

    said = queries.repartition("query").distinct().groupBy("query").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("said"))  # the words of one text
    folder = run_folder(index.sparkSession, "search-queries")
    said.mapInArrow(pack_queries, BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")
    blocks = index.sparkSession.read.parquet(f"{folder}/blocks")
    n_queries = blocks.agg(F.sum(F.size("queries"))).first()[0] or 0
    blocks = blocks.coalesce(1 + n_queries // TASK_QUERIES)  # a shard is made ready once in each task
    shards = index.select(F.monotonically_increasing_id().alias("shard"), "documents", "terms", "n_docs", "postings")
    best = shards.crossJoin(blocks).mapInArrow(answer, "query bigint, doc_id bigint, score double")
    with rows_at_once(index.sparkSession, 1):  # each has a whole shard
        best.write.parquet(f"{folder}/found")
    best = index.sparkSession.read.parquet(f"{folder}/found")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = best.groupBy("query", "doc_id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "doc_id", "score")


def text_queries(docs: DataFrame, counts: DataFrame, n_docs: int) -> DataFrame:
    """Queries from whole texts: every distinct word of each with its BM25 weight, as ``(query, term, weight)``."""

    def start():
        def work(ids, texts):
            rows = [(doc, t) for doc, found in zip(ids, map(terms, texts), strict=True) for t in found]
            return zip(*rows, strict=True) if rows else [[], []]

        return work

    said = map_rows(id_and_text(docs), {"query": "bigint", "term": "binary"}, start)
    weight = F.log(1 + (n_docs - F.col("n_docs") + 0.5) / (F.col("n_docs") + 0.5))
    return said.join(counts, "term").select("query", "term", weight.alias("weight"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """For every hundredth document, the ten that rank first when its whole text is the query, among all documents."""
    docs, folder = spark.read.parquet(table_path(base, "documents")), run_folder(spark, "search")
    index = build_index(docs, folder)
    said = index.select(F.explode(F.arrays_zip("terms", "n_docs")).alias("said")).select("said.terms", "said.n_docs")
    counts = said.groupBy(F.col("terms").alias("term")).agg(F.sum("n_docs").alias("n_docs"))
    n_docs, n_words = index.agg(F.sum("n_documents"), F.sum("n_words")).first()
    mean_length = max(1.0, (n_words or 0) / max(1, n_docs or 0))
    asking = docs.where(F.col("doc_id") % 100 == 0)
    text_queries(asking, counts, n_docs or 0).write.parquet(f"{folder}/queries")
    return search(index, spark.read.parquet(f"{folder}/queries"), mean_length)
