"""Run a Python function over Arrow batches, a few hundred rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
    "array<array<int>>": pa.list_(pa.list_(pa.int32())),
}

#: Enough text for most of its words to occur more than once, and little beside a process's other memory.
SLICE_BYTES = 4_000_000


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id bigint, text binary)``: whole texts as UTF-8, and no other column, so names can't clash."""
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of ``size`` bytes on average, or of one row if rows are larger."""
    rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def cuts_between(*pairs: tuple[bytes, bytes]) -> np.ndarray:
    """For ``split_words``: a word ends where a byte of a pair's first set comes before one of its second."""
    cuts = np.zeros((256, 256), bool)
    for before, after in pairs:
        cuts[np.ix_(list(before), list(after))] = True
    return cuts.ravel()


def split_words(texts: list[str] | list[bytes], cuts: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, none of them empty, and how many come before each text and in all.

    Words keep all bytes, white space too; equal ones share an entry of the dictionary.
    """
    joined = pa.array(texts)
    bounds = np.frombuffer(joined.buffers()[1], np.int32, len(texts) + 1)
    data = np.frombuffer(joined.buffers()[2], np.uint8, bounds[-1])
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
    begins[bounds] = True
    offsets = np.flatnonzero(begins).astype(np.int32)
    words = pa.Array.from_buffers(joined.type, len(offsets) - 1, [None, pa.py_buffer(offsets), joined.buffers()[2]])
    return words.dictionary_encode(), np.searchsorted(offsets, bounds)


def join_words(words: pa.DictionaryArray, ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit ids of all words in a row, given those of each dictionary entry, and how many come before each word and in all."""
    found = pa.array(ids, pa.large_binary()).take(words.indices)
    ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1) // 4
    return np.frombuffer(found.buffers()[2] or b"", "<u4", ends[-1]), ends


#: What tasks of this Python process left for later ones, and the keys that the present task asked for.
_kept: dict[Hashable, object] = {}
_asked: set[Hashable] = set()


def kept_between_tasks(key: Hashable, make: Callable):
    """What ``make()`` returns, or returned to an earlier task of this process.

    Call it within ``start``. It goes as soon as a task begins that doesn't ask
    for it, so later steps don't carry its memory along.
    """
    _asked.add(key)
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def begin(start: Callable) -> Callable:
    """``start()``, and an end to what earlier tasks kept and this one doesn't use."""
    _asked.clear()
    work = start()
    for key in _kept.keys() - _asked:
        del _kept[key]
    return work


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Queries that run inside hand at most ``rows`` rows to Python at once; for rows of many megabytes."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def release_memory() -> None:
    """Give free memory back to the system, both Arrow's and that of numpy's arrays; else it adds up over tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_rows(df: DataFrame, columns: dict[str, str], start: Callable, rows: int = 256, size: int | None = None) -> DataFrame:
    """Map ``df`` to rows of ``columns`` (name to Spark type).

    ``start()`` runs once in each task and returns a function that takes the
    input columns as lists of at most ``rows`` values, or of about ``size``
    bytes if given, and returns the output columns as lists. Only one slice is
    held in Python objects at a time. With ``size``, output goes on in batches
    of about that size too, and free memory goes back after each input batch.
    """
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in columns.items()])

    def run(batches):
        work = begin(start)
        for batch in batches:
            for part in slices(batch, size) if size else (batch.slice(at, rows) for at in range(0, batch.num_rows, rows)):
                out = work(*[c.to_pylist() for c in part.columns])
                done = pa.RecordBatch.from_arrays(
                    [pa.array(values, type=field.type) for values, field in zip(out, schema, strict=True)], schema=schema
                )
                if size:
                    yield from slices(done, size)
                else:
                    yield done
            if size:
                out = done = None
                release_memory()

    return df.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))


def keep_rows(df: DataFrame, column: str, start: Callable, rows: int = 256) -> DataFrame:
    """Rows of ``df``, with all their columns, for which the function that ``start()`` returns says so.

    It gets the values of ``column`` as a list, strings as UTF-8, and returns as many booleans.
    """

    def run(batches):
        work = begin(start)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                yield part.filter(pa.array(work(part.column(column).cast(pa.binary()).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)
