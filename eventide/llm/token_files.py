"""Token ids of a corpus as Arrow files of equal-length sequences.

Each file is in Arrow's random-access (IPC file) format. Its record batches
hold two fixed-size-list columns, ``ids`` and ``mask``: a reader maps the file
and takes any sequence without copying or decoding. Ids take two bytes if the
vocabulary allows it, and masks one bit. Documents follow one
another in ascending id order, run across sequence ends, and only a file's last
sequence is padded, with mask 0. A second Arrow file beside it lists where each
document lies. Files are named by task attempt, and only those named in the
manifest count, so a repeated task leaves nothing half-written in the result.
"""

from __future__ import annotations

import itertools
import os
import string
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.batches import cuts_between, id_and_text, join_words, map_rows, slices, split_words
from eventide.session import run_folder
from eventide.sources.tables import table_path

SEQUENCE = 2048
BATCH_SEQUENCES = 64
#: Words whose ids a Python process remembers, in about 200 MB; beyond that it forgets all and starts anew.
CACHED_WORDS = 1_000_000
#: New words that are encoded as one text.
WORDS_TOGETHER = 64
#: ASCII marks that may follow a word's letters; an apostrophe can begin a contraction, so it isn't among them.
MARKS = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
WHITE_SPACE = b" \t\n\r\x0b\f"
WORD_CUTS = cuts_between((bytes(set(range(256)).difference(WHITE_SPACE)), WHITE_SPACE), (string.ascii_letters.encode(), MARKS))

DOCUMENT_PLACES = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64())])


class WordEncoder:
    """Encodes texts word by word, remembering each word's ids.

    The tokenizer must drop white space, never join what white space parts, and
    part letters from the ASCII marks behind them; the ids then equal those of
    encoding the whole text at once. Words end at white space and at such marks,
    and each distinct one is looked up once for many texts. New words without their
    marks are encoded many at a time, and told apart by the tokens that end a word.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.largest = max(vocabulary.values())
        self.ends_word = np.zeros(self.largest + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.cuts = WORD_CUTS.copy()
        for token in self.tokenizer.get_added_tokens_decoder().values():  # these stay whole, with the marks in them
            for before, after in itertools.pairwise(token.content.encode()):
                self.cuts[before << 8 | after] = False
        upper, lower = self.ids([b"A", b"a"])
        self.ignores_case = upper.tobytes() == lower.tobytes()

    def ids(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in found]

    def learn(self, new: set[bytes]) -> None:
        """Remember the ids of words not known yet."""
        letters, single, marked = set(), set(), []
        for word in new:
            core = word.rstrip(MARKS)
            if not (core.isalpha() or core.decode("utf-8", "replace").isalpha()):
                single.add(word)
                continue
            marks = word[len(core) :]
            if self.ignores_case and core.isascii():
                core = core.lower()
            if core != word:
                marked.append((word, core, marks))
                if marks not in self.known:
                    single.add(marks)
            if core not in self.known:
                letters.add(core)
        ordered = list(letters)
        groups = [ordered[at : at + WORDS_TOGETHER] for at in range(0, len(ordered), WORDS_TOGETHER)]
        for group, ids in zip(groups, self.ids([b" ".join(g) for g in groups]), strict=True):
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(group):  # some word is more than one to the tokenizer
                single.update(group)
                continue
            data, start = ids.tobytes(), 0
            for word, end in zip(group, (4 * ends).tolist(), strict=True):
                self.known[word] = data[start:end]
                start = end
        rest = list(single)
        self.known.update((word, ids.tobytes()) for word, ids in zip(rest, self.ids(rest), strict=True))
        self.known.update([(word, self.known[core] + self.known[marks]) for word, core, marks in marked])

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null texts have none."""
        words, first = split_words([b" " + (t or b"") for t in texts], self.cuts)
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        distinct = [w.lstrip() for w in words.dictionary.to_pylist()]
        self.learn(set(distinct).difference(self.known))
        ids, before = join_words(words, [self.known[w] for w in distinct])
        ends = before[first].tolist()
        return [ids[start:end].tobytes() for start, end in itertools.pairwise(ends)]


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> WordEncoder:
    """One encoder for each Python process, so that its next tasks know the words of earlier ones."""
    return WordEncoder(definition)


class SequenceFile:
    """Writes one stream of ids as batches of equal-length sequences."""

    def __init__(self, path: str, length: int, largest: int):
        self.length, self.held, self.size = length, [], 0
        self.kind = np.min_scalar_type(max(largest, 256))  # two bytes, or four for ids from 65,536
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(self.kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        place, name = fs.FileSystem.from_uri(path)
        self.sink = place.open_output_stream(name)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.size += len(ids) // 4
        full = BATCH_SEQUENCES * self.length
        if self.size >= full:
            stream = np.frombuffer(b"".join(self.held), "<u4")
            whole = len(stream) // full * full
            for at in range(0, whole, full):
                self.write(stream[at : at + full], full)
            self.held, self.size = [stream[whole:].tobytes()], len(stream) - whole

    def write(self, ids: np.ndarray, used: int) -> None:
        mask = np.arange(len(ids)) < used
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids.astype(self.kind), mask)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.size:
            rest = np.frombuffer(b"".join(self.held), "<u4")
            padded = np.zeros(-(-len(rest) // self.length) * self.length, np.uint32)
            padded[: len(rest)] = rest
            self.write(padded, len(rest))
        self.writer.close()
        self.sink.close()


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int, length: int = SEQUENCE,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, end it with ``end_id``, and write the ids in ascending id order below ``folder``.

    ``definition`` is the tokenizer's JSON. Returns the manifest, stored as
    ``folder/manifest``: one row for each file with its place in the order, its
    path, its number of tokens and ``start``, the tokens of all files before it.
    Null texts count as empty and still get ``end_id``; rows with equal ids
    follow one another; an empty table gives no files.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(definition)  # one vocabulary, a few MB whatever the input

    def write(batches):
        encoder, out, places, total = None, None, [], 0
        task = TaskContext.get()
        path = f"{folder}/ids/{task.partitionId():06d}-{task.taskAttemptId()}"
        for batch in batches:
            for part in slices(batch):
                ids, texts = (c.to_pylist() for c in part.columns)
                if out is None:
                    store, name = fs.FileSystem.from_uri(folder)
                    store.create_dir(f"{name}/ids", recursive=True)
                    encoder = shared_encoder(tokenizer.value)
                    out = SequenceFile(f"{path}.arrow", length, max(encoder.largest, end_id))
                    where = store.open_output_stream(f"{name}/ids/{path.rpartition('/')[2]}.docs.arrow")
                    listing = pa.ipc.new_file(where, DOCUMENT_PLACES)
                for doc, tokens in zip(ids, encoder.encode(texts), strict=True):
                    tokens += np.uint32(end_id).astype("<u4").tobytes()
                    out.add(tokens)
                    places.append((doc, total, len(tokens) // 4))
                    total += len(tokens) // 4
                listing.write_batch(pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in zip(*places, strict=True)], schema=DOCUMENT_PLACES))
                places = []
        if out is not None:
            out.close()
            listing.close()
            where.close()
            yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "path": [path], "n_tokens": [total]})

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "part bigint, path string, n_tokens bigint").write.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    files = spark.read.parquet(f"{folder}/files")
    files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def open_arrow(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open an Arrow file; a local one is mapped, so its sequences aren't copied."""
    store, name = fs.FileSystem.from_uri(path)
    local = isinstance(store, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(name) if local else store.open_input_file(name))


def read_documents(path: str):
    """Yield ``(doc_id, first, ids)`` for the documents of one file, in order; holds one batch and one document."""
    tokens, places = open_arrow(f"{path}.arrow"), open_arrow(f"{path}.docs.arrow")
    held, at, following = np.zeros(0, np.uint32), 0, 0
    for k in range(places.num_record_batches):
        for doc, first, n in zip(*(c.to_pylist() for c in places.get_batch(k).columns), strict=True):
            parts = [held[first - at : first - at + n]]
            while sum(map(len, parts)) < n:
                batch = tokens.get_batch(following)
                at, following = at + len(held), following + 1
                used = batch.column("mask").flatten().true_count
                held = batch.column("ids").flatten().to_numpy()[:used]
                parts.append(held[: n - sum(map(len, parts))])
            yield doc, first, np.concatenate(parts)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read back from the files of a manifest."""

    def start():
        def work(paths, starts):
            rows = [(doc, begin + first, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for path, begin in zip(paths, starts, strict=True) for doc, first, ids in read_documents(path)]
            return zip(*rows, strict=True) if rows else [[], [], [], []]

        return work

    columns = {"doc_id": "bigint", "start": "bigint", "n_tokens": "bigint", "ids_crc32": "bigint"}
    spread = manifest.select("path", "start").repartition(max(1, manifest.count()))
    return map_rows(spread, columns, start, rows=1)


def token_files(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token sequences and return each one's place, length and checksum as read back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    docs = spark.read.parquet(table_path(base, "documents"))
    return read_token_files(write_token_files(docs, definition, run_folder(spark, "token-files"), end_id=1))
