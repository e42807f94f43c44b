"""The best ways to cut texts into the pieces of a SentencePiece vocabulary, and back.

All cuts of a string form a lattice whose edges are pieces. A forward Viterbi
pass gives the best score of every prefix. These are exact estimates for an A*
search that runs backward from the end, so it takes up whole cuts in the order
of their scores and stops at the N-th.

No piece goes on past the end of a word, so a text's lattice is a chain of word
lattices. Each word is searched once and remembered; the N best cuts of a text
differ from its best in at most N - 1 words, those whose second-best cut costs
the least.
"""

from __future__ import annotations

import heapq
import itertools
import math
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import cuts_between, id_and_text, join_words, kept_between_tasks, map_rows, split_words
from eventide.sources.tables import table_path

SPACE = "▁"  # stands for a space within pieces
WORD_CUTS = cuts_between((bytes(set(range(256)) - {32}), b" "))
N_BEST = 3
#: Words that a Python process remembers, about 400 bytes each.
CACHED_WORDS = 300_000
#: Bytes of text that are encoded together; more takes no less time, but memory.
TEXT_AT_ONCE = 2_000_000
#: Longer words are searched one by one.
LONG_WORD = 32
#: Words that are searched side by side, in about 3 MB.
WORDS_TOGETHER = 2048

NO_PIECE = (-math.inf, b"")


class PieceLattice:
    """Searches the lattices of one vocabulary, given as the bytes of a ``.model`` file.

    A merge-based vocabulary lists its pieces by falling frequency, so the
    piece of rank r gets the log-probability of Zipf's law, -ln(r * H). Characters
    without a piece of their own are spelled in byte pieces, which come last.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        total = sum(1 / r for r in range(1, size + 1))
        self.piece: dict[str, tuple[float, bytes]] = {}  # and beginnings of pieces, with a score of -inf
        self.spelled: list[bytes] = [b""] * size
        self.byte: dict[int, int] = {}
        for i in range(size):
            name = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte[int(name[1:-1], 16)] = i
                self.spelled[i] = bytes([int(name[1:-1], 16)])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i)):
                text = name.replace(SPACE, " ")
                self.piece[text] = (-math.log((len(self.piece) + 1) * total), i.to_bytes(4, "little"))
                self.spelled[i] = text.encode()
        for text in list(self.piece):
            for k in range(1, len(text)):
                self.piece.setdefault(text[:k], NO_PIECE)
        self.byte_score = -math.log(size * total) - 1
        # The same pieces as a tree over the characters of longer pieces: node after each character (0: none), and score and id of the piece there.
        letters = sorted({c for text in self.piece if len(text) > 1 for c in text})
        codes = [ord(c) for c in letters]
        self.letter = np.zeros(0x110000, np.uint16)  # a character's place among them, from 1
        self.letter[codes] = np.arange(1, len(codes) + 1)
        self.alone = np.ones(0x110000, bool)  # characters whose own edge isn't in the tree
        self.alone[[ord(c) for c in letters if self.piece[c][1]]] = False
        nodes = {text: n for n, text in enumerate((t for t in self.piece if len(t) > 1 or self.letter[ord(t)]), 2)}
        self.after = np.zeros((len(nodes) + 2, len(letters) + 1), np.int32)
        self.node_score, self.node_id = np.full(len(nodes) + 2, -math.inf), np.zeros(len(nodes) + 2, np.int32)
        for text, n in nodes.items():
            self.after[nodes[text[:-1]] if len(text) > 1 else 1, self.letter[ord(text[-1])]] = n
            score, piece = self.piece[text]
            if piece:
                self.node_score[n], self.node_id[n] = score, int.from_bytes(piece, "little")
        self.plain = re.compile(f"(?s:.{{1,{LONG_WORD}}})")
        self.spelling = pa.array(self.spelled, pa.large_binary())
        self.known: dict[str, tuple[float, bytes, float]] = {}

    def spell(self, character: str) -> tuple[float, bytes]:
        """A character without a piece of its own, as byte pieces."""
        spelled = character.encode("utf-8", "replace")
        return self.byte_score * len(spelled), b"".join(self.byte[b].to_bytes(4, "little") for b in spelled)

    def own_edge(self, character: str) -> tuple[float, bytes]:
        """Score and ids of a single character."""
        found = self.piece.get(character, NO_PIECE)
        return self.spell(character) if found is NO_PIECE else found

    def pieces_from(self, word: str, start: int) -> list[tuple[int, float, bytes]]:
        """The lattice's edges that leave one position: end, score and ids."""
        out = []
        for end in range(start + 1, len(word) + 1):
            found = self.piece.get(word[start:end])
            if end == start + 1 and (found is None or found is NO_PIECE):
                out.append((end, *self.spell(word[start])))
            if found is None:
                break
            if found is not NO_PIECE:
                out.append((end, *found))
        return out

    def forward(self, word: str) -> tuple[list[float], list[float], list]:
        """Viterbi: the best and second-best score of each prefix, and start and ids of its best cut's last piece."""
        size, piece = len(word), self.piece
        first, second, last = [-math.inf] * (size + 1), [-math.inf] * (size + 1), [None] * (size + 1)
        first[0] = 0.0
        for start in range(size):
            best, next_best = first[start], second[start]
            for end in range(start + 1, size + 1):
                found = piece.get(word[start:end])
                if end == start + 1 and (found is None or found is NO_PIECE):
                    edge = self.spell(word[start])
                elif found is None:
                    break
                else:
                    edge = found
                total = best + edge[0]
                if total > first[end]:
                    second[end] = max(first[end], next_best + edge[0])
                    first[end], last[end] = total, (start, edge[1])
                elif total > second[end]:
                    second[end] = total
                if found is None:
                    break
        return first, second, last

    def best_cuts(self, word: str, n: int) -> list[tuple[float, bytes]]:
        """The ``n`` best cuts of a word, best first: score and ids; equal scores in the order of the search."""
        ahead = self.forward(word)[0]
        into: list[list[tuple[int, float, bytes]]] = [[] for _ in ahead]
        for start in range(len(word)):
            for end, score, piece in self.pieces_from(word, start):
                into[end].append((start, score, piece))
        found, order = [], 0
        held = [(-ahead[-1], 0, len(word), 0.0, b"")]
        while held and len(found) < n:
            _, _, at, behind, ids = heapq.heappop(held)
            if not at:
                found.append((behind, ids))
                continue
            for start, score, piece in into[at]:
                order += 1
                heapq.heappush(held, (-(ahead[start] + score + behind), order, start, score + behind, piece + ids))
        return found

    def best_cut(self, word: str) -> tuple[float, bytes, float]:
        """Score and ids of a word's best cut, and what the second best costs more."""
        first, second, last = self.forward(word)
        ids, at = [], len(word)
        while at:
            at, piece = last[at]
            ids.append(piece)
        return first[-1], b"".join(reversed(ids)), first[-1] - second[-1]

    def best_cuts_of_many(self, words: list[str]) -> list[tuple[float, bytes, float]]:
        """``best_cut`` of each of many words, searched side by side; in no more steps than the longest needs."""
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        sizes = np.array([len(words[i]) for i in order])
        longest, n = int(sizes[0]), len(words)
        codes = np.frombuffer("".join([words[i].ljust(longest, "\0") for i in order]).encode("utf-32-le"), "<u4").reshape(n, longest).T.copy()
        chars, alone = self.letter[codes], self.alone[codes]
        singles = np.unique(codes[alone])
        edges = [self.own_edge(chr(c)) for c in singles.tolist()]
        edge_score = np.array([score for score, _ in edges])
        first, second = np.full((longest + 1, n), -math.inf), np.full((longest + 1, n), -math.inf)
        start_of, id_of = np.zeros((longest + 1, n), np.int32), np.zeros((longest + 1, n), np.int32)
        first[0] = 0.0
        reach = np.searchsorted(-sizes, -np.arange(longest + 1), side="right")  # how many words have so many characters

        def extend(start, end, row, score, piece):
            total, other, best = first[start, row] + score, second[start, row] + score, first[end, row]
            better = total > best
            second[end, row] = np.where(better, np.maximum(best, other), np.maximum(second[end, row], total))
            changed = row[better]
            first[end, changed], start_of[end, changed], id_of[end, changed] = total[better], start, piece[better]

        for start in range(longest):
            row = np.arange(reach[start + 1])
            single = np.flatnonzero(alone[start, : len(row)])
            if len(single):
                edge = np.searchsorted(singles, codes[start, single])
                extend(start, start + 1, single, edge_score[edge], -1 - edge)
            node = np.ones(len(row), np.int32)
            for end in range(start + 1, longest + 1):
                row, node = row[: (fit := np.searchsorted(row, reach[end]))], node[:fit]
                node = self.after[node, chars[end - 1, row]]
                go_on = np.flatnonzero(node)
                if not len(go_on):
                    break
                row, node = row[go_on], node[go_on]
                extend(start, end, row, self.node_score[node], self.node_id[node])
        ids, at, column = np.zeros((n, longest), "<i4"), sizes.copy(), np.full(n, longest)
        row = np.arange(n)
        while len(row):
            column[row] -= 1
            ids[row, column[row]] = id_of[at[row], row]
            at[row] = start_of[at[row], row]
            row = row[at[row] > 0]
        row = np.arange(n)
        scores = first[sizes, row]
        gaps = scores - second[sizes, row]
        flat, width = ids.tobytes(), 4 * longest
        out: list = [None] * n
        for k, (i, score, begin, gap) in enumerate(zip(order, scores.tolist(), column.tolist(), gaps.tolist(), strict=True)):
            out[i] = score, flat[k * width + 4 * begin : (k + 1) * width], gap
        for k in np.flatnonzero((ids < 0).any(axis=1)).tolist():
            score, _, gap = out[order[k]]
            found = [edges[-1 - i][1] if i < 0 else i.to_bytes(4, "little") for i in ids[k, column[k] :].tolist()]
            out[order[k]] = score, b"".join(found), gap
        return out

    def learn(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray, list[tuple[float, bytes, float]]]:
        """The words of some texts as ``split_words`` gives them, and the best cut of each distinct one; new ones are searched together."""
        words, first = split_words([" " + t for t in texts], WORD_CUTS)
        distinct, known = words.dictionary.to_pylist(), self.known
        if len(known) > CACHED_WORDS:
            for w in list(itertools.islice(known, CACHED_WORDS // 4)):  # the oldest
                del known[w]
        found = list(map(known.get, distinct))
        missing = [i for i, cut in enumerate(found) if cut is None]
        new = sorted([distinct[i] for i in missing], key=len)
        plain = list(filter(self.plain.fullmatch, new))
        for at in range(0, len(plain), WORDS_TOGETHER):
            some = plain[at : at + WORDS_TOGETHER]
            known.update(zip(some, self.best_cuts_of_many(some), strict=True))
        for w in new[len(plain) :]:
            known[w] = self.best_cut(w)
        for i in missing:
            found[i] = known[distinct[i]]
        return words, first, found

    def encode_many(self, texts: list[str], n: int) -> list[list[tuple[float, np.ndarray]]]:
        """The ``n`` best cuts of each text, fewer if it has fewer: score and ids, best first."""
        words, first, best = self.learn(texts)
        scores, pieces, gaps = zip(*best, strict=True)
        ids, before = join_words(words, pieces)
        ids, word = ids.view("<i4"), words.indices.to_numpy()
        scores, gaps = np.array(scores)[word], np.array(gaps)[word]
        searched: dict[int, list[tuple[float, bytes]]] = {}
        out = []
        for start, end in itertools.pairwise(first.tolist()):
            total = math.fsum(scores[start:end].tolist())
            choices: list[tuple[float, dict[int, bytes]]] = [(0.0, {})]
            for k in (start + first_smallest(gaps[start:end], n - 1)).tolist():
                if gaps[k] < math.inf:
                    w = int(word[k])
                    if w not in searched:
                        searched[w] = self.best_cuts(words.dictionary[w].as_py(), n)
                    cuts = searched[w]
                    more = [(cost + cuts[0][0] - score, changed | {k: other}) for cost, changed in choices for score, other in cuts[1:]]
                    choices = heapq.nsmallest(n, choices + more, key=lambda c: c[0])
            found = []
            for cost, changed in choices:
                parts, at = [], start
                for k in sorted(changed):
                    parts += [ids[before[at] : before[k]], np.frombuffer(changed[k], "<i4")]
                    at = k + 1
                found.append((total - cost, np.concatenate([*parts, ids[before[at] : before[end]]])))
            out.append(found)
        return out

    def encode(self, text: str, n: int) -> list[tuple[float, np.ndarray]]:
        """``encode_many`` of one text."""
        return self.encode_many([text], n)[0]

    def decode(self, ids) -> str:
        """The text that ids spell, without the space that encoding puts before it."""
        return self.decode_many([ids])[0]

    def decode_many(self, ids: list) -> list[str]:
        """``decode`` of each of many sequences."""
        found = self.spelling.take(pa.array(np.concatenate([np.asarray(x, np.int32) for x in ids])))
        ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)[np.cumsum([0, *map(len, ids)])]
        spelled = memoryview(found.buffers()[2] or b"")
        return [str(spelled[start:end][1:], "utf-8", "replace") for start, end in itertools.pairwise(ends.tolist())]


def first_smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` smallest values in rising order, the first of equal ones first."""
    if 0 < n < len(values):
        few = np.flatnonzero(values <= np.partition(values, n - 1)[n - 1])
        return few[np.argsort(values[few], kind="stable")][:n]
    return np.argsort(values, kind="stable")[:n]


def shared_lattice(model: bytes) -> PieceLattice:
    """One lattice, with the words it knows, for tasks that follow each other in a Python process."""
    return kept_between_tasks(model, lambda: PieceLattice(model))


COLUMNS = {"doc_id": "bigint", "n_tokens": "bigint", "ids": "array<int>", "score": "double",
           "others": "array<array<int>>", "other_scores": "array<double>", "intact": "boolean"}


def encode_pieces(docs: DataFrame, model: bytes, n_best: int = N_BEST, id_col: str = "doc_id", text_col: str = "text",
                  position_col: str | None = None) -> DataFrame:
    """The ``n_best`` best cuts of every whole text, one row for each input row.

    ``ids`` is the best cut, ``others`` has the next ones, and ``intact`` says
    that the best one decodes to the text. Null texts count as empty, whose only
    cut is a lone space. With ``position_col``, rows are sorted by that column
    and have it as ``position``; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one vocabulary, under 1 MB

    def start():
        lattice = shared_lattice(shared.value)

        def work(ids, texts, *positions):
            texts = [(t or b"").decode("utf-8", "replace") for t in texts]
            cuts = lattice.encode_many(texts, n_best)
            back = lattice.decode_many([c[0][1] for c in cuts])
            return [ids, [len(c[0][1]) for c in cuts], [c[0][1] for c in cuts], [c[0][0] for c in cuts],
                    [[x[1] for x in c[1:]] for c in cuts], [[x[0] for x in c[1:]] for c in cuts],
                    [b == t for b, t in zip(back, texts, strict=True)], *positions]

        return work

    if position_col is None:
        return map_rows(id_and_text(docs, id_col, text_col), COLUMNS, start, size=TEXT_AT_ONCE)
    placed = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"), F.col(position_col).cast("bigint").alias("position"))
    return map_rows(placed.orderBy("position"), COLUMNS | {"position": "bigint"}, start, size=TEXT_AT_ONCE)


def decode_pieces(encoded: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """``(doc_id, text)`` from ids; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def start():
        lattice = shared_lattice(shared.value)
        return lambda docs, ids: [docs, [None if x is None else lattice.decode(x) for x in ids]]

    return map_rows(encoded.select("doc_id", F.col(ids_col)), {"doc_id": "bigint", "text": "string"}, start)


def read_model(tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def piece_encoding(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The three best piece sequences of every document."""
    return encode_pieces(spark.read.parquet(table_path(base, "documents")), read_model(tokenizer_dir))
