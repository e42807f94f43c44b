"""Keep or drop documents by the share of their text that is content.

The lines of a text are labelled content or boilerplate as one sequence: a
linear-chain conditional random field scores each line's features and each
step between labels, and Viterbi decoding finds the best labelling of the
whole text. The field is trained on labelled documents, whose lines take the
document's quality as their label.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import id_and_text, map_rows
from eventide.sources.tables import table_path

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
LETTERS = bytes(c for c in range(256) if c >= 128 or chr(c).isalpha())
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
CONTINUED = bytes(range(0x80, 0xC0))  # bytes that go on with a code point begun before
N_FEATURES = 8
#: Labelled documents that the field is fitted on at most.
TRAIN_DOCUMENTS = 1500
#: Lines of one training sequence; longer texts are cut into several.
TRAIN_LINES = 24
MIN_CONTENT_SHARE = 0.3


def line_features(line: bytes, repeated: bool) -> tuple[float, ...]:
    """Features of one line that has a word, each from 0 to 1."""
    n = len(line)
    less = lambda gone: (n - len(line.translate(None, gone))) / n
    words = line.count(b" ") + 1
    return (1.0, min(1.0, 8 * less(SYMBOLS)), less(UPPER), less(DIGITS), 1.0 - less(LETTERS + SPACE),
            float(words < 4), float(line.rstrip(SPACE)[-1:] in (b".", b"?", b"!", b":")), float(repeated))


def text_lines(text: bytes) -> tuple[list[bytes], list[bool]]:
    """Lines that have a word, and whether each equals an earlier one."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    if len(set(lines)) == len(lines):
        return lines, [False] * len(lines)
    seen: set[bytes] = set()
    repeated = []
    for x in lines:
        repeated.append(x in seen)
        seen.add(x)
    return lines, repeated


def fit_field(features: list[np.ndarray], labels: list[np.ndarray], steps: int = 120, rate: float = 0.1,
              penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights of a two-label chain field by gradient ascent on the exact log-likelihood.

    Returns the weights for label 1 against label 0, and the 2 x 2 step
    scores. Without training sequences all are 0.
    """
    if not features:
        return np.zeros(N_FEATURES), np.zeros((2, 2))
    n, longest = len(features), max(map(len, features))
    x, y, on = np.zeros((n, longest, N_FEATURES)), np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (f, lab) in enumerate(zip(features, labels, strict=True)):
        x[i, : len(f)], y[i, : len(f)], on[i, : len(f)] = f, lab, True
    weights, moves = np.zeros(N_FEATURES), np.zeros((2, 2))
    size = on.sum()
    moved = np.zeros((2, 2))
    np.add.at(moved, (y[:, :-1][on[:, 1:]], y[:, 1:][on[:, 1:]]), 1.0)
    memory = np.zeros(N_FEATURES + 4)
    for _ in range(steps):
        score = np.stack([np.zeros((n, longest)), x @ weights], -1)
        ahead, back = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + score[:, t]
            ahead[:, t] = np.where(on[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (score[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(on[:, t + 1, None], step, 0.0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead[..., 1] + back[..., 1] - total[:, None]) * on
        pair = np.exp(ahead[:, :-1, :, None] + moves + (score[:, 1:] + back[:, 1:])[:, :, None, :]
                      - total[:, None, None, None]) * on[:, 1:, None, None]
        grad = np.concatenate([np.einsum("nt,ntf->f", (y - chance) * on, x), (moved - pair.sum((0, 1))).ravel()]) / size
        grad -= penalty * np.concatenate([weights, moves.ravel()])
        memory += grad**2
        move = rate * grad / np.sqrt(memory + 1e-12)
        weights, moves = weights + move[:N_FEATURES], moves + move[N_FEATURES:].reshape(2, 2)
    return weights, moves


def decode(scores: list[float], moves: list[list[float]]) -> list[int]:
    """Viterbi: the best sequence of labels 0 and 1, given each place's score for label 1. Ties go to label 0."""
    (stay0, to1), (to0, stay1) = moves
    best0, best1, came = 0.0, scores[0], []
    for s in scores[1:]:
        from0, from1 = best1 + to0 > best0 + stay0, best1 + stay1 > best0 + to1
        came.append((from0, from1))
        best0, best1 = (best1 + to0 if from0 else best0 + stay0), (best1 + stay1 if from1 else best0 + to1) + s
    labels = [int(best1 > best0)]
    for step in reversed(came):
        labels.append(int(step[labels[-1]]))
    return labels[::-1]


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = reach = 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            total += i + width - max(i, reach)
            reach = i + width
    return total


def judge(text: bytes | None, weights: list[float], moves: list[list[float]], least: float) -> tuple:
    """``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, content_share)`` of a text."""
    text = text or b""
    words = text.split()
    lines, repeated = text_lines(text)
    again = repeated_words(words)
    failed = len(words) < 10 or 100 * again > 20 * len(words)
    share = 0.0
    if lines:
        scores = [sum(w * f for w, f in zip(weights, line_features(x, r), strict=True))
                  for x, r in zip(lines, repeated, strict=True)]
        share = sum(len(x) for x, bad in zip(lines, decode(scores, moves), strict=True) if not bad) / sum(map(len, lines))
    return (len(words), len(text.translate(None, SPACE + CONTINUED)), len(text) - len(text.translate(None, SYMBOLS)),
            sum(repeated), again, failed, not failed and share >= least, share)


def train_on_labels(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field on at most ``limit`` labelled documents, picked by a hash of their ids.

    Rows without an id, a text or a quality are left out.
    """
    picked = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(limit)
    rows = id_and_text(docs).join(F.broadcast(picked), "doc_id").where("text is not null").collect()  # at most limit ids
    features, marks = [], []
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        lines, repeated = text_lines(bytes(row["text"]))
        f = [line_features(x, r) for x, r in zip(lines, repeated, strict=True)]
        for at in range(0, len(f), TRAIN_LINES):
            features.append(np.array(f[at : at + TRAIN_LINES]))
            marks.append(np.full(len(features[-1]), int(row["quality"] == 0)))
    return fit_field(features, marks)


COLUMNS = {"doc_id": "bigint", "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
           "n_repeat_words": "bigint", "base_failed": "boolean", "kept": "boolean", "content_share": "double"}


def apply_line_rules(docs: DataFrame, field: tuple[np.ndarray, np.ndarray], min_content_share: float = MIN_CONTENT_SHARE,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for every whole text, one row for each input row.

    A text fails the base rules with fewer than 10 words, or with over 20 % of
    its words in repeated five-word windows; otherwise it is kept if at least
    ``min_content_share`` of the bytes in its lines are labelled content. Null
    and empty texts have no words and fail. Other columns are ignored.
    """
    weights, moves = field[0].tolist(), field[1].tolist()

    def start():
        return lambda ids, texts: [ids, *zip(*(judge(t, weights, moves, min_content_share) for t in texts), strict=True)]

    return map_rows(id_and_text(docs, id_col, text_col), COLUMNS, start)


def line_quality(spark: SparkSession, base: str) -> DataFrame:
    """Line-based quality counts and the keep verdict of every document."""
    docs = spark.read.parquet(table_path(base, "documents"))
    return apply_line_rules(docs, train_on_labels(docs, spark.read.parquet(table_path(base, "labels"))))
