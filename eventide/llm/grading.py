"""Grade documents by ordinal regression on hashed text.

A cumulative-link model: one weight per hashed token, shared by all grades, and
ordered thresholds between neighbouring grades. A text's score is the sum of
its distinct tokens' weights; the chance that its grade lies above a threshold
is the logistic function of score minus threshold. That gives an expected
grade and, for selection, the chance of reaching a given grade.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import id_and_text, keep_rows, map_rows
from eventide.sources.tables import table_path

BUCKETS = 1 << 18
#: Words, or runs of symbols.
TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Lengths of the word beginnings that count as tokens too, so that inflected and compound forms share weights.
BEGINNINGS = (3, 5, 7)
STUTTER = "= ="
#: Labelled documents that the model is fitted on at most.
TRAIN_DOCUMENTS = 6_000
#: Training documents that must hold a bucket's tokens, so rare words get no weight of their own.
MIN_DOCUMENTS = 20
MIN_CHANCE = 0.5
CACHED_WORDS = 200_000


def words(text: bytes | None) -> set[str]:
    """Distinct words and symbol runs in lower case; STUTTER is among them if a word stands three times in a row."""
    found = TOKEN.findall((text or b"").decode("utf-8", "replace").lower())
    stutter = any(a == b == c for a, b, c in zip(found, found[1:], found[2:], strict=False))
    return {*found, STUTTER} if stutter else set(found)


def buckets(word: str) -> set[int]:
    """Hash buckets of a word and its beginnings."""
    parts = [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]
    return {zlib.crc32(p.encode("utf-8", "replace")) % BUCKETS for p in parts}


def chance_above(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each score, the chance that the grade lies above each threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds - np.asarray(score)[:, None], -40, 40)))


@dataclass
class GradeModel:
    """``weights`` by bucket, and the thresholds below grade 1, 2 and so on."""

    weights: dict[int, float]
    thresholds: list[float]


def fit(texts: Iterable[bytes | None], grades: Iterable[int], n_grades: int, steps: int = 300,
        lasso: float = 5e-3) -> GradeModel:
    """Maximum likelihood with an L1 penalty on the weights, by accelerated proximal gradient.

    Without training texts all weights are 0 and the thresholds lie at 0.
    """
    held = [np.sort(np.fromiter(set().union(*map(buckets, words(text))), np.int32)) for text in texts]
    y = np.array(list(grades), int)
    if not len(y):
        return GradeModel({}, [0.0] * (n_grades - 1))
    flat = np.concatenate(held)
    row_of = np.repeat(np.arange(len(held), dtype=np.int32), [len(r) for r in held])
    common = np.flatnonzero(np.bincount(flat, minlength=BUCKETS) >= min(MIN_DOCUMENTS, len(y)))
    place = np.full(BUCKETS, -1, np.int32)
    place[common] = np.arange(len(common))
    used = place[flat] >= 0
    column, row_of = place[flat[used]], row_of[used]
    del held, flat, used
    share = np.bincount(column, minlength=len(common)) / len(y)
    scale = 1 / np.sqrt(np.maximum(share, 1e-9))  # rare tokens count more, so that all learn at one rate

    # Thresholds begin where the grades' shares put them, and are the first one plus positive gaps.
    above = np.clip([(y > k).mean() for k in range(n_grades - 1)], 0.01, 0.99)
    first = -np.log(above / (1 - above))
    cuts = np.concatenate([first[:1], np.log(np.maximum(np.diff(first), 0.05))])
    weights = np.zeros(len(common))
    ahead_w, ahead_c, speed = weights.copy(), cuts.copy(), 1.0
    widest = np.bincount(row_of, weights=(scale**2)[column], minlength=len(y)).mean() if len(column) else 1.0
    rate = 4.0 / (1.0 + widest) * 4

    def gradient(w, c):
        theta = np.cumsum(np.concatenate([c[:1], np.exp(c[1:])]))
        score = np.bincount(row_of, weights=(w * scale)[column], minlength=len(y))
        over = np.concatenate([np.ones((len(y), 1)), chance_above(score, theta), np.zeros((len(y), 1))], 1)
        at = np.arange(len(y))
        high, low = over[at, y], over[at, y + 1]  # chances of reaching the grade, and of passing it
        slope_high, slope_low = high * (1 - high), low * (1 - low)
        likely = np.maximum(high - low, 1e-12)
        by_score = (slope_high - slope_low) / likely / len(y)
        by_theta = np.zeros(n_grades + 1)
        np.add.at(by_theta, y, -slope_high / likely / len(y))
        np.add.at(by_theta, y + 1, slope_low / likely / len(y))
        later = np.cumsum(by_theta[1:-1][::-1])[::-1]
        return np.bincount(column, weights=by_score[row_of], minlength=len(w)) * scale, later * np.concatenate([[1.0], np.exp(c[1:])])

    for _ in range(steps):
        by_w, by_c = gradient(ahead_w, ahead_c)
        new_w, new_c = ahead_w + rate * by_w, ahead_c + 0.5 * by_c
        new_w = np.sign(new_w) * np.maximum(np.abs(new_w) - rate * lasso, 0)
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        push = (speed - 1) / faster
        ahead_w, ahead_c = new_w + push * (new_w - weights), new_c + push * (new_c - cuts)
        weights, cuts, speed = new_w, new_c, faster
    final = weights * scale
    theta = np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))
    return GradeModel({int(common[i]): float(final[i]) for i in np.flatnonzero(final)}, theta.tolist())


def train_on_labels(docs: DataFrame, graded: DataFrame, n_grades: int, limit: int = TRAIN_DOCUMENTS) -> GradeModel:
    """Fit on at most ``limit`` of the rows ``(doc_id, grade)``, picked by a hash of their ids.

    Rows without an id, a text or a grade from 0 to ``n_grades`` - 1 are left out.
    """
    picked = graded.where((F.col("grade") >= 0) & (F.col("grade") < n_grades) & F.col("doc_id").isNotNull())
    picked = picked.select("doc_id", "grade").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(limit)
    found = id_and_text(docs).join(F.broadcast(picked), "doc_id").where("text is not null")  # at most limit ids
    rows = found.orderBy("doc_id", "grade").toLocalIterator()
    grades: list[int] = []

    def texts():
        for row in rows:
            grades.append(row["grade"])
            yield bytes(row["text"])

    return fit(texts(), grades, n_grades)  # one text at a time; its grade follows


def scorer(model: GradeModel) -> Callable[[bytes | None], float]:
    """A function that scores texts and remembers the weights of words."""
    known: dict[str, dict[int, float]] = {}

    def weights(word: str) -> dict[int, float]:
        if word not in known:
            if len(known) >= CACHED_WORDS:
                known.clear()
            known[word] = {b: w for b in buckets(word) if (w := model.weights.get(b))}
        return known[word]

    def score(text: bytes | None) -> float:
        found: dict[int, float] = {}
        for word in words(text):
            found |= weights(word)
        return math.fsum(found.values())

    return score


COLUMNS = {"doc_id": "bigint", "score": "double", "expected_grade": "double", "chance": "double", "kept": "boolean"}


def grade(docs: DataFrame, model: GradeModel, least_grade: int, min_chance: float = MIN_CHANCE, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Expected grade of every whole text, and its chance of ``least_grade`` or more; kept if that is ``min_chance``.

    One row for each input row. Null and empty texts have no words, so their
    score is 0. Other columns are ignored.
    """
    thresholds = np.array(model.thresholds)

    def start():
        score = scorer(model)

        def work(ids, texts):
            scores = np.array([score(t) for t in texts])
            above = chance_above(scores, thresholds)
            reach = above[:, least_grade - 1]
            return [ids, scores, above.sum(1), reach, reach >= min_chance]

        return work

    return map_rows(id_and_text(docs, id_col, text_col), COLUMNS, start)


def keep_graded(docs: DataFrame, model: GradeModel, least_grade: int, min_chance: float = MIN_CHANCE,
                text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``grade`` would mark as kept, with all their columns."""
    threshold = np.array(model.thresholds[least_grade - 1 : least_grade])

    def start():
        score = scorer(model)
        return lambda texts: chance_above(np.array([score(t) for t in texts]), threshold)[:, 0] >= min_chance

    return keep_rows(docs, text_col, start)


#: Grades that the labels of documents stand for: toxic, poor, good.
GOOD = 2


def label_grades(labels: DataFrame) -> DataFrame:
    """``(doc_id, grade)``: 0 for toxic documents, else 1 for poor and 2 for good ones."""
    value = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, GOOD)
    return labels.select("doc_id", value.alias("grade"))


def document_model(spark: SparkSession, base: str) -> GradeModel:
    """The model fitted on the labelled documents below ``base``."""
    grades = label_grades(spark.read.parquet(table_path(base, "labels")))
    return train_on_labels(spark.read.parquet(table_path(base, "documents")), grades, GOOD + 1)


def graded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Expected grade of every document, and whether it is likely good."""
    return grade(spark.read.parquet(table_path(base, "documents")), document_model(spark, base), GOOD)
