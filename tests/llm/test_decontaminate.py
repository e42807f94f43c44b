"""Benchmark passages in documents against a plain search of every window at every place."""

import random
import re

import pytest

from eventide.llm.decontaminate import covered_words, find_passages
from eventide.session import run_folder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def said(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_search(docs, items):
    windows = {}
    for item_id, text, *_ in items:
        for i in range(max(len(said(text)) - 9, min(len(said(text)), 1))):
            windows.setdefault(tuple(said(text)[i : i + 10]), set()).add(item_id)
    rows = []
    for doc_id, text, *_ in docs:
        words, hit, found = said(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        rows.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shortest", [1, 12])
def test_equals_plain_search(spark, shortest):
    rng = random.Random(shortest)
    text = lambda n: "".join(rng.choice(["der ", "Das ", "Éa, ", "é\n", "x1-", "B_", "c "]) for _ in range(n))
    items = [(i, text(rng.randint(shortest, 25)), "a") for i in range(25)]
    items += [(3, "Wholly different words under the number of another item, twice as long as a window needs", "a"),
              (None, items[0][1], "a"), (70, None, "a"), (71, " ?! ", "a"), items[1]]
    docs = [(i, text(20) + (rng.choice(items)[1] or "") + text(5), "d", 1) for i in range(60)]
    docs += [(60, None, "d", 1), (61, "", "d", 1), (62, "... --", "d", 1), docs[0], (0, "other text", "d", 1),
             (None, items[2][1], "d", 1), (63, (text(9) + " ") * 3000, "d", 1)]
    documents = spark.createDataFrame(docs, "doc_id bigint, text string, window string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string, doc_id string")
    found = find_passages(documents, benchmark, run_folder(spark, "passages"))
    rows = found.select("doc_id", "n_words", covered_words(found.hits), "items").collect()
    assert sorted(map(tuple, rows), key=str) == plain_search(docs, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    one = spark.createDataFrame([(1, "Some words of a text.")], "doc_id bigint, text string")
    find = lambda docs, items: find_passages(docs, items, run_folder(spark, "passages"), item_id_col="doc_id").collect()
    assert find(none, one) == []
    assert [tuple(r) for r in find(one, none)] == [(1, 5, [], [])]
