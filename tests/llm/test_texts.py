"""Per-text operators against plain Python versions, on odd rows and on none."""

import math
import os
import re
import weakref
import zlib

import numpy as np
from tokenizers import Tokenizer

from eventide.llm import batches, grading, licenses, line_rules, pieces, token_files
from eventide.session import run_folder

from .conftest import ROWS

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df):
    return sorted(df.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0))


def test_license_places_and_labels(spark):
    texts = ["CC BY-NC 4.0, all rights reserved", "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Zlib\nrest",
             "ccc by general\npublic-LICENSE", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    a, b, c, d = by_id(licenses.scan_licenses(docs))
    assert (a.n_words, a.n_base, a.first_word, a.last_word, a.base_labels) == (8, 2, 0, 5, "cc-by,reserved")
    assert a.labels == "cc-by,cc-by-nc,reserved" and a.score == 0
    assert (b.labels, b.n_base, b.first_word, b.score) == ("mit,zlib", 0, None, licenses.UNKNOWN_FREEDOM)
    assert (c.base_labels, c.first_word) == ("gpl", 2)
    assert (d.n_words, d.n_base, d.labels, d.score) == (0, 0, "", 1.0)


def test_license_expressions():
    assert licenses.postfix("a or b and c with d") == ["a", "b", "c", "d", "with", "and", "or"]
    assert licenses.postfix("(a or b) and c") == ["a", "b", "or", "c", "and"]
    for wrong in ("", "a b", "a and", "(a", "a)", "or a", "()"):
        assert licenses.evaluate(wrong) is None
    assert licenses.evaluate("gpl-2.0 with x") == (frozenset({"gpl-2.0"}), 0.4 + 0.2)


def test_line_counts(spark, odd_docs, no_docs):
    field = line_rules.fit_field([], [])
    rows = by_id(line_rules.apply_line_rules(odd_docs, field))
    assert len(rows) == len(ROWS)
    for row, (_, text, _) in zip(rows, sorted(ROWS, key=lambda r: (r[0] is None, r[0] or 0)), strict=True):
        words = WORDS.findall(text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 999 else range(30_000)
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert row.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
    assert line_rules.apply_line_rules(no_docs, field).count() == 0
    assert line_rules.judge(b"a b\n\na b\n c\na b", [0.0] * 8, [[0.0] * 2] * 2, 0.3)[3] == 2


def test_viterbi_is_best_and_field_learns():
    rng = np.random.default_rng(1)
    moves = [[0.5, -1.0], [-0.3, 0.7]]
    for _ in range(20):
        scores = rng.normal(size=6).tolist()
        value = lambda y: sum(s for s, k in zip(scores, y, strict=True) if k) + sum(moves[a][b] for a, b in zip(y, y[1:], strict=False))
        every = [[i >> k & 1 for k in range(6)] for i in range(64)]
        assert math.isclose(value(line_rules.decode(scores, moves)), max(map(value, every)))
    good, bad = (line_rules.line_features(x, False) for x in (b"A plain sentence of words.", b"x### | y*** | z%%%"))
    weights, steps = line_rules.fit_field([np.array([good] * 4), np.array([bad] * 4)] * 20, [np.zeros(4, int), np.ones(4, int)] * 20)
    assert line_rules.decode([float(weights @ np.array(x)) for x in (good, good, bad, bad)], steps.tolist()) == [0, 0, 1, 1]


def test_grades_order_texts(spark, odd_docs, no_docs):
    # Made up: three grades, each marked by a word of its own.
    texts = [f"{['awful', 'dull', 'fine'][i % 3]} filler number{i} of words".encode() for i in range(600)]
    model = grading.fit(texts, [i % 3 for i in range(600)], 3)
    assert model.thresholds == sorted(model.thresholds)
    docs = spark.createDataFrame([(i, f"{w} words of filler") for i, w in enumerate(("awful", "dull", "fine"))], "doc_id bigint, text string")
    rows = by_id(grading.grade(docs, model, 2))
    assert [r.kept for r in rows] == [False, False, True] and rows[0].expected_grade < rows[1].expected_grade < rows[2].expected_grade
    assert grading.keep_graded(docs, model, 2).collect() == docs.where("doc_id = 2").collect()
    assert grading.grade(odd_docs, model, 2).count() == len(ROWS) and grading.grade(no_docs, model, 2).count() == 0
    assert grading.fit([], [], 3).thresholds == [0.0, 0.0]


def test_held_out_grades(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    graded = grading.label_grades(labels)
    model = grading.train_on_labels(docs, graded.where("doc_id % 5 <> 0"), 3)
    held = docs.join(graded.where("doc_id % 5 = 0 and grade is not null"), "doc_id")
    right = grading.grade(held, model, 2).join(held.select("doc_id", "grade"), "doc_id").selectExpr("avg(int(kept = (grade = 2)))")
    assert right.first()[0] > 0.93


def test_words_searched_together_have_their_best_cuts():
    lattice = pieces.PieceLattice(pieces.read_model())
    words = [" ", "  ", " a", " the", "   unhappiness", " ñandú", " 0x7f]^-\\", " x\ty\n", " Привет", " 東京", " \U0001f600", " " + "ab" * 40]
    lattice.learn([" ".join(w[1:] for w in words), ""])
    assert len(lattice.known) > 5 and all(found == lattice.best_cut(w) for w, found in lattice.known.items())
    plain = [w for w in words if lattice.plain.fullmatch(w)]
    assert {" a", "   unhappiness", " Привет"} < set(plain) and lattice.best_cuts_of_many(plain) == [lattice.best_cut(w) for w in plain]


def test_words_with_rare_characters_are_searched_together():
    lattice, one_by_one = pieces.PieceLattice(pieces.read_model()), []
    text = "the end.\nThen ñandú\t東京 \U0001f600! a\x00b x\x00"
    best = [lattice.best_cut(w)[1] for w in (" the", " end.\nThen", " ñandú\t東京", " \U0001f600!", " a\x00b", " x\x00")]
    lattice.best_cut = one_by_one.append
    assert lattice.encode(text, 1)[0][1].tobytes() == b"".join(best) and not one_by_one


def test_known_words_go_when_other_work_begins():
    model, seen = pieces.read_model(), []
    encode = lambda: seen.append(weakref.ref(pieces.shared_lattice(model)))
    batches.begin(encode)
    batches.begin(encode)
    assert seen[0]() is seen[1]() is not None
    batches.begin(lambda: None)
    assert seen[0]() is None


def test_pieces_are_best_and_come_back(spark, odd_docs, no_docs):
    lattice = pieces.PieceLattice(pieces.read_model())

    def every(word):
        if not word:
            return [0.0]
        ends = lattice.pieces_from(word, 0)
        return [score + rest for end, score, _ in ends for rest in every(word[end:])]

    for text in ("the cat x", "a  b", "ñandú ▁ q", "", "aaaa aaaa"):
        best = sorted(every(" " + text), reverse=True)[:5]
        found = lattice.encode(text, 5)
        assert np.allclose([s for s, _ in found], best) and len({x.tobytes() for _, x in found}) == len(found)
        assert all(lattice.decode(ids.tolist()) == text for _, ids in found)
    rows = pieces.encode_pieces(odd_docs, pieces.read_model())
    assert rows.where("intact").count() == len(ROWS)
    back = {r.doc_id: r.text for r in pieces.decode_pieces(rows, pieces.read_model()).collect()}
    assert back == {i: t or "" for i, t, _ in ROWS}
    assert pieces.encode_pieces(no_docs, pieces.read_model()).count() == 0


def test_words_encode_like_whole_texts():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    encoder = token_files.WordEncoder(tokenizer.to_str())
    texts = ["", "Don't can't' foo's. 'S A.B a.'s x'.", "İstanbul ÇA J̌a T̈o, ÀÉ. éa!! ΌΣ.", "日本語。 12, a1. ½x ⅷ, ª. ǅ!", "x" * 5000 + ",",
             "<|endoftext|> <|odd|>. !! a\x00b", " one\ttwo,two  TWO; "]
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_repeated_words_are_looked_up_once():
    class Counted(dict):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    encoder = token_files.WordEncoder(tokenizer.to_str())
    encoder.known = Counted()
    text = "The end<|endoftext|>, the cat's (old) hat; end|>."  # made up, with a control token inside
    found = encoder.encode([text.encode()] * 500)
    assert {*found} == {np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()}
    assert encoder.known.lookups < 100


def test_token_files_read_back(spark, odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_file(path)
    manifest = token_files.write_token_files(odd_docs, definition, run_folder(spark, "test-tokens"), end_id=1, length=128)
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted(i for i, _, _ in ROWS if i)]
    start, texts = 0, {i: t or "" for i, t, _ in ROWS}
    for row in rows:
        ids = [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    first = token_files.open_arrow(manifest.orderBy("part").first().path + ".arrow").get_batch(0)
    assert len(first.column("ids")[0]) == len(first.column("mask")[0]) == 128
    empty = token_files.write_token_files(no_docs, definition, run_folder(spark, "test-tokens"), end_id=1)
    assert token_files.read_token_files(empty).count() == 0
