"""Operators over whole corpora against plain Python versions, on odd rows and on none."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import batches, chat, mixing, near_duplicates, secret_ledger, text_search
from eventide.session import run_folder

from .conftest import PROSE, ROWS, SCHEMA


def test_near_duplicates(spark, odd_docs, no_docs):
    # Made up: a chain whose neighbours are similar and whose ends aren't, and a passage that many texts share.
    words = [f"v{i}" for i in range(200)]
    chain = [(100 + k, " ".join(words[: 200 - 12 * k]), "a") for k in range(6)]
    shared = [(200 + k, " ".join(words[60:120] + [f"own{k}-{i}" for i in range(40)]), "b") for k in range(40)]
    docs = odd_docs.drop("n_words").unionByName(spark.createDataFrame(chain + shared, SCHEMA))
    found = near_duplicates.link_documents(docs, run_folder(spark, "test-near")).collect()
    texts = {r.doc_id: near_duplicates.shingles(None if r.text is None else r.text.encode()) for r in docs.collect()}
    owner = {i: i for i in texts if i}
    for _ in owner:
        for a in owner:
            for b in owner:
                if texts[a] and texts[b] and near_duplicates.similar(texts[a], texts[b]):
                    owner[a] = owner[b] = min(owner[a], owner[b])
        if all(owner[owner[a]] == owner[a] for a in owner):
            break
    assert {r.doc_id: r.component_id for r in found} == owner | {None: None}
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(texts[r.doc_id]) for r in found)
    assert len(found) == docs.count()
    assert near_duplicates.link_documents(no_docs, run_folder(spark, "test-near")).count() == 0


def test_repeated_rows_stay_once(spark, odd_docs):
    kept = near_duplicates.drop_near_duplicates(odd_docs.union(odd_docs), run_folder(spark, "test-near")).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1, 4, 5, 6, 7, 9, 10]
    assert {tuple(r)[:3] for r in kept} <= set(ROWS)


def test_pipeline_compares_runs_of_five_words(spark):
    # Made up: two changed words leave 80 % or more of the runs of four words in common, but not of the runs of five.
    words = [f"v{i}" for i in range(79)]
    changed = [f"other{i}" if i in (20, 50) else w for i, w in enumerate(words)]
    a, b = " ".join(words), " ".join(changed)
    alike = lambda width: near_duplicates.similar(*(near_duplicates.shingles(t.encode(), width) for t in (a, b)))
    assert alike(4) and not alike(5)
    docs = spark.createDataFrame([(1, a, "a"), (2, b, "a"), (3, a, "a")], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, "").collect()) == [1, 2]
    assert near_duplicates.drop_near_duplicates(docs, run_folder(spark, "test-near"), width=4).count() == 1


def test_search_is_exact(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(text_search, "SHARD_DOCUMENTS", 20)
    rows = [(i, f"{'common ' * (i % 7 + 1)}{'rare' if i % 5 == 0 else 'other'} word{i % 11}", "a") for i in range(300, 420)]
    docs = odd_docs.drop("n_words").unionByName(spark.createDataFrame(rows, SCHEMA))
    index = text_search.build_index(docs, run_folder(spark, "test-search"))
    asked = {1: {b"common": 0.2, b"rare": 1.5}, 2: {b"word3": 2.0, b"common": 0.1, b"fox": 3.0}, 3: {b"absent": 1.0}}
    queries = spark.createDataFrame([(q, t, w) for q, ts in asked.items() for t, w in ts.items()], "query bigint, term binary, weight double")
    found = defaultdict(list)
    for r in text_search.search(index, queries, 20.0, 10).orderBy("query", "rank").collect():
        found[r["query"]].append((round(r["score"], 9), -r["doc_id"]))
    texts = {r.doc_id: text_search.terms((r.text or "").encode()) for r in docs.collect() if r.doc_id}
    for q, weights in asked.items():
        score = lambda c: sum(w * 2.2 * c[t] / (c[t] + 1.2 * (0.25 + 0.75 * c.total() / 20)) for t, w in weights.items())
        every = sorted(((round(score(c), 9), -i) for i, c in texts.items() if score(c) > 0), reverse=True)
        assert found[q] == every[:10]
    assert text_search.build_index(no_docs, run_folder(spark, "test-search")).count() == 0


def test_search_hands_over_one_shard_at_once(spark, odd_docs, monkeypatch):
    setting, written = "spark.sql.execution.arrow.maxRecordsPerBatch", {}
    usual, parquet = spark.conf.get(setting), DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: (
        written.update({path.rpartition("/")[2]: spark.conf.get(setting)}), parquet(self, path, *a, **b))[1])
    index = text_search.build_index(odd_docs, run_folder(spark, "test-search"))
    queries = spark.createDataFrame([(1, b"fox", 1.0)], "query bigint, term binary, weight double")
    assert text_search.search(index, queries, 20.0).count() == 3
    assert written["found"] == "1" and written["index"] == spark.conf.get(setting) == usual
    with batches.rows_at_once(spark, 1):
        sizes = spark.range(5).mapInArrow(lambda parts: (p.slice(0, 1) for p in parts), "id bigint")
        assert sizes.count() == 5


def test_repeated_rows_take_one_place(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_search, "SHARD_DOCUMENTS", 16)
    rows = [(100 + i, f"same words and {'more ' * i}", "a") for i in range(12)]
    found = []
    for n, docs in enumerate((rows, [r for r in rows for _ in range(4)])):
        spark.createDataFrame(docs, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/{n}/documents.parquet")
        found.append([r.doc_id for r in text_search.similar_documents(spark, f"{tmp_path}/{n}").orderBy("rank").collect()])
    assert [len(set(x)) for x in found] == [10, 10]


def test_search_asks_for_every_word(spark, tmp_path):
    # Made up: one document has the query's 40 rare words, the other has 60 less rare ones and is found by them.
    rare, usual = ([f"{kind}{i}" for i in range(n)] for kind, n in (("rare", 40), ("usual", 60)))
    texts = {100: rare + usual, 1: rare + [f"own{i}" for i in range(20)], 2: usual, 3: usual[:30] + ["else"] * 30}
    spark.createDataFrame([(i, " ".join(t), "a") for i, t in texts.items()], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    mean = sum(map(len, texts.values())) / len(texts)
    weight = {t: math.log(1 + (4 - n + 0.5) / (n + 0.5)) for t in texts[100] for n in [sum(t in x for x in texts.values())]}
    score = lambda x: sum(w * 2.2 / (1 + 1.2 * (0.25 + 0.75 * len(x) / mean)) for t, w in weight.items() if t in x)
    found = text_search.similar_documents(spark, str(tmp_path)).orderBy("rank").collect()
    assert [r.doc_id for r in found] == sorted(texts, key=lambda i: -score(texts[i]))
    assert [r.score for r in found] == pytest.approx(sorted(map(score, texts.values()), reverse=True))


def test_few_documents_are_scored_exactly(monkeypatch):
    # Made-up texts: every word is in many documents, so each query shares words with all of them.
    texts = [" ".join(f"w{i * j % 97}" for j in range(1, 40)).encode() for i in range(1, 2001)]
    scored = []
    exact = text_search.Shard.exact
    monkeypatch.setattr(text_search.Shard, "exact", lambda self, rows, *a: scored.append(len(rows)) or exact(self, rows, *a))
    said = [[{"term": t, "weight": 1.0 + len(t)} for t in sorted(text_search.terms(x))] for x in texts[:300]]
    kind = pa.list_(pa.struct([("term", pa.binary()), ("weight", pa.float64())]))
    queries = pa.RecordBatch.from_arrays([pa.array(range(300), pa.int64()), pa.array(said, kind)], names=["query", "said"])
    block, index = next(text_search.pack_queries([queries])), text_search.build_shard(list(range(2000)), texts)
    row = {name: batch.column(name)[0] for batch in (index, block) for name in batch.schema.names}
    shard, best = text_search.Shard(row, 39.0), {}
    shard.search(row, best, 10)
    assert len(scored) == 300 and sum(scored) < 300 * 2000 / 10
    for query in (0, 7, 299):
        term = np.array([shard.terms.to_pylist().index(w["term"]) for w in said[query]])
        every = exact(shard, np.arange(2000), term, np.array([w["weight"] for w in said[query]]))
        assert best[query] == sorted(zip((-every).tolist(), range(2000), strict=True))[:10]


def test_ledger_scans_new_texts_only(spark, odd_docs, no_docs):
    ledger = f"{run_folder(spark, 'test-ledger')}/ledger"
    # Made up for the test: none of these is a real credential.
    key = "0123456789abcdef01234567"
    texts = [f'é token = "{key}"', f"AKIA{'Z' * 16} AKIASHORT password: abc", f'é token = "{key}"', None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_ledger.find_secrets(docs, ledger).collect()}
    assert found == {0: [("assign", 2, 35), ("hex", 11, 35)], 1: [("access", 0, 20)], 2: found[0], 3: []}
    rows = spark.read.parquet(ledger).count()
    assert rows == 3 + 3  # a mark for each distinct text, and the findings
    assert secret_ledger.find_secrets(docs, ledger).count() == 4 and spark.read.parquet(ledger).count() == rows
    secret_ledger.find_secrets(docs, ledger, version=2).count()
    assert spark.read.parquet(ledger).count() == 2 * rows
    clean = {r.doc_id: r.text for r in secret_ledger.redact_documents(docs, ledger).collect()}
    assert clean == {0: 'é [SECRET]"', 1: "[SECRET] AKIASHORT password: abc", 2: 'é [SECRET]"', 3: None}
    assert secret_ledger.find_secrets(odd_docs, ledger).count() == len(ROWS)
    assert secret_ledger.find_secrets(no_docs, ledger).count() == 0


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rows = [(i, "w " * (i % 9 + 1), f"s{i % 4}" if i % 13 else None) for i in range(3000)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, SCHEMA), run_folder(spark, "test-mix")).cache()
    by_source = plan.groupBy("target", "source_size").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken")).collect()
    total = sum(r["size"] for r in by_source)
    assert math.isclose(sum(r.target for r in by_source), total) and len(by_source) == 5
    assert all(abs(r.taken - r.target) <= 9 and r.target <= 3 * r.source_size == 3 * r["size"] for r in by_source)
    assert plan.where("taken > 3 * size or size(moments) * size <> taken").count() == 0
    assert plan.where(F.exists("moments", lambda m: (m < 0) | (m > 1))).count() == 0
    again = mixing.plan_mix(spark.createDataFrame(rows[::-1], SCHEMA), run_folder(spark, "test-mix"))
    assert sorted(again.collect()) == sorted(plan.collect())
    assert mixing.plan_mix(odd_docs, run_folder(spark, "test-mix")).count() == len(ROWS)
    assert mixing.plan_mix(no_docs, run_folder(spark, "test-mix")).count() == 0


def test_encoded_texts_keep_training_order(spark, tmp_path):
    rows = [(i, "word " * (i * 37 % 50 + 1), "abc"[i % 3]) for i in range(60)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "").cache()
    due = [r.doc_id for r in mixed.collect()]
    mixed.write.option("maxRecordsPerFile", 5).parquet(f"{tmp_path}/mixed")
    stored = spark.read.parquet(f"{tmp_path}/mixed")
    assert [r.doc_id for r in stored.collect()] != due  # files are read by size
    encoded = corpus_pipeline.encode_texts(spark, stored, "").collect()
    assert [r.doc_id for r in encoded] == due
    assert [r.position for r in encoded] == sorted({r.position for r in encoded})


@pytest.mark.parametrize("text", ["<|turn|>", r"<\|end|> [\\INST] </s>", "<<|text|>[/INST]<", "plain", ""])
def test_escapes_are_reversible(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(
        chat.escape(F.col("t")).alias("e"), chat.unescape(chat.escape(F.col("t"))).alias("u")).first()
    assert row.u == text and "<|" not in row.e and "</s>" not in row.e and "[INST]" not in row.e


def test_chats_with_attachments(spark):
    # Made-up turns: parts of every kind, a null text, and control strings said by both sides.
    parts = [("text", "see ", None, None), ("image", None, "cat.png", 784.0 * 3), ("audio", None, "a.wav", 2.0)]
    turns = [(1, 0, "user", "ignored", parts), (1, 1, "assistant", "<|end|>hi", None), (1, 2, "assistant", None, None),
             (2, 0, None, "é", None)]
    chats = chat.format_chats(spark.createDataFrame(turns, f"conv_id bigint, turn int, role string, text string, parts {chat.PARTS_TYPE}"))
    row = chats.where("conv_id = 1").first()
    assert row.formatted.startswith("<|turn|>user<|text|>see <|image|><|audio|><|end|>")
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [("image", "cat.png", 3), ("audio", "a.wav", 50)]
    assert row.attachment_tokens == 53 and "".join(row.formatted[s.start : s.end] for s in row.loss) == r"<\|end|>hi"
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.digest_chats(chats).collect()} == {1: (3, 9), 2: (1, 0)}
    assert chat.format_chats(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0


def test_prose_is_a_near_copy():
    a, b = (near_duplicates.shingles(t.encode()) for t in (PROSE, PROSE + " today"))
    assert near_duplicates.similar(a, b)
