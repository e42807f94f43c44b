"""The scheduled runs use what they ingest, and replay each mended letter once."""

import os

from pyspark.sql import functions as F

from eventide.functions.signing import hmac_sha256_hex
from eventide.operators import history as H
from eventide.operators import marts as M
from eventide.plans import pipelines
from eventide.session import ensure_utc, run_folder
from eventide.sources import topics as T
from eventide.streaming.ingest import quarantine, replay_dead_letters, sign_unsigned

KEY = b"made up for the test"


def test_mended_letters_are_appended_once(spark):
    ensure_utc(spark)
    root = run_folder(spark, "test-replay")
    # Messages made up for the test: signed, unsigned, altered after signing, and unsigned without an id.
    body = '{"id":"%s","leadId":7,"eventType":"form_fill","occurredAt":"2026-03-02T10:00:00"}'
    texts = [(0, body % "a", True), (1, body % "b", False), (2, body % "c", None), (3, body % "", False)]
    rows = spark.createDataFrame(texts, "offset long, value string, signed boolean").select(
        F.lit("mkt.form_fill").alias("topic"), F.lit(0).alias("partition"), "offset", "value",
        F.when(F.col("signed"), hmac_sha256_hex(F.col("value"), KEY)).when(F.col("signed").isNull(), "00").alias("signature"),
        F.lit("2026-03-02 10:01:00").cast("timestamp").alias("published_at"))
    quarantine(T.check_webhooks(rows, KEY), f"{root}/dead")

    def replay(**how):
        found = replay_dead_letters(spark, f"{root}/dead", f"{root}/replayed", f"{root}/raw", KEY, "test", **how).collect()
        return [sum(r[c] for r in found) for c in ("replayed", "accepted_now", "still_rejected")]

    assert replay() == [3, 0, 3]
    assert replay(correct=lambda letters: sign_unsigned(letters, KEY)) == [3, 1, 2]
    assert replay(correct=lambda letters: sign_unsigned(letters, KEY)) == [2, 0, 2]
    table = T.WEBHOOK_TARGET["mkt.form_fill"]
    assert [r.source_id for r in spark.read.parquet(f"{root}/raw/{table}").collect()] == ["b"]
    assert [r.offset for r in spark.read.parquet(f"{root}/replayed").collect()] == [1]


def test_refresh_uses_the_ingested_records(spark, data_dir, monkeypatch):
    used = []
    for module, name in ((H, "lead_journey"), (H, "attribute_history"), (M, "lead_feature_mart")):
        step = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *tables, step=step: used.extend(tables) or step(*tables))
    base, root = os.path.join(data_dir, "sf0.001"), run_folder(spark, "test-refresh")
    report = {(r.step, r.output): r.rows for r in pipelines.refresh_marketing(spark, base, root).collect()}
    new = [t for t in pipelines.RAW_TABLES if report.get(("ingest_webhooks", t))]
    assert new
    journey = spark.read.parquet(f"{root}/curated/lead_journey").select("source_id")
    for t in set(new) - {"leads_raw"}:
        added = spark.read.parquet(f"{root}/raw/{t}").select("source_id").distinct()
        assert added.join(journey, "source_id", "left_anti").count() == 0
    assert not any(step == "copy_raw" for step, _ in report)
    assert len(used) == 7 and not any("_payload" in df.columns for df in used)
    assert "_payload" in spark.read.parquet(f"{root}/curated/email_events").columns
