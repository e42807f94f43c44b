"""Webhook micro-batch loading, topic encoding and landing laws."""

import os

from pyspark.sql import functions as F

from eventide.plans.operations import WEBHOOK_KEY, webhook_ingest_raw
from eventide.schemas import STREAM_ID, TABLES
from eventide.session import ensure_utc, run_folder
from eventide.sources import landing
from eventide.sources import topics as T
from eventide.sources.tables import read_table
from eventide.streaming.ingest import start_webhook_ingest
from eventide.streaming.runner import file_stream


def test_route_then_decode_round_trip(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    frames = {t: read_table(spark, base, t) for t in STREAM_ID}
    routed = T.route_events(frames)
    assert routed.count() == sum(df.select(STREAM_ID[t]).distinct().count() for t, df in frames.items())
    msgs = routed.select("topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                         "value", F.lit(None).cast("timestamp").alias("published_at"))
    decoded = T.decode_commerce(msgs).persist()
    for table, df in frames.items():
        back = T.typed_stream(decoded, table)
        want = df.dropDuplicates([STREAM_ID[table]])
        cols = [f.name for f in TABLES[table].fields]
        # Rows with a null id or time cannot travel as valid messages; all others must come back equal.
        want = want.where(F.col(STREAM_ID[table]).isNotNull() & F.col("event_time").isNotNull())
        got_rows = sorted(map(repr, back.select(*cols).collect()))
        want_rows = sorted(map(repr, want.select(*cols).collect()))
        assert got_rows == want_rows


def test_webhook_stream_matches_batch_and_replays_nothing(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    root = run_folder(spark, "webhook_stream_test")
    msgs = read_table(spark, base, "topic_messages")
    for k in range(3):
        msgs.where(F.col("offset") % 3 == k).write.parquet(f"{root}/in/batch_{k}")
    raw_root = f"{root}/raw"
    for t in ("leads_raw", "email_events_raw", "activities_raw"):
        read_table(spark, base, t).write.parquet(f"{raw_root}/{t}")
    stream = file_stream(spark, f"{root}/in/batch_*", TABLES["topic_messages"], files_per_batch=1)
    q = start_webhook_ingest(spark, stream, raw_root, f"{root}/dead", f"{root}/ck", WEBHOOK_KEY, "test", None)
    q.awaitTermination()
    appended = None
    for t in ("leads_raw", "email_events_raw", "activities_raw"):
        rows = spark.read.parquet(f"{raw_root}/{t}").where(F.col("_pipeline_version") == "test").select(
            F.lit(t).alias("target_table"), "source_id", "event_timestamp")
        appended = rows if appended is None else appended.unionByName(rows)
    want = webhook_ingest_raw(spark, base).select("target_table", "source_id", "event_timestamp")
    assert sorted(map(repr, appended.collect())) == sorted(map(repr, want.collect()))
    before = spark.read.parquet(f"{raw_root}/leads_raw").count()
    q = start_webhook_ingest(spark, stream, raw_root, f"{root}/dead", f"{root}/ck2", WEBHOOK_KEY, "test", None)
    q.awaitTermination()
    assert spark.read.parquet(f"{raw_root}/leads_raw").count() == before
    dead = spark.read.parquet(f"{root}/dead")
    assert dead.where(F.col("reason").isNull()).count() == 0


def test_many_small_exports_are_read_in_few_tasks(spark, tmp_path, monkeypatch):
    ensure_utc(spark)
    (tmp_path / "landing").mkdir()
    for i in range(400):  # lead records made up for the test
        (tmp_path / "landing" / f"{i}.json").write_text(f'{{"id":{i},"updatedAt":"2026-03-02T10:00:00","fullName":"Lead {i}"}}\n')
    tasks, dedupe = [], landing.dedupe_exports
    monkeypatch.setattr(landing, "dedupe_exports", lambda records: tasks.append(records.rdd.getNumPartitions()) or dedupe(records))
    before = {key: spark.conf.get(key, None) for key in landing.SMALL_FILES}
    landing.ingest_lead_exports(spark, f"{tmp_path}/landing", f"{tmp_path}/raw", f"{tmp_path}/checkpoint", "test")
    assert len(tasks) == 1 and tasks[0] <= 8  # 32 files a task make 13
    assert spark.read.parquet(f"{tmp_path}/raw").select("lead_id").distinct().count() == 400
    assert {key: spark.conf.get(key, None) for key in landing.SMALL_FILES} == before
