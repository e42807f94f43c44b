"""Webhook ingestion in micro-batches, with a dead-letter table and replay.

``start_webhook_ingest`` consumes message rows (a broker topic or a folder of
captured messages) on a processing-time trigger. Every micro-batch:

1. checks each message against the contract (signature, JSON, fields, types);
2. appends rejected messages, with reason and time, to the dead-letter table;
3. turns accepted messages into raw records, keeps one per
   ``(source_id, event_timestamp)`` (smallest partition, then offset);
4. drops records whose key is already in their raw table and appends the rest
   with audit columns.

Step 4 makes a replayed micro-batch append nothing, so the at-least-once
``foreachBatch`` contract becomes exactly-once for the raw tables. Raw tables
are only ever appended to.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.signing import hmac_sha256_hex
from eventide.operators.dedup import earliest_per_key
from eventide.sources import topics as T
from eventide.sources.landing import add_audit_columns

def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # a table that has not been written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def quarantine(checked: DataFrame, dead_letters: str, failed_at=None) -> None:
    """Append rejected messages with their reason and the time of failure."""
    when = F.current_timestamp() if failed_at is None else failed_at
    checked.where(~F.col("accepted")).select(
        "topic", "partition", "offset", "value", "signature", "published_at", "reason", when.alias("failed_at")
    ).write.mode("append").parquet(dead_letters)


def append_new_records(spark: SparkSession, records: DataFrame, raw_root: str, version: str,
                       stored: Mapping[str, DataFrame] | None = None) -> dict[str, int]:
    """Append records not yet present to ``{raw_root}/{target_table}``; returns rows per table.

    ``stored`` holds raw rows that are kept elsewhere, by table; records found there aren't appended either.
    """
    recs = earliest_per_key(records, ["source_id", "event_timestamp"], ["partition", "offset"]).persist()
    written = {}
    try:
        for table in T.WEBHOOK_TARGET.values():
            part = recs.where(F.col("target_table") == table)
            for existing in (_read_or_none(spark, f"{raw_root}/{table}"), (stored or {}).get(table)):
                if existing is not None:
                    part = part.join(existing.select("source_id", "event_timestamp"),
                                     ["source_id", "event_timestamp"], "left_anti")
            part = T.to_raw_table(add_audit_columns(part, version), table).persist()
            written[table] = part.count()
            if written[table]:
                part.write.mode("append").parquet(f"{raw_root}/{table}")
            part.unpersist()
    finally:
        recs.unpersist()
    return written


def ingest_batch(spark: SparkSession, messages: DataFrame, raw_root: str, dead_letters: str, key: bytes,
                 version: str) -> dict[str, int]:
    """Validate, quarantine and append one batch of webhook messages."""
    checked = T.check_webhooks(messages, key).persist()
    try:
        quarantine(checked, dead_letters)
        return append_new_records(spark, T.webhook_records(checked), raw_root, version)
    finally:
        checked.unpersist()


def start_webhook_ingest(spark: SparkSession, messages: DataFrame, raw_root: str, dead_letters: str,
                         checkpoint: str, key: bytes, version: str, interval: str | None = "30 seconds",
                         on_batch: Callable[[int, dict[str, int]], None] | None = None) -> StreamingQuery:
    """Start the micro-batch loader; ``interval=None`` drains what is available and stops."""

    def each(batch: DataFrame, batch_id: int) -> None:
        written = ingest_batch(spark, batch, raw_root, dead_letters, key, version)
        if on_batch:
            on_batch(batch_id, written)

    writer = messages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def sign_unsigned(letters: DataFrame, key: bytes) -> DataFrame:
    """Sign the letters that came without a signature, once their sender has confirmed them.

    Letters whose signature doesn't fit their text stay as they are: the text may have been altered.
    """
    return letters.withColumn("signature", F.coalesce("signature", hmac_sha256_hex(F.col("value"), key)))


def replay_dead_letters(spark: SparkSession, dead_letters: str, replayed: str, raw_root: str, key: bytes, version: str,
                        correct: Callable[[DataFrame], DataFrame] = lambda letters: letters,
                        stored: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run open dead letters through validation and dedup again, after ``correct`` has mended what it can.

    Letters that now pass are appended to the raw tables unless already there
    (``stored`` as in ``append_new_records``), and then recorded in the table
    ``replayed``, so that the next replay leaves them out. A replay that stops
    between the two steps can run again without repeating a record. Returns,
    per reason, how many letters were tried, accepted now and still rejected,
    and the records appended in all.
    """
    at = ["topic", "partition", "offset"]
    dead = spark.read.parquet(dead_letters).dropDuplicates(at)
    done = _read_or_none(spark, replayed)
    if done is not None:
        dead = dead.join(done.select(*at), at, "left_anti")
    mended = correct(dead.withColumnRenamed("reason", "first_reason"))
    checked = T.check_webhooks(mended, key).persist()
    try:
        written = append_new_records(spark, T.webhook_records(checked), raw_root, version, stored)
        summary = checked.groupBy(F.col("first_reason").alias("reason")).agg(
            F.count(F.lit(1)).alias("replayed"),
            F.count_if(F.col("accepted")).alias("accepted_now"),
            F.count_if(~F.col("accepted")).alias("still_rejected"),
        ).withColumn("appended_total", F.lit(sum(written.values())).cast("bigint"))
        rows = summary.collect()  # one for each reason
        checked.where("accepted").select(*at, "first_reason", F.current_timestamp().alias("replayed_at")).write.mode(
            "append").parquet(replayed)
        return spark.createDataFrame(rows, summary.schema)
    finally:
        checked.unpersist()
