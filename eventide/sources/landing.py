"""Landing zone, bulk file ingestion and raw appends.

* ``land`` appends untouched payloads partitioned by source, date and hour.
* ``ingest_lead_exports`` loads every newly landed bulk export file exactly
  once: a file stream with a checkpoint, run with ``availableNow`` so a
  scheduled run drains what has arrived and stops. Each micro-batch is
  deduplicated and anti-joined against the raw table before it is appended,
  so replaying a batch (after a crash between write and commit) adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from eventide.functions import jsonval as J
from eventide.functions.timefmt import parse_iso_time

LANDED = StructType([
    StructField("value", StringType()), StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("published_at", TimestampType()),
    StructField("source", StringType()), StructField("date", DateType()), StructField("hour", IntegerType()),
])


def add_audit_columns(df: DataFrame, pipeline_version: str, source_path: Column | None = None,
                      ingested_at: Column | None = None) -> DataFrame:
    """Stamp raw rows with ``_ingested_at``, ``_source_path`` and ``_pipeline_version``.

    Pass ``ingested_at`` (for example a literal clock) to make reruns produce
    identical rows; by default the time of the write is used. Without
    ``source_path`` the row's own ``_source_path`` is kept, else the file it
    was read from.
    """
    out = df.withColumn("_ingested_at", F.current_timestamp() if ingested_at is None else ingested_at)
    if source_path is not None:
        out = out.withColumn("_source_path", source_path)
    elif "_source_path" not in df.columns:
        out = out.withColumn("_source_path", F.col("_metadata.file_path"))
    return out.withColumn("_pipeline_version", F.lit(pipeline_version))


def land(messages: DataFrame, folder: str) -> None:
    """Append payloads unchanged under ``source=<topic>/date=<UTC date>/hour=<UTC hour>``.

    No shuffle: payloads arrive roughly in time order, so each input task
    touches few hour folders and writes its rows straight into them.
    """
    messages.select(
        "value", "topic", "partition", "offset", "published_at",
        F.col("topic").alias("source"), F.to_date("published_at").alias("date"),
        F.hour("published_at").alias("hour"),
    ).write.mode("append").partitionBy("source", "date", "hour").parquet(folder)


def landed_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and UTF-8 bytes per landed (source, date, hour) partition."""
    df = spark.read.schema(LANDED).parquet(folder)
    return df.groupBy("source", "date", "hour").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.octet_length("value")).cast("bigint").alias("bytes")
    )


# Bulk lead export records: source field -> raw column.
LEAD_EXPORT_FIELDS = {
    "fullName": "name", "email": "email", "phone": "phone", "company": "company",
    "leadSegment": "segment", "leadSource": "channel",
}

LEAD_EXPORT_COLUMNS = ["lead_id", "event_timestamp", "name", "email", "phone", "company", "segment", "channel",
                       "_source_path"]


# Exports are many small files. By default Spark lists them in up to 10,000 tasks and reads about 32 in a task.
SMALL_FILES = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64", "spark.sql.files.openCostInBytes": "256k"}


def lead_export_records(lines: DataFrame) -> DataFrame:
    """Export lines (``value`` JSON, ``_source_path``) as typed raw lead records."""
    doc = J.parse(F.col("value"))
    cols = [J.get(doc, "id", "bigint").alias("lead_id"),
            parse_iso_time(J.get(doc, "updatedAt", "string")).alias("event_timestamp")]
    cols += [J.get(doc, src, "string").alias(dst) for src, dst in LEAD_EXPORT_FIELDS.items()]
    return lines.select(*cols, "_source_path", F.col("value").alias("_payload"))


def dedupe_exports(records: DataFrame) -> DataFrame:
    """Copies of one record (same lead and update time) collapse to the smallest path."""
    from eventide.operators.dedup import earliest_per_key

    return earliest_per_key(records, ["lead_id", "event_timestamp"], ["_source_path"])


def source_path_from_hex_name(file_name: Column) -> Column:
    """The original source path of a landed file named ``<hex of the path>.<ext>``."""
    return F.decode(F.unhex(F.regexp_extract(file_name, r"^([0-9a-fA-F]+)", 1)), "UTF-8")


def ingest_lead_exports(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        pipeline_version: str,
                        source_of_file: Callable[[Column], Column] | None = None) -> None:
    """Load newly landed export files (JSON lines) into ``target`` once, then stop.

    ``source_of_file`` maps a file's name to the source path recorded for its
    lines; by default the file's own path is recorded.
    """
    lines = spark.readStream.schema("value string").text(landing)
    source = (F.col("_metadata.file_path") if source_of_file is None
              else source_of_file(F.col("_metadata.file_name")))
    lines = lines.select("value", source.alias("_source_path"))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        recs = dedupe_exports(lead_export_records(batch))
        try:
            # The schema is declared: a first write that was cut short leaves a folder without data.
            existing = spark.read.schema("lead_id bigint, event_timestamp timestamp").parquet(target)
            recs = recs.join(existing, ["lead_id", "event_timestamp"], "left_anti")
        except Exception as exc:  # first batch: the target does not exist yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        add_audit_columns(recs, pipeline_version).write.mode("append").parquet(target)

    held = {key: spark.conf.get(key, None) for key in SMALL_FILES}
    try:
        for key, value in SMALL_FILES.items():
            spark.conf.set(key, value)
        query = (lines.writeStream.foreachBatch(append_batch).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in held.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def append_raw(df: DataFrame, table_path: str) -> None:
    """Append rows to a raw table; raw tables are never updated or deleted."""
    df.write.mode("append").parquet(table_path)
