"""Starting streaming jobs against file or broker sources and Parquet sinks.

The sink is a Parquet folder written in append mode with a checkpoint: the
file sink commits each micro-batch exactly once, so a restart from the
checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A stream over files arriving in ``path`` (oldest first), typed by ``schema``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def start_to_parquet(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
                     processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``df`` into a Parquet sink.

    With ``processing_time`` the query runs continuously on that trigger;
    without it, it drains what is available now and stops (a scheduled run).
    """
    writer = df.writeStream.outputMode(mode).format("parquet").option("path", path).option(
        "checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_to_parquet(df: DataFrame, path: str, checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Drain the available input into the sink and wait for the query to finish."""
    query = start_to_parquet(df, path, checkpoint, mode)
    query.awaitTermination()
    return query


def start_to_sink(df: DataFrame, fmt: str, checkpoint: str, options: dict[str, str] | None = None,
                  mode: str = "append", processing_time: str | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Start ``df`` into any built-in sink: ``parquet`` (with a ``path`` option),
    ``console``, ``memory`` (needs ``name``) or ``kafka`` (``topic``/``value``
    columns and ``kafka.bootstrap.servers``; needs the Kafka connector)."""
    writer = df.writeStream.outputMode(mode).format(fmt).option("checkpointLocation", checkpoint)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
