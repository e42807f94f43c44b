"""Topic messages: decoding commerce events, encoding them back, and webhooks.

Messages arrive as ``(topic, partition, offset, value, ...)`` rows, whether read
from a broker with ``readStream.format("kafka")`` or from a table of captured
messages. Every function here is a per-row projection, so it runs unchanged on
a stream and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import jsonval as J
from eventide.functions.signing import signature_matches
from eventide.functions.timefmt import format_iso_time, parse_iso_time
from eventide.schemas import STREAM_ID, STREAM_TOPIC, TABLES, TOPIC_TABLE, WEBHOOK_TOPICS

COMMERCE_TOPICS = tuple(STREAM_TOPIC.values())

# Record id field carried by each commerce topic.
TOPIC_ID_FIELD = {topic: STREAM_ID[table] for topic, table in TOPIC_TABLE.items()}


def read_topic(spark, servers: str, topic: str, start: str = "earliest") -> DataFrame:
    """A broker topic as a stream of message rows, replayed from ``start``.

    Needs the Kafka connector on the classpath; the rest of the package takes
    message rows from any source with the same columns.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
        .load()
        .select(
            "topic", "partition", "offset",
            F.col("key").cast("string").alias("message_key"),
            F.col("value").cast("string").alias("value"),
            F.lit(None).cast("string").alias("signature"),
            F.col("timestamp").alias("published_at"),
        )
    )


def decode_commerce(messages: DataFrame) -> DataFrame:
    """One typed row per commerce message, with ``valid`` and the first failing ``reason``.

    Checks in order: the value is a JSON object ('unparseable'); the record id
    field of its topic is a non-empty string ('missing_id'); ``event_time`` is
    an ISO-8601 string, converted to UTC ('bad_time'); ``quantity`` and
    ``amount``, when present and not null, are JSON numbers, quantity integral
    ('wrong_type'). Typed fields are null on invalid rows.
    """
    m = messages.where(F.col("topic").isin(*COMMERCE_TOPICS)).withColumn("_doc", J.parse(F.col("value")))
    doc = F.col("_doc")
    id_value = F.coalesce(*[
        F.when(F.col("topic") == t, J.get(doc, field, "string")) for t, field in TOPIC_ID_FIELD.items()
    ])
    id_ok = F.coalesce(*[
        F.when(F.col("topic") == t, J.is_string(doc, field)) for t, field in TOPIC_ID_FIELD.items()
    ]) & (F.length(id_value) > 0)
    ts_text = F.when(J.is_string(doc, "event_time"), J.get(doc, "event_time", "string"))
    event_time = parse_iso_time(ts_text)
    qty_ok = ~J.present(doc, "quantity") | J.is_integral(doc, "quantity")
    amt_ok = ~J.present(doc, "amount") | J.is_number(doc, "amount")
    reason = (
        F.when(~J.is_object(doc), F.lit("unparseable"))
        .when(~F.coalesce(id_ok, F.lit(False)), F.lit("missing_id"))
        .when(event_time.isNull(), F.lit("bad_time"))
        .when(~(qty_ok & amt_ok), F.lit("wrong_type"))
    )
    m = m.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())

    def typed(c: Column) -> Column:
        return F.when(F.col("valid"), c)

    return m.select(
        "topic", "partition", "offset",
        typed(id_value).alias("record_id"),
        typed(J.get(doc, "user_id", "string")).alias("user_id"),
        typed(J.get(doc, "product_id", "string")).alias("product_id"),
        typed(J.get(doc, "quantity", "int")).alias("quantity"),
        typed(J.get(doc, "amount", "double")).alias("amount"),
        typed(event_time).alias("event_time"),
        "valid", "reason",
        # Carried for the typed stream tables; dropped by the public projection.
        F.col("_doc"), F.col("published_at"),
    )


DECODED_COLUMNS = ["topic", "partition", "offset", "record_id", "user_id", "product_id", "quantity", "amount",
                   "event_time", "valid", "reason"]


def typed_stream(decoded: DataFrame, table: str, *others: str) -> DataFrame:
    """Valid decoded messages of one commerce topic as rows of that stream's table, with the columns ``others`` beside."""
    topic = STREAM_TOPIC[table]
    rows = decoded.where((F.col("topic") == topic) & F.col("valid"))
    cols = []
    for field in TABLES[table].fields:
        if field.name == STREAM_ID[table]:
            cols.append(F.col("record_id").alias(field.name))
        elif field.name == "event_time":
            cols.append(F.col("event_time"))
        else:
            cols.append(J.get(F.col("_doc"), field.name, field.dataType.simpleString()).alias(field.name))
    return rows.select(*cols, *others)


def route_events(frames: dict[str, DataFrame]) -> DataFrame:
    """Encode typed stream rows as JSON messages addressed to their topics.

    ``frames`` maps a stream table name to its rows. One message per distinct
    record id; the JSON keys are the table's column names, ``event_time`` as
    ``yyyy-MM-ddTHH:mm:ss`` UTC. Write the result with a Kafka sink
    (``topic``/``value`` columns) or ``partitionBy("topic")`` to a folder.
    """
    out = None
    for table, df in frames.items():
        id_col = STREAM_ID[table]
        cols = [F.col(f.name) if f.name != "event_time" else format_iso_time(F.col("event_time")).alias("event_time")
                for f in TABLES[table].fields]
        msg = df.dropDuplicates([id_col]).select(
            F.lit(STREAM_TOPIC[table]).alias("topic"),
            F.col(id_col).alias("record_id"),
            F.to_json(F.struct(*cols)).alias("value"),
        )
        out = msg if out is None else out.unionByName(msg)
    return out


def write_topic_folder(messages: DataFrame, path: str) -> None:
    """Append encoded messages to a folder laid out as one sub-folder per topic."""
    messages.select("topic", "value").write.mode("append").partitionBy("topic").text(path)


# --------------------------------------------------------------------------- webhooks

WEBHOOK_REQUIRED = ("id", "leadId", "eventType", "occurredAt")

# Where each webhook topic's records are appended.
WEBHOOK_TARGET = {
    "mkt.lead_change": "leads_raw",
    "mkt.email_events": "email_events_raw",
    "mkt.form_fill": "activities_raw",
}


def webhook_messages(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("topic").isin(*WEBHOOK_TOPICS))


def signature_status(messages: DataFrame, key: bytes) -> DataFrame:
    """'valid', 'missing' (no signature) or 'mismatch' for every webhook message.

    The verdict depends only on the bytes of ``value``, never on its JSON.
    """
    ok = signature_matches(F.col("signature"), F.col("value"), key)
    status = F.when(F.col("signature").isNull(), "missing").when(ok, "valid").otherwise("mismatch")
    return webhook_messages(messages).select("topic", "partition", "offset", status.alias("status"))


def check_webhooks(messages: DataFrame, key: bytes) -> DataFrame:
    """Webhook messages with ``accepted`` and the first failing check as ``reason``.

    Order: 'bad_signature', 'unparseable' (not a JSON object), 'missing_field'
    (id not a non-empty string, or leadId, eventType or occurredAt absent or
    null), 'wrong_type' (leadId not an integer, occurredAt not ISO-8601,
    campaignId present but not an integer). Keeps the parsed document in
    ``_doc`` for the loaders.
    """
    m = webhook_messages(messages).withColumn("_doc", J.parse(F.col("value")))
    doc = F.col("_doc")
    id_ok = J.is_string(doc, "id") & (F.length(J.get(doc, "id", "string")) > 0)
    required = id_ok
    for name in WEBHOOK_REQUIRED[1:]:
        required = required & J.present(doc, name)
    occurred = parse_iso_time(F.when(J.is_string(doc, "occurredAt"), J.get(doc, "occurredAt", "string")))
    types_ok = (
        J.is_integral(doc, "leadId") & occurred.isNotNull()
        & (~J.present(doc, "campaignId") | J.is_integral(doc, "campaignId"))
    )
    reason = (
        F.when(~signature_matches(F.col("signature"), F.col("value"), key), F.lit("bad_signature"))
        .when(~J.is_object(doc), F.lit("unparseable"))
        .when(~required, F.lit("missing_field"))
        .when(~types_ok, F.lit("wrong_type"))
    )
    return m.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).withColumn(
        "_occurred_at", occurred
    )


def webhook_records(checked: DataFrame) -> DataFrame:
    """Accepted webhook messages as raw records addressed to their target table."""
    doc = F.col("_doc")
    target = F.lit(None).cast("string")
    for topic, table in WEBHOOK_TARGET.items():
        target = F.when(F.col("topic") == topic, F.lit(table)).otherwise(target)
    return checked.where(F.col("accepted")).select(
        target.alias("target_table"),
        J.get(doc, "id", "string").alias("source_id"),
        F.col("_occurred_at").alias("event_timestamp"),
        J.get(doc, "leadId", "bigint").alias("lead_id"),
        J.get(doc, "eventType", "string").alias("event_type"),
        J.get(doc, "campaignId", "int").alias("campaign_id"),
        J.get(doc, "email", "string").alias("email"),
        J.get(doc, "phone", "string").alias("phone"),
        F.concat(F.lit("topic://"), F.col("topic"), F.lit("/"), F.col("partition").cast("string")).alias(
            "_source_path"
        ),
        F.col("value").alias("_payload"),
        "topic", "partition", "offset", "published_at",
    )


def to_raw_table(records: DataFrame, table: str) -> DataFrame:
    """Webhook records in the declared schema of their raw table.

    Webhook field names differ from bulk-export names; this is the single
    place that maps them (``eventType`` is the activity type of a form fill).
    Fields a webhook does not carry are null; audit columns pass through.
    """
    rename = {"activity_type": "event_type"}
    cols = []
    for f in TABLES[table].fields:
        src = rename.get(f.name, f.name) if table == "activities_raw" else f.name
        if src in records.columns:
            cols.append(F.col(src).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return records.select(*cols)
