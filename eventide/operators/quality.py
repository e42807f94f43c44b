"""Data quality: dictionaries, write-time expectations, schema drift, freshness and lag."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import jsonval as J
from eventide.functions.timefmt import ts_literal
from eventide.operators.dedup import raw_records
from eventide.operators.sequence import HOUR, as_of_totals

# Data dictionary of lead enum fields: the allowed entries, in order.
LEAD_DICTIONARY = {
    "segment": ("smb", "mid_market", "enterprise"),
    "channel": ("web_form", "webinar", "paid_search", "referral", "trade_show", "list_import"),
}


def canonicalize(df: DataFrame, dictionary: Mapping[str, Sequence[str]] = LEAD_DICTIONARY) -> DataFrame:
    """Map enum values to dictionary entries (trimmed, lower-cased match).

    Values matching no entry are kept as they are and their field names are
    listed in ``unmapped``; nulls stay null and are not flagged. The dictionary
    is a handful of literals, so the mapping is an inline expression, not a join.
    """
    out = df
    for field, entries in dictionary.items():
        norm = F.lower(F.trim(F.col(field)))
        known = norm.isin(*entries)
        out = out.withColumn("_unmapped_" + field, F.col(field).isNotNull() & ~known)
        out = out.withColumn(field, F.when(known, norm).otherwise(F.col(field)))
    unmapped = F.array_compact(F.array(*[
        F.when(F.col("_unmapped_" + f), F.lit(f)) for f in dictionary
    ]))
    return out.withColumn("unmapped", unmapped).drop(*["_unmapped_" + f for f in dictionary])


# Write-time expectations of the raw lead contract: name -> predicate (null fails).
EMAIL_SHAPE = r"^[^@]+@[^@]+\.[^@]+$"


def lead_expectations() -> dict[str, Column]:
    email = F.trim(F.col("email"))
    return {
        "lead_id_present": F.col("lead_id").isNotNull(),
        "email_shape": F.col("email").isNull() | (F.length(email) == 0) | email.rlike(EMAIL_SHAPE),
        "segment_known": F.col("segment").isNull() | F.col("segment").isin("smb", "mid_market", "enterprise"),
        "ingested_after_event": F.col("_ingested_at") >= F.col("event_timestamp"),
        "payload_json": J.is_object(J.parse(F.col("_payload"))),
    }


def failed_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Adds ``failed_rules``: the names of the rules each row fails (null counts as failed)."""
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(pred, F.lit(False)), F.lit(name))
                                       for name, pred in rules.items()]))
    return df.withColumn("failed_rules", failed)


def expectation_report(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule: rows failing it and rows checked, in a single pass."""
    aggs = [F.count_if(~F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules.items()]
    wide = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return wide.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, failed_rows)", "_total AS total_rows").select(
        "rule", F.col("failed_rows").cast("bigint"), F.col("total_rows").cast("bigint")
    )


# Fields of the webhook contract per topic.
WEBHOOK_CONTRACT = {
    "mkt.lead_change": ("id", "leadId", "eventType", "occurredAt", "email", "phone"),
    "mkt.form_fill": ("id", "leadId", "eventType", "occurredAt", "email", "phone"),
    "mkt.email_events": ("id", "leadId", "eventType", "occurredAt", "email", "phone", "campaignId"),
}


def schema_drift(messages: DataFrame, contract: Mapping[str, Sequence[str]] = WEBHOOK_CONTRACT) -> DataFrame:
    """Fields added to or missing from the contract, per topic, with message counts."""
    contract_col = F.lit(None).cast("array<string>")
    for topic, fields in contract.items():
        contract_col = F.when(F.col("topic") == topic, F.array(*[F.lit(f) for f in fields])).otherwise(contract_col)
    m = messages.where(F.col("topic").isin(*contract)).select(
        "topic", "published_at", J.keys(F.col("value")).alias("keys"), contract_col.alias("contract")
    ).where(F.col("keys").isNotNull())
    added = m.select("topic", "published_at", F.explode(F.array_distinct(F.array_except("keys", "contract"))).alias(
        "field")).withColumn("change", F.lit("added"))
    removed = m.select("topic", "published_at", F.explode(F.array_except("contract", "keys")).alias(
        "field")).withColumn("change", F.lit("removed"))
    return added.unionByName(removed).groupBy("topic", "field", "change").agg(
        F.count(F.lit(1)).alias("messages"), F.min("published_at").alias("first_seen")
    )


def evolve_schema(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union that adds the incoming table's new columns as nullable; old rows get null."""
    return existing.unionByName(incoming, allowMissingColumns=True)


def payload_field(df: DataFrame, source_field: str, column: str) -> DataFrame:
    """Surface one field of the raw ``_payload`` JSON as a string column."""
    return df.withColumn(column, J.get(J.parse(F.col("_payload")), source_field, "string"))


# Staleness limits of the downstream marts, in minutes.
MART_LIMITS = {
    "bi.campaign_performance": 30,
    "bi.email_metrics": 30,
    "bi.lead_funnel": 30,
    "ml.scoring_features": 30,
    "bi.lead_attributes": 90,
    "ml.lead_context": 90,
    "ml.training_daily": 1470,
}


def freshness(refreshes: DataFrame, start: dt.datetime, end: dt.datetime, every_minutes: int = 15,
              limits: Mapping[str, int] = MART_LIMITS, default_limit: int = 30) -> DataFrame:
    """Age of each mart's last successful refresh at every check time, and a stale flag.

    Check times are generated per mart with ``sequence``; the last success at or
    before each check is an as-of lookup, never a pairing of checks with refreshes.
    """
    marts = refreshes.select("mart").distinct()
    checks = marts.select(
        "mart",
        F.explode(F.sequence(ts_literal(start), ts_literal(end),
                             F.make_dt_interval(mins=F.lit(every_minutes)))).alias("checked_at"),
    )
    ok = refreshes.where(F.col("status") == "success")
    j = as_of_totals(ok, checks, ["mart"], "refreshed_at", "checked_at",
                     {"last_success_at": ("refreshed_at", "max")})
    limit = F.lit(default_limit)
    for mart, minutes in limits.items():
        limit = F.when(F.col("mart") == mart, F.lit(minutes)).otherwise(limit)
    age = (F.unix_micros("checked_at") - F.unix_micros("last_success_at")) / F.lit(60_000_000.0)
    return j.select(
        "mart", "checked_at", "last_success_at", age.alias("age_minutes"),
        F.coalesce(age > limit, F.lit(True)).alias("stale"),
    )


def backlog(offsets: DataFrame, messages: DataFrame, lag_limit: int = 10_000) -> DataFrame:
    """Consumer lag and dead letters at each observation of a consumer group.

    ``messages`` carries ``topic, partition, offset, published_at`` and a
    boolean ``invalid``. Per observed partition, the end offset and the number
    of invalid messages so far are as-of totals over the partition's messages.
    """
    ev = messages.select("topic", "partition", "published_at", "offset",
                         F.col("invalid").cast("bigint").alias("bad"))
    probes = offsets.select("consumer_group", "topic", "partition", "committed_offset", "observed_at")
    j = as_of_totals(ev, probes, ["topic", "partition"], "published_at", "observed_at",
                     {"max_offset": ("offset", "max"), "dead": ("bad", "sum")}, HOUR)
    end = F.coalesce(F.col("max_offset") + 1, F.lit(0))
    part_lag = F.when(F.col("committed_offset").isNull(), end).otherwise(end - F.col("committed_offset"))
    per = j.select("consumer_group", "observed_at", part_lag.alias("lag"),
                   F.coalesce("dead", F.lit(0)).alias("dead"))
    return per.groupBy("consumer_group", "observed_at").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("lag").cast("bigint").alias("lag"),
        F.max("lag").cast("bigint").alias("max_partition_lag"),
        F.sum("dead").cast("bigint").alias("dead_letters"),
    ).select(
        "consumer_group", "observed_at", "partitions", "lag", "max_partition_lag",
        (F.col("lag") > lag_limit).alias("lag_alert"), "dead_letters", (F.col("dead_letters") > 0).alias(
            "dead_letter_alert"),
    )


def raw_increment(df: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Rows ingested in ``(since, until]``; a range filter the Parquet scan pushes down."""
    return df.where((F.col("_ingested_at") > ts_literal(since)) & (F.col("_ingested_at") <= ts_literal(until)))


def dedupe_raw(df: DataFrame) -> DataFrame:
    """One row per raw record, from its earliest delivery."""
    return raw_records(df)


def duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs more than once (a table-level expectation)."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return df.join(dup.select(*keys), list(keys), "left_semi")


def publish_if_valid(spark, df: DataFrame, root: str, rules: Mapping[str, Column], blocking: Sequence[str],
                     unique_keys: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version and publish it only if no blocking rule fails.

    The version is written first and checked as written; publishing appends
    its path to ``{root}/_published``, whose latest entry readers follow
    (``published_version``). A failed check leaves the last good version in
    place. Returns the per-rule report with the version and the verdict.
    """
    import uuid

    version = f"{root}/versions/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    written = spark.read.parquet(version)
    report = expectation_report(written, rules)
    if unique_keys:
        dup = duplicate_key_rows(written, unique_keys).agg(F.count(F.lit(1)).alias("failed_rows"))
        report = report.unionByName(dup.select(
            F.lit("unique_key").alias("rule"), F.col("failed_rows").cast("bigint"),
            F.lit(written.count()).cast("bigint").alias("total_rows")))
    blocking = list(blocking) + (["unique_key"] if unique_keys else [])
    report = report.withColumn("blocking", F.col("rule").isin(*blocking)).persist()
    blocked = report.where(F.col("blocking") & (F.col("failed_rows") > 0)).count()
    if blocked == 0:
        spark.createDataFrame([(version,)], "version string").withColumn(
            "published_at", F.current_timestamp()).write.mode("append").parquet(f"{root}/_published")
    return report.withColumn("version", F.lit(version)).withColumn("published", F.lit(blocked == 0))


def published_version(spark, root: str) -> str | None:
    """Path of the latest published version, or None if nothing was ever published."""
    try:
        row = spark.read.parquet(f"{root}/_published").orderBy(F.desc("published_at")).select("version").first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None else row[0]


def stale_mart_alerts(checks: DataFrame) -> DataFrame:
    """One alert per mart each time it turns stale (the check before it was fresh, or none)."""
    from pyspark.sql import Window

    w = Window.partitionBy("mart").orderBy("checked_at")
    return checks.withColumn("_was", F.lag("stale").over(w)).where(
        F.col("stale") & ~F.coalesce(F.col("_was"), F.lit(False))
    ).select("mart", F.col("checked_at").alias("alert_at"), "last_success_at", "age_minutes")


def backlog_alerts(report: DataFrame) -> DataFrame:
    """Observations that raise a lag or dead-letter alert, with the reasons."""
    reasons = F.array_compact(F.array(F.when(F.col("lag_alert"), F.lit("lag")),
                                      F.when(F.col("dead_letter_alert"), F.lit("dead_letters"))))
    return report.where(F.col("lag_alert") | F.col("dead_letter_alert")).withColumn("reasons", reasons)
