"""End-to-end runs: replaying dead letters, publishing curated tables, the daily
marketing refresh and the commerce dashboard backfill.

These compose the operators into the scheduled jobs a data team runs. Their
outputs are run reports (what was written, how many rows, what was blocked),
and every table they build is written below a fresh run folder of the
cluster's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import commerce as C
from eventide.operators import history as H
from eventide.operators import identity as I
from eventide.operators import marts as M
from eventide.operators import quality as Q
from eventide.plans.incremental import refresh_daily_mart
from eventide.plans.operations import WEBHOOK_KEY
from eventide.schemas import STREAM_ID, TABLES
from eventide.session import run_folder
from eventide.sources import topics as T
from eventide.sources.tables import read_table
from eventide.streaming.ingest import append_new_records, quarantine, replay_dead_letters, sign_unsigned

PIPELINE_VERSION = "eventide 0.1"


RAW_TABLES = ("leads_raw", "activities_raw", "email_events_raw")


def quarantine_and_replay(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine rejected webhook messages, then replay them with the unsigned ones signed.

    Returns per rejection reason: messages replayed, accepted on replay, still
    rejected, and records that the replay added to those of the raw tables.
    """
    root = run_folder(spark, "quarantine_and_replay")
    checked = T.check_webhooks(read_table(spark, base, "topic_messages"), WEBHOOK_KEY)
    quarantine(checked, f"{root}/dead_letters")
    return replay_dead_letters(
        spark, f"{root}/dead_letters", f"{root}/replayed", f"{root}/raw", WEBHOOK_KEY, PIPELINE_VERSION,
        lambda letters: sign_unsigned(letters, WEBHOOK_KEY), {t: read_table(spark, base, t) for t in RAW_TABLES})


# Expectations of the curated lead table; each of them blocks publishing.
def curated_lead_rules():
    rules = Q.lead_expectations()
    return {k: v for k, v in rules.items() if k in ("lead_id_present", "email_shape", "segment_known")}


CURATED_BLOCKING = ("lead_id_present", "email_shape", "segment_known")


def curated_leads(leads: DataFrame) -> DataFrame:
    """Current lead records with dictionary-mapped segment and channel."""
    return Q.canonicalize(H.current_leads(leads)).drop("unmapped")


def publish_if_valid(spark: SparkSession, base: str) -> DataFrame:
    """Build the curated lead table, check it, and publish it only if it passes."""
    root = run_folder(spark, "curated_leads_published")
    return Q.publish_if_valid(spark, curated_leads(read_table(spark, base, "leads_raw")), root,
                              curated_lead_rules(), CURATED_BLOCKING, ["lead_id"])


def _write(df: DataFrame, path: str) -> int:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def marketing_daily_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The scheduled marketing run, step by step, with rows written per output."""
    return refresh_marketing(spark, base, run_folder(spark, "marketing_daily_refresh"))


def refresh_marketing(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Ingest new webhook records and rebuild what depends on them below ``root``.

    New records are stored beside the raw tables, which aren't copied, and read
    together with them: to deduplicate, resolve identities, rebuild history and
    journeys, refresh the BI and ML marts, and publish the curated lead table
    if it passes its checks.
    """
    report = []
    raw = {t: read_table(spark, base, t) for t in RAW_TABLES}
    checked = T.check_webhooks(read_table(spark, base, "topic_messages"), WEBHOOK_KEY)
    quarantine(checked, f"{root}/dead_letters")
    written = append_new_records(spark, T.webhook_records(checked), f"{root}/raw", PIPELINE_VERSION, raw)
    for t, n in written.items():
        report.append(("ingest_webhooks", t, n))
        if n:
            raw[t] = raw[t].unionByName(spark.read.schema(TABLES[t]).parquet(f"{root}/raw/{t}"))
    # Half of a raw row is its payload; only the curated copy of the email events needs it, so no other step shuffles it.
    leads, acts, emails = (raw[t].drop("_payload", "_pipeline_version") for t in RAW_TABLES)
    leads = H.fill_partial_records(leads)
    persons = I.stitch(spark, leads)
    outputs = {
        "curated/email_events": Q.dedupe_raw(raw["email_events_raw"]),
        "curated/persons": persons,
        "curated/lead_attribute_history": H.attribute_history(leads),
        "curated/lead_stage_history": H.stage_history(acts),
        "curated/lead_journey": H.lead_journey(acts, emails),
        "bi/campaign_performance": M.campaign_performance(emails, read_table(spark, base, "campaigns_raw")),
        "bi/email_metrics": M.email_metrics(emails),
        "bi/lead_funnel": M.funnel_distribution(acts),
        "ml/scoring_features": M.lead_feature_mart(leads, acts, emails, persons),
    }
    for name, df in outputs.items():
        report.append(("refresh", name, _write(df, f"{root}/{name}")))
    first = refresh_daily_mart(spark, emails, f"{root}/bi/email_daily", None,
                               None, f"{root}/refresh_log")
    report.append(("refresh", "bi/email_daily days", first))
    published = Q.publish_if_valid(spark, curated_leads(leads), f"{root}/curated/leads", curated_lead_rules(),
                                   CURATED_BLOCKING, ["lead_id"])
    ok = published.select("published").first()[0]
    report.append(("publish", "curated/leads", 1 if ok else 0))
    return spark.createDataFrame(report, "step string, output string, rows long")


def commerce_dashboard_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild every commerce window result from the topics' first offset.

    The topic messages are decoded into typed streams (invalid ones
    quarantined), then each dashboard result is recomputed over the full
    history and written. Live processing continues from the same decoders
    with ``eventide.streaming.dashboard.start_dashboard``. Returns rows and
    window range per result.
    """
    root = run_folder(spark, "commerce_dashboard_backfill")
    decoded = T.decode_commerce(read_table(spark, base, "topic_messages")).persist()
    decoded.where(~F.col("valid")).select(*T.DECODED_COLUMNS).write.parquet(f"{root}/dead_letters")
    streams = {t: T.typed_stream(decoded, t) for t in STREAM_ID}
    for t, df in streams.items():
        df.write.parquet(f"{root}/streams/{t}")
    o, v, c = (spark.read.parquet(f"{root}/streams/{t}") for t in ("shop_orders", "shop_views", "shop_cart"))
    decoded.unpersist()
    counts = C.product_counts(o)
    results = {
        "revenue_by_category_minute": C.revenue_by_category(o),
        "product_order_counts_sliding": counts,
        "top_products_per_window": C.top_products_per_window(counts),
        "cart_activity_by_product": C.cart_activity(c),
        "views_by_category_minute": C.views_by_category(v),
        "unique_buyers_hourly": C.unique_buyers(o),
        "cumulative_revenue_hourly": C.cumulative_revenue(o),
        "lifetime_user_metrics": C.lifetime_metrics(o),
        "cart_to_order_conversions": C.cart_conversions(c, o),
        "abandoned_product_views": C.abandoned_views(v, o),
    }
    summary = None
    for name, df in results.items():
        df.write.parquet(f"{root}/results/{name}")
        back = spark.read.parquet(f"{root}/results/{name}")
        has_window = "window_start" in back.columns
        row = back.agg(
            F.lit(name).alias("result"), F.count(F.lit(1)).alias("rows"),
            (F.min("window_start") if has_window else F.lit(None).cast("timestamp")).alias("first_window"),
            (F.max("window_start") if has_window else F.lit(None).cast("timestamp")).alias("last_window"),
        )
        summary = row if summary is None else summary.unionByName(row)
    return summary
