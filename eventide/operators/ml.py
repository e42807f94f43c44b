"""ML mart: point-in-time training sets and lead scoring models.

Features for a cutoff ``T`` read only records strictly before ``T``; labels read
only ``[T, T + horizon)``. The same feature builder serves training (past
cutoff, labels known) and scoring (current cutoff), so features cannot drift
between the two. Models are ``pyspark.ml`` pipelines, trained and applied as
distributed jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timefmt import ts_literal
from eventide.operators.dedup import latest_per_key, raw_records
from eventide.operators.marts import ENGAGED_ACTIVITY, ENGAGED_EMAIL, floor_days

QUALIFIED_STAGES = ("sql", "opportunity", "customer")
NUMERIC_FEATURES = ("events_30d", "opens_30d", "clicks_30d", "total_score", "days_since_last_engagement",
                    "days_since_created")
CATEGORICAL_FEATURES = ("segment", "channel")


def _between(col: str, start, end):
    return (F.col(col) >= start) & (F.col(col) < end)


def lead_features(leads: DataFrame, activities: DataFrame, email_events: DataFrame, cutoff: dt.datetime,
                  window_days: int = 30) -> DataFrame:
    """Point-in-time features of every lead created before ``cutoff``."""
    t = ts_literal(cutoff)
    start = t - F.make_dt_interval(days=F.lit(window_days))
    lr = raw_records(leads).where(F.col("event_timestamp") < t)
    a = raw_records(activities).where(F.col("event_timestamp") < t)
    e = raw_records(email_events).where(F.col("event_timestamp") < t)
    created = lr.groupBy("lead_id").agg(F.min("event_timestamp").alias("created_at"))
    latest = latest_per_key(lr, ["lead_id"], ["event_timestamp", "source_id"], ["segment", "channel"])
    ev = a.select("lead_id", "event_timestamp", F.lit(None).cast("string").alias("event_type"),
                  "activity_type", "score_delta").unionByName(
        e.select("lead_id", "event_timestamp", "event_type", F.lit(None).cast("string").alias("activity_type"),
                 F.lit(None).cast("int").alias("score_delta")))
    recent = _between("event_timestamp", start, t)
    engaged = F.col("event_type").isin(*ENGAGED_EMAIL) | F.col("activity_type").isin(*ENGAGED_ACTIVITY)
    agg = ev.groupBy("lead_id").agg(
        F.count_if(recent).alias("events_30d"),
        F.count_if(recent & (F.col("event_type") == "opened")).alias("opens_30d"),
        F.count_if(recent & (F.col("event_type") == "clicked")).alias("clicks_30d"),
        F.coalesce(F.sum("score_delta"), F.lit(0)).cast("bigint").alias("total_score"),
        F.max(F.when(engaged, F.col("event_timestamp"))).alias("_last_engaged"),
    )
    f = created.join(latest, "lead_id", "left").join(agg, "lead_id", "left")
    zero = F.lit(0).cast("bigint")
    return f.select(
        "lead_id",
        *[F.coalesce(c, zero).alias(c) for c in ("events_30d", "opens_30d", "clicks_30d", "total_score")],
        floor_days(t, F.col("_last_engaged")).alias("days_since_last_engagement"),
        floor_days(t, F.col("created_at")).alias("days_since_created"),
        "segment", "channel",
    )


def qualified_before(activities: DataFrame, cutoff: dt.datetime) -> DataFrame:
    t = ts_literal(cutoff)
    return raw_records(activities).where((F.col("event_timestamp") < t) & F.col("stage").isin(*QUALIFIED_STAGES)) \
        .select("lead_id").distinct()


def qualified_within(activities: DataFrame, cutoff: dt.datetime, horizon_days: int = 30) -> DataFrame:
    t = ts_literal(cutoff)
    end = t + F.make_dt_interval(days=F.lit(horizon_days))
    return raw_records(activities).where(_between("event_timestamp", t, end) & F.col("stage").isin(*QUALIFIED_STAGES)) \
        .select("lead_id").distinct()


def scoring_population(leads: DataFrame, activities: DataFrame, email_events: DataFrame,
                       cutoff: dt.datetime) -> DataFrame:
    """Leads created before the cutoff that were not yet sales-qualified, with features."""
    feats = lead_features(leads, activities, email_events, cutoff)
    return feats.join(qualified_before(activities, cutoff), "lead_id", "left_anti")


def training_set(leads: DataFrame, activities: DataFrame, email_events: DataFrame, cutoff: dt.datetime,
                 horizon_days: int = 30) -> DataFrame:
    """Scoring population at ``cutoff`` labelled 1 if qualified within the horizon."""
    pop = scoring_population(leads, activities, email_events, cutoff)
    pos = qualified_within(activities, cutoff, horizon_days).withColumn("_pos", F.lit(1))
    return pop.join(pos, "lead_id", "left").withColumn("label", F.coalesce("_pos", F.lit(0)).cast("int")).drop("_pos")


def engaged_leads(activities: DataFrame, email_events: DataFrame, start, end) -> DataFrame:
    e = raw_records(email_events).where(F.col("event_type").isin(*ENGAGED_EMAIL) & _between("event_timestamp", start, end))
    a = raw_records(activities).where(F.col("activity_type").isin(*ENGAGED_ACTIVITY)
                                      & _between("event_timestamp", start, end))
    return e.select("lead_id").unionByName(a.select("lead_id")).distinct()


def churn_set(leads: DataFrame, activities: DataFrame, email_events: DataFrame, cutoff: dt.datetime,
              window_days: int = 30) -> DataFrame:
    """Leads engaged in the 30 days before the cutoff, labelled 1 if not engaged in the 30 after."""
    t = ts_literal(cutoff)
    span = F.make_dt_interval(days=F.lit(window_days))
    pop = engaged_leads(activities, email_events, t - span, t)
    later = engaged_leads(activities, email_events, t, t + span).withColumn("_kept", F.lit(1))
    feats = lead_features(leads, activities, email_events, cutoff)
    return feats.join(pop, "lead_id", "left_semi").join(later, "lead_id", "left").withColumn(
        "label", F.when(F.col("_kept").isNull(), 1).otherwise(0).cast("int")).drop("_kept")


def scoring_pipeline() -> Pipeline:
    """Imputation, one-hot categories, scaling and a logistic regression."""
    numeric = [f"_{c}_d" for c in NUMERIC_FEATURES]
    imputer = Imputer(inputCols=numeric, outputCols=[c + "_i" for c in numeric], strategy="median")
    indexers = [StringIndexer(inputCol=c, outputCol=c + "_ix", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[c + "_ix" for c in CATEGORICAL_FEATURES],
                            outputCols=[c + "_oh" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[c + "_i" for c in numeric] + ["_never_engaged"] + [c + "_oh" for c in CATEGORICAL_FEATURES],
        outputCol="_raw_features")
    scaler = StandardScaler(inputCol="_raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[imputer, *indexers, encoder, assembler, scaler, lr])


def _prepare(df: DataFrame) -> DataFrame:
    out = df.withColumn("_never_engaged", F.col("days_since_last_engagement").isNull().cast("double"))
    for c in NUMERIC_FEATURES:
        out = out.withColumn(f"_{c}_d", F.col(c).cast("double"))
    for c in CATEGORICAL_FEATURES:
        out = out.withColumn(c, F.coalesce(F.lower(F.trim(F.col(c))), F.lit("unknown")))
    return out


def train(training: DataFrame) -> PipelineModel:
    """Fit the pipeline; the prepared rows are kept for the fit's repeated passes."""
    prepared = _prepare(training).persist()
    try:
        return scoring_pipeline().fit(prepared)
    finally:
        prepared.unpersist()


def score(model: PipelineModel, population: DataFrame, column: str = "score") -> DataFrame:
    """Probability of the positive class for each lead of the population."""
    scored = model.transform(_prepare(population))
    return scored.select("lead_id", vector_to_array("probability").getItem(1).alias(column))
