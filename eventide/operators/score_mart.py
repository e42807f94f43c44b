"""Stored lead-scoring models, the scores they gave, and what became of the leads.

A model is saved under the cutoff of its training data. Scoring loads the newest
model whose labels were complete on the scoring date, so it never trains and
never knows more than one could know that day. Scoring a date again replaces its
scores; labels are added when the thirty days after it have passed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefmt import ts_literal
from eventide.operators import ml as ML
from eventide.sources.steps import StepTables

HORIZON = dt.timedelta(days=30)


class ScoreMart:
    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.tables = StepTables(spark, root, {
            "models": "cutoff string, path string",
            "scores": "scored_for timestamp, lead_id bigint, model_cutoff timestamp, score double"})

    def store_model(self, model: PipelineModel, cutoff: dt.datetime) -> None:
        version = self.tables.new_version()
        path = f"{self.root}/saved/{version}"
        model.save(path)
        self.tables.append("models", self.tables.spark.createDataFrame([(cutoff.isoformat(), path)], "cutoff string, path string"), version)
        self.tables.finish(f"model {cutoff.isoformat()}", version)

    def model_for(self, at: dt.datetime) -> tuple[PipelineModel, dt.datetime]:
        """The newest stored model that was trained on labels complete at ``at``, and its cutoff."""
        stored = self.tables.read("models").join(self.tables.steps(), "version").orderBy("finished_at").collect()
        usable = {dt.datetime.fromisoformat(r.cutoff): r.path for r in stored}  # of a cutoff's models, the last one
        usable = {cutoff: path for cutoff, path in usable.items() if cutoff + HORIZON <= at}
        if not usable:
            raise LookupError(f"no stored model has complete labels at {at.isoformat()}")
        return PipelineModel.load(usable[max(usable)]), max(usable)

    def score(self, population: DataFrame, at: dt.datetime) -> None:
        """Score the leads of one date with the stored model."""
        model, cutoff = self.model_for(at)
        scored = ML.score(model, population).select(
            ts_literal(at).alias("scored_for"), "lead_id", ts_literal(cutoff).alias("model_cutoff"), "score")
        version = self.tables.new_version()
        self.tables.append("scores", scored, version)
        self.tables.finish(f"scores {at.isoformat()}", version)

    def scores(self) -> DataFrame:
        """The scores of each date's last run."""
        last = self.tables.steps().where(F.col("step").startswith("scores ")).groupBy("step").agg(
            F.max_by("version", "finished_at").alias("version"))
        return self.tables.read("scores").join(last, "version", "left_semi").drop("version")

    def labelled(self, activities: DataFrame) -> DataFrame:
        """All scores with ``label``: 1 if the lead became sales-qualified within thirty days."""
        scores = self.scores()
        dates = [dt.datetime.fromisoformat(r[0]) for r in scores.select(
            F.date_format("scored_for", "yyyy-MM-dd'T'HH:mm:ss'+00:00'")).distinct().collect()]
        none = scores.select("scored_for", "lead_id").limit(0)
        happened = reduce(DataFrame.unionByName, [
            ML.qualified_within(activities, at).select(ts_literal(at).alias("scored_for"), "lead_id") for at in dates], none)
        labels = happened.withColumn("label", F.lit(1))
        return scores.join(labels, ["scored_for", "lead_id"], "left").select(
            "scored_for", "lead_id", "model_cutoff", "score", F.coalesce("label", F.lit(0)).alias("label"))
