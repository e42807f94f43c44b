"""Fields of any name become columns; models are stored and scores replaced."""

import datetime as dt
import os

import pytest

from eventide.operators import ml as ML
from eventide.operators.score_mart import ScoreMart
from eventide.session import run_folder
from eventide.sources.growing import GrowingTables

UTC = dt.timezone.utc


def test_fields_of_any_name(spark):
    columns = "lead_id bigint, _ingested_at timestamp, _payload string"
    tables = GrowingTables(spark, run_folder(spark, "growing_test"), {"leads": columns})
    # Made-up payloads: names with dots, quotes and other case, one that a column has already, and no object at all.
    days = [['{"id": 1}', "[1]", None], ['{"id": 2, "a.b": "x", "Lead_ID": null}', '{"it\'s": [1]}'], ['{"ID": 5}', "{broken"]]
    found = []
    for n, payloads in enumerate(days):
        rows = [(i, dt.datetime(2026, 1, 1 + n, 12, tzinfo=UTC), p) for i, p in enumerate(payloads)]
        batch = spark.createDataFrame(rows, columns)
        found.append(tables.load("leads", batch, f"day {n}"))
        assert tables.load("leads", batch, f"day {n}") == []
    assert found == [[], ["Lead_ID", "a.b", "it's"], ["ID"]]
    loaded = tables.read("leads")
    assert loaded.count() == 7 and len(loaded.columns) == 7
    report = {(r.field, r.day.day): (r.records, r.filled) for r in tables.new_fields().collect()}
    assert report == {("a.b", 2): (2, 1), ("Lead_ID", 2): (2, 0), ("it's", 2): (2, 1), ("a.b", 3): (2, 0), ("Lead_ID", 3): (2, 0),
                      ("it's", 3): (2, 0), ("ID", 3): (2, 1)}


def test_scores_are_replaced_and_models_never_too_new(spark):
    # Made up: leads with more events qualify.
    rows = [(i, i, i, i, i, 5, 9, "smb", "webinar", int(i > 5)) for i in range(10)]
    names = [*ML.NUMERIC_FEATURES, *ML.CATEGORICAL_FEATURES]
    training = spark.createDataFrame(rows, ["lead_id", *names, "label"])
    mart = ScoreMart(spark, run_folder(spark, "score_test"))
    at = dt.datetime(2026, 2, 1, tzinfo=UTC)
    mart.store_model(ML.train(training), at - dt.timedelta(days=29))
    with pytest.raises(LookupError):
        mart.score(training.drop("label"), at)
    mart.store_model(ML.train(training), at - dt.timedelta(days=30))
    mart.score(training.drop("label"), at)
    mart.score(training.drop("label").where("lead_id > 3"), at)
    scores = {r.lead_id: r.score for r in mart.scores().collect()}
    assert sorted(scores) == list(range(4, 10)) and scores[9] > scores[4]
