"""Only valid versions reach readers, and JSON text must be exactly one value."""

from pyspark.sql import functions as F

from eventide.functions import jsonval
from eventide.operators import quality as Q
from eventide.session import ensure_utc, run_folder


def test_a_bad_version_leaves_the_good_one(spark):
    root = run_folder(spark, "test-publish")
    rules = {"positive": F.col("v") > 0}
    good, bad = spark.createDataFrame([(1, 5)], "k int, v int"), spark.createDataFrame([(1, 5), (2, -1)], "k int, v int")
    assert Q.publish_if_valid(spark, good, root, rules, list(rules), ["k"]).first()["published"]
    assert not Q.publish_if_valid(spark, bad, root, rules, list(rules), ["k"]).first()["published"]
    assert spark.read.parquet(Q.published_version(spark, root)).collect() == good.collect()


def test_json_is_one_value(spark):
    ensure_utc(spark)
    # Deliberately malformed texts, made up for the test, with what should come of them.
    texts = {'{"id":"a"}': True, '{"id":"a"} trailing': False, '{"id":1} {"id":2}': False, '{"id":1}, {"id":2}': False,
             "{'id':'a'}": False, '{"id":1,"id":2}': True, "": False, '{"id":': False}
    rows = spark.createDataFrame(list(texts.items()), "t string, ok boolean")
    found = rows.select("t", jsonval.is_object(jsonval.parse(F.col("t"))).alias("ok"), jsonval.keys(F.col("t")).isNotNull().alias("k"))
    assert {r.t: (r.ok, r.k) for r in found.collect()} == {t: (ok, ok) for t, ok in texts.items()}
