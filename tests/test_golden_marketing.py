"""Hand-built marketing records with known answers."""

import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from eventide.functions.signing import hmac_sha256_hex
from eventide.operators import history as H
from eventide.operators import identity as I
from eventide.operators import marts as M
from eventide.operators import quality as Q
from eventide.schemas import CAMPAIGNS_RAW, EMAIL_EVENTS_RAW, LEADS_RAW, PROGRAMS_RAW


def day(n, h=0):
    return dt.datetime(2025, 10, n, h)


def lead_row(sid, ts, lead, name=None, email=None, phone=None, ingested=None):
    return (sid, ts, lead, name, email, phone, None, None, None, ingested or ts, "s3://x", "v1", "{}")


def history(spark, rows):
    df = spark.createDataFrame(rows, LEADS_RAW)
    out = H.attribute_history(df).orderBy("valid_from").collect()
    return [(r["name"], r["valid_from"], r["valid_to"], r["is_current"]) for r in out]


def test_type2_late_change_splits_a_version(spark):
    rows = [lead_row("s1", day(1), 1, "A"), lead_row("s2", day(2), 1, "A"), lead_row("s4", day(4), 1, "B"),
            lead_row("s3", day(3), 1, "C", ingested=day(9))]
    assert history(spark, rows) == [("A", day(1), day(3), False), ("C", day(3), day(4), False),
                                    ("B", day(4), None, True)]


def test_type2_late_change_between_equal_values(spark):
    rows = [lead_row("s1", day(1), 1, "A"), lead_row("s3", day(3), 1, "A"), lead_row("s2", day(2), 1, "B")]
    assert history(spark, rows) == [("A", day(1), day(2), False), ("B", day(2), day(3), False),
                                    ("A", day(3), None, True)]


def test_stitching_chains_and_blanks(spark):
    # Made-up contact details for the test.
    rows = [lead_row("a", day(1), 1, email="X@Mail.example "), lead_row("b", day(1), 2, email="x@mail.example",
                                                                           phone="+1 555 123 4567"),
            lead_row("c", day(1), 3, phone="(555) 1234567".replace("(", "1 (")),
            lead_row("d", day(1), 4, email=" ", phone=""), lead_row("e", day(1), 5, email="", phone="12")]
    leads = spark.createDataFrame(rows, LEADS_RAW)
    persons = {r["lead_id"]: r["person_id"] for r in I.stitch(spark, leads).collect()}
    assert persons == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}
    pairs = {(r["lead_a"], r["lead_b"]): (r["by_email"], r["by_phone"]) for r in I.exact_matches(leads).collect()}
    assert pairs == {(1, 2): (True, False), (2, 3): (False, True)}


def test_attribution_latest_send_within_seven_days(spark):
    def ev(sid, ts, kind, campaign):
        return (sid, ts, 7, kind, campaign, None, ts, "s3://x", "v1", "{}")

    df = spark.createDataFrame([ev("s1", day(1), "sent", 1), ev("s3", day(3), "sent", 3),
                                ev("k2", day(2), "clicked", 1), ev("k3", day(3), "clicked", 3),
                                ev("k11", day(11), "clicked", 3)], EMAIL_EVENTS_RAW)
    got = {r["source_id"]: (r["send_source_id"], r["attributed"]) for r in M.attribute_engagement(df).collect()}
    assert got == {"k2": ("s1", True), "k3": ("s3", True), "k11": (None, False)}


def test_orphan_campaign_is_kept_and_flagged(spark):
    camps = spark.createDataFrame([("c1", day(1), 10, 99, "Spring", "A", day(1), "s3://x", "v1", "{}")], CAMPAIGNS_RAW)
    progs = spark.createDataFrame([("p1", day(1), 1, "Other", day(1), "s3://x", "v1", "{}")], PROGRAMS_RAW)
    (row,) = M.campaign_hierarchy(camps, progs).collect()
    assert row["campaign_id"] == 10 and row["program_missing"] and row["program_name"] is None


def test_hmac_matches_rfc4231_case_2(spark):
    # Key and message are the published RFC 4231 test vector, not a real secret.
    df = spark.createDataFrame([("what do ya want for nothing?",)], "m string")
    (got,) = df.select(hmac_sha256_hex(F.col("m"), b"Jefe")).first()
    assert got == "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"
    assert got == hmac.new(b"Jefe", b"what do ya want for nothing?", hashlib.sha256).hexdigest()
    changed = df.select(hmac_sha256_hex(F.lit("what do ya want for nothing!"), b"Jefe")).first()[0]
    assert changed != got


def test_freshness_limit_is_strict(spark):
    refreshes = spark.createDataFrame([
        ("bi.email_metrics", dt.datetime(2026, 3, 2, 0, 0), 1, "success"),
        ("bi.email_metrics", dt.datetime(2026, 3, 2, 0, 29), None, "failed"),
    ], "mart string, refreshed_at timestamp, rows_written long, status string")
    out = Q.freshness(refreshes, dt.datetime(2026, 3, 2, 0, 30), dt.datetime(2026, 3, 2, 0, 31), 1).orderBy(
        "checked_at").collect()
    assert [(r["age_minutes"], r["stale"]) for r in out] == [(30.0, False), (31.0, True)]


def test_backlog_threshold_is_strict(spark):
    msgs = spark.createDataFrame([("t", 0, 10_000 + i, dt.datetime(2026, 3, 2), i == 0) for i in range(2)],
                                 "topic string, partition int, offset long, published_at timestamp, invalid boolean")
    offs = spark.createDataFrame([("g", "t", 0, 1, dt.datetime(2026, 3, 2, 1)),
                                  ("g", "t", 0, 2, dt.datetime(2026, 3, 2, 2))],
                                 "consumer_group string, topic string, partition int, committed_offset long, "
                                 "observed_at timestamp")
    out = Q.backlog(offs, msgs).orderBy("observed_at").collect()
    assert [(r["lag"], r["lag_alert"]) for r in out] == [(10_001, True), (10_000, False)]
    assert all(r["dead_letters"] == 1 and r["dead_letter_alert"] for r in out)


def test_raw_dedup_keeps_old_records_once(spark):
    rows = [lead_row("k", day(5), 1, "A", ingested=day(5, 1)), lead_row("k", day(5), 1, "A", ingested=day(5, 2)),
            lead_row("k", day(5), 1, "A", ingested=day(9)), lead_row("old", dt.datetime(2024, 10, 1), 2, "B")]
    out = Q.dedupe_raw(spark.createDataFrame(rows, LEADS_RAW)).collect()
    assert sorted((r["source_id"], r["_ingested_at"]) for r in out) == [
        ("k", day(5, 1)), ("old", dt.datetime(2024, 10, 1))]
    again = Q.dedupe_raw(Q.dedupe_raw(spark.createDataFrame(rows, LEADS_RAW))).count()
    assert again == 2


def test_alerts_fire_on_entering_the_bad_state(spark):
    checks = spark.createDataFrame([
        ("m", dt.datetime(2026, 3, 2, 0, 0), False), ("m", dt.datetime(2026, 3, 2, 0, 15), True),
        ("m", dt.datetime(2026, 3, 2, 0, 30), True), ("m", dt.datetime(2026, 3, 2, 0, 45), False),
        ("m", dt.datetime(2026, 3, 2, 1, 0), True), ("n", dt.datetime(2026, 3, 2, 0, 0), True),
    ], "mart string, checked_at timestamp, stale boolean").withColumn(
        "last_success_at", F.lit(None).cast("timestamp")).withColumn("age_minutes", F.lit(None).cast("double"))
    got = sorted((r["mart"], r["alert_at"]) for r in Q.stale_mart_alerts(checks).collect())
    assert got == [("m", dt.datetime(2026, 3, 2, 0, 15)), ("m", dt.datetime(2026, 3, 2, 1, 0)),
                   ("n", dt.datetime(2026, 3, 2, 0, 0))]
    report = spark.createDataFrame([("g", 1, True, False), ("g", 2, False, True), ("g", 3, False, False)],
                                   "consumer_group string, observed_at int, lag_alert boolean, dead_letter_alert boolean")
    assert [r["reasons"] for r in Q.backlog_alerts(report).orderBy("observed_at").collect()] == [["lag"], ["dead_letters"]]


def test_a_bridging_lead_merges_two_earlier_persons(spark):
    # Made-up contact details for the test.
    rows = [lead_row("a", day(1), 1, email="a@x.example", ingested=day(1)),
            lead_row("b", day(1), 2, phone="555 123 4567", ingested=day(1)),
            lead_row("c", day(1), 4, email="z@x.example", ingested=day(1)),
            lead_row("d", day(9), 3, email="A@x.example", phone="5551234567", ingested=day(9)),
            lead_row("e", day(9), 5, email="z@x.example", ingested=day(9))]
    leads = spark.createDataFrame(rows, LEADS_RAW)
    earlier = leads.where(F.col("_ingested_at") < F.lit(day(5)))
    got = [(r["person_id"], r["earlier_person_ids"], r["leads"]) for r in I.merged_persons(spark, earlier, leads).collect()]
    assert got == [(1, [1, 2], 3)]
