"""BI and ML marts over curated marketing records.

All inputs are raw tables; each function reduces them to records first
(``raw_records``), so redeliveries never count twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.contact import email_hash
from eventide.functions.money import safe_ratio
from eventide.functions.timefmt import ts_literal
from eventide.operators.dedup import latest_per_key, raw_records
from eventide.operators.history import current_leads, lead_journey
from eventide.operators.sequence import as_of_totals, first_crossing

ENGAGED_EMAIL = ("opened", "clicked")
ENGAGED_ACTIVITY = ("form_fill", "web_visit")

# Funnel stages in order; other stage values are not ranked.
STAGE_RANKS = (("new", 1), ("engaged", 2), ("mql", 3), ("sql", 4), ("opportunity", 5), ("customer", 6))


def campaign_hierarchy(campaigns: DataFrame, programs: DataFrame) -> DataFrame:
    """One row per campaign variant with its program; orphans kept and flagged."""
    c = latest_per_key(raw_records(campaigns), ["campaign_id", "variant"], ["event_timestamp", "source_id"],
                       ["name", "program_id"])
    p = latest_per_key(raw_records(programs), ["program_id"], ["event_timestamp", "source_id"], ["name"])
    p = p.select("program_id", F.col("name").alias("program_name"), F.lit(True).alias("_known"))
    return c.join(p, "program_id", "left").select(
        "campaign_id", "variant", F.col("name").alias("campaign_name"), "program_id", "program_name",
        F.col("_known").isNull().alias("program_missing"),
    )


def attribute_engagement(email_events: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Each open and click credited to the lead's latest send at or before it within the lookback.

    An as-of join per lead: the latest send is the greatest
    ``struct(send time, source_id, ...)`` at or before the engagement, found
    by ``as_of_totals`` without pairing engagements with sends.
    """
    recs = raw_records(email_events)
    sends = recs.where(F.col("event_type") == "sent").select(
        "lead_id", "event_timestamp",
        F.struct(
            F.col("event_timestamp").alias("t"), F.col("source_id").alias("sid"),
            F.col("campaign_id").alias("cid"), F.col("variant").alias("var"),
        ).alias("send"),
    )
    eng = recs.where(F.col("event_type").isin(*ENGAGED_EMAIL)).select(
        "lead_id", "source_id", "event_timestamp", "event_type", "campaign_id"
    )
    joined = as_of_totals(sends, eng, ["lead_id"], "event_timestamp", "event_timestamp", {"send": ("send", "max")})
    in_window = F.col("send.t") >= F.col("event_timestamp") - F.make_dt_interval(days=F.lit(lookback_days))
    send = F.when(in_window, F.col("send"))
    return joined.select(
        "source_id", "event_timestamp", "lead_id", "event_type", "campaign_id",
        send["sid"].alias("send_source_id"), send["cid"].alias("send_campaign_id"),
        send["var"].alias("send_variant"), F.coalesce(in_window, F.lit(False)).alias("attributed"),
    )


def campaign_performance(email_events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sends, opens and clicks at variant, campaign, program and total level.

    ``rollup`` computes all four levels in one aggregate; ``grouping_id`` names
    the level, so a null key from the data is never mistaken for a subtotal.
    """
    program = latest_per_key(raw_records(campaigns), ["campaign_id"], ["event_timestamp", "source_id"],
                             ["program_id"])
    e = raw_records(email_events).where(F.col("campaign_id").isNotNull()).join(program, "campaign_id", "left")
    agg = e.rollup("program_id", "campaign_id", "variant").agg(
        F.grouping_id().alias("_g"),
        F.count(F.when(F.col("event_type") == "sent", 1)).alias("sends"),
        F.count(F.when(F.col("event_type") == "opened", 1)).alias("opens"),
        F.count(F.when(F.col("event_type") == "clicked", 1)).alias("clicks"),
    )
    level = (F.when(F.col("_g") == 0, "variant").when(F.col("_g") == 1, "campaign")
             .when(F.col("_g") == 3, "program").otherwise("total"))
    return agg.select(level.alias("level"), "program_id", "campaign_id", "variant", "sends", "opens", "clicks")


def stage_rank(stage):
    expr = F.lit(None).cast("int")
    for name, rank in STAGE_RANKS:
        expr = F.when(stage == name, F.lit(rank)).otherwise(expr)
    return expr


def funnel_distribution(activities: DataFrame) -> DataFrame:
    """Leads per furthest funnel stage reached."""
    recs = raw_records(activities).withColumn("stage_rank", stage_rank(F.col("stage")))
    furthest = recs.where(F.col("stage_rank").isNotNull()).groupBy("lead_id").agg(
        F.max("stage_rank").alias("stage_rank")
    )
    names = F.create_map(*[x for name, rank in STAGE_RANKS for x in (F.lit(rank), F.lit(name))])
    return furthest.groupBy("stage_rank").agg(F.count(F.lit(1)).alias("leads")).select(
        names[F.col("stage_rank")].alias("stage"), F.col("stage_rank").cast("int").alias("stage_rank"), "leads"
    )


def email_metrics(email_events: DataFrame) -> DataFrame:
    """Distinct leads sent, opened and clicked per campaign and variant, with rates.

    Distinct counting is done by first reducing to distinct
    ``(campaign, variant, type, lead)`` rows: one shuffle, then plain counts,
    instead of three distinct aggregates expanding every row.
    """
    e = raw_records(email_events).where(F.col("campaign_id").isNotNull())
    d = e.select("campaign_id", "variant", "event_type", "lead_id").distinct()
    g = d.groupBy("campaign_id", "variant").agg(
        F.count(F.when((F.col("event_type") == "sent") & F.col("lead_id").isNotNull(), 1)).alias("sent_leads"),
        F.count(F.when((F.col("event_type") == "opened") & F.col("lead_id").isNotNull(), 1)).alias("opened_leads"),
        F.count(F.when((F.col("event_type") == "clicked") & F.col("lead_id").isNotNull(), 1)).alias("clicked_leads"),
    )
    return g.withColumn("open_rate", safe_ratio(F.col("opened_leads"), F.col("sent_leads"))).withColumn(
        "click_rate", safe_ratio(F.col("clicked_leads"), F.col("sent_leads"))
    )


def engagements(activities: DataFrame, email_events: DataFrame) -> DataFrame:
    """``(lead_id, event_timestamp)`` of every engagement: opens, clicks, form fills, visits."""
    e = raw_records(email_events).where(F.col("event_type").isin(*ENGAGED_EMAIL)).select("lead_id", "event_timestamp")
    a = raw_records(activities).where(F.col("activity_type").isin(*ENGAGED_ACTIVITY)).select(
        "lead_id", "event_timestamp"
    )
    return e.unionByName(a)


def floor_days(later, earlier):
    seconds = (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(86_400_000_000)
    return F.floor(seconds).cast("int")


def engagement_recency(leads: DataFrame, activities: DataFrame, email_events: DataFrame,
                       as_of: dt.datetime) -> DataFrame:
    """Last engagement at or before ``as_of`` and whole days since, per lead."""
    cutoff = ts_literal(as_of)
    last = engagements(activities, email_events).where(F.col("event_timestamp") <= cutoff).groupBy("lead_id").agg(
        F.max("event_timestamp").alias("last_engagement_at")
    )
    ids = leads.where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
    return ids.join(last, "lead_id", "left").select(
        "lead_id", "last_engagement_at", floor_days(cutoff, F.col("last_engagement_at")).alias(
            "days_since_last_engagement")
    )


def ab_test(email_events: DataFrame, control: str = "A") -> DataFrame:
    """Click rate per variant of campaigns sent in two or more variants, against the control.

    Per-variant counts come from one aggregate over distinct (campaign,
    variant, type, lead) rows; the number of variants and the control's
    counts are window aggregates over a campaign's variant rows (a handful per
    campaign), so no join is needed.
    """
    e = raw_records(email_events).where(F.col("campaign_id").isNotNull() & F.col("variant").isNotNull())
    d = e.where(F.col("event_type").isin("sent", "clicked")).select(
        "campaign_id", "variant", "event_type", "lead_id"
    ).distinct()
    per = d.groupBy("campaign_id", "variant").agg(
        F.count(F.when((F.col("event_type") == "sent") & F.col("lead_id").isNotNull(), 1)).alias("sent_leads"),
        F.count(F.when((F.col("event_type") == "clicked") & F.col("lead_id").isNotNull(), 1)).alias("clicked_leads"),
    ).where(F.col("sent_leads") > 0)
    camp = Window.partitionBy("campaign_id")
    is_ctl = F.col("variant") == control
    j = per.withColumn("click_rate", safe_ratio(F.col("clicked_leads"), F.col("sent_leads"))).select(
        "*",
        F.count(F.lit(1)).over(camp).alias("_variants"),
        F.max(F.when(is_ctl, F.col("sent_leads"))).over(camp).alias("nA"),
        F.max(F.when(is_ctl, F.col("clicked_leads"))).over(camp).alias("cA"),
    ).where(F.col("_variants") >= 2).withColumn("rA", safe_ratio(F.col("cA"), F.col("nA")))
    comparable = (F.col("variant") != control) & (F.col("nA") > 0) & (F.col("rA") != 0)
    pooled = (F.col("clicked_leads") + F.col("cA")) / (F.col("sent_leads") + F.col("nA"))
    denom = F.sqrt(pooled * (1 - pooled) * (1 / F.col("sent_leads") + 1 / F.col("nA")))
    return j.select(
        "campaign_id", "variant", "sent_leads", "clicked_leads", "click_rate",
        F.when(comparable, F.col("click_rate") / F.col("rA") - 1).alias("lift"),
        F.when(comparable & (denom != 0), (F.col("click_rate") - F.col("rA")) / denom).alias("z_score"),
    )


def rolling_features(activities: DataFrame, email_events: DataFrame) -> DataFrame:
    """Trailing 1, 7 and 30 day event counts and 30 day score per lead and active day.

    Records are first reduced to one row per lead and day; the range windows
    run over those daily rows, whose number per lead is bounded by the days in
    the data rather than by the lead's event volume.
    """
    a = raw_records(activities).select("lead_id", "event_timestamp", "score_delta")
    e = raw_records(email_events).select("lead_id", "event_timestamp", F.lit(None).cast("int").alias("score_delta"))
    daily = a.unionByName(e).groupBy("lead_id", F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("score_delta"), F.lit(0)).cast("bigint").alias("s")
    )
    dnum = F.unix_date("day")
    w = Window.partitionBy("lead_id").orderBy(dnum)
    return daily.select(
        "lead_id", "day",
        F.col("n").alias("events_1d"),
        F.sum("n").over(w.rangeBetween(-6, 0)).alias("events_7d"),
        F.sum("n").over(w.rangeBetween(-29, 0)).alias("events_30d"),
        F.sum("s").over(w.rangeBetween(-29, 0)).alias("score_30d"),
    )


def qualification_crossings(activities: DataFrame, threshold: int = 100) -> DataFrame:
    """First time each lead's running score reaches ``threshold``."""
    recs = raw_records(activities).where(F.col("score_delta").isNotNull()).select(
        "lead_id", "event_timestamp", "source_id", F.col("score_delta").cast("bigint").alias("score_delta")
    )
    c = first_crossing(recs, "lead_id", "event_timestamp", "source_id", "score_delta", [threshold])
    return c.select(F.col("key").alias("lead_id"), "crossed_at",
                    F.col("running_at_crossing").cast("bigint").alias("score_at_crossing"))


def lead_metrics(activities: DataFrame, email_events: DataFrame) -> DataFrame:
    """Per lead: email counts by type, activity count, score total and last event."""
    e = raw_records(email_events).groupBy("lead_id").agg(
        F.count(F.when(F.col("event_type") == "sent", 1)).alias("emails_sent"),
        F.count(F.when(F.col("event_type") == "opened", 1)).alias("emails_opened"),
        F.count(F.when(F.col("event_type") == "clicked", 1)).alias("emails_clicked"),
        F.max("event_timestamp").alias("_last_email"),
    )
    a = raw_records(activities).groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("activities"),
        F.coalesce(F.sum("score_delta"), F.lit(0)).cast("bigint").alias("total_score"),
        F.max("event_timestamp").alias("_last_activity"),
    )
    return e.join(a, "lead_id", "full")


def lead_feature_mart(leads: DataFrame, activities: DataFrame, email_events: DataFrame,
                      persons: DataFrame) -> DataFrame:
    """One wide row per lead: current attributes, person, engagement and scoring totals."""
    cur = current_leads(leads).select("lead_id", "segment", "channel", "company")
    m = lead_metrics(activities, email_events)
    j = cur.join(persons, "lead_id", "left").join(m, "lead_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "lead_id", "person_id", "segment", "channel", "company",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("emails_sent", "emails_opened", "emails_clicked", "activities", "total_score")],
        F.greatest("_last_email", "_last_activity").alias("last_event_at"),
    )


def lead_context(leads: DataFrame, activities: DataFrame, email_events: DataFrame,
                 persons: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """Entity, timeline and metrics of each requested lead in one row.

    The timeline is the lead's journey as an array in step order, built by
    ``collect_list`` of ``(step, ...)`` and sorted by step.
    """
    cur = current_leads(leads).select("lead_id", "email", "company", "segment")
    ids = (requested if requested is not None else leads).where(F.col("lead_id").isNotNull()).select(
        "lead_id").distinct()
    j = lead_journey(activities, email_events).join(ids, "lead_id", "left_semi")
    timeline = j.groupBy("lead_id").agg(
        F.array_sort(F.collect_list(F.struct("step", "event_timestamp", "source", "event_type"))).alias("_t")
    ).select("lead_id", F.transform("_t", lambda s: F.struct(
        s["event_timestamp"].alias("event_timestamp"), s["source"].alias("source"),
        s["event_type"].alias("event_type"))).alias("timeline"))
    m = lead_metrics(activities, email_events).select("lead_id", "total_score", "emails_clicked")
    out = ids.join(persons, "lead_id", "left").join(cur, "lead_id", "left").join(timeline, "lead_id", "left").join(
        m, "lead_id", "left")
    empty = F.array().cast("array<struct<event_timestamp:timestamp,source:string,event_type:string>>")
    return out.select(
        "lead_id", "person_id", "email", "company", "segment",
        F.coalesce("timeline", empty).alias("timeline"),
        F.coalesce("total_score", F.lit(0).cast("bigint")).alias("total_score"),
        F.coalesce("emails_clicked", F.lit(0).cast("bigint")).alias("clicks"),
    )


def team_view(leads: DataFrame, segments: tuple[str, ...] = ("smb", "mid_market")) -> DataFrame:
    """A team's extract: current leads of its segments, email hashed, name and phone dropped."""
    seg = F.lower(F.trim(F.col("segment")))
    cur = current_leads(leads)
    return cur.where(seg.isin(*segments)).select(
        "lead_id", seg.alias("segment"), "channel", "company", email_hash(F.col("email")).alias("email_hash")
    )


def person_engagement(leads: DataFrame, activities: DataFrame, email_events: DataFrame,
                      persons: DataFrame) -> DataFrame:
    """Email engagement per person across all of its leads."""
    e = raw_records(email_events).join(persons, "lead_id").groupBy("person_id").agg(
        F.count(F.when(F.col("event_type") == "sent", 1)).alias("sends"),
        F.count(F.when(F.col("event_type") == "opened", 1)).alias("opens"),
        F.count(F.when(F.col("event_type") == "clicked", 1)).alias("clicks"),
    )
    last = engagements(activities, email_events).join(persons, "lead_id").groupBy("person_id").agg(
        F.max("event_timestamp").alias("last_engagement_at")
    )
    p = persons.groupBy("person_id").agg(F.count_distinct("lead_id").alias("leads"))
    zero = F.lit(0).cast("bigint")
    return p.join(e, "person_id", "left").join(last, "person_id", "left").select(
        "person_id", "leads", *[F.coalesce(c, zero).alias(c) for c in ("sends", "opens", "clicks")],
        "last_engagement_at",
    )


def email_daily_counts(email_events: DataFrame) -> DataFrame:
    """Sent, opened and clicked records per UTC day and campaign."""
    e = raw_records(email_events).where(F.col("campaign_id").isNotNull())
    return e.groupBy(F.to_date("event_timestamp").alias("day"), "campaign_id").agg(
        F.count(F.when(F.col("event_type") == "sent", 1)).alias("sent"),
        F.count(F.when(F.col("event_type") == "opened", 1)).alias("opened"),
        F.count(F.when(F.col("event_type") == "clicked", 1)).alias("clicked"),
    )
