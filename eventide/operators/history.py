"""Curated history: upserts, type 2 versions and lead journeys.

Parquet has no ``MERGE``; an upsert writes a new version of the table and
never overwrites the folder it reads. Type 2 history and journeys are rebuilt
for the keys touched by new records only, from all raw records of those keys,
because a late record can change versions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.dedup import latest_per_key, raw_records
from eventide.operators.sequence import change_points, numbered_steps

LEAD_COLUMNS = ("lead_id", "source_id", "event_timestamp", "name", "email", "phone", "company", "segment", "channel")
LEAD_ORDER = ("event_timestamp", "source_id")
TRACKED_LEAD_FIELDS = ("name", "email", "phone", "company", "segment")


def current_leads(leads: DataFrame) -> DataFrame:
    """One row per lead: the fields of its latest record, as stored."""
    return latest_per_key(raw_records(leads).select(*LEAD_COLUMNS), ["lead_id"], LEAD_ORDER)


def upsert(current: DataFrame | None, changes: DataFrame, keys: Sequence[str] = ("lead_id",),
           order: Sequence[str] = LEAD_ORDER) -> DataFrame:
    """Merge changes into a current-state table; the greatest ``order`` per key wins.

    Only keys present in ``changes`` are recomputed; untouched rows pass through
    an anti join. Merging the same changes twice gives the same table, and an
    older late record never replaces a newer one.
    """
    keys = list(keys)
    if current is None:
        return latest_per_key(changes, keys, order)
    cols = current.columns
    touched = changes.select(*keys).distinct()
    untouched = current.join(touched, keys, "left_anti")
    merged = latest_per_key(
        current.join(touched, keys, "left_semi").unionByName(changes.select(*cols)), keys, order
    ).select(*cols)
    return untouched.unionByName(merged)


def attribute_history(leads: DataFrame, tracked: Sequence[str] = TRACKED_LEAD_FIELDS) -> DataFrame:
    """Type 2 versions of each lead's tracked attributes, half-open validity."""
    recs = raw_records(leads).select("lead_id", "source_id", "event_timestamp", *tracked)
    versions = change_points(recs, "lead_id", "event_timestamp", "source_id", tracked)
    return versions.select("lead_id", "valid_from", "valid_to", "is_current", *tracked)


def refresh_attribute_history(history: DataFrame, leads: DataFrame, new_records: DataFrame,
                              tracked: Sequence[str] = TRACKED_LEAD_FIELDS) -> DataFrame:
    """History after new records: leads they touch are rebuilt from all their records."""
    return refresh_touched(history, new_records.select("lead_id"), ["lead_id"],
                           lambda keep: attribute_history(leads.join(keep, "lead_id", "left_semi"), tracked))


def refresh_touched(current: DataFrame, new_keys: DataFrame, keys: Sequence[str], rebuild) -> DataFrame:
    """Replace the rows of keys touched by new records with a rebuild of just those keys.

    ``rebuild(touched)`` recomputes the output for the touched keys from all
    of their records; untouched keys pass through an anti join. Because a
    late record can change versions or steps before it, a touched key is
    always rebuilt whole.
    """
    touched = new_keys.select(*keys).distinct()
    return current.join(touched, list(keys), "left_anti").unionByName(rebuild(touched))


def stage_history(activities: DataFrame) -> DataFrame:
    """Type 2 versions of each lead's funnel stage; repeated stages open nothing."""
    recs = raw_records(activities).where(F.col("stage").isNotNull()).select(
        "lead_id", "source_id", "event_timestamp", "stage"
    )
    versions = change_points(recs, "lead_id", "event_timestamp", "source_id", ["stage"])
    return versions.select("lead_id", "stage", "valid_from", "valid_to", "is_current")


def journey_events(activities: DataFrame, email_events: DataFrame) -> DataFrame:
    """Activity and email records of every lead in one shape."""
    a = raw_records(activities).select(
        "lead_id", "event_timestamp", "source_id", F.lit("activity").alias("source"),
        F.col("activity_type").alias("event_type"), F.lit(None).cast("int").alias("campaign_id"), "score_delta",
    )
    e = raw_records(email_events).select(
        "lead_id", "event_timestamp", "source_id", F.lit("email").alias("source"), "event_type",
        "campaign_id", F.lit(None).cast("int").alias("score_delta"),
    )
    return a.unionByName(e)


def lead_journey(activities: DataFrame, email_events: DataFrame) -> DataFrame:
    """Every lead's events in (event_timestamp, source_id) order, numbered from 1."""
    ev = journey_events(activities, email_events).withColumn("_order", F.struct("source_id", "source"))
    steps = numbered_steps(ev, "lead_id", "event_timestamp", "_order")
    gap = (F.unix_micros("event_timestamp") - F.unix_micros("previous_ts")) / F.lit(1_000_000)
    return steps.select(
        "lead_id", "step", "event_timestamp", "source_id", "source", "event_type", "campaign_id", "score_delta",
        F.floor(gap).cast("bigint").alias("seconds_since_previous"),
    )


def fill_partial_records(leads: DataFrame) -> DataFrame:
    """Records from topics carry contact fields only; the fields they lack keep the lead's last known value."""
    known = Window.partitionBy("lead_id").orderBy("event_timestamp", "source_id", "_ingested_at").rowsBetween(
        Window.unboundedPreceding, 0)  # the records of one lead
    partial = F.col("_source_path").startswith("topic://")
    fields = ("name", "email", "phone", "company", "segment", "channel")
    return leads.withColumns({
        f: F.when(partial, F.last(f, ignorenulls=True).over(known)).otherwise(F.col(f)) for f in fields})
