"""Derive and aggregate daily segment memberships from topic signals.

A topic signal (email_hash, topic, event_date) yields one membership (event_date, segment,
person_id) per person mapped to its hash in the ID map. Duplicates on either side fan out.

Reports take *membership counts*, in which each row represents ``copies`` identical memberships.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    size,
    sort_array,
)

from quayside.operators.profiling import estimate_distinct
from quayside.operators.skew import HotKeys, skew_join

# 2^13 registers per segment give a standard error of 1.1 percent.
_REACH_SKETCH_BITS = 13


def memberships(topics: DataFrame, id_map: DataFrame) -> DataFrame:
    """Return one row per membership, using a skew join to spread hot hashes across tasks."""
    signals_df = topics.select(
        "email_hash", "event_date", col("topic").alias("segment")
    )
    return skew_join(signals_df, explode_id_map(id_map), "email_hash").drop(
        "email_hash"
    )


def build_membership_counts(
    topics: DataFrame, id_map: DataFrame, few_segments: bool = False
) -> DataFrame:
    """Return memberships with a ``copies`` count, pre-aggregating signals before the join.

    A placeholder hash that accounts for a third of all signals is reduced to one row per segment
    and day. It is still salted, because each of those rows fans out to all of its people. Set
    ``few_segments`` when filtering to a few segments downstream: salting is then unnecessary, and
    skipping it lets the filter be pushed down to the scan.
    """
    grouped_signals = topics.groupBy(
        "email_hash", "event_date", col("topic").alias("segment")
    )
    signal_counts_df = grouped_signals.agg(count("*").alias("copies"))
    people_df = explode_id_map(id_map)
    hot_keys = (
        HotKeys() if few_segments else HotKeys.find(topics, people_df, "email_hash")
    )
    return skew_join(signal_counts_df, people_df, "email_hash", hot_keys).drop(
        "email_hash"
    )


def to_membership_counts(members: DataFrame) -> DataFrame:
    """Convert stored membership rows to membership counts by setting ``copies`` to 1."""
    return members.withColumn("copies", lit(1).cast("bigint"))


def explode_id_map(id_map: DataFrame) -> DataFrame:
    """Explode the ID map into one (email_hash, person_id) row per element of person_ids."""
    return id_map.select("email_hash", explode("person_ids").alias("person_id"))


def aggregate_daily_counts(membership_counts: DataFrame) -> DataFrame:
    """Count memberships and distinct people per event_date and segment."""
    return membership_counts.groupBy("event_date", "segment").agg(
        F.sum("copies").alias("memberships"),
        count_distinct("person_id").alias("people"),
    )


def summarize_available_days(daily_counts: DataFrame) -> DataFrame:
    """Roll up :func:`aggregate_daily_counts` to segments, memberships and is_latest per day."""
    latest_date = daily_counts.agg(F.max("event_date")).scalar()
    days_df = daily_counts.groupBy("event_date").agg(
        count("*").alias("segments"), F.sum("memberships").alias("memberships")
    )
    return days_df.withColumn("is_latest", col("event_date") == latest_date)


def estimate_reach(membership_counts: DataFrame) -> DataFrame:
    """Return exact memberships and a people_estimate per segment, shuffling only sketches."""
    people_estimate = estimate_distinct(col("person_id"), _REACH_SKETCH_BITS)
    return (
        membership_counts.where("segment IS NOT NULL AND person_id IS NOT NULL")
        .groupBy("segment")
        .agg(
            F.sum("copies").alias("memberships"),
            people_estimate.alias("people_estimate"),
        )
    )


def collect_segment_lists(
    members: DataFrame, containing_any: Collection[str]
) -> DataFrame:
    """Return sorted distinct segments per person and day, if they overlap ``containing_any``.

    List size is bounded by the total number of segments, regardless of a person's signal count.
    """
    return (
        members.where("segment IS NOT NULL AND person_id IS NOT NULL")
        .groupBy("person_id", "event_date")
        .agg(sort_array(collect_set("segment")).alias("segment_list"))
        .where(arrays_overlap("segment_list", lit(list(containing_any))))
        .withColumn("segment_count", size("segment_list"))
    )
