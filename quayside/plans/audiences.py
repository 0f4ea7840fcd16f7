"""Reports for planning, sizing and exporting audiences."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.audience.identity import cluster_people
from quayside.audience.memberships import (
    summarize_available_days,
    build_membership_counts,
    aggregate_daily_counts,
    estimate_reach,
    memberships,
    collect_segment_lists,
)
from quayside.audience.pipeline import range_partition_memberships
from quayside.audience.selection import Audience, AudienceService, export_pages
from quayside.frames import read_table, union_with_label
from quayside.plans import fragments as sql
from quayside.tables.workspace import Workspace

LAST_WEEK_RANGE = (date(2024, 2, 19), date(2024, 2, 25))
PAGE_SIZE = 5_000

_CAMPAIGN_STATES = (
    "GA",
    "FL",
    "NC",
    "SC",
    "VA",
    "WV",
    "TX",
    "MO",
    "KS",
    "NV",
    "AL",
    "TN",
    "IL",
    "IN",
    "OH",
)
_EXPORT_COLUMNS = (
    "person_id",
    "consumer_id",
    "first_name",
    "last_name",
    "personal_email",
    "mobile_phone",
)

ADULT_AUDIENCE = Audience(
    ("seg_100001", "seg_100003", "seg_100008", "seg_100021"),
    *LAST_WEEK_RANGE,
    "consumer_id IS NOT NULL AND exact_age BETWEEN 20 AND 100",
)
NICHE_AUDIENCE = Audience(
    ("seg_100034", "seg_100055", "seg_100089"),
    date(2024, 2, 13),
    date(2024, 2, 22),
    "consumer_id IS NOT NULL",
)
AUDIENCE_REQUESTS = {"broad": ADULT_AUDIENCE, "niche": NICHE_AUDIENCE}
REGIONAL_CAMPAIGN = Audience(
    ("seg_100001", "seg_100002", "seg_100005"),
    *LAST_WEEK_RANGE,
    f"consumer_id IS NOT NULL AND exact_age BETWEEN 25 AND 55 AND state_code IN {_CAMPAIGN_STATES}",
)


def _build_memberships(
    spark: SparkSession,
    data_dir: str,
    condition: Column | str = "true",
    few_segments: bool = False,
) -> DataFrame:
    topics_df, id_map_df = (
        read_table(spark, data_dir, name) for name in ("topic_feed", "id_map")
    )
    return build_membership_counts(topics_df.where(condition), id_map_df, few_segments)


def audience_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count last week's adult audience for four segments, per segment and overall.

    Customers see these counts before ordering an export. Returns membership and distinct person
    counts for each segment, including empty ones, plus an ALL row with people deduplicated across
    segments.
    """
    profiles_df = read_table(spark, data_dir, "person_profiles")
    return ADULT_AUDIENCE.size(
        _build_memberships(spark, data_dir, few_segments=True), profiles_df
    )


AUDIENCE_COUNT_SQL = f"""
    WITH pairs AS (
        SELECT segment, person_id
        FROM ({sql.MEMBERSHIPS}) JOIN person_profiles USING (person_id)
        WHERE segment IN {ADULT_AUDIENCE.segments} AND event_date BETWEEN '2024-02-19' AND '2024-02-25'
            AND {ADULT_AUDIENCE.profile_filter}
    )
    SELECT name AS segment, count(person_id) AS memberships, count(DISTINCT person_id) AS people
    FROM unnest({[*ADULT_AUDIENCE.segments, "ALL"]}) AS wanted(name)
    LEFT JOIN pairs ON name IN (pairs.segment, 'ALL')
    GROUP BY name
"""


def audience_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all profile rows for a regional campaign's audience with deterministic pagination.

    The filter applies per person, so all profile rows of a matching person are included. Each row
    has a consecutive row_no and a page_no so that the export can be downloaded page by page.
    """
    profiles_df = read_table(spark, data_dir, "person_profiles")
    people_df = REGIONAL_CAMPAIGN.people(
        _build_memberships(spark, data_dir, few_segments=True), profiles_df
    )
    return export_pages(people_df, profiles_df, _EXPORT_COLUMNS, PAGE_SIZE)


AUDIENCE_EXPORT_SQL = f"""
    SELECT
        row_number() OVER (ORDER BY {", ".join(_EXPORT_COLUMNS)}) AS row_no,
        (row_no - 1) // 5000 + 1 AS page_no,
        {", ".join(_EXPORT_COLUMNS)}
    FROM person_profiles
    WHERE person_id IN (
        SELECT person_id
        FROM ({sql.MEMBERSHIPS}) JOIN person_profiles USING (person_id)
        WHERE segment IN {REGIONAL_CAMPAIGN.segments}
            AND event_date BETWEEN '2024-02-19' AND '2024-02-25'
            AND {REGIONAL_CAMPAIGN.profile_filter}
    )
"""


def audience_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize last week's memberships, then count and export two audiences from them.

    Each request reads a few files of the materialized table instead of joining the raw feed, and
    expired dates yield no rows. Returns each audience's profile rows with its membership and
    distinct person counts.
    """
    topics_df, id_map_df = (
        read_table(spark, data_dir, name) for name in ("topic_feed", "id_map")
    )
    memberships_table = Workspace(spark).table("memberships", partition_by="event_date")
    memberships_table.replace(
        range_partition_memberships(
            memberships(
                topics_df.where(col("event_date") >= LAST_WEEK_RANGE[0]), id_map_df
            )
        )
    )
    service = AudienceService(
        memberships_table, read_table(spark, data_dir, "person_profiles")
    )
    exports_by_audience = {}
    for name, audience in AUDIENCE_REQUESTS.items():
        counts = service.count(audience)._asdict()
        count_columns = (
            lit(count).cast("bigint").alias(metric) for metric, count in counts.items()
        )
        exports_by_audience[name] = service.export(audience).select(
            *count_columns, *_EXPORT_COLUMNS
        )
    return union_with_label("audience", exports_by_audience)


AUDIENCE_SERVING_SQL = " UNION ALL ".join(f"""(
        WITH pairs AS (
            SELECT person_id
            FROM ({sql.MEMBERSHIPS}) JOIN person_profiles USING (person_id)
            WHERE segment IN {audience.segments} AND event_date >= '2024-02-19'
                AND event_date BETWEEN '{audience.first_day}' AND '{audience.last_day}'
                AND {audience.profile_filter}
        )
        SELECT
            '{name}' AS audience,
            (SELECT count(*) FROM pairs) AS memberships,
            (SELECT count(DISTINCT person_id) FROM pairs) AS people,
            {", ".join(_EXPORT_COLUMNS)}
        FROM person_profiles
        WHERE person_id IN (FROM pairs)
    )""" for name, audience in AUDIENCE_REQUESTS.items())


def segment_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the planning table of daily segment sizes.

    Planners query these precomputed sizes instead of counting memberships. Each row has the day's
    membership count, including duplicates, and its distinct person count.
    """
    return Workspace(spark).store(
        "segment_planner", aggregate_daily_counts(_build_memberships(spark, data_dir))
    )


SEGMENT_DAILY_COUNTS_SQL = f"""
    SELECT event_date, segment, count(*) AS memberships, count(DISTINCT person_id) AS people
    FROM ({sql.MEMBERSHIPS})
    GROUP BY ALL
"""


def segment_available_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates available for building audiences and flag the latest."""
    return summarize_available_days(segment_daily_counts(spark, data_dir))


SEGMENT_AVAILABLE_DAYS_SQL = f"""
    SELECT
        event_date,
        count(*) AS segments,
        sum(memberships)::BIGINT AS memberships,
        event_date = max(event_date) OVER () AS is_latest
    FROM ({SEGMENT_DAILY_COUNTS_SQL})
    GROUP BY event_date
"""


def segment_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent daily segment lists per person that contain any of three target segments.

    The full sorted list is returned because the remaining segments show the person's other
    interests.
    """
    recent_memberships_df = _build_memberships(
        spark, data_dir, col("event_date") >= LAST_WEEK_RANGE[0]
    )
    return collect_segment_lists(
        recent_memberships_df, containing_any=["seg_100002", "seg_100013", "seg_100040"]
    )


SEGMENT_LIST_OVERLAP_SQL = f"""
    SELECT
        person_id,
        event_date,
        list_sort(list(DISTINCT segment)) AS segment_list,
        count(DISTINCT segment)::INT AS segment_count
    FROM ({sql.MEMBERSHIPS})
    WHERE event_date > '2024-02-18' AND segment IS NOT NULL AND person_id IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(segment IN ('seg_100002', 'seg_100013', 'seg_100040'))
"""


def segment_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people each segment reached in the last week.

    An exact distinct count would shuffle every (segment, person) pair. The estimate is typically
    within one or two percent; membership counts are exact.
    """
    return estimate_reach(
        _build_memberships(spark, data_dir, col("event_date").between(*LAST_WEEK_RANGE))
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster person IDs into connected components linked by shared hashes in the ID map.

    One individual often has several IDs. Each person ID is returned with its cluster's minimum ID
    and size. An unlinked ID forms a singleton cluster.
    """
    return cluster_people(read_table(spark, data_dir, "id_map"))
