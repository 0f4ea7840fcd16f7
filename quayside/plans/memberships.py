"""Jobs that build and maintain the table of segment memberships."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from quayside.audience.memberships import (
    to_membership_counts,
    aggregate_daily_counts,
    memberships,
)
from quayside.audience.pipeline import (
    RETENTION_DAYS,
    MembershipPipeline,
    range_partition_memberships,
)
from quayside.feeds.suppliers import TOPICS
from quayside.frames import read_table
from quayside.functions.paths import delivery_day, strip_compression_suffix
from quayside.operators.retention import drop_expired_partitions
from quayside.plans import fragments as sql
from quayside.plans.staging import create_feed_stage
from quayside.streaming.pipe import Pipe
from quayside.streaming.replay import split_into_batches
from quayside.tables.table import Table
from quayside.tables.workspace import Workspace

# The first day that topic_feed does not cover, and the days for which it has incorrect data.
FIRST_NEW_DAY = date(2024, 2, 26)
BACKFILL_DAYS = (date(2024, 2, 16), date(2024, 2, 17), date(2024, 2, 18))

_STAGED_TOPICS_SQL = f"""
    SELECT file_path, f[1] AS email_hash, f[3] AS topic, day AS event_date
    FROM ({sql.csv_records_sql(TOPICS.folder)})
"""


def _create_pipeline(workspace: Workspace, data_dir: str) -> MembershipPipeline:
    id_map_df = read_table(workspace.spark, data_dir, "id_map")
    return MembershipPipeline(workspace.spark, workspace.root, id_map_df)


def _rebuild_memberships(workspace: Workspace, data_dir: str) -> Table:
    topics_df = read_table(workspace.spark, data_dir, "topic_feed")
    id_map_df = read_table(workspace.spark, data_dir, "id_map")
    table = workspace.table("memberships", partition_by="event_date")
    table.replace(range_partition_memberships(memberships(topics_df, id_map_df)))
    return table


def audience_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on top of the signal history, and return counts per segment and day.

    New topic files are ingested, their memberships appended, and days older than a week deleted.
    """
    is_new = delivery_day(col("file_path")) >= FIRST_NEW_DAY
    workspace, stage = create_feed_stage(spark, data_dir, TOPICS, is_new)
    pipeline = _create_pipeline(workspace, data_dir)
    pipeline.add_signals(read_table(spark, data_dir, "topic_feed"))
    pipeline.rebuild()
    pipeline.run(stage, today=date(2024, 2, 28), remove=workspace.remove)
    return aggregate_daily_counts(to_membership_counts(pipeline.members.read()))


AUDIENCE_DAILY_RUN_SQL = f"""
    WITH raw AS (
        SELECT email_hash, topic, event_date FROM topic_feed
        UNION ALL
        SELECT email_hash, topic, event_date FROM ({_STAGED_TOPICS_SQL})
        WHERE event_date >= '2024-02-26'
    )
    SELECT event_date, segment, count(*) AS memberships, count(DISTINCT person_id) AS people
    FROM (
        SELECT event_date, topic AS segment, unnest(person_ids) AS person_id
        FROM raw JOIN id_map USING (email_hash)
    )
    WHERE event_date >= '2024-02-21'
    GROUP BY ALL
"""


def topic_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each new topic file into the raw table exactly once, dated by its delivery folder.

    Suppliers send files at any time and sometimes resend them. Returns the raw table with each
    row's source file. No records are rejected: missing fields are loaded as null.
    """
    workspace, stage = create_feed_stage(spark, data_dir, TOPICS)
    feed_with_lineage = replace(TOPICS, layout=replace(TOPICS.layout, keep_source=True))
    raw_table = workspace.table("raw_topics", partition_by="event_date")
    Pipe(stage, TOPICS.folder, feed_with_lineage.loader(raw_table)).run()
    source_path = strip_compression_suffix(col("file_path")).alias("file_path")
    return raw_table.read().select(source_path, "email_hash", "topic", "event_date")


TOPIC_FILE_INGEST_SQL = _STAGED_TOPICS_SQL


def segment_membership_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored table of memberships by person, segment and day.

    This full refresh is needed for the initial load and after the ID map is replaced. Each signal
    produces one row per person mapped to its email hash, and rows are not deduplicated.
    """
    return _rebuild_memberships(Workspace(spark), data_dir).read()


SEGMENT_MEMBERSHIP_REBUILD_SQL = sql.MEMBERSHIPS


def segment_membership_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain one week of memberships as signals are appended in batches.

    A full rebuild gets slower as history grows, so each run joins only the new signals and then
    expires old partitions. Returns the table after the last run.
    """
    workspace = Workspace(spark)
    pipeline = _create_pipeline(workspace, data_dir)
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "topic_feed"), by="loaded_at"
    ):
        pipeline.add_signals(batch_df)
        pipeline.extend()
        pipeline.expire(today=FIRST_NEW_DAY, remove=workspace.remove)
    return pipeline.members.read()


SEGMENT_MEMBERSHIP_STREAM_SQL = f"""
    SELECT * FROM ({sql.MEMBERSHIPS}) WHERE event_date >= '2024-02-19'
"""


def membership_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the stored memberships older than a week, and count rows per day before and after.

    Audiences use only the last week, and this is the largest derived table. Whole partitions are
    deleted from storage; retained partitions are not rewritten.
    """
    workspace = Workspace(spark)
    table = _rebuild_memberships(workspace, data_dir)

    def count_rows_per_day(count_column: str) -> DataFrame:
        return table.read().groupBy("event_date").agg(count("*").alias(count_column))

    counts_before_df = workspace.store(
        "days_before_retention", count_rows_per_day("rows_before")
    )
    drop_expired_partitions(table, FIRST_NEW_DAY, RETENTION_DAYS, workspace.remove)
    return (
        counts_before_df.join(count_rows_per_day("rows_after"), "event_date", "left")
        .fillna(0)
        .selectExpr(
            "event_date",
            "rows_before",
            "rows_before - rows_after AS rows_deleted",
            "rows_after",
        )
    )


MEMBERSHIP_RETENTION_SQL = f"""
    SELECT
        event_date,
        count(*) AS rows_before,
        count(*) FILTER (event_date < '2024-02-19') AS rows_deleted,
        count(*) FILTER (event_date >= '2024-02-19') AS rows_after
    FROM ({sql.MEMBERSHIPS})
    GROUP BY ALL
"""


def membership_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill three days in the raw and membership tables, and return counts per segment and day.

    On those days a score was loaded in place of the topic, and the supplier has resent the files.
    A day redelivered without records ends up empty, and all other days are unchanged.
    """
    workspace, stage = create_feed_stage(spark, data_dir, TOPICS)
    pipeline = _create_pipeline(workspace, data_dir)
    pipeline.add_signals(read_table(spark, data_dir, "topic_feed"))
    pipeline.rebuild()
    pipeline.backfill(stage, BACKFILL_DAYS)
    return aggregate_daily_counts(to_membership_counts(pipeline.members.read()))


MEMBERSHIP_BACKFILL_SQL = f"""
    WITH raw AS (
        SELECT email_hash, topic, event_date FROM topic_feed
        WHERE event_date NOT BETWEEN '2024-02-16' AND '2024-02-18'
        UNION ALL
        SELECT email_hash, topic, event_date FROM ({_STAGED_TOPICS_SQL})
        WHERE event_date BETWEEN '2024-02-16' AND '2024-02-18'
    )
    SELECT event_date, segment, count(*) AS memberships, count(DISTINCT person_id) AS people
    FROM (
        SELECT event_date, topic AS segment, unnest(person_ids) AS person_id
        FROM raw JOIN id_map USING (email_hash)
    )
    GROUP BY ALL
"""
