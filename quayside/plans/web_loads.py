"""Jobs that load the monthly exports from the tracking database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.feeds.web import RESOLVED_COOKIES, TRACK, VISITS
from quayside.frames import read_table
from quayside.loading.reconcile import assert_load_reconciled
from quayside.plans import fragments as sql
from quayside.plans.staging import load_feed, create_feed_stage

_PAGE_COLUMNS_SQL = (
    "f[1] AS account_id, raw[2] AS title, raw[3] AS page_path, raw[4] AS url"
)


def visit_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the page visits export, removing stray quotes and converting timestamps to UTC.

    Unparseable coordinates become null, but records with an unparseable timestamp are rejected.
    This also catches records whose fields were shifted by a semicolon in the title.
    """
    return load_feed(spark, data_dir, VISITS, "visits").read()


VISIT_EXPORT_LOAD_SQL = f"""
    SELECT
        {_PAGE_COLUMNS_SQL},
        f[5] AS cookie_sync_id,
        f[6] AS pixel_id,
        {sql.number("f[7]")} AS lat,
        {sql.number("f[8]")} AS lon,
        {sql.browser_time("f[9]")} AS created_at
    FROM ({sql.export_records_sql(VISITS.folder)})
    WHERE {sql.readable("f[9]", "created_at")}
"""


def track_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tracking export, storing each timestamp in UTC along with its original offset.

    The offset, in minutes, preserves the visitor's local time. Records with an unparseable
    timestamp are rejected.
    """
    return load_feed(spark, data_dir, TRACK, "track").read()


TRACK_EXPORT_LOAD_SQL = f"""
    SELECT
        {_PAGE_COLUMNS_SQL},
        f[5] AS analytics_id,
        f[6] AS cookie_sync_id,
        f[7] AS pixel_id,
        {sql.browser_time("f[8]")} AS created_at,
        {sql.browser_offset("f[8]")} AS created_offset,
        {sql.browser_time("f[9]")} AS updated_at,
        {sql.browser_offset("f[9]")} AS updated_offset
    FROM ({sql.export_records_sql(TRACK.folder)})
    WHERE {sql.readable("f[8]", "created_at")} AND {sql.readable("f[9]", "updated_at")}
"""


def pixel_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the resolved cookies export to the pixel feed and reconcile the record counts.

    The ingestion timestamp of new rows is the start of their delivery date. Returns the full feed
    after the load.
    """
    workspace, stage = create_feed_stage(spark, data_dir, RESOLVED_COOKIES)
    feed_table = workspace.table("pixel_feed")
    feed_table.replace(read_table(spark, data_dir, "pixel_feed"))
    loader = RESOLVED_COOKIES.loader(feed_table)
    assert_load_reconciled(
        loader, stage, loader.load(stage, RESOLVED_COOKIES.files(stage))
    )
    return feed_table.read()


PIXEL_FEED_LOAD_SQL = f"""
    FROM pixel_feed
    UNION ALL
    SELECT f[1], f[2], f[3], f[4], f[6], {sql.browser_time("f[5]")} AS created_at, day::TIMESTAMP
    FROM ({sql.export_records_sql(RESOLVED_COOKIES.folder)})
    WHERE {sql.readable("f[5]", "created_at")}
"""
