"""Jobs on tracked page visits and the feed of resolved cookies."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.audience import visitors
from quayside.feeds.suppliers import RESOLUTIONS
from quayside.feeds.web import RESOLVED_COOKIES, VISITS
from quayside.frames import read_table
from quayside.operators.paging import Cursor
from quayside.plans import fragments as sql
from quayside.plans.audiences import PAGE_SIZE
from quayside.plans.staging import read_archived_lines, create_feed_stage
from quayside.plans.web_loads import PIXEL_FEED_LOAD_SQL, VISIT_EXPORT_LOAD_SQL
from quayside.sources.archive import unpack_to_stage
from quayside.sources.stage import Stage
from quayside.tables.workspace import Workspace

# Sentinel hash that suppliers send when the email address is unknown.
PLACEHOLDER_HASH = hashlib.sha256(b"none@blank.example").hexdigest()


def visit_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve page visits to person profiles and store the result.

    The pixel feed is joined to profiles on email or email hash, then to visits on cookie ID, which
    turns anonymous traffic into identified leads. A cookie may match several people; each distinct
    combination of person, feed row and visit appears once.
    """
    resolved_df = visitors.resolve_visits(
        read_table(spark, data_dir, "pixel_feed"),
        read_table(spark, data_dir, "person_profiles"),
        read_table(spark, data_dir, "page_visits"),
    )
    return Workspace(spark).store("resolved_visits", resolved_df)


VISIT_RESOLUTION_SQL = """
    SELECT DISTINCT
        person_id, first_name, last_name, personal_email,
        feed.email_hash, partner_uid, feed.pixel_id, feed.created_at AS feed_created_at,
        page_path, title, url, visit.created_at AS visit_created_at
    FROM pixel_feed AS feed
    JOIN person_profiles AS person
        ON feed.email = person.personal_email OR feed.email_hash = person.email_hash
    JOIN page_visits AS visit ON visit.cookie_sync_id = feed.partner_uid
"""


def visit_resolution_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly visitor job: load both new exports, reconcile counts, resolve all visits.

    A new cookie can match an old visit and vice versa, so the resolved table is fully rebuilt from
    both source tables. Returns the resolved table.
    """
    workspace = Workspace(spark)
    folders = (VISITS.folder, RESOLVED_COOKIES.folder)
    visit_lines_df, cookie_lines_df = (
        read_archived_lines(spark, data_dir, folder) for folder in folders
    )
    stage = unpack_to_stage(visit_lines_df.union(cookie_lines_df), workspace)
    visits_table, feed_table, resolved_table = map(
        workspace.table, ("page_visits", "pixel_feed", "resolved_visits")
    )
    for table in (visits_table, feed_table):
        table.replace(read_table(spark, data_dir, table.name))
    job = visitors.VisitorJob(
        visits_table,
        feed_table,
        read_table(spark, data_dir, "person_profiles"),
        resolved_table,
    )
    job.run(
        *(Stage(spark, f"{stage.root}/{folder}", stage.ignored) for folder in folders)
    )
    return resolved_table.read()


VISIT_RESOLUTION_RUN_SQL = f"""
    WITH pixel_feed AS ({PIXEL_FEED_LOAD_SQL}),
    page_visits AS (FROM page_visits UNION ALL BY NAME ({VISIT_EXPORT_LOAD_SQL}))
    {VISIT_RESOLUTION_SQL}
"""


def unresolved_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pixel's visitors whose cookie has no match in the pixel feed.

    This is the traffic that identity resolution misses. Returns the visit count and the first and
    last visit time per pixel and cookie; visits with a null cookie form one group per pixel.
    """
    visits_df, feed_df = (
        read_table(spark, data_dir, name) for name in ("page_visits", "pixel_feed")
    )
    return visitors.find_unresolved_cookies(visits_df, feed_df)


UNRESOLVED_VISITORS_SQL = """
    SELECT
        pixel_id,
        cookie_sync_id,
        count(*) AS visits,
        min(created_at) AS first_visit,
        max(created_at) AS last_visit
    FROM page_visits
    WHERE NOT EXISTS (FROM pixel_feed WHERE partner_uid = cookie_sync_id)
    GROUP BY ALL
"""


def feed_cursor_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch a page of resolved cookies from a timestamp cursor, excluding the placeholder hash.

    Keyset pagination lets an application poll the feed at a cost that does not grow with depth.
    """
    feed_df = read_table(spark, data_dir, "pixel_feed")
    reader = visitors.FeedReader(feed_df, PLACEHOLDER_HASH, PAGE_SIZE)
    return reader.page(Cursor((datetime(2024, 2, 1, 22, 32),)))


FEED_CURSOR_PAGE_SQL = """
    SELECT
        row_number() OVER (ORDER BY created_at, feed_id, partner_uid, pixel_id, email_hash)
            AS row_no,
        created_at, feed_id, partner_uid, pixel_id, email_hash
    FROM pixel_feed
    WHERE created_at >= '2024-02-01 22:32:00' AND email_hash != sha256('none@blank.example')
    QUALIFY row_no <= 5000
"""


def resolution_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each delivery of resolved visitors and upsert it into a table keyed by identity_id.

    Currency symbols, separators and units are stripped from amounts, and records with a null key
    are rejected. The latest record for each key overwrites all columns, even with nulls.
    """
    workspace, stage = create_feed_stage(spark, data_dir, RESOLUTIONS)
    identities_table = workspace.keyed_table("identities", "identity_id")
    visitors.merge_resolutions(
        stage, workspace.table("resolutions", "delivered_on"), identities_table
    )
    return identities_table.read().select(
        *(field.name for field in RESOLUTIONS.layout.fields)
    )


RESOLUTION_MERGE_SQL = f"""
    SELECT
        f[1] AS identity_id,
        {sql.parse_iso_date("f[2]")} AS seen_date,
        f[3] AS request_uri,
        f[4] AS zip_code,
        f[5] AS email,
        {sql.parse_integer("replace(replace(f[6], '$', ''), ',', '')")} AS msrp,
        {sql.parse_integer("replace(replace(f[7], ',', ''), ' lbs', '')")} AS max_payload,
        {sql.parse_integer("replace(f[8], 'MSA', '')")} AS msa_code
    FROM ({sql.csv_records_sql(RESOLUTIONS.folder)})
    WHERE identity_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY identity_id ORDER BY day DESC, file_path DESC, line_no DESC
    )
"""
