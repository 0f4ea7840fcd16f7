"""Identify page visitors from the cookies resolved by a tracking pixel."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quayside.feeds.suppliers import RESOLUTIONS
from quayside.feeds.web import RESOLVED_COOKIES, STORED_VISITS
from quayside.loading.reconcile import assert_load_reconciled
from quayside.operators.grouping import aggregate_by_key
from quayside.operators.joins import join_any_key
from quayside.operators.paging import Cursor, get_next_cursor, get_page_by_cursor
from quayside.operators.skew import HotKeys, skew_join
from quayside.operators.statements import upsert_latest
from quayside.sources.stage import Stage
from quayside.tables.keyed_table import KeyedTable
from quayside.tables.table import Table

FEED_SORT_COLUMNS = ("created_at", "feed_id", "partner_uid", "pixel_id", "email_hash")

_PERSON_COLUMNS = ("person_id", "first_name", "last_name", "personal_email")
_COOKIE_COLUMNS = ("email_hash", "partner_uid", "pixel_id", "feed_created_at")
_VISIT_COLUMNS = ("page_path", "title", "url", "visit_created_at")

_log = logging.getLogger(__name__)


def resolve_visits(
    feed: DataFrame, profiles: DataFrame, visits: DataFrame
) -> DataFrame:
    """Join people to their feed rows and those cookies' visits, returning distinct rows.

    A feed row matches every person with the same email or email hash. The inputs of each join are
    deduplicated, so duplicates never fan out and the large result needs no extra shuffle.
    """
    people_df = profiles.select(
        *_PERSON_COLUMNS, col("email_hash").alias("person_hash")
    ).distinct()
    cookies_df = feed.withColumnRenamed("created_at", "feed_created_at").select(
        *_COOKIE_COLUMNS, "email"
    )
    join_keys = [("email_hash", "person_hash"), ("email", "personal_email")]
    resolved_df = (
        join_any_key(cookies_df.distinct(), people_df, join_keys)
        .select(*_PERSON_COLUMNS, *_COOKIE_COLUMNS)
        .distinct()
    )
    page_views_df = visits.withColumnsRenamed(
        {"cookie_sync_id": "partner_uid", "created_at": "visit_created_at"}
    ).select("partner_uid", *_VISIT_COLUMNS)
    hot_keys = HotKeys.find(feed, page_views_df, "partner_uid")
    joined_df = skew_join(
        resolved_df, page_views_df.distinct(), "partner_uid", hot_keys
    )
    return joined_df.select(*_PERSON_COLUMNS, *_COOKIE_COLUMNS, *_VISIT_COLUMNS)


@dataclass(frozen=True)
class VisitorJob:
    """Monthly job that appends to ``visits`` and ``feed`` and rebuilds ``resolved`` from them."""

    visits: Table
    feed: Table
    profiles: DataFrame
    resolved: Table

    def run(self, visit_exports: Stage, cookie_exports: Stage) -> dict[str, int]:
        """Append the new exports, resolve all visits, and return the input row counts.

        If a staged record was neither appended nor rejected, reconciliation fails and the resolved
        table is left unchanged. Rerunning without new files is idempotent.
        """
        for loader, stage in (
            (STORED_VISITS.loader(self.visits), visit_exports),
            (RESOLVED_COOKIES.loader(self.feed), cookie_exports),
        ):
            assert_load_reconciled(loader, stage, loader.load(stage))
        inputs = {
            "feed": self.feed.read(),
            "profiles": self.profiles,
            "visits": self.visits.read(),
        }
        row_counts = {name: df.count() for name, df in inputs.items()}
        _log.info("resolving visits from these rows: %s", row_counts)
        self.resolved.replace(resolve_visits(**inputs))
        return row_counts


def find_unresolved_cookies(visits: DataFrame, feed: DataFrame) -> DataFrame:
    """Return visits, first_visit and last_visit per pixel for each cookie missing from the feed."""
    visitors_df = visits.groupBy("pixel_id", "cookie_sync_id").agg(
        count("*").alias("visits"),
        F.min("created_at").alias("first_visit"),
        F.max("created_at").alias("last_visit"),
    )
    join_condition = col("cookie_sync_id") == col("partner_uid")
    return visitors_df.join(
        aggregate_by_key(feed, ["partner_uid"]), join_condition, "left_anti"
    )


@dataclass(frozen=True)
class FeedReader:
    """Paginates the feed by created_at, skipping ``excluded_hash`` and null timestamps or hashes."""

    feed: DataFrame
    excluded_hash: str
    page_size: int

    def page(self, cursor: Cursor) -> DataFrame:
        """Return the page at ``cursor``. Pass ``Cursor((time,))`` to start from a timestamp."""
        is_included = col("created_at").isNotNull() & (
            col("email_hash") != self.excluded_hash
        )
        filtered_df = self.feed.where(is_included).select(*FEED_SORT_COLUMNS)
        return get_page_by_cursor(
            filtered_df, FEED_SORT_COLUMNS, cursor, self.page_size
        )

    def after(self, cursor: Cursor) -> Cursor | None:
        """Return the cursor for the next page, or ``None`` at the end of the feed."""
        return get_next_cursor(self.page(cursor), FEED_SORT_COLUMNS, cursor)


def merge_resolutions(stage: Stage, landing: Table, identities: KeyedTable) -> None:
    """Load new batches of resolved visitors into ``landing`` and upsert them, oldest first.

    ``landing`` is partitioned by delivered_on. For each identity, the record with the highest
    (file_path, line_no) is kept. Both values are stored with the record, so a late-arriving older
    file cannot overwrite newer data. Batches that were already merged are skipped.
    """
    RESOLUTIONS.load(stage, landing)
    identities.create(landing.read().schema)
    for version in range(1, landing.version().number + 1):
        for day in landing.partitions(added_by=version):
            batch_df = landing.read_added([version]).where(col("delivered_on") == day)
            upsert_latest(
                identities,
                batch_df,
                ["file_path", "line_no"],
                f"load {version} of {day}",
            )
