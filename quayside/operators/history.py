"""Slowly changing dimensions: validity intervals and a ledger of numbered versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    lit,
    max_by,
    when,
)

from quayside.functions.times import to_epoch
from quayside.operators.changes import DELETE, INSERT, is_insert
from quayside.operators.grouping import aggregate_by_key
from quayside.operators.ordering import OrderedRows

START = "record_start_time"
END = "record_end_time"
VERSION_ID_COLUMNS = ("row_id", "commit_seq")

# Sentinel version number for the ledger rows of a deleted key.
DELETED_VERSION = 9999


def extract_versions(
    change_log_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each ``INSERT`` record of a change log as a version valid from its commit time."""
    start_time = col("commit_time").alias(START)
    return change_log_df.where(is_insert()).select(
        *VERSION_ID_COLUMNS, key, *columns, start_time
    )


def add_validity_intervals(versions_df: DataFrame, key: str) -> DataFrame:
    """Add ``END`` to :func:`extract_versions` output: the start of the key's next version, or null."""
    ordered_rows = OrderedRows.by(
        versions_df, [key, START, "commit_seq", "row_id"], unique=True
    )
    return ordered_rows.with_next(END, START, within=[key]).rows()


def get_affected_versions(
    intervals_df: DataFrame, changed_df: DataFrame, key: str
) -> DataFrame:
    """Return versions that are open or end at or after their key's earliest start in ``changed_df``."""
    earliest_change_df = aggregate_by_key(
        changed_df, [key], F.min(START).alias("earliest")
    )
    affected_df = intervals_df.join(earliest_change_df, key).where(
        f"{END} IS NULL OR {END} >= earliest"
    )
    return affected_df.select(*changed_df.columns)


def surrogate_key(key: str) -> Column:
    """Build a surrogate key of the form ``<key>-<start time in epoch milliseconds>``."""
    return concat_ws("-", key, to_epoch(col(START), "millisecond"))


def build_ledger_rows(
    changes_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one current ledger row (version 0) for each ``INSERT`` record."""
    return changes_df.where(is_insert()).select(
        "row_id",
        "commit_seq",
        key,
        *columns,
        lit(INSERT).alias("stream_type"),
        lit(0).cast("bigint").alias("rec_version"),
        col("commit_time").alias("rec_date"),
    )


def apply_ledger_changes(
    ledger_df: DataFrame, changes_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the existing and new ledger rows after applying every commit in ``changes_df``.

    A commit that updates a key decrements the version of the key's older rows. A commit that
    deletes it sets them to ``DELETED_VERSION``. A row's final version therefore depends only on
    the key's last delete and the updates after it, so commits do not need to be replayed.
    """
    has_delete = bool_or(~is_insert() & ~col("is_update"))
    commits_df = changes_df.groupBy(key, "commit_seq").agg(
        has_delete.alias("deletes"),
        (bool_or(~is_insert()) & ~has_delete).cast("int").alias("updates"),
    )
    commits_df = (
        OrderedRows.by(commits_df, [key, desc("commit_seq")], unique=True)
        .with_running_sums({"updates_from_here": col("updates")}, within=[key])
        .rows()
    )
    delete_commit_seq = when(col("deletes"), col("commit_seq"))
    key_totals_df = aggregate_by_key(
        commits_df,
        [key],
        F.sum("updates").alias("all_updates"),
        F.max(delete_commit_seq).alias("deleted_in"),
        max_by("updates_from_here", delete_commit_seq).alias("updates_since_deletion"),
    )
    later_updates_df = commits_df.select(
        key, "commit_seq", expr("updates_from_here - updates").alias("later_updates")
    )
    new_rows_df = build_ledger_rows(changes_df, key, columns)
    combined_df = new_rows_df.join(later_updates_df, [key, "commit_seq"]).unionByName(
        ledger_df, allowMissingColumns=True
    )
    was_deleted = col("commit_seq") < col("deleted_in")
    decremented_version = col("rec_version") - coalesce(
        "later_updates", "all_updates", lit(0)
    )
    version_after_delete = DELETED_VERSION - col("updates_since_deletion")
    updated_columns = {
        "stream_type": when(was_deleted, DELETE).otherwise(col("stream_type")),
        "rec_version": when(was_deleted, version_after_delete).otherwise(
            decremented_version
        ),
    }
    return (
        combined_df.join(key_totals_df, key, "left")
        .withColumns(updated_columns)
        .select(*new_rows_df.columns)
    )
