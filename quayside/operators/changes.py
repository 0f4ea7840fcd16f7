"""Time travel and change data capture (CDC) queries over a table's change log.

A change log has the columns row_id, commit_seq, commit_time, change_action (``INSERT`` or
``DELETE``) and is_update; all others are the payload. An update is a ``DELETE`` of the old values
and an ``INSERT`` of the new ones in the same commit. Reading a log never consumes it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from quayside.functions.times import utc_literal, utc_now
from quayside.operators.compare import CheckFailed
from quayside.tables.table import Table
from quayside.tables.workspace import materialize

INSERT, DELETE = "INSERT", "DELETE"
LOG_COLUMNS = ("row_id", "commit_seq", "commit_time", "change_action", "is_update")

# A commit sequence number (the position just after that commit) or a UTC timestamp.
LogPosition = int | datetime


def before_commit(commit_seq: int) -> LogPosition:
    return commit_seq - 1


def get_payload_columns(log: DataFrame) -> list[str]:
    return [name for name in log.columns if name not in LOG_COLUMNS]


def is_insert() -> Column:
    return col("change_action") == INSERT


def between(
    log: DataFrame, after: LogPosition | None = None, until: LogPosition | None = None
) -> DataFrame:
    """Return the records between ``after`` (exclusive) and ``until`` (inclusive)."""
    if after is not None:
        log = log.where(~_is_at_or_before(after))
    return log if until is None else log.where(_is_at_or_before(until))


def get_latest_records(log: DataFrame) -> DataFrame:
    """Return the latest change record for each row_id."""
    record = struct(*(name for name in log.columns if name != "row_id"))
    latest_df = log.groupBy("row_id").agg(max_by(record, _log_sort_key()).alias("last"))
    return latest_df.select("row_id", "last.*")


def get_snapshot_at(log: DataFrame, position: LogPosition | None = None) -> DataFrame:
    """Return row_id and payload for the rows as of ``position`` (default: the end of the log)."""
    active_df = get_latest_records(between(log, until=position)).where(is_insert())
    return active_df.select("row_id", *get_payload_columns(log))


def net_changes(
    log: DataFrame, after: LogPosition | None = None, until: LogPosition | None = None
) -> DataFrame:
    """Return the minimal set of change records equivalent to all changes in an interval.

    Rows that were inserted and then deleted, or updated and then reverted, are omitted.
    """
    payload = struct(*get_payload_columns(log))
    changes_by_row = between(log, after, until).groupBy("row_id")
    return _to_change_records(
        changes_by_row.agg(
            min_by(when(~is_insert(), payload), _log_sort_key()).alias("old"),
            max_by(when(is_insert(), payload), _log_sort_key()).alias("new"),
        ),
        ["row_id"],
    )


def get_appended_rows(
    log: DataFrame, after: LogPosition | None = None, until: LogPosition | None = None
) -> DataFrame:
    """Return the rows first inserted in an interval, with their values at insert time."""
    inserts_df = between(log, after, until).where(is_insert() & ~col("is_update"))
    return inserts_df.select("row_id", "commit_seq", *get_payload_columns(log))


def compare_snapshots(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compare two snapshots whose keys are unique and non-null.

    Returns the differing keys with difference (added, removed or changed), changed_columns and
    each snapshot's non-key columns as the structs ``old`` and ``new``.
    """
    payload_cols = [name for name in old.columns if name not in key]
    in_both = expr("old IS NOT NULL AND new IS NOT NULL")
    changed_cols = [
        when(in_both & ~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in payload_cols
    ]
    difference = (
        when(in_both, "changed").when(isnull("old"), "added").otherwise("removed")
    )
    return (
        old.select(*key, struct(*payload_cols).alias("old"))
        .join(new.select(*key, struct(*payload_cols).alias("new")), list(key), "full")
        .where("old IS DISTINCT FROM new")
        .select(
            *key,
            difference.alias("difference"),
            array_compact(array(*changed_cols)).alias("changed_columns"),
            "old",
            "new",
        )
    )


def derive_snapshot_changes(
    old: DataFrame, new: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the change records that transform the ``old`` snapshot into ``new``."""
    return _to_change_records(compare_snapshots(old, new, key), key)


def restore(
    log_table: Table, position: LogPosition, now: datetime | None = None
) -> DataFrame:
    """Restore the state at ``position`` by appending a compensating commit; return its records.

    History is preserved. The commit is validated before it is appended, and nothing is appended
    if the table is already in the target state.
    """
    log = log_table.read()
    last_commit = log.agg(F.max("commit_seq")).first()[0] or 0
    within_cutoff = _is_at_or_before(position) & _is_at_or_before(last_commit)
    commit_cols = {
        "commit_seq": lit(last_commit + 1).cast(log.schema["commit_seq"].dataType),
        "commit_time": utc_literal(now or utc_now()),
    }
    records = (
        _get_rollback_records(log, within_cutoff)
        .withColumns(commit_cols)
        .select(*log.columns)
    )
    records = materialize(records, "restoring-commit")
    if not records.isEmpty():
        if not _get_rollback_records(log.union(records), within_cutoff).isEmpty():
            raise CheckFailed(
                f"the commit would not restore {log_table.name} to {position}"
            )
        log_table.append(records)
    return records


def _get_rollback_records(log: DataFrame, within_cutoff: Column) -> DataFrame:
    """Return the change records that roll the latest state back to the state at the cutoff."""
    image = when(is_insert(), struct(*get_payload_columns(log)))
    images = log.groupBy("row_id").agg(
        max_by(image, _log_sort_key()).alias("old"),
        max_by(image, when(within_cutoff, _log_sort_key())).alias("new"),
    )
    return _to_change_records(images, ["row_id"])


def _is_at_or_before(position: LogPosition) -> Column:
    if isinstance(position, datetime):
        return col("commit_time") <= utc_literal(position)
    return col("commit_seq") <= position


def _log_sort_key() -> Column:
    return struct("commit_seq", is_insert())


def _to_change_records(images: DataFrame, key: Sequence[str]) -> DataFrame:
    """Convert each key's ``old`` and ``new`` row images into at most two change records."""
    return (
        images.where("old IS DISTINCT FROM new")
        .selectExpr(
            *key,
            "old IS NOT NULL AND new IS NOT NULL AS is_update",
            f"stack(2, '{DELETE}', old, '{INSERT}', new) AS (change_action, image)",
        )
        .where("image IS NOT NULL")
        .select(*key, "change_action", "is_update", "image.*")
    )
