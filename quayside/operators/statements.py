"""INSERT, UPDATE, DELETE and MERGE on stored tables.

Each statement is atomic, writes only the affected keys, and logs and returns the affected row
count. Rows for which the condition evaluates to null are not affected.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quayside.frames import cached
from quayside.operators.grouping import latest_per_key
from quayside.operators.merge import (
    ACTION_COLUMN,
    DELETED,
    KEPT,
    UPSERT_CLAUSES,
    MergeClause,
    merge_with_actions,
    validate_assignment_columns,
)
from quayside.tables.keyed_table import KeyedTable
from quayside.tables.workspace import freeing_scratch, materialize

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeCounts:
    inserted: int = 0
    updated: int = 0
    deleted: int = 0


def insert_into(table: KeyedTable, df: DataFrame) -> int:
    """Append rows, matching columns by name and filling missing columns with null."""
    target_df = table.read()
    validate_assignment_columns(target_df, dict(df.dtypes))
    previous_version = table.version_number()
    table.insert(df.to(target_df.schema))
    return _log_affected_rows(
        "inserted",
        table.read_written(previous_version, table.version_number()).count(),
        table,
    )


def update_where(
    table: KeyedTable, condition: Column, assignments: Mapping[str, Column]
) -> int:
    """Update rows matching ``condition``. All assignments are evaluated against the original row."""
    target_df = table.read()
    validate_assignment_columns(target_df, assignments)
    typed_assignments = {
        name: value.cast(target_df.schema[name].dataType)
        for name, value in assignments.items()
    }
    return _log_affected_rows(
        "updated", _update_or_delete_rows(table, condition, typed_assignments), table
    )


def delete_where(table: KeyedTable, condition: Column) -> int:
    """Delete rows matching ``condition``."""
    return _log_affected_rows(
        "deleted", _update_or_delete_rows(table, condition, None), table
    )


@freeing_scratch()
def merge_into(
    table: KeyedTable,
    source: DataFrame,
    clauses: Sequence[MergeClause] = UPSERT_CLAUSES,
    latest_by: Sequence[str] = (),
    batch: str | None = None,
) -> MergeCounts:
    """Merge ``source`` into the table on its key. A named ``batch`` is applied only once."""
    if table.has_batch(batch):
        return MergeCounts()
    target_df = table.read()
    merged_df = merge_with_actions(
        target_df, source, table.key, clauses, latest_by, keep_unmatched=False
    )
    merged_df = materialize(merged_df, "merged")
    action_counts_df = (
        merged_df.where(col(ACTION_COLUMN) != KEPT).groupBy(ACTION_COLUMN).count()
    )
    counts = MergeCounts(**dict(action_counts_df.collect()))
    table.replace_keys(
        merged_df,
        merged_df.where(col(ACTION_COLUMN) != DELETED).drop(ACTION_COLUMN),
        batch,
    )
    _log.info("merged into %s: %s", table.name, counts)
    return counts


def upsert_latest(
    table: KeyedTable,
    updates_df: DataFrame,
    latest_by: Sequence[str],
    batch: str | None = None,
) -> None:
    """Upsert ``updates_df``, keeping the latest existing or incoming row per key by ``latest_by``.

    The operation is idempotent and independent of the order in which rows arrive.
    """
    if not table.has_batch(batch):
        candidates_df = table.read_keys(updates_df).unionByName(updates_df)
        table.replace_keys(
            updates_df, latest_per_key(candidates_df, table.key, latest_by), batch
        )


def _update_or_delete_rows(
    table: KeyedTable, condition: Column, assignments: dict[str, Column] | None
) -> int:
    """Update matching rows, or delete them if ``assignments`` is None. Matches are computed once."""
    with cached(table.read().where(condition)) as matched_df:
        if affected_count := matched_df.count():
            replacements_df = (
                matched_df.limit(0)
                if assignments is None
                else matched_df.withColumns(assignments)
            )
            if not table.unique:
                unaffected_df = table.read_keys(matched_df).where(
                    ~condition.eqNullSafe(True)
                )
                replacements_df = replacements_df.union(unaffected_df)
            table.replace_keys(matched_df, replacements_df)
    return affected_count


def _log_affected_rows(action: str, affected_count: int, table: KeyedTable) -> int:
    _log.info("%s %d rows of %s", action, affected_count, table.name)
    return affected_count
