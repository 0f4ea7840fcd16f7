"""Write-audit-publish: replace a live table with a staged copy only if it passes validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from quayside.operators.compare import CheckFailed
from quayside.tables.table import Table

# Takes the live DataFrame and the staged copy, and returns whether the copy is valid.
PublishCheck = Callable[[DataFrame, DataFrame], bool]


def same_row_count(live: DataFrame, copy: DataFrame) -> bool:
    return live.count() == copy.count()


def check_no_rows_match(condition: Column) -> PublishCheck:
    return lambda live, copy: copy.where(condition).isEmpty()


def publish(
    table: Table, patched_df: DataFrame, checks: Mapping[str, PublishCheck]
) -> int:
    """Stage ``patched_df`` as a draft version, validate the written data, then publish it.

    Returns the previous version number; that version remains readable. If any check fails, raises
    :class:`CheckFailed` and leaves the table unchanged.
    """
    previous_version = table.version().number
    live_df = table.read(previous_version)
    draft_version, staged_df = table.draft(patched_df)
    if failed_checks := [
        name for name, check in checks.items() if not check(live_df, staged_df)
    ]:
        raise CheckFailed(
            f"the copy of {table.name} was not published: {', '.join(failed_checks)}"
        )
    table.switch_to(draft_version)
    return previous_version


def rollback_to_version(table: Table, version: int) -> None:
    """Restore an earlier version as the table's current version."""
    table.switch_to(table.version(version))
