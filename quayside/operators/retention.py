"""Drop expired partitions of a date-partitioned table without reading or rewriting rows."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from quayside.tables.filesystem import DeleteCallback
from quayside.tables.table import Table

_log = logging.getLogger(__name__)


def drop_expired_partitions(
    table: Table,
    today: date,
    retention_days: int,
    delete_callback: DeleteCallback | None = None,
) -> list[date]:
    """Drop partitions older than ``today`` minus ``retention_days`` and return their dates.

    The cutoff date and rows with a null date are retained. ``delete_callback`` is called with each
    unreferenced directory to reclaim its storage. The outcome is logged and errors are re-raised.
    """
    try:
        if retention_days < 0:
            raise ValueError(f"retention cannot be negative: {retention_days}")
        cutoff_date = today - timedelta(days=retention_days)
        expired_dates = [
            day
            for day in map(date.fromisoformat, table.partitions())
            if day < cutoff_date
        ]
        directories = table.drop_partitions(expired_dates)
        if delete_callback is not None:
            for directory in directories:
                delete_callback(directory)
    except Exception:
        _log.exception("retention failed on %s", table.name)
        raise
    _log.info(
        "retention dropped %d days before %s from %s",
        len(expired_dates),
        cutoff_date,
        table.name,
    )
    return expired_dates
