"""The audit trail of a table's loads: per-file history, rejected records and raw records."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quayside.functions.times import utc_literal
from quayside.tables.table import Table


class LoadLog:
    """The audit tables stored alongside ``target``.

    A load writes its audit rows first and commits to the target last, all under one load id. Audit
    rows of uncommitted loads are filtered out on read, so an interrupted load is safe to retry.
    """

    def __init__(self, target: Table):
        self.target = target
        self._history = Table(target.spark, f"{target.path}/load_history")
        self._rejects = Table(target.spark, f"{target.path}/load_rejects")
        self._raw = Table(target.spark, f"{target.path}/raw_records")

    def exists(self) -> bool:
        return self._history.exists()

    def history(self, since: datetime | None = None, min_errors: int = 0) -> DataFrame:
        """Return one row per file and load, filtered by ``since`` (UTC) and ``min_errors``."""
        return self._finished(self._history, since).where(
            col("errors_seen") >= min_errors
        )

    def rejects(
        self, load_id: str | None = None, since: datetime | None = None
    ) -> DataFrame:
        """Return stored rejects by ``load_id`` or ``since`` (UTC), without reading source files."""
        df = self._finished(self._rejects, since)
        return df if load_id is None else df.where(col("load_id") == load_id)

    def raw_records(self) -> DataFrame:
        """Return the raw records stored by loads with ``keep_raw`` enabled."""
        return self._finished(self._raw, None)

    def record(
        self,
        load_id: str,
        load_time: datetime,
        report: DataFrame,
        rejects: DataFrame,
        raw_df: DataFrame | None = None,
        aborted: bool = False,
    ) -> None:
        """Write a load's audit rows. Rows of an ``aborted`` load are visible immediately."""
        audit_cols = [
            lit(load_id).alias("load_id"),
            utc_literal(load_time).alias("load_time"),
        ]
        batch = None if aborted else load_id
        table_name = lit(self.target.name).alias("table_name")
        self._history.append(report.select(table_name, *audit_cols, "*"), batch=batch)
        self._rejects.append(rejects.select(*audit_cols, "*"), batch=batch)
        if raw_df is not None:
            self._raw.append(raw_df.select(*audit_cols, "*"), batch=batch)

    def _finished(self, audit_table: Table, since: datetime | None) -> DataFrame:
        version = audit_table.version()
        uncommitted_ids = set(version.batches) - set(self.target.version().batches)
        df = audit_table.read(version.number)
        if uncommitted_ids:
            df = df.where(~col("load_id").isin(*uncommitted_ids))
        return df if since is None else df.where(col("load_time") >= utc_literal(since))


def load_history(
    targets: Iterable[Table], since: datetime | None = None, min_errors: int = 0
) -> DataFrame:
    """Return the combined load history of multiple tables, identified by ``table_name``."""
    histories = (LoadLog(target).history(since, min_errors) for target in targets)
    return reduce(DataFrame.unionByName, histories)
