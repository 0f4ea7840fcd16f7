"""A job that profiles tables by name and persists the results and errors."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quayside.frames import create_local_df
from quayside.functions.times import utc_literal, utc_now
from quayside.operators.profiling import fill_rates
from quayside.tables.table import Table

# Up to three unquoted identifiers: database.schema.table.
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*){0,2}", re.ASCII)


@dataclass(frozen=True)
class FillRateJob:
    """Writes column fill rates to ``results``, which is partitioned by table_name.

    ``read`` loads a table by name, for example ``spark.table``.
    """

    read: Callable[[str], DataFrame]
    results: Table
    error_log: Table

    def run(self, table_name: str) -> None:
        """Overwrite the table's stored fill rates. On failure, log the error and re-raise it."""
        try:
            if not _TABLE_NAME_PATTERN.fullmatch(table_name):
                raise ValueError(f"not a table name: {table_name!r}")
            fill_rates_df = fill_rates(self.read(table_name))
            results_df = fill_rates_df.select(lit(table_name).alias("table_name"), "*")
            self.results.replace_partitions([table_name], results_df)
        except Exception as error:
            self._log(table_name, error)
            raise

    def run_all(self, table_names: Iterable[str]) -> list[str]:
        """Profile each table, skipping invalid or unknown names, and return the skipped names."""
        failed_tables = []
        for table_name in table_names:
            try:
                self.run(table_name)
            except (ValueError, AnalysisException):
                failed_tables.append(table_name)
        return failed_tables

    def _log(self, table_name: str, error: Exception) -> None:
        error_df = create_local_df(
            self.error_log.spark,
            [(table_name, type(error).__name__, str(error))],
            "table_name string, error_type string, message string",
        )
        self.error_log.append(error_df.withColumn("logged_at", utc_literal(utc_now())))
