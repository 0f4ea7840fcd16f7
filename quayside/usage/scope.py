"""Filters shared by all usage reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

WAREHOUSE_DAY_COLUMNS = ("usage_date", "warehouse_name")


@dataclass(frozen=True)
class ReportScope:
    """An inclusive date range and a warehouse to filter on. ``None`` disables that filter."""

    first_day: date | None = None
    last_day: date | None = None
    warehouse: str | None = None

    @classmethod
    def month_so_far(cls, today: date, warehouse: str | None = None) -> ReportScope:
        return cls(first_day=today.replace(day=1), warehouse=warehouse)

    def select(self, df: DataFrame, time_column: str = "start_time") -> DataFrame:
        """Filter to the rows in scope and add usage_date, the date of ``time_column``."""
        timestamp = col(time_column)

        # Cast the bounds to the column's type; casting the column would block predicate pushdown.
        def start_of_day(day: date) -> Column:
            return lit(day).cast(df.schema[time_column].dataType)

        if self.first_day is not None:
            df = df.where(timestamp >= start_of_day(self.first_day))
        if self.last_day is not None:
            df = df.where(timestamp < start_of_day(self.last_day + timedelta(days=1)))
        if self.warehouse is not None:
            df = df.where(col("warehouse_name") == self.warehouse)
        return df.withColumn("usage_date", timestamp.cast("date"))


FULL_SCOPE = ReportScope()
