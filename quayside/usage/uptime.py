"""Warehouse uptime, derived from resume and suspend events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count

from quayside.functions.numbers import divide_rounded
from quayside.functions.times import count_unit_boundaries
from quayside.operators.ordering import OrderedRows
from quayside.usage.scope import FULL_SCOPE, ReportScope

RESUME = "RESUME_WAREHOUSE"
SUSPEND = "SUSPEND_WAREHOUSE"


def get_running_periods(
    events: DataFrame, scope: ReportScope = FULL_SCOPE
) -> DataFrame:
    """Pair each completed resume event with the suspend event that immediately follows it.

    Events can be missing or duplicated, so unpaired events are dropped. Returns warehouse_name,
    usage_date, started_at, ended_at and minutes (the number of minute boundaries crossed). A period
    is attributed to its start date, which also determines whether it is in scope.
    """
    # Omit the upper bound, since a period that starts on the last day may end after it.
    open_ended_scope = ReportScope(first_day=scope.first_day, warehouse=scope.warehouse)
    transitions = (
        open_ended_scope.select(events, "event_time")
        .where("warehouse_name IS NOT NULL AND event_state = 'COMPLETED'")
        .where(col("event_name").isin(RESUME, SUSPEND))
        .selectExpr(
            "warehouse_name",
            "event_time AS started_at",
            f"if(event_name = '{SUSPEND}', event_time, NULL) AS suspended_at",
        )
    )
    order_by = ["warehouse_name", "started_at", asc_nulls_first("suspended_at")]
    periods = (
        OrderedRows.by(transitions, order_by)
        .with_next("ended_at", "suspended_at", within=["warehouse_name"])
        .rows()
        .where("suspended_at IS NULL AND ended_at IS NOT NULL")
    )
    minutes = count_unit_boundaries("minute", col("started_at"), col("ended_at"))
    return scope.select(periods, "started_at").select(
        "warehouse_name",
        "usage_date",
        "started_at",
        "ended_at",
        minutes.alias("minutes"),
    )


def summarize_uptime(
    periods: DataFrame, by: Sequence[str] = ("warehouse_name", "usage_date")
) -> DataFrame:
    """Aggregate :func:`get_running_periods` output into cycles, uptime_minutes and uptime_hours."""
    minutes = F.sum("minutes")
    return periods.groupBy(*by).agg(
        count("*").alias("cycles"),
        minutes.alias("uptime_minutes"),
        divide_rounded(minutes, 60).alias("uptime_hours"),
    )


def add_event_numbers(events: DataFrame) -> DataFrame:
    """Add row numbers in time order: global_no across all events, warehouse_no per warehouse."""
    return (
        OrderedRows.by(
            events, ["event_time", "warehouse_name", "event_name", "event_state"]
        )
        .with_row_number("global_no")
        .with_row_number("warehouse_no", within=["warehouse_name"])
        .rows()
        .select("global_no", "warehouse_no", *events.columns)
    )
