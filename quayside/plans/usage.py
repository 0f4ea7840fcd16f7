"""Cost and activity reports on the compute platform's usage tables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import read_table
from quayside.plans import fragments as sql
from quayside.usage import costs, uptime, workload
from quayside.usage.scope import FULL_SCOPE, ReportScope

THIS_MONTH = ReportScope.month_so_far(today=date(2024, 2, 26))
DOLLARS_PER_CREDIT = Decimal(4)

_SCOPE_FILTER_SQL = "start_time >= '2024-02-01' AND warehouse_name NOT IN ('', ' ', 'CLOUD_SERVICES_ONLY')"

# Billed and execution credits per warehouse and day, in units of 1 / (3,600,000 * 10^9) credit.
_UNITS_PER_CREDIT = "3600000000000000"
_DAILY_UNITS_CTE = f"""
    billed AS (
        SELECT
            start_time::DATE AS usage_date,
            warehouse_name,
            (sum(credits_used) * 1000000000)::HUGEINT * 3600000 AS units
        FROM warehouse_metering WHERE {_SCOPE_FILTER_SQL} GROUP BY ALL
    ), active AS (
        SELECT
            start_time::DATE AS usage_date,
            warehouse_name,
            1000000000 * sum(
                execution_time::HUGEINT * cluster_number
                * (1 << (list_position({list(costs.WAREHOUSE_SIZES)}, warehouse_size) - 1))
            ) AS units
        FROM query_history WHERE {_SCOPE_FILTER_SQL} GROUP BY ALL
    ), amounts AS (
        SELECT *, 'WAREHOUSE_COST' AS criteria FROM billed
        UNION ALL
        SELECT *, 'QUERY_EXECUTION_COST' FROM active
        UNION ALL
        SELECT usage_date, warehouse_name, billed.units - active.units, 'IDLE_COST'
        FROM billed JOIN active USING (usage_date, warehouse_name)
    )
"""


def _cost_totals_sql(group_by: str) -> str:
    return f"""
        WITH {_DAILY_UNITS_CTE}
        SELECT
            {group_by},
            criteria,
            {sql.divide_and_round("sum(units)", _UNITS_PER_CREDIT)} AS credits,
            {sql.divide_and_round("sum(units) * 4", _UNITS_PER_CREDIT)} AS cost
        FROM amounts
        GROUP BY ALL
    """


def _read_metering_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    metering_df = read_table(spark, data_dir, "warehouse_metering")
    return metering_df, read_table(spark, data_dir, "query_history")


def credits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-to-date billed credits and cost per warehouse and day.

    Usage that is not attributed to a warehouse is excluded.
    """
    metering_df = read_table(spark, data_dir, "warehouse_metering")
    return costs.compute_daily_credits(metering_df, DOLLARS_PER_CREDIT, THIS_MONTH)


CREDITS_BY_DAY_SQL = f"""
    SELECT
        start_time::DATE AS usage_date,
        warehouse_name,
        sum(credits_used)::DECIMAL(28,9) AS credits,
        round(sum(credits_used) * 4, 2)::DECIMAL(18,2) AS cost
    FROM warehouse_metering
    WHERE {_SCOPE_FILTER_SQL}
    GROUP BY ALL
"""


def queries_by_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count queries and sum their cloud services credits per database.

    This shows which databases drive the load. Queries with a null database form their own group.
    """
    return costs.sum_credits_by_database(read_table(spark, data_dir, "query_history"))


QUERIES_BY_DATABASE_SQL = """
    SELECT
        database_name, count(*) AS query_count, sum(cloud_credits)::DECIMAL(28,9) AS cloud_credits
    FROM query_history
    GROUP BY database_name
"""


def idle_cost_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-to-date cost per warehouse and day into billed, execution and idle cost.

    A query's cost is its execution time multiplied by its warehouse size and cluster number. Idle
    cost is billed cost minus execution cost; concurrent queries can make it negative.
    """
    return costs.compute_cost_overview(
        *_read_metering_and_queries(spark, data_dir), DOLLARS_PER_CREDIT, THIS_MONTH
    )


IDLE_COST_OVERVIEW_SQL = _cost_totals_sql("usage_date, warehouse_name")


def idle_cost_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum month-to-date billed, execution and idle cost per warehouse."""
    usage_dfs = _read_metering_and_queries(spark, data_dir)
    return costs.compute_cost_overview(
        *usage_dfs, DOLLARS_PER_CREDIT, THIS_MONTH, by=["warehouse_name"]
    )


IDLE_COST_BY_WAREHOUSE_SQL = _cost_totals_sql("warehouse_name")


def idle_cost_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum month-to-date billed, execution and idle cost per day across all warehouses."""
    usage_dfs = _read_metering_and_queries(spark, data_dir)
    return costs.compute_cost_overview(
        *usage_dfs, DOLLARS_PER_CREDIT, THIS_MONTH, by=["usage_date"]
    )


IDLE_COST_BY_DAY_SQL = _cost_totals_sql("usage_date")


def utilization_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each warehouse as very active, active or dormant for each day of this month.

    The category depends on idle cost as a percentage of billed cost: up to 25, up to 75, or above
    75. Dormant warehouses are candidates for downsizing or a shorter auto-suspend timeout.
    """
    return costs.compute_utilization(
        *_read_metering_and_queries(spark, data_dir), DOLLARS_PER_CREDIT, THIS_MONTH
    )


UTILIZATION_CATEGORY_SQL = f"""
    WITH {_DAILY_UNITS_CTE}, rounded AS (
        SELECT
            usage_date,
            warehouse_name,
            {sql.divide_and_round("billed.units * 4", _UNITS_PER_CREDIT)} AS billed_cost,
            {sql.divide_and_round("active.units * 4", _UNITS_PER_CREDIT)} AS active_cost,
            {sql.divide_and_round("(billed.units - active.units) * 4", _UNITS_PER_CREDIT)} AS idle_cost
        FROM billed JOIN active USING (usage_date, warehouse_name)
    )
    SELECT
        *,
        {sql.divide_and_round("idle_cost * 10000", "if(billed_cost = 0, 1, billed_cost) * 100")} idle_pct,
        {sql.divide_and_round("active_cost * 10000", "if(billed_cost = 0, 1, billed_cost) * 100")}
            AS active_pct,
        if(idle_pct <= 25, 'VERY_ACTIVE', if(idle_pct <= 75, 'ACTIVE', 'DORMANT')) AS category
    FROM rounded
    WHERE idle_cost IS NOT NULL
"""


def billed_vs_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the total time and cost of all queries with what the account was billed.

    Returns three rows: ACTUAL (used), GIVEN (billed) and IDLE_TIME_COST (the absolute difference).
    """
    usage_dfs = _read_metering_and_queries(spark, data_dir)
    return costs.compare_usage_to_billing(
        *usage_dfs, Decimal("1.94"), credits_per_second=Decimal("0.0003")
    )


BILLED_VS_USED_SQL = """
    WITH actual AS (
        SELECT
            sum(total_elapsed_time) / 1000 AS active_seconds,
            sum(total_elapsed_time / 1000 * 0.0003 + cloud_credits) AS credits
        FROM query_history WHERE total_elapsed_time > 0
    ), given AS (
        SELECT sum(credits_used)::DOUBLE * 3600 AS active_seconds, sum(credits_used)::DOUBLE credits
        FROM warehouse_metering
    )
    SELECT *, credits * 1.94 AS cost
    FROM (
        SELECT 'ACTUAL' AS criteria, * FROM actual
        UNION ALL
        SELECT 'GIVEN', * FROM given
        UNION ALL
        SELECT
            'IDLE_TIME_COST',
            abs(given.active_seconds - actual.active_seconds),
            abs(given.credits - actual.credits)
        FROM actual POSITIONAL JOIN given
    )
"""


def _get_running_periods(
    spark: SparkSession, data_dir: str, scope: ReportScope = FULL_SCOPE
) -> DataFrame:
    return uptime.get_running_periods(
        read_table(spark, data_dir, "warehouse_events"), scope
    )


def running_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods between each warehouse resume event and the suspend that follows it."""
    return _get_running_periods(spark, data_dir)


RUNNING_PERIODS_SQL = """
    SELECT
        warehouse_name,
        event_time::DATE AS usage_date,
        event_time AS started_at,
        lead(event_time) OVER in_order AS ended_at,
        date_diff('minute', started_at, ended_at) AS minutes
    FROM warehouse_events
    WHERE warehouse_name IS NOT NULL AND event_state = 'COMPLETED'
        AND event_name IN ('RESUME_WAREHOUSE', 'SUSPEND_WAREHOUSE')
    WINDOW in_order AS (PARTITION BY warehouse_name ORDER BY event_time, event_name)
    QUALIFY event_name = 'RESUME_WAREHOUSE' AND lead(event_name) OVER in_order = 'SUSPEND_WAREHOUSE'
"""

_UPTIME_AGGREGATES_SQL = f"""
    count(*) AS cycles,
    sum(minutes)::BIGINT AS uptime_minutes,
    {sql.divide_and_round("sum(minutes)", "60")} AS uptime_hours
"""


def uptime_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of resume/suspend cycles and the total uptime per warehouse and day.

    Many short cycles indicate that auto-suspend is too aggressive. Each period is attributed
    entirely to its start date.
    """
    return uptime.summarize_uptime(_get_running_periods(spark, data_dir))


UPTIME_BY_DAY_SQL = f"""
    SELECT warehouse_name, usage_date, {_UPTIME_AGGREGATES_SQL} FROM ({RUNNING_PERIODS_SQL}) GROUP BY ALL
"""


def uptime_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-to-date resume/suspend cycles and total uptime per warehouse."""
    return uptime.summarize_uptime(
        _get_running_periods(spark, data_dir, THIS_MONTH), by=["warehouse_name"]
    )


UPTIME_BY_WAREHOUSE_SQL = f"""
    SELECT warehouse_name, {_UPTIME_AGGREGATES_SQL}
    FROM ({RUNNING_PERIODS_SQL})
    WHERE usage_date >= '2024-02-01'
    GROUP BY ALL
"""


def warehouse_event_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global and per-warehouse row numbers to warehouse events in time order.

    The numbers have no gaps, so adjacent events can be looked up by offset. Duplicate events get
    consecutive numbers.
    """
    return uptime.add_event_numbers(read_table(spark, data_dir, "warehouse_events"))


WAREHOUSE_EVENT_NUMBERING_SQL = """
    SELECT
        global_no,
        row_number() OVER (PARTITION BY warehouse_name ORDER BY global_no) AS warehouse_no,
        * EXCLUDE global_no
    FROM (
        SELECT *, row_number() OVER in_order AS global_no
        FROM warehouse_events
        WINDOW in_order AS (ORDER BY event_time, warehouse_name, event_name, event_state)
    )
"""


def workload_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report GB scanned, written, returned and spilled, and query hours, per warehouse and day.

    Spill indicates that a warehouse is undersized for its queries.
    """
    return workload.compute_daily_volume(read_table(spark, data_dir, "query_history"))


_GIGABYTE_AGGREGATES_SQL = ", ".join(
    f"{sql.divide_and_round(f'sum(bytes_{name})', '1000000000')} AS gb_{name}"
    for name in workload.BYTE_COUNTERS
)
WORKLOAD_VOLUME_SQL = f"""
    SELECT
        warehouse_name,
        start_time::DATE AS usage_date,
        count(*) AS query_count,
        {_GIGABYTE_AGGREGATES_SQL},
        {sql.divide_and_round("sum(total_elapsed_time)", "3600000")} AS hours_used
    FROM query_history
    WHERE warehouse_name != ''
    GROUP BY ALL
"""


def query_time_since_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average query time per database since its first CREATE TABLE AS SELECT.

    Earlier queries ran against an empty database and would bias the average downwards.
    """
    queries_df = read_table(spark, data_dir, "query_history")
    summary_df = workload.summarize_queries_since_first(
        queries_df, "CREATE_TABLE_AS_SELECT"
    )
    return summary_df.withColumnRenamed("first_at", "created_at")


QUERY_TIME_SINCE_CREATION_SQL = """
    SELECT
        database_name,
        created_at,
        count(*) AS query_count,
        avg(total_elapsed_time) AS avg_elapsed_ms
    FROM query_history
    JOIN (
        SELECT database_name, min(start_time) AS created_at
        FROM query_history WHERE query_type = 'CREATE_TABLE_AS_SELECT' GROUP BY ALL
    ) USING (database_name)
    WHERE start_time >= created_at
    GROUP BY ALL
"""
