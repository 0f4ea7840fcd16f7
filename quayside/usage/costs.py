"""Warehouse cost and idle cost reports.

Amounts are summed exactly and rounded once, to cents, with ties rounded away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from quayside.functions.numbers import WIDE_INTEGER_TYPE, exact_sum, divide_rounded
from quayside.usage.scope import FULL_SCOPE, WAREHOUSE_DAY_COLUMNS, ReportScope

# The smallest size costs one credit per hour, and the rate doubles with each size.
WAREHOUSE_SIZES = (
    "X-Small",
    "Small",
    "Medium",
    "Large",
    "X-Large",
    "2X-Large",
    "3X-Large",
    "4X-Large",
)

# Placeholder names the platform records for usage that did not run on a warehouse.
NO_WAREHOUSE_NAMES = ("", " ", "CLOUD_SERVICES_ONLY")

# Inclusive upper bounds on idle percentage per category; anything higher is DORMANT.
VERY_ACTIVE_UP_TO, ACTIVE_UP_TO = 25, 75

# Fixed-point scale at which both 1e-9 credits and 1 ms at one credit per hour are integers.
_UNITS_PER_CREDIT = 9_000_000_000
_UNITS_PER_MILLISECOND = _UNITS_PER_CREDIT // 3_600_000

_COST_CRITERIA = {
    "WAREHOUSE_COST": "billed",
    "QUERY_EXECUTION_COST": "active",
    "IDLE_COST": "idle",
}


def compute_daily_credits(
    metering: DataFrame, price: Decimal, scope: ReportScope = FULL_SCOPE
) -> DataFrame:
    """Return billed credits and cost per usage_date and warehouse_name."""
    credits = F.sum("credits_used")
    cost = F.round(credits * lit(price), 2).cast("decimal(18,2)")
    grouped = _filter_warehouse_rows(metering, scope).groupBy(*WAREHOUSE_DAY_COLUMNS)
    return grouped.agg(credits.alias("credits"), cost.alias("cost"))


def compute_cost_overview(
    metering: DataFrame,
    queries: DataFrame,
    price: Decimal,
    scope: ReportScope = FULL_SCOPE,
    by: Sequence[str] = WAREHOUSE_DAY_COLUMNS,
    quiet_days_are_idle: bool = False,
) -> DataFrame:
    """Return credits and cost per criteria: billed, query execution and idle (the difference).

    ``by`` is a subset of usage_date and warehouse_name. Idle cost is computed per warehouse and
    day, for days with both metering and query records. ``quiet_days_are_idle`` also includes days
    on which a warehouse was billed but ran no queries.
    """
    daily = _aggregate_daily_units(metering, queries, scope, quiet_days_are_idle)
    stack_args = ", ".join(
        f"'{label}', has_{name}, {name}" for label, name in _COST_CRITERIA.items()
    )
    unpivoted = daily.selectExpr(
        *by, f"stack(3, {stack_args}) AS (criteria, present, units)"
    )
    grouped = unpivoted.where("present").groupBy(*by, "criteria")
    units = F.sum("units")
    return grouped.agg(
        _cost(units, Decimal(1)).alias("credits"), _cost(units, price).alias("cost")
    )


def compute_utilization(
    metering: DataFrame,
    queries: DataFrame,
    price: Decimal,
    scope: ReportScope = FULL_SCOPE,
    quiet_days_are_idle: bool = False,
) -> DataFrame:
    """Categorise each warehouse and day by idle cost as a percentage of billed cost."""
    daily = _aggregate_daily_units(metering, queries, scope, quiet_days_are_idle).where(
        "idle IS NOT NULL"
    )
    costs = [
        _cost(col(name), price).alias(f"{name}_cost")
        for name in _COST_CRITERIA.values()
    ]
    # Use one dollar as the denominator on zero-cost days to avoid division by zero.
    billed_cents = expr("if(billed_cost = 0, 1, billed_cost) * 100")
    percentages = {
        f"{name}_pct": divide_rounded(col(f"{name}_cost") * 100 * 100, billed_cents)
        for name in ("idle", "active")
    }
    category = (
        when(col("idle_pct") <= VERY_ACTIVE_UP_TO, "VERY_ACTIVE")
        .when(col("idle_pct") <= ACTIVE_UP_TO, "ACTIVE")
        .otherwise("DORMANT")
    )
    return (
        daily.select(*WAREHOUSE_DAY_COLUMNS, *costs)
        .withColumns(percentages)
        .withColumn("category", category)
    )


def compare_usage_to_billing(
    metering: DataFrame, queries: DataFrame, price: Decimal, credits_per_second: Decimal
) -> DataFrame:
    """Return account-wide seconds, credits and cost: used (ACTUAL), billed (GIVEN) and the gap."""
    seconds = col("total_elapsed_time").cast("decimal(19,0)") * lit(Decimal("0.001"))
    credits = seconds * lit(credits_per_second) + col("cloud_credits")
    used = queries.where("total_elapsed_time > 0").select(
        seconds.alias("seconds"), credits.alias("used")
    )
    billed = metering.selectExpr("credits_used AS billed")
    totals = used.unionByName(billed, allowMissingColumns=True).selectExpr(
        "double(sum(seconds)) AS used_seconds",
        "double(sum(used)) AS used",
        "double(sum(billed) * 3600) AS billed_seconds",
        "double(sum(billed)) AS billed",
    )
    return totals.selectExpr("""stack(3,
            'ACTUAL', used_seconds, used,
            'GIVEN', billed_seconds, billed,
            'IDLE_TIME_COST', abs(billed_seconds - used_seconds), abs(billed - used)
        ) AS (criteria, active_seconds, credits)""").withColumn(
        "cost", col("credits") * float(price)
    )


def sum_credits_by_database(
    queries: DataFrame, scope: ReportScope = FULL_SCOPE
) -> DataFrame:
    """Return query_count and cloud_credits per database_name."""
    return (
        scope.select(queries)
        .groupBy("database_name")
        .agg(
            count("*").alias("query_count"),
            F.sum("cloud_credits").alias("cloud_credits"),
        )
    )


def _filter_warehouse_rows(df: DataFrame, scope: ReportScope) -> DataFrame:
    return scope.select(df).where(~col("warehouse_name").isin(*NO_WAREHOUSE_NAMES))


def _aggregate_daily_units(
    metering: DataFrame,
    queries: DataFrame,
    scope: ReportScope,
    quiet_days_are_idle: bool,
) -> DataFrame:
    """Aggregate both tables per warehouse and day in one shuffle, using a union to avoid a join."""
    size_cases = " ".join(
        f"WHEN '{size}' THEN {2**i}" for i, size in enumerate(WAREHOUSE_SIZES)
    )
    billed_usage = _filter_warehouse_rows(metering, scope).selectExpr(
        *WAREHOUSE_DAY_COLUMNS, "true AS is_bill", "credits_used"
    )
    query_usage = _filter_warehouse_rows(queries, scope).selectExpr(
        *WAREHOUSE_DAY_COLUMNS,
        "false AS is_bill",
        "CAST(execution_time AS decimal(19,0))"
        f" * (bigint(cluster_number) * CASE warehouse_size {size_cases} END) AS milliseconds",
    )
    daily = (
        billed_usage.unionByName(query_usage, allowMissingColumns=True)
        .groupBy(*WAREHOUSE_DAY_COLUMNS)
        .agg(
            expr("bool_or(is_bill) AS has_billed"),
            expr("bool_or(NOT is_bill) AS has_active"),
            (F.sum("credits_used") * _UNITS_PER_CREDIT)
            .cast(WIDE_INTEGER_TYPE)
            .alias("billed"),
            (exact_sum(col("milliseconds")) * _UNITS_PER_MILLISECOND).alias("active"),
        )
    )
    if quiet_days_are_idle:
        daily = daily.withColumns(
            {"active": expr("if(has_active, active, 0)"), "has_active": lit(True)}
        )
    return daily.selectExpr(
        "*", "has_billed AND has_active AS has_idle", "billed - active AS idle"
    )


def _cost(units: Column, price: Decimal) -> Column:
    numerator, denominator = price.as_integer_ratio()
    return divide_rounded(units * numerator, _UNITS_PER_CREDIT * denominator)
