"""Query volume and duration reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from quayside.functions.numbers import exact_sum, divide_rounded
from quayside.operators.grouping import aggregate_by_key
from quayside.usage.scope import FULL_SCOPE, ReportScope

BYTE_COUNTERS = ("scanned", "written", "to_result", "spilled_local", "spilled_remote")

_BYTES_PER_GIGABYTE = 1_000_000_000
_MILLISECONDS_PER_HOUR = 3_600_000


def compute_daily_volume(
    queries: DataFrame, scope: ReportScope = FULL_SCOPE
) -> DataFrame:
    """Return query_count, gigabytes per byte counter and hours_used per warehouse and day."""
    gigabytes = [
        divide_rounded(exact_sum(col(f"bytes_{name}")), _BYTES_PER_GIGABYTE).alias(
            f"gb_{name}"
        )
        for name in BYTE_COUNTERS
    ]
    hours = divide_rounded(exact_sum(col("total_elapsed_time")), _MILLISECONDS_PER_HOUR)
    return (
        scope.select(queries)
        .where("warehouse_name != ''")
        .groupBy("warehouse_name", "usage_date")
        .agg(count("*").alias("query_count"), *gigabytes, hours.alias("hours_used"))
    )


def summarize_queries_since_first(queries: DataFrame, query_type: str) -> DataFrame:
    """Summarize each database's queries, starting from its first query of ``query_type``.

    Returns database_name, first_at, query_count and avg_elapsed_ms.
    """
    matching_queries = queries.where(col("query_type") == query_type)
    first_times = aggregate_by_key(
        matching_queries, ["database_name"], F.min("start_time").alias("first_at")
    )
    queries_since_first = queries.join(first_times, "database_name").where(
        "start_time >= first_at"
    )
    return aggregate_by_key(
        queries_since_first,
        ["database_name", "first_at"],
        count("*").alias("query_count"),
        avg("total_elapsed_time").alias("avg_elapsed_ms"),
    )
