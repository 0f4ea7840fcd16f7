from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from quayside.frames import create_local_df
from quayside.operators import profiling
from quayside.operators.profiler import FillRateJob
from tests.support import to_multiset, get_physical_plan, values

SCHEMA = "`odd.name` string, day date, items array<int>"


@pytest.fixture
def rows(spark):
    strings = ["", "NULL", "a", "a", "🙂", None, None]
    rows_with_date = [(None, date(2024, 2, 5), [1])]
    return create_local_df(
        spark, [(value, None, None) for value in strings] + rows_with_date, SCHEMA
    )


def test_fill_rates_round_half_up_and_skip_nested_columns(rows, workspace):
    rates_df = profiling.fill_rates(workspace.store("rows", rows))
    assert get_physical_plan(rates_df).count("FileScan") == 1
    assert to_multiset(rates_df) == to_multiset(
        [("odd.name", 8, 5, Decimal("0.63")), ("day", 8, 1, Decimal("0.13"))]
    )


def test_profiling_empty_table_returns_one_row_per_column(rows):
    empty_df = rows.limit(0)
    assert values(profiling.fill_rates(empty_df), "fill_rate") == [None, None]
    assert (
        values(profiling.clustering_candidates(empty_df), "cardinality") == [None] * 3
    )
    assert (
        values(profiling.distinct_estimates(empty_df), "distinct_estimate") == [0] * 3
    )


def test_profile_counts_empty_string_as_non_null(rows):
    expected = [
        ("odd.name", 8, 3, 4, 7),
        ("day", 8, 7, 1, None),
        ("items", 8, 7, 1, None),
    ]
    assert to_multiset(profiling.profile_columns(rows)) == to_multiset(expected)
    ranked_df = profiling.clustering_candidates(rows).orderBy("key_order")
    assert [row.column_name for row in ranked_df.collect()] == [
        "day",
        "items",
        "odd.name",
    ]
    assert values(profiling.distinct_estimates(rows), "distinct_estimate") == [1, 1, 4]


def test_distinct_estimates_are_within_three_percent(spark):
    cardinalities = {"few": 300, "some": 20_000, "all": 400_000}
    column_exprs = [
        f"id % {cardinality} AS {name}" for name, cardinality in cardinalities.items()
    ]
    df = spark.range(400_000).selectExpr(*column_exprs)
    for row in profiling.distinct_estimates(df).collect():
        assert row.distinct_estimate == pytest.approx(
            cardinalities[row.column_name], rel=0.03
        )
        assert row.distinct_estimate <= row.filled_count


def test_transpose_keeps_nulls_and_applies_overrides(rows):
    transposed_df = profiling.transpose(
        rows.where("day IS NOT NULL"), overrides={"items": lit("hidden")}
    )
    assert to_multiset(transposed_df) == to_multiset(
        [("odd.name", None), ("day", "2024-02-05"), ("items", "hidden")]
    )


def test_fill_rate_job_writes_atomically_and_logs_failures(spark, workspace):
    spark.range(2).createOrReplaceTempView("profiled")
    spark.range(2).selectExpr("id", "nullif(1 / id, 5) AS x").createOrReplaceTempView(
        "failing"
    )
    rates_table = workspace.table("rates", partition_by="table_name")
    job = FillRateJob(spark.table, rates_table, workspace.table("errors"))
    rejected_names = job.run_all(["profiled", "unknown", "profiled\n", "profiled"])
    assert rejected_names == ["unknown", "profiled\n"]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        job.run("failing")
    assert to_multiset(job.results.read()) == to_multiset(
        [("profiled", "id", 2, 2, Decimal(1))]
    )
    assert values(job.error_log.read(), "table_name") == [
        "failing",
        "profiled\n",
        "unknown",
    ]
