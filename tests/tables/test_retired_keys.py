"""Retired keys are much larger in memory than on disk, so no single task or process may hold many."""

from pathlib import Path

from tests.support import crash_on_commit, get_physical_plan, values


def list_retired_key_files(table):
    return list(
        Path(table.path.removeprefix("file:")).glob("data/*/*=retired/*.parquet")
    )


def test_retired_keys_are_distributed_across_tasks_with_wide_rows(
    spark, workspace, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1})
    wide_text_expr = "array_join(transform(sequence(1, 20), at -> md5(concat(id, '-', at))), '') AS text"
    df = spark.range(8_000).selectExpr("id", wide_text_expr)
    table = workspace.keyed_table("notes", "id")
    table.create(df.schema)
    table.replace_keys(df, df.repartition("id"))
    row_counts = [
        spark.read.parquet(str(file)).count() for file in list_retired_key_files(table)
    ]
    assert sum(row_counts) == table.read().count() == 8_000
    assert max(row_counts) < 8_000 / 3


def test_retired_keys_are_broadcast_only_below_threshold(spark, workspace):
    table = workspace.keyed_table("numbers", "id")
    table.replace(spark.range(1_100_002))
    table.replace_keys(spark.range(10), spark.range(0))
    assert "BroadcastHashJoin" in get_physical_plan(table.read())
    table.replace_keys(spark.range(10, 1_100_000), spark.range(1))
    assert "Broadcast" not in get_physical_plan(table.read())
    assert values(table.read(), "id") == [0, 1_100_000, 1_100_001]


def test_rows_and_retired_keys_are_committed_atomically(spark, workspace):
    table = workspace.keyed_table("numbers", "id")
    table.replace(spark.range(2))
    with crash_on_commit(table.path):
        table.replace_keys(spark.range(1), spark.range(5, 6))
    assert values(table.read(), "id") == [0, 1]
    table.replace_keys(spark.range(0), spark.range(2, 3))
    assert values(table.read(), "id") == [0, 1, 2]
    assert "Join" not in get_physical_plan(table.read())
