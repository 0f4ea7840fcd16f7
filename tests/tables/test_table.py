from datetime import date

import pytest

from quayside.frames import create_local_df
from tests.support import to_multiset, values

MONDAY = date(2024, 2, 5)
TUESDAY = date(2024, 2, 6)


def daily(spark, *rows):
    return create_local_df(spark, rows, "day date, amount int")


def make_keyed_df(spark, *rows):
    return create_local_df(spark, rows, "key string, amount int")


def test_append_with_batch_id_is_idempotent(spark, workspace):
    for _ in range(2):
        workspace.table("numbers").append(spark.range(2), batch="first")
    assert values(workspace.table("numbers").read(), "id") == [0, 1]


def test_append_rejects_schema_mismatch(spark, workspace):
    table = workspace.table("days")
    table.create(daily(spark).schema)
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1))
    assert table.read().isEmpty()


def test_reading_nonexistent_table_raises(workspace):
    with pytest.raises(FileNotFoundError):
        workspace.table("nothing").read()


def test_replace_partitions_clears_partitions_without_new_rows(spark, workspace):
    table = workspace.table("days", partition_by="day")
    table.append(daily(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)))
    table.replace_partitions([MONDAY, TUESDAY], daily(spark, (MONDAY, 7)))
    assert to_multiset(table.read()) == to_multiset([(MONDAY, 7), (None, 3)])
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions([MONDAY], daily(spark, (TUESDAY, 8)))


def test_replace_keys_handles_null_duplicate_and_reinserted_keys(spark, workspace):
    table = workspace.keyed_table("amounts", "key")
    table.replace(make_keyed_df(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.replace_keys(
        make_keyed_df(spark, ("a", 0), (None, 0)), make_keyed_df(spark, (None, 5))
    )
    table.insert(make_keyed_df(spark, ("a", 6)))
    assert to_multiset(table.read()) == to_multiset([("a", 6), ("b", 3), (None, 5)])
    assert to_multiset(
        table.read_keys(make_keyed_df(spark, (None, 0)), version=1)
    ) == to_multiset([(None, 4)])
    assert set(values(table.retired_keys(1, 3), "key")) == {"a", None}
