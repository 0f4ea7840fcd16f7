import logging
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, length, lit

from quayside.frames import create_local_df
from quayside.operators import statements
from quayside.operators.compare import CheckFailed
from quayside.operators.merge import Delete, Insert, Update, merge
from quayside.operators.publish import (
    check_no_rows_match,
    publish,
    same_row_count,
    rollback_to_version,
)
from quayside.operators.retention import drop_expired_partitions
from tests.support import to_multiset, values

TARGET_ROWS = [
    (1, "a", 10),
    (1, "twin", None),
    (2, "b", 20),
    (3, "c", 30),
    (None, "keyless", 40),
]


def accounts(spark, *rows):
    return create_local_df(spark, rows, "id int, name string, amount int")


@pytest.fixture
def table(spark, workspace):
    accounts_table = workspace.keyed_table("accounts", "id")
    accounts_table.replace(accounts(spark, *TARGET_ROWS))
    return accounts_table


def test_merge_applies_first_matching_clause(spark, table, like_a_cluster):
    source_df = accounts(
        spark, (1, None, 5), (2, "b", -1), (3, "c", None), (4, "d", 1), (5, "e", -1)
    )
    amount = col("source.amount")
    clauses = [
        Delete(when=amount < 0),
        Update(when=amount.isNotNull()),
        Insert(when=amount > 0),
    ]
    expected = to_multiset(
        [(1, None, 5), (1, None, 5), (3, "c", 30), (4, "d", 1), (None, "keyless", 40)]
    )
    assert to_multiset(merge(table.read(), source_df, ["id"], clauses)) == expected
    counts = statements.merge_into(table, source_df, clauses)
    assert counts == statements.MergeCounts(inserted=1, updated=2, deleted=1)
    assert to_multiset(table.read()) == expected


def test_merge_with_duplicate_source_keys_requires_latest_by(spark, table):
    source_df = accounts(spark, (2, "later", 2), (2, "sooner", 1))
    with pytest.raises(Exception, match="repeated key"):
        statements.merge_into(table, source_df)
    assert to_multiset(table.read()) == to_multiset(TARGET_ROWS)
    statements.merge_into(table, source_df, latest_by=["amount"])
    assert values(table.read().where("id = 2"), "name") == ["later"]


def test_merge_with_batch_id_is_idempotent(spark, table):
    increment_clause = Update({"amount": expr("target.amount + source.amount")})
    for _ in range(2):
        statements.merge_into(
            table, accounts(spark, (2, "b", 1)), [increment_clause], batch="deposit"
        )
    assert values(table.read().where("id = 2"), "amount") == [21]


def test_upsert_latest_ignores_stale_rows(spark, table):
    statements.upsert_latest(
        table, accounts(spark, (2, "older", 1), (3, "newer", 31)), ["amount"]
    )
    assert values(table.read().where("id > 1"), "name") == ["b", "newer"]


def test_dml_returns_affected_row_counts_and_skips_rows_with_null_predicate(
    spark, table
):
    assert statements.insert_into(table, create_local_df(spark, [(9,)], "id int")) == 1
    assignments = {"name": col("amount"), "amount": length("name")}
    assert statements.update_where(table, col("amount") <= 20, assignments) == 2
    assert statements.delete_where(table, col("amount") > 20) == 2
    expected = [(1, "10", 1), (1, "twin", None), (2, "20", 1), (9, None, None)]
    assert to_multiset(table.read()) == to_multiset(expected)


def test_dml_on_unique_key_table_writes_only_changed_rows(spark, workspace):
    table = workspace.keyed_table("accounts", "id", unique=True)
    table.replace(accounts(spark, *TARGET_ROWS[1:]))
    statements.update_where(table, col("amount") > 30, {"name": lit("large")})
    statements.delete_where(table, col("amount") < 30)
    assert to_multiset(table.read()) == to_multiset(
        [(1, "twin", None), (3, "c", 30), (None, "large", 40)]
    )
    assert set(values(table.retired_keys(1, 3), "id")) == {None, 2}


def test_update_can_change_key_column(table):
    statements.update_where(table, col("id") == 2, {"id": lit(3)})
    assert values(table.read().where("id = 3"), "name") == ["b", "c"]


def test_failed_statement_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        statements.update_where(table, col("id") > 0, {"amount": col("name")})
    with pytest.raises(ValueError, match="no column"):
        statements.update_where(table, col("id") > 0, {"missing": lit(1)})
    assert to_multiset(table.read()) == to_multiset(TARGET_ROWS)


def test_publish_requires_passing_checks_and_supports_rollback(spark, workspace):
    live_table = workspace.table("numbers")
    live_table.replace(spark.range(3))
    checks = {
        "row count": same_row_count,
        "no negatives": check_no_rows_match(col("id") < 0),
    }
    with pytest.raises(CheckFailed, match="no negatives"):
        publish(live_table, spark.range(-1, 2), checks)
    assert values(live_table.read(), "id") == [0, 1, 2]
    previous_version = publish(live_table, spark.range(5, 8), checks)
    assert values(live_table.read(), "id") == [5, 6, 7]
    rollback_to_version(live_table, previous_version)
    assert values(live_table.read(), "id") == [0, 1, 2]


def test_retention_deletes_expired_partitions_without_rewriting_other_files(
    spark, workspace, caplog
):
    caplog.set_level(logging.INFO, "quayside")
    today = date(2024, 2, 26)
    table = workspace.table("days", partition_by="day")
    days = [today - timedelta(days=age) for age in (9, 8, 7, 0)]
    table.append(
        create_local_df(
            spark, [(day, 1) for day in (*days, None)], "day date, amount int"
        )
    )
    files_before = set(table.files())
    assert drop_expired_partitions(table, today, 7, workspace.remove) == days[:2]
    assert values(table.read(), "day") == [None, *days[2:]]
    assert set(table.files()) < files_before
    assert len(list(Path(table.path.removeprefix("file:")).rglob("*.parquet"))) == 3
    assert "dropped 2 days" in caplog.text
    assert drop_expired_partitions(table, today, 7, workspace.remove) == []


def test_retention_failure_is_logged_and_raised(workspace, caplog):
    with pytest.raises(ValueError, match="no partition column"):
        drop_expired_partitions(workspace.table("plain"), date(2024, 2, 26), 7)
    assert "retention failed on plain" in caplog.text
