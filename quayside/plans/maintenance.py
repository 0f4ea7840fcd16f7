"""Merges, bulk DML and validated corrections on stored tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, trim

from quayside.frames import read_table, union_with_label
from quayside.functions.text import ascii_upper, empty_to_null
from quayside.operators import changes
from quayside.operators.merge import Delete, Insert, Update
from quayside.operators.publish import check_no_rows_match, publish, same_row_count
from quayside.operators.statements import (
    delete_where,
    insert_into,
    merge_into,
    update_where,
)
from quayside.plans import fragments as sql
from quayside.tables.workspace import Workspace

TRIAL_DAYS, FULL_FEE = 30, 90

# Orders arrive in three delivery batches, split by order year.
_ORDER_DELIVERY_SQL = """
    CASE WHEN year(o_orderdate) > 2000 THEN 3 WHEN year(o_orderdate) >= 1996 THEN 2 ELSE 1 END
"""


def trial_fee_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full fee to members whose trial has expired, using an update-only merge.

    A trial expires 30 days after any sign-up date in the member's change log. Returns every member
    with the old and new fee; deleted members are not reinserted.
    """
    log_df = read_table(spark, data_dir, "member_log")
    today = date(2024, 3, 1)
    members_table = Workspace(spark).keyed_table("members", "member_id")
    members_table.replace(
        changes.get_snapshot_at(log_df).selectExpr(
            "row_id",
            "member_id",
            "full_name",
            "fee AS old_fee",
            "fee",
            "false AS was_matched",
        )
    )
    expired_trials_df = log_df.where(
        col("signup_date") < today - timedelta(days=TRIAL_DAYS)
    )
    fee_update = Update({"fee": lit(FULL_FEE), "was_matched": lit(True)})
    merge_into(
        members_table, expired_trials_df.select("member_id").distinct(), [fee_update]
    )
    return members_table.read()


TRIAL_FEE_MERGE_SQL = f"""
    SELECT
        row_id,
        member_id,
        full_name,
        fee AS old_fee,
        if(was_matched, 90, fee)::DECIMAL(3,0) AS fee,
        was_matched
    FROM (
        SELECT
            *,
            member_id IN (SELECT member_id FROM member_log WHERE signup_date < '2024-01-31')
                AS was_matched
        FROM ({sql.live_members_sql()})
    )
"""


def merge_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deletes, updates and inserts after commit 40 to a members replica in one merge."""
    log_df = read_table(spark, data_dir, "member_log")
    replica_table = Workspace(spark).keyed_table("members", "row_id")
    replica_table.replace(changes.get_snapshot_at(log_df, 40))
    is_delete = col("source.change_action") == changes.DELETE
    clauses = [Delete(when=is_delete), Update(), Insert(when=~is_delete)]
    # An update is logged as a DELETE and an INSERT; the INSERT sorts last and takes precedence.
    merge_into(
        replica_table,
        changes.between(log_df, after=40),
        clauses,
        ["commit_seq", "change_action"],
    )
    return replica_table.read()


MERGE_CONDITIONAL_SQL = f"""
    SELECT * EXCLUDE (commit_seq, commit_time, change_action, is_update) FROM ({sql.live_members_sql()})
"""


def customer_order_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery of customer orders into a table with each customer's latest order.

    A delivery has several orders per customer, so it is deduplicated by latest order date, then
    highest order key. Each row records the deliveries that inserted it and last wrote it.
    """
    workspace = Workspace(spark)
    customers_df, orders_df = (
        read_table(spark, data_dir, name) for name in ("customer", "orders")
    )
    base_columns = [
        "c_custkey",
        "c_name",
        "o_orderkey",
        "o_orderstatus",
        "o_orderpriority",
    ]
    staging_table = workspace.table("customer_orders", partition_by="last_delivery")
    staging_table.replace(
        orders_df.join(customers_df, col("o_custkey") == col("c_custkey")).selectExpr(
            *base_columns, "o_orderdate", f"{_ORDER_DELIVERY_SQL} AS last_delivery"
        )
    )
    target_table = workspace.keyed_table("final_customers", "c_custkey")
    target_columns = [*base_columns, "last_delivery AS first_delivery", "last_delivery"]
    target_table.create(staging_table.read().selectExpr(*target_columns).schema)
    clauses = [Update(), Insert({"first_delivery": col("source.last_delivery")})]
    for delivery in staging_table.partitions():
        source_df = staging_table.read_partitions([delivery])
        merge_into(
            target_table,
            source_df,
            clauses,
            latest_by=["o_orderdate", "o_orderkey"],
            batch=delivery,
        )
    return target_table.read()


CUSTOMER_ORDER_MERGE_SQL = f"""
    SELECT
        c_custkey, c_name, o_orderkey, o_orderstatus, o_orderpriority,
        min(delivery) OVER (PARTITION BY c_custkey) AS first_delivery,
        delivery AS last_delivery
    FROM (SELECT *, {_ORDER_DELIVERY_SQL} AS delivery FROM orders)
    JOIN customer ON o_custkey = c_custkey
    QUALIFY 1 = row_number() OVER (
        PARTITION BY c_custkey ORDER BY delivery DESC, o_orderdate DESC NULLS LAST, o_orderkey DESC
    )
"""


def order_bulk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a bulk insert, an update and a delete on a stored table of orders.

    Later orders are inserted without a priority. Pending orders are then marked finished, with
    their old status as the priority, and low-priority orders are deleted. Returns the final table.
    """
    orders_df = read_table(spark, data_dir, "orders")
    table = Workspace(spark).keyed_table("orders", "o_orderkey", unique=True)
    is_early = "o_orderdate < TIMESTAMP_NTZ '2001-01-01'"
    table.replace(orders_df.where(is_early))
    insert_into(
        table, orders_df.where(f"({is_early}) IS NOT TRUE").drop("o_orderpriority")
    )
    status = col("o_orderstatus")
    update_where(
        table, status == "P", {"o_orderstatus": lit("F"), "o_orderpriority": status}
    )
    delete_where(table, col("o_orderpriority") == "5-LOW")
    return table.read()


ORDER_BULK_CHANGES_SQL = """
    WITH inserted AS (
        SELECT * REPLACE (if(o_orderdate < '2001-01-01', o_orderpriority, NULL) AS o_orderpriority)
        FROM orders
    ), updated AS (
        SELECT * REPLACE (
            if(o_orderstatus = 'P', 'F', o_orderstatus) AS o_orderstatus,
            if(o_orderstatus = 'P', 'P', o_orderpriority) AS o_orderpriority
        )
        FROM inserted
    )
    FROM updated WHERE o_orderpriority IS DISTINCT FROM '5-LOW'
"""


def patch_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the profiles' state codes using write-audit-publish.

    Readers never see a partially patched table, and the previous version stays available for
    rollback. Returns row counts per state in both versions.
    """
    profiles_table = Workspace(spark).table("person_profiles")
    profiles_table.replace(read_table(spark, data_dir, "person_profiles"))
    normalized_state = empty_to_null(ascii_upper(trim("state_code")))
    checks = {
        "same number of rows": same_row_count,
        "no empty state": check_no_rows_match(col("state_code") == ""),
    }
    previous_version = publish(
        profiles_table,
        profiles_table.read().withColumn("state_code", normalized_state),
        checks,
    )
    versions = {
        "live": profiles_table.read(),
        "previous": profiles_table.read(previous_version),
    }
    return (
        union_with_label("table_version", versions)
        .groupBy("table_version", "state_code")
        .agg(count("*").alias("row_count"))
    )


PATCH_AND_PUBLISH_SQL = """
    SELECT 'previous' AS table_version, state_code, count(*) AS row_count
    FROM person_profiles
    GROUP BY ALL
    UNION ALL
    SELECT
        'live',
        translate(
            nullif(trim(state_code, ' '), ''),
            'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ),
        count(*)
    FROM person_profiles
    GROUP BY ALL
"""
