"""Incrementally maintained tables. Each plan replays a stored table as a stream of micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.frames import read_table, union_with_label
from quayside.operators.changes import get_payload_columns
from quayside.operators.history import VERSION_ID_COLUMNS
from quayside.plans import fragments as sql
from quayside.streaming.derived import MaterializedAggregate
from quayside.streaming.replay import split_into_batches, replay
from quayside.streaming.sinks import IntervalSink, LedgerSink, UpsertSink, TotalsSink
from quayside.tables.workspace import Workspace


def _read_commit_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_batches(
        read_table(spark, data_dir, "member_log"), by="commit_seq"
    )


def _with_last_commit(live: DataFrame) -> DataFrame:
    return live.select(
        "row_id", col("commit_seq").alias("last_commit"), *get_payload_columns(live)
    )


def change_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a replica of the members table by merging CDC inserts, updates and deletes.

    Returns the replica after the final batch: each active row with the commit that last wrote it.
    """
    workspace = Workspace(spark)
    sink = UpsertSink(workspace.keyed_table("members", "row_id"), _with_last_commit)
    replay(_read_commit_batches(spark, data_dir), workspace.table("member_log"), sink)
    return sink.table.read()


CHANGE_STREAM_MERGE_SQL = f"""
    SELECT * EXCLUDE (commit_time, change_action, is_update) RENAME (commit_seq AS last_commit)
    FROM ({sql.live_members_sql()})
"""


def version_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a ledger of all member versions: 0 is current, negative is older, 9999 is deleted.

    An update decrements rec_version on all of the member's earlier rows, so any version can be
    queried by its relative offset. Rows are never physically deleted.
    """
    workspace = Workspace(spark)
    sink = LedgerSink(
        workspace.keyed_table("member_ledger", "member_id"), ["full_name"]
    )
    replay(_read_commit_batches(spark, data_dir), workspace.table("member_log"), sink)
    return sink.table.read()


VERSION_LEDGER_SQL = """
    WITH retiring AS (
        SELECT member_id, commit_seq AS retired_in, NOT bool_and(is_update) AS deletes
        FROM member_log
        WHERE change_action = 'DELETE'
        GROUP BY ALL
    ), versions AS (
        SELECT *, (
            SELECT max(retired_in) FROM retiring
            WHERE deletes AND retiring.member_id = member_log.member_id AND retired_in > commit_seq
        ) AS deleted_in
        FROM member_log
        WHERE change_action = 'INSERT'
    )
    SELECT
        row_id,
        commit_seq,
        member_id,
        full_name,
        if(deleted_in IS NULL, 'INSERT', 'DELETE') AS stream_type,
        if(deleted_in IS NULL, 0, 9999) - (
            SELECT count(*) FROM retiring
            WHERE retiring.member_id = versions.member_id
                AND retired_in > coalesce(deleted_in, commit_seq)
        ) AS rec_version,
        commit_time AS rec_date
    FROM versions
"""


def scd2_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain SCD Type 2 member history, with the oldest batch arriving last.

    A late-arriving version shortens the existing validity interval that contains it. The result
    matches a full rebuild.
    """
    workspace = Workspace(spark)
    table = workspace.keyed_table("member_history", *VERSION_ID_COLUMNS)
    oldest_batch, *newer_batches = _read_commit_batches(spark, data_dir)
    sink = IntervalSink(table, "member_id", ["email", "tier", "fee"])
    replay([*newer_batches, oldest_batch], workspace.table("member_log"), sink)
    return table.read()


SCD2_INCREMENTAL_SQL = f"""
    SELECT row_id, commit_seq, member_id, email, tier, fee, record_start_time, record_end_time
    FROM ({sql.MEMBER_VERSIONS})
"""


def _union_paying_and_trial_members(live: DataFrame) -> DataFrame:
    members = live.select("row_id", "member_id", "email", "tier", "fee")
    branches = {
        "paying": members.where("fee > 0"),
        "trial": members.where("tier = 'trial'"),
    }
    return union_with_label("branch", branches)


def member_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a materialized union of paying and trial members from the change log.

    A paying member on the trial tier appears in both branches, and an update can move a member into
    or out of either branch.
    """
    workspace = Workspace(spark)
    sink = UpsertSink(
        workspace.keyed_table("member_view", "row_id"), _union_paying_and_trial_members
    )
    replay(_read_commit_batches(spark, data_dir), workspace.table("member_log"), sink)
    return sink.table.read()


MEMBER_VIEW_REFRESH_SQL = f"""
    WITH members AS (SELECT row_id, member_id, email, tier, fee FROM ({sql.live_members_sql()}))
    SELECT 'paying' AS branch, * FROM members WHERE fee > 0
    UNION ALL
    SELECT 'trial', * FROM members WHERE tier = 'trial'
"""


def member_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain member counts and fee aggregates per tier across inserts, updates and deletes.

    Each batch subtracts the old values of changed rows and adds the new ones. A tier is dropped
    once it has no members.
    """
    workspace = Workspace(spark)
    fees = workspace.keyed_table("member_fees", "row_id")
    sink = UpsertSink(fees, lambda live: live.select("row_id", "tier", "fee"))
    totals = MaterializedAggregate(
        workspace.keyed_table("tier_totals", "tier"), fees, "fee"
    )
    replay(
        _read_commit_batches(spark, data_dir),
        workspace.table("member_log"),
        sink,
        downstream=[totals],
    )
    return totals.read().selectExpr(
        "tier",
        "row_count AS members",
        "value_count AS fee_count",
        "CAST(value_sum AS decimal(20,0)) AS total_fee",
        "value_avg AS avg_fee",
        "value_max AS max_fee",
    )


MEMBER_TOTALS_REFRESH_SQL = f"""
    SELECT
        tier,
        count(*) AS members,
        count(fee) AS fee_count,
        sum(fee)::DECIMAL(20,0) AS total_fee,
        avg(fee) AS avg_fee,
        max(fee) AS max_fee
    FROM ({sql.live_members_sql()})
    GROUP BY tier
"""


def pricing_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a pricing summary by return flag and line status as line items arrive.

    The only state kept between batches is sums and counts, so earlier line items are never re-read.
    Line items with a ship date that is null or after 1998-12-01 are excluded.
    """
    workspace = Workspace(spark)
    discounted_price = col("l_extendedprice") * (1 - col("l_discount"))
    sink = TotalsSink(
        workspace.keyed_table("pricing_summary", "l_returnflag", "l_linestatus"),
        terms={
            "quantity": col("l_quantity"),
            "price": col("l_extendedprice"),
            "discounted": discounted_price,
            "charge": discounted_price * (1 + col("l_tax")),
            "discount": col("l_discount"),
        },
        where="l_shipdate <= TIMESTAMP_NTZ '1998-12-01'",
    )
    batches = split_into_batches(
        read_table(spark, data_dir, "lineitem"), by="l_orderkey"
    )
    replay(batches, workspace.table("lineitem"), sink)
    return sink.table.read().selectExpr(
        "l_returnflag",
        "l_linestatus",
        "quantity_sum AS sum_qty",
        "price_sum AS sum_base_price",
        "discounted_sum AS sum_disc_price",
        "charge_sum AS sum_charge",
        "quantity_avg AS avg_qty",
        "price_avg AS avg_price",
        "discount_avg AS avg_disc",
        "row_count AS count_order",
    )


PRICING_SUMMARY_REFRESH_SQL = """
    SELECT
        l_returnflag,
        l_linestatus,
        sum(l_quantity) AS sum_qty,
        sum(l_extendedprice) AS sum_base_price,
        sum(l_extendedprice * (1 - l_discount)) AS sum_disc_price,
        sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS sum_charge,
        avg(l_quantity) AS avg_qty,
        avg(l_extendedprice) AS avg_price,
        avg(l_discount) AS avg_disc,
        count(*) AS count_order
    FROM lineitem
    WHERE l_shipdate <= '1998-12-01'
    GROUP BY ALL
"""
