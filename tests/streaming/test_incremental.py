"""Tests that compare incrementally maintained tables with a full recomputation."""

from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, lit, when

from quayside.frames import create_local_df
from quayside.operators.history import START, VERSION_ID_COLUMNS, extract_versions
from quayside.operators.statements import delete_where, insert_into, update_where
from quayside.streaming.derived import (
    KeepUnmatched,
    RefreshMode,
    MaterializedIntervals,
    MaterializedJoin,
    MaterializedAggregate,
)
from quayside.streaming.orders import (
    ORDER_LINE_COLUMNS,
    define_customer_order_lines,
    customer_orders,
)
from quayside.streaming.replay import replay
from quayside.streaming.sinks import IntervalSink, LedgerSink, UpsertSink, TotalsSink
from tests.support import (
    LOG_SCHEMA,
    to_multiset,
    crash_on_commit,
    generate_change_log,
    compute_state_from_log,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

RECORDS = generate_change_log(seed=8)


@pytest.fixture
def log(spark):
    return create_local_df(spark, RECORDS, LOG_SCHEMA)


def split_log_by_commit(log_df, *boundaries):
    return [
        log_df.where(col("commit_seq").between(low + 1, high))
        for low, high in pairwise(boundaries)
    ]


def build_expected_ledger():
    ledger = []
    for commit in sorted({record.commit_seq for record in RECORDS}):
        records = [record for record in RECORDS if record.commit_seq == commit]
        for row in ledger:
            is_update_flags = [
                record.is_update
                for record in records
                if record.change_action == "DELETE"
                and record.member_id == row["member"]
            ]
            if is_update_flags and all(is_update_flags):
                row["version"] -= 1
            elif is_update_flags:
                row.update(kind="DELETE", version=9999)
        ledger += [
            dict(
                id=record.row_id,
                commit=commit,
                member=record.member_id,
                kind="INSERT",
                version=0,
            )
            for record in records
            if record.change_action == "INSERT"
        ]
    return [tuple(row.values()) for row in ledger]


@pytest.mark.parametrize("ends", [(0, 12), (0, 3, 4, 12)])
def test_ledger_sink_is_independent_of_batch_boundaries(log, workspace, ends):
    sink = LedgerSink(workspace.keyed_table("ledger", "member_id"), [])
    replay(split_log_by_commit(log, *ends), workspace.table("log"), sink)
    assert to_multiset(sink.table.read().drop("rec_date")) == to_multiset(
        build_expected_ledger()
    )


def test_upsert_sink_moves_updated_rows_into_and_out_of_filtered_view(log, workspace):
    table = workspace.keyed_table("paying", "row_id")
    sink = UpsertSink(table, lambda df: df.where("fee > 0").select("row_id", "fee"))
    assert (
        replay(split_log_by_commit(log, 0, 2, 7, 12), workspace.table("log"), sink) == 3
    )
    expected = [
        (row_id, fee)
        for row_id, (_, _, fee) in compute_state_from_log(RECORDS).items()
        if fee
    ]
    assert to_multiset(table.read()) == to_multiset(expected)


def test_late_arriving_versions_shorten_stored_intervals(log, workspace):
    sink = IntervalSink(
        workspace.keyed_table("history", *VERSION_ID_COLUMNS), "member_id", []
    )
    interleaved_batches = [
        log.where(col("commit_seq") % 3 == remainder) for remainder in range(3)
    ]
    replay(interleaved_batches, workspace.table("log"), sink)
    window = Window.partitionBy("member_id").orderBy(
        "commit_time", "commit_seq", "row_id"
    )
    expected_df = log.where("change_action = 'INSERT'").select(
        *VERSION_ID_COLUMNS,
        "member_id",
        "commit_time",
        lead("commit_time").over(window),
    )
    assert to_multiset(sink.table.read()) == to_multiset(expected_df)


@pytest.mark.parametrize("data_type", ["int", "decimal(3,0)"])
def test_totals_sink_accumulates_across_batches(log, workspace, data_type):
    fee = when(col("tier").isNotNull(), col("fee")).cast(data_type)
    sink = TotalsSink(
        workspace.keyed_table("totals", "tier"), {"fee": fee}, where="NOT is_update"
    )
    replay(split_log_by_commit(log, 0, 0, 5, 12), workspace.table("log"), sink)
    grouped = log.where("NOT is_update").groupBy("tier")
    expected_df = grouped.agg(count("*"), F.sum(fee), count(fee))
    assert to_multiset(sink.table.read().drop("fee_avg")) == to_multiset(expected_df)


def test_aggregate_recomputes_min_max_and_drops_empty_groups(spark, workspace):
    fees = workspace.keyed_table("fees", "id")
    rows = [(1, "a", 90), (2, "a", 10), (3, "b", 5), (4, None, None), (5, "a", 10)]
    fees.replace(create_local_df(spark, rows, "id int, tier string, fee int"))
    aggregate = MaterializedAggregate(
        workspace.keyed_table("summary", "tier"), fees, "fee"
    )
    assert aggregate.refresh() == RefreshMode.FULL
    delete_where(fees, col("fee") == 90)
    update_where(fees, col("tier") == "b", {"tier": lit("a"), "fee": lit(None)})
    assert aggregate.refresh() == RefreshMode.INCREMENTAL
    assert to_multiset(aggregate.read()) == to_multiset(
        [("a", 3, 2, 20, 10, 10, 10.0), (None, 1, 0, None, None, None, None)]
    )
    assert aggregate.refresh() == RefreshMode.NONE


def test_single_insert_rewrites_one_count_in_high_cardinality_group(spark, workspace):
    fees = workspace.keyed_table("fees", "id")
    fees.replace(spark.range(5_000).selectExpr("id", "'a' AS tier", "id AS fee"))
    aggregate = MaterializedAggregate(
        workspace.keyed_table("summary", "tier"), fees, "fee"
    )
    aggregate.refresh()
    insert_into(fees, fees.read().where("id = 7").withColumn("id", lit(-1)))
    aggregate.refresh()
    assert aggregate.table.read_written(1, 2).count() == 2
    assert to_multiset(
        aggregate.read().select("row_count", "value_max")
    ) == to_multiset([(5_001, 4_999)])


@pytest.mark.parametrize(
    ("partnerless", "how"),
    [
        (KeepUnmatched.PARENTS, "left"),
        (KeepUnmatched.CHILDREN, "right"),
        (KeepUnmatched.BOTH, "full"),
    ],
)
def test_outer_join_updates_rows_that_become_matched_or_unmatched(
    spark, workspace, partnerless, how
):
    teams, people = (
        workspace.keyed_table(key, key, unique=True) for key in ("team", "person")
    )
    teams.replace(create_local_df(spark, zip([1, 2, 3, None]), "team int"))
    person_schema = "person int, plays_for int"
    people.replace(create_local_df(spark, enumerate([1, 1, 2, 4, None]), person_schema))
    columns = ["team", "person", "plays_for"]
    table = workspace.keyed_table("joined", "person")
    joined = MaterializedJoin(table, teams, people, "plays_for", columns, partnerless)
    joined.refresh()
    for apply_change in (
        lambda: update_where(
            people, col("plays_for") < 3, {"plays_for": col("person") + 1}
        ),
        lambda: update_where(teams, col("team") == 2, {"team": lit(4)}),
        lambda: delete_where(people, col("person").isin(0, 3)),
    ):
        apply_change()
        assert [joined.refresh(), joined.refresh()] == [
            RefreshMode.INCREMENTAL,
            RefreshMode.NONE,
        ]
        expected_df = teams.read().join(people.read(), expr("team = plays_for"), how)
        assert to_multiset(joined.read()) == to_multiset(expected_df)


def test_intervals_reflect_updated_and_deleted_versions(log, workspace):
    versions = workspace.keyed_table("versions", *VERSION_ID_COLUMNS, unique=True)
    versions.replace(extract_versions(log, "member_id", ["tier"]))
    history = MaterializedIntervals(
        workspace.keyed_table("history", *VERSION_ID_COLUMNS), versions, "member_id"
    )
    history.refresh()
    shifted_start = {START: expr(f"{START} + INTERVAL 1 HOUR * (row_id % 5 - 2)")}
    interval_end = lead(START).over(
        Window.partitionBy("member_id").orderBy(START, "commit_seq", "row_id")
    )
    for apply_change in (
        lambda: update_where(versions, col("commit_seq").between(6, 7), shifted_start),
        lambda: update_where(versions, col("commit_seq") == 9, {"member_id": lit(3)}),
        lambda: delete_where(versions, col("commit_seq") == 12),
    ):
        apply_change()
        assert history.refresh() == RefreshMode.INCREMENTAL
        assert to_multiset(history.read()) == to_multiset(
            versions.read().select("*", interval_end)
        )
    assert history.table.read_written(3, 4).count() < versions.read().count() / 4


def test_chained_joins_propagate_source_changes_and_recover_from_crash(
    spark, workspace
):
    def create_source_table(name, schema, *rows):
        table = workspace.keyed_table(name, schema.split()[0], unique=name != "lines")
        table.replace(create_local_df(spark, rows, schema))
        return table

    customer_schema = "c_custkey int, c_name string"
    customers = create_source_table(
        "customers", customer_schema, (1, "one"), (2, "two"), (3, "three")
    )
    orders = create_source_table(
        "orders",
        "o_orderkey int, o_custkey int, o_orderstatus string, o_orderpriority string",
        *[
            (order_key, customer_key, "P", None)
            for order_key, customer_key in enumerate([1, 1, 2, 3, 4, None])
        ],
    )
    lines_with_duplicates = [
        (order_key, line_no, 7) for order_key in range(7) for line_no in (1, 1, 2)
    ]
    line_schema = "l_orderkey int, l_linenumber int, l_partkey int"
    lines = create_source_table("lines", line_schema, *lines_with_duplicates)
    upstream = customer_orders(workspace.path("upstream"), customers, orders)
    downstream = define_customer_order_lines(
        workspace.path("downstream"), upstream, lines
    )

    def assert_up_to_date():
        customer_orders_df = orders.read().join(
            customers.read(), expr("o_custkey = c_custkey")
        )
        expected_df = lines.read().join(
            customer_orders_df, expr("l_orderkey = o_orderkey")
        )
        assert to_multiset(
            downstream.read().select(*ORDER_LINE_COLUMNS)
        ) == to_multiset(expected_df.select(*ORDER_LINE_COLUMNS))

    assert downstream.refresh() == RefreshMode.FULL
    delete_where(customers, col("c_custkey") == 2)
    insert_into(customers, create_local_df(spark, [(4, "late")], customer_schema))
    update_where(orders, col("o_orderkey") == 0, {"o_custkey": lit(3)})
    delete_where(lines, expr("l_orderkey = 1 AND l_linenumber = 2"))
    with crash_on_commit(downstream.table.path):
        downstream.refresh()
    assert upstream.refresh() == RefreshMode.NONE
    assert downstream.refresh() == RefreshMode.INCREMENTAL
    assert_up_to_date()
    assert {
        row.l_orderkey for row in downstream.table.retired_keys(1, 2).collect()
    } == {0, 1, 2, 4}

    insert_into(
        lines, create_local_df(spark, [(3, 9, 7), (4, 9, 7), (None, 9, 7)], line_schema)
    )
    update_where(customers, col("c_custkey") == 4, {"c_name": lit("renamed")})
    lines.compact()
    assert downstream.refresh() == RefreshMode.INCREMENTAL
    assert_up_to_date()

    customers.replace(create_local_df(spark, [(1, "only")], customer_schema))
    assert downstream.refresh() == RefreshMode.FULL
    assert_up_to_date()
