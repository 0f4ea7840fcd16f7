import pytest

from quayside.plans.catalog import PLANS, get_equivalent_sql
from tests.oracle import assert_matches_sql
from tests.support import get_physical_plan

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", [name for name in PLANS if get_equivalent_sql(name)])
def test_plan_matches_equivalent_sql_and_avoids_slow_operators(
    spark, data_dir, duck, name
):
    result_df = PLANS[name](spark, data_dir)
    physical_plan = get_physical_plan(result_df)
    assert not [operator for operator in SLOW_OPERATORS if operator in physical_plan]
    assert_matches_sql(result_df, duck, get_equivalent_sql(name))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("audience_count", ["In(topic, [seg_100001", "LessThanOrEqual(exact_age,100)"]),
        ("segment_list_overlap", ["GreaterThanOrEqual(event_date,2024-02-19)"]),
        ("feed_cursor_page", ["GreaterThan(created_at,"]),
        (
            "net_changes",
            ["GreaterThan(commit_seq,40)", "LessThanOrEqual(commit_seq,80)"],
        ),
        ("idle_cost_overview", ["GreaterThanOrEqual(start_time,2024-02-01T00:00)"]),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, data_root, name, pushed):
    physical_plan = get_physical_plan(
        PLANS[name](spark, str(data_root / "sf0.001")), "formatted"
    )
    assert [predicate for predicate in pushed if predicate not in physical_plan] == []
