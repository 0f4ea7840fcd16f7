from datetime import date, datetime
from decimal import Decimal

from quayside.frames import create_local_df
from quayside.usage import costs, uptime
from quayside.usage.scope import ReportScope
from tests.support import to_multiset, values

DAY, PRICE = date(2024, 3, 10), Decimal(4)
NOON = datetime(2024, 3, 10, 12)


def make_metering_df(spark, *rows):
    metering_rows = [
        (name, NOON, None if credits_used is None else Decimal(credits_used))
        for name, credits_used in rows
    ]
    schema = (
        "warehouse_name string, start_time timestamp_ntz, credits_used decimal(18,9)"
    )
    return create_local_df(spark, metering_rows, schema)


def make_queries_df(spark, *rows):
    schema = """start_time timestamp_ntz, warehouse_name string, warehouse_size string,
        cluster_number int, execution_time bigint"""
    return create_local_df(spark, [(NOON, *row) for row in rows], schema)


def test_utilization_category_upper_bounds_are_inclusive(spark):
    minutes_active = {"at 25": 45, "at 75": 15, "over 75": 14, "overrun": 90}
    metering_df = make_metering_df(spark, *((name, "1") for name in minutes_active))
    query_rows = [
        (name, "X-Small", 1, minutes * 60_000)
        for name, minutes in minutes_active.items()
    ]
    utilization_df = costs.compute_utilization(
        metering_df, make_queries_df(spark, *query_rows), PRICE
    )
    assert to_multiset(
        utilization_df.select("warehouse_name", "idle_pct", "category")
    ) == to_multiset(
        [
            ("at 25", 25, "VERY_ACTIVE"),
            ("at 75", 75, "ACTIVE"),
            ("over 75", Decimal("76.75"), "DORMANT"),
            ("overrun", -50, "VERY_ACTIVE"),
        ]
    )


def test_idle_cost_requires_metering_and_queries_unless_quiet_days_are_idle(spark):
    metering_df = make_metering_df(
        spark, ("busy", "16.00125"), ("quiet", "2"), ("odd", "1"), (" ", "9")
    )
    queries_df = make_queries_df(
        spark, ("busy", "Large", 2, 3_600_000), ("odd", "9X-Large", 1, 5)
    )

    def get_idle_costs(**options):
        overview_df = costs.compute_cost_overview(
            metering_df, queries_df, PRICE, by=["warehouse_name"], **options
        )
        idle_df = overview_df.where("criteria = 'IDLE_COST'")
        return dict(idle_df.select("warehouse_name", "cost").collect())

    assert get_idle_costs() == {"busy": Decimal("0.01"), "odd": None}
    assert get_idle_costs(quiet_days_are_idle=True) == {
        "busy": Decimal("0.01"),
        "odd": None,
        "quiet": 8,
    }


def test_daily_credits_applies_price_date_range_and_warehouse_filter(spark):
    metering_df = make_metering_df(spark, ("a", "0.25"), ("a", None), ("b", None))
    daily_df = costs.compute_daily_credits(
        metering_df, Decimal("1.94"), ReportScope(DAY, DAY)
    )
    assert values(daily_df, "cost") == [None, Decimal("0.49")]
    assert (
        costs.compute_daily_credits(
            metering_df, PRICE, ReportScope(warehouse="b")
        ).count()
        == 1
    )
    assert costs.compute_daily_credits(
        metering_df, PRICE, ReportScope(last_day=date(2024, 3, 9))
    ).isEmpty()


def test_running_period_requires_consecutive_resume_and_suspend_events(
    spark, like_a_cluster
):
    def make_ts(day, hour, minute, second=0):
        return datetime(2024, 3, day, hour, minute, second)

    resume, suspend = uptime.RESUME, uptime.SUSPEND
    transitions = [
        ("a", make_ts(10, 0, 30), resume),
        *[("a", make_ts(10, 1, 59, 59), resume), ("a", make_ts(10, 3, 0), suspend)] * 2,
        *[("a", make_ts(10, 5, 0), suspend), ("a", make_ts(10, 5, 0), resume)],
        *[("a", make_ts(10, 23, 30), resume), ("a", make_ts(11, 0, 30), suspend)],
        *[("a", make_ts(11, 9, 0), resume), ("b", make_ts(11, 10, 0), suspend)],
    ]
    events_df = create_local_df(
        spark,
        [(*transition, "COMPLETED") for transition in transitions]
        + [("a", make_ts(10, 2, 0), suspend, "STARTED")],
        "warehouse_name string, event_time timestamp_ntz, event_name string, event_state string",
    )
    assert values(uptime.get_running_periods(events_df), "minutes") == [0, 60, 61]
    daily_uptime_df = uptime.summarize_uptime(
        uptime.get_running_periods(events_df, ReportScope(DAY, DAY))
    )
    assert to_multiset(daily_uptime_df) == to_multiset(
        [("a", DAY, 3, 121, Decimal("2.02"))]
    )
