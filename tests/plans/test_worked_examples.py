"""Tests that run plans on small synthetic inputs with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.plans.catalog import PLANS
from tests.support import to_multiset

DAY = date(2024, 2, 19)
NINE, TEN, ELEVEN = (datetime(2024, 2, 19, hour) for hour in (9, 10, 11))
# 10:00 UTC, as formatted by a browser in UTC-03:30.
BROWSER_TIMESTAMP_10AM_UTC = '"Mon Feb 19 2024 06:30:00 GMT-0330 (Ridge Time)"'


@pytest.fixture
def run(spark, data_root, tmp_path):
    """Return a plan runner for tables given as column names and rows. Omitted columns are null."""

    def run_plan(plan, **tables):
        for table, (columns, *rows) in tables.items():
            schema = pq.ParquetDataset(
                data_root / "sf0.001" / f"{table}.parquet"
            ).schema
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{table}.parquet"
            )
        return to_multiset(PLANS[plan](spark, str(tmp_path)))

    return run_plan


@pytest.fixture
def load(run):
    def load_file(plan, folder, *lines):
        rows = [(f"{folder}/dt=20240219/a.csv", *line) for line in enumerate(lines, 1)]
        return run(
            plan, staged_lines=["file_path line_no line_text", *rows], pixel_feed=[""]
        )

    return load_file


def test_visit_resolution(run):
    actual = run(
        "visit_resolution",
        person_profiles=[
            "person_id email_hash personal_email",
            "pha",
            "qxb",
            ("r", None, None),
        ],
        pixel_feed=[
            "partner_uid email_hash email",
            "1ha",
            "1hb",
            ("2", None, None),
            "3HA",
        ],
        page_visits=["cookie_sync_id title", "1t", "1t", "2t", "3t"],
    )
    visit = ("h", "1", None, None, None, "t", None, None)
    assert actual == to_multiset(
        [("p", None, None, "a", *visit), ("q", None, None, "b", *visit)]
    )


def test_unresolved_visitors(run):
    visits = [("known", NINE), ("Known", TEN), ("Known", NINE), (None, None)]
    actual = run(
        "unresolved_visitors",
        pixel_feed=["partner_uid", ["known"], [None]],
        page_visits=["cookie_sync_id created_at", *visits],
    )
    assert actual == to_multiset(
        [(None, "Known", 2, NINE, TEN), (None, None, 1, None, None)]
    )


def test_billed_vs_used(run):
    actual = run(
        "billed_vs_used",
        query_history=[
            "total_elapsed_time cloud_credits",
            (1_000_000, 1),
            (500, None),
            (0, 9),
        ],
        warehouse_metering=["credits_used", [1], [1], [None]],
    )
    assert {name: metrics for name, *metrics in actual} == {
        "ACTUAL": pytest.approx([1_000.5, 1.3, 2.522]),
        "GIVEN": pytest.approx([7_200, 2, 3.88]),
        "IDLE_TIME_COST": pytest.approx([6_199.5, 0.7, 1.358]),
    }


def test_workload_volume(run):
    rows = [(name, TEN, 502_500_000, 9_000) for name in ("W", "W", "", None)]
    rows += [("W", TEN, None, 0)]
    columns = "warehouse_name start_time bytes_scanned total_elapsed_time"
    expected = ("W", DAY, 3, Decimal("1.01"), None, None, None, None, Decimal("0.01"))
    assert run("workload_volume", query_history=[columns, *rows]) == to_multiset(
        [expected]
    )


def test_query_time_since_creation(run):
    history = [
        "database_name query_type start_time total_elapsed_time",
        ("a", "SELECT", NINE, 999),
        ("a", "CREATE_TABLE_AS_SELECT", TEN, 10),
        ("a", "SELECT", TEN, 15),
        ("a", "CREATE_TABLE_AS_SELECT", ELEVEN, None),
        ("b", "SELECT", TEN, 1),
        (None, "CREATE_TABLE_AS_SELECT", TEN, 1),
    ]
    assert run("query_time_since_creation", query_history=history) == to_multiset(
        [("a", TEN, 3, 12.5)]
    )


def test_queries_by_database(run):
    history = [
        "database_name cloud_credits",
        ("a", 1),
        ("a", None),
        ("A", None),
        (None, 2),
    ]
    expected = [("a", 2, 1), ("A", 1, None), (None, 1, 2)]
    assert run("queries_by_database", query_history=history) == to_multiset(expected)


def test_segment_list_overlap(run):
    signals = [("h", topic, DAY) for topic in ("z", "seg_100013", "z", None)]
    signals += [("i", "z", DAY), ("i", "seg_100013", date(2024, 2, 18))]
    actual = run(
        "segment_list_overlap",
        topic_feed=["email_hash topic event_date", *signals],
        id_map=["email_hash person_ids", ("h", ["p", "p", None]), ("i", ["q"])],
    )
    assert actual == to_multiset([("p", DAY, ["seg_100013", "z"], 2)])


def test_business_search(run):
    null_id_row = (None, "1;173110", "1 to 10")
    named_id_row = ("Z", "7311", "101 to 250")
    rows = [
        null_id_row,
        named_id_row,
        named_id_row,
        ("a", "7311", "251 to 500"),
        ("b", None, "1 to 10"),
    ]
    actual = run(
        "business_search", person_profiles=["person_id company_sic company_size", *rows]
    )
    numbered_rows = enumerate([named_id_row, named_id_row, null_id_row], 1)
    assert actual == to_multiset(
        (row_no, 1, row[0], None, None, None, *row[1:]) for row_no, row in numbered_rows
    )


def test_customer_json_unload(run):
    actual = run(
        "customer_json_unload",
        customer=["c_custkey c_name", (1, ""), (2, None)],
        orders=["o_orderkey o_custkey", (9, 1), (8, 1), (7, None)],
    )
    assert actual == to_multiset(
        [
            (1, "", None, [8, 9], ["c_custkey", "c_name", "order_keys"]),
            (2, None, None, [], ["c_custkey", "order_keys"]),
        ]
    )


def test_contact_masking(run):
    rows = [("p", "555-0100", "🙂é@x.example", "7"), ("q", None, None, None)]
    actual = run(
        "contact_masking",
        person_profiles=["person_id mobile_phone personal_email zip_code", *rows],
    )
    masked = [
        ("GUEST", "p", "##-###-##", "🙂é********", "7"),
        ("GUEST", "q", "##-###-##", None, None),
    ]
    assert actual == to_multiset([*masked, *(("ANALYST_FULL", *row) for row in rows)])


def test_patient_value_masking(run):
    rows = [
        (1, "O312", "AA", "96701"),
        (2, "J239", "aa", "09670"),
        (3, "Y09", None, "431"),
    ]
    rows += [(4, "o312", "NY", None)]
    columns = "record_id diagnosis state_code zip_code"
    masked = [
        (1, None, None, None),
        (2, "J23", "aa", "09670"),
        (3, "00", None, None),
        rows[3],
    ]
    expected = [("SYSADMIN", *row) for row in rows] + [
        ("ANALYST", *row) for row in masked
    ]
    assert run(
        "patient_value_masking", patient_records=[columns, *rows]
    ) == to_multiset(expected)


def test_flatten_object(run):
    events = [
        "event_id props",
        (1, '{"a": "x", "b": [1], "c": null}'),
        (2, "[1]"),
        (3, "{"),
        (4, None),
    ]
    expected = [(1, None, "a", "x"), (1, None, "b", "[1]"), (1, None, "c", None)]
    assert run("flatten_object", events=events) == to_multiset(expected)


def test_track_export_load(load):
    valid_line = f'"7";"Title";/;NULL;"null";"c";p;{BROWSER_TIMESTAMP_10AM_UTC}'
    actual = load(
        "track_export_load", "track", "header", valid_line, valid_line + ";soon"
    )
    assert actual == to_multiset(
        [("7", '"Title"', "/", None, None, "c", "p", TEN, -210, None, None)]
    )


def test_pixel_feed_load(load):
    lines = [
        f'"f";u;p;h;{BROWSER_TIMESTAMP_10AM_UTC};"a@x.example"',
        "short",
        "g;u;p;h;soon;b",
    ]
    ingested_at = datetime(2024, 2, 19)
    assert load("pixel_feed_load", "feed", "header", *lines) == to_multiset(
        [
            ("f", "u", "p", "h", "a@x.example", TEN, ingested_at),
            ("short", *[None] * 5, ingested_at),
        ]
    )


def test_population_load(load):
    actual = load(
        "population_load", "population", "header", "", '"Erewhon, North",2020,5,1.5%,7%'
    )
    assert actual == to_multiset(
        [("a.csv", 2, "Erewhon, North", "2020", "5", "1.5", "7%", *[None] * 9)]
    )


def test_post_json_load(load):
    valid_line = '{"_id":{"$oid":"1"},"Text":"x","user":{"followers_count":"7","friends_count":8}}'
    actual = load(
        "post_json_load",
        "posts",
        valid_line,
        valid_line[:-1],
        '{"user": {"friends_count": 1.5}}',
        "{}",
    )
    assert actual == to_multiset([("1", None, None, 7, 8, None, None), [None] * 7])


def test_ip_map_load(load):
    lines = ['a,0.12345,h,9,"x,, y,x",extra', 'b,,,,""', "c", "d,high", "e,1000000"]
    assert load("ip_map_load", "ipmap", "header", *lines) == to_multiset(
        [
            ("a", Decimal("0.1235"), "h", 9, ["x", " y", "x"]),
            ("b", None, None, None, []),
            ("c", None, None, None, None),
        ]
    )
