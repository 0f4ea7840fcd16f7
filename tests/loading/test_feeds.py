"""Edge-case tests for feed layouts. All records are synthetic; some are deliberately malformed."""

from datetime import date, datetime

import pytest

from quayside.feeds import documents, families, suppliers, tabular, web
from quayside.loading.inference import infer_fields, build_table_schema
from quayside.loading.log import LoadLog
from quayside.sources.formats import JSON_LINES
from tests.support import to_multiset, values

BROWSER_TIMESTAMP = '"Tue Feb 06 2024 14:03:22 GMT+0545 (Ridge Time)"'


@pytest.fixture
def load(stage, deliver, workspace):
    """Return a function that loads lines as one feed file and returns the rows and rejects."""

    def load_lines(feed, *lines):
        header = ["header"] * feed.file_format.header_lines
        deliver(f"{feed.folder}dt=20240205/file.csv", *header, *lines)
        table = workspace.table("target")
        feed.load(stage, table)
        return table.read(), LoadLog(table).rejects()

    return load_lines


def test_id_map_reload_keeps_only_latest_delivery(stage, deliver, workspace):
    table = workspace.table("id_map")
    with pytest.raises(FileNotFoundError):
        suppliers.ID_MAP.reload_latest(stage, table)
    deliver("idmap/dt=20240205/a.json.gz", '{"SHA256_LC_HEM": "old"}')
    suppliers.ID_MAP.reload_latest(stage, table)
    deliver(
        "idmap/dt=20240212/a.json.gz",
        '{"SHA256_LC_HEM": "a", "UP_IDS": ["p", null, 7, "p"]}',
        '{"SHA256_LC_HEM": "b", "UP_IDS": "[\\"p\\"]"}',
        '{"UP_IDs": ["p"]}',
        '{"SHA256_LC_HEM": "cut',
    )
    for _ in range(2):
        suppliers.ID_MAP.reload_latest(stage, table)
    delivery_date = date(2024, 2, 12)
    assert to_multiset(table.read()) == to_multiset(
        [
            ("a", ["p", None, "7", "p"], delivery_date),
            ("b", None, delivery_date),
            (None, None, delivery_date),
        ]
    )


def test_persons_are_written_sorted_by_age(load, like_a_cluster, workspace):
    ages = [*range(90, 10, -1), '""']
    _, rejects_df = load(
        suppliers.PERSONS, *(f"p,,,,,,,{age},0" for age in ages), "p,,,,,,,old"
    )
    table = workspace.table("target")
    stored_ages = [
        row.exact_age
        for file in table.files()
        for row in table.read_files([file]).collect()
    ]
    assert len(table.files()) > 1
    assert stored_ages == [*range(11, 91), None]
    assert values(rejects_df, "column_name") == ["exact_age"]


def test_visit_with_semicolon_in_title_is_rejected(load):
    loaded_df, rejects_df = load(
        web.VISITS,
        f'"a";"Say "hi"";/p;NULL;"c";"null";"1.5";north;{BROWSER_TIMESTAMP};extra',
        f'"a";"one;two";/p;u;c;x;1;2;{BROWSER_TIMESTAMP}',
    )
    visit_time = datetime(2024, 2, 6, 8, 18, 22)
    assert to_multiset(loaded_df) == to_multiset(
        [("a", '"Say "hi""', "/p", None, "c", None, 1.5, None, visit_time)]
    )
    assert values(rejects_df, "line_no") == [3]


def test_trips_allow_empty_strings_only_in_origin_columns(load):
    loaded_df, rejects_df = load(
        tabular.TAXI_TRIPS,
        '"1","","","","2","3","A","tRUE","[]"',
        '"1","B","","","","3","A","True","[]"',
        '"1","B","","","2","3","A","True","[[1,2],[3"',
    )
    assert to_multiset(loaded_df) == to_multiset(
        [(1, "", None, None, 2, 3, "A", True, [])]
    )
    assert values(rejects_df, "column_name") == ["polyline", "taxi_id"]


def test_books_keep_author_arrays_as_json_and_reject_invalid_years(load):
    loaded_df, rejects_df = load(
        documents.BOOKS,
        '{"_id": 1, "author": ["A", "B"], "year": "1999", "Title": "other case"}',
        '{"year": ["1999"]}',
        '["not an object"]',
    )
    assert to_multiset(loaded_df) == to_multiset(
        [("1", '["A","B"]', None, None, 1999, None)]
    )
    assert values(rejects_df, "category") == ["conversion", "parsing"]


def test_auctions_yield_one_row_per_announcement_using_first_matching_elements(load):
    loaded_df, rejects_df = load(
        documents.AUCTIONS,
        """<x:All xmlns:x="urn:x"><AuctionAnnouncement/><Note/><AuctionAnnouncement>
        <SecurityType/><SecurityType>second</SecurityType><MaturityDate> 2/3/2030 </MaturityDate>
        <OfferingAmount>1e3</OfferingAmount><MatureSecurityAmount>2.5</MatureSecurityAmount>
        </AuctionAnnouncement></x:All>""".replace("\n", ""),
        "<All/>",
        "<All><AuctionAnnouncement/>",
    )
    assert to_multiset(loaded_df) == to_multiset(
        [(0, None, None, None, None), (1, None, date(2030, 2, 3), None, 2.5)]
    )
    assert values(rejects_df, "line_no") == [3]


@pytest.mark.parametrize("strip_nulls", [False, True])
def test_family_flattening_handles_outer_arrays_and_nulls(load, strip_nulls):
    persons_df, _ = load(
        families.build_families_feed(strip_nulls),
        '[{"fullName": "A", "children": [null, {"name": "B", "age": 7}]}, 5, null, [{}]]',
        '{"fullName": null, "children": {"name": "not a list"}, "citiesLived": ['
        '{"cityName": "X", "yearsLived": [2001, "1999", null, "soon"]},'
        '{"cityName": "X", "yearsLived": []}, {"yearsLived": [null]}, null]}',
    )
    assert persons_df.count() == 2
    null_name_df = persons_df.where("""contains(to_json(person), '"fullName":null')""")
    assert null_name_df.isEmpty() == strip_nulls
    assert to_multiset(families.children(persons_df)) == to_multiset(
        [("A", None, 2, 0, None, None, None), ("A", None, 2, 1, "B", None, "7")]
    )
    assert to_multiset(families.aggregate_years_by_city(persons_df)) == to_multiset(
        [("X", 1, 4, 1999, 2001), (None, 1, 1, None, None)]
    )


def test_schema_inference_detects_all_paths_and_types(stage, deliver):
    deliver(
        "posts.json",
        *['{"id": 1, "user": {"name": "a", "geo": {"lat": 1.5}}, "tags": [{"x": 1}]}']
        * 2,
        '{"id": 2.5, "user": "b", "ID": null}',
        '{"cut": ',
    )
    fields_df = infer_fields(JSON_LINES.read(stage, stage.files()), "record")
    assert to_multiset(fields_df.drop("column_type")) == to_multiset(
        [
            ("id", "number", 3, 0, False),
            ("ID", "null", 1, 1, True),
            ("tags", "array", 2, 0, True),
            ("user", "variant", 3, 0, False),
            ("user.name", "string", 2, 0, True),
            ("user.geo", "object", 2, 0, True),
            ("user.geo.lat", "number", 2, 0, True),
        ]
    )
    assert build_table_schema(fields_df).names == [
        "ID",
        "id",
        "tags",
        "user",
        "user.geo.lat",
        "user.name",
    ]


def test_inferred_column_types_preserve_precision(stage, deliver):
    deliver(
        "numbers.json",
        '{"id": 9007199254740993, "price": 1.25, "mass": 1e30, "any": 1e30, "extra": {}}',
        '{"id": null, "price": 99999999999999999999, "mass": 2e-3, "any": 9007199254740993}',
    )
    schema = build_table_schema(
        infer_fields(JSON_LINES.read(stage, stage.files()), "record")
    )
    assert schema.simpleString() == (
        "struct<any:variant,extra:variant,id:bigint,mass:double,price:decimal(38,2)>"
    )


def test_wide_documents_fall_back_to_one_column_but_report_all_fields(stage, deliver):
    deliver("wide.json", "{" + ",".join(f'"k{key}":1' for key in range(10_001)) + "}")
    fields_df = infer_fields(JSON_LINES.read(stage, stage.files()), "record")
    assert (
        build_table_schema(fields_df).names == ["document"]
        and fields_df.count() == 10_001
    )


def test_duplicate_json_keys_load_regardless_of_session_config(
    stage, deliver, workspace, configure
):
    configure({"spark.sql.variant.allowDuplicateKeys": False})
    deliver("books/a.json", '{"_id":"dup","title":"a","title":"b"}')
    documents.BOOKS.load(stage, workspace.table("books"))
    assert to_multiset(
        workspace.table("books").read().select("oid", "title")
    ) == to_multiset([("dup", "b")])
