"""All values in these tests are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import zip_longest

from quayside.frames import create_local_df
from quayside.governance.classification import (
    build_tags_from_certain_suggestions,
    classify,
)
from quayside.governance.sensitive import build_column_name_categories, scan_columns
from quayside.governance.tags import TagStore, list_column_paths
from tests.support import to_multiset


def make_df_from_columns(spark, columns):
    schema = ", ".join(f"{name} string" for name in columns)
    return create_local_df(spark, zip_longest(*columns.values()), schema)


def test_classify_match_ratios_thresholds_ties_and_alternates(spark):
    columns = {
        "mail": ["a@x.example"] * 199 + ["a@b@c", None],
        "tied": ["F", "12345", "12345", "F", "https://x.example"],
        "rare": ["120"] * 3 + ["121", " 7", "7\n", "٧"] * 4 + [""],
        "nothing": [None],
    }
    assert to_multiset(classify(make_df_from_columns(spark, columns))) == to_multiset(
        [
            ("mail", "EMAIL", "IDENTIFIER", Decimal("1.00"), []),
            (
                "tied",
                "GENDER",
                "QUASI_IDENTIFIER",
                Decimal("0.40"),
                ["POSTAL_CODE", "URL"],
            ),
            ("rare", None, None, None, []),
            ("nothing", None, None, None, []),
        ]
    )


def test_automatic_tags_do_not_overwrite_existing_tags(spark, workspace):
    tags = TagStore(spark, workspace.path("tags"))
    table_path = ("db", "schema", "table")
    tags.assign([((*table_path, "mail"), "privacy_category", "reviewed")])
    suggestions = classify(
        make_df_from_columns(spark, {"mail": ["a@x.example"], "unsure": ["F", "?"]})
    )
    tags.add_missing(build_tags_from_certain_suggestions(suggestions, table_path))
    assert to_multiset(tags.assignments()) == to_multiset(
        [
            ((*table_path, "mail"), "privacy_category", "reviewed"),
            ((*table_path, "mail"), "semantic_category", "EMAIL"),
        ]
    )


def test_sensitive_column_scan_requires_matching_name_and_values(spark, workspace):
    columns = {
        "Net_SALARY": ["1", "0", "-5", " 7", "2.5", "", None],
        "salaryman": ["1"],
        "birth_country": ["2/29/2024", "Erewhon", "1899-12-31", "2024-03-01"],
        "home_lat": ["90", "-90"],
        "lon": ["180"] * 3 + ["180.1"] * 17,
    }
    df = make_df_from_columns(spark, columns).selectExpr(
        "*", "double('NaN') AS salary", "1e-9 AS longitude"
    )
    suggestions = scan_columns(df, build_column_name_categories(date(2024, 2, 29)))
    assert suggestions.count() == 7 and to_multiset(
        suggestions.dropna().drop("alternates")
    ) == to_multiset(
        [
            ("Net_SALARY", "SALARY", "SENSITIVE", Decimal("0.33")),
            ("birth_country", "COUNTRY", "QUASI_IDENTIFIER", Decimal("0.25")),
            ("home_lat", "LATITUDE", "QUASI_IDENTIFIER", Decimal("1.00")),
            ("longitude", "LONGITUDE", "QUASI_IDENTIFIER", Decimal("1.00")),
        ]
    )
    tags = TagStore(spark, workspace.path("tags"))
    table_path = ("db", "schema", "table")
    tags.add_missing(build_tags_from_certain_suggestions(suggestions, table_path))
    tagged_df = tags.search(
        list_column_paths(spark, {table_path: df}),
        "privacy_category",
        "QUASI_IDENTIFIER",
    )
    assert {row.column_path[-1] for row in tagged_df.collect()} == {
        "home_lat",
        "longitude",
    }
