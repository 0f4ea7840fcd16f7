"""All patient records in these tests are synthetic."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType, StringType

from quayside.frames import create_local_df
from quayside.governance import masks, rules
from quayside.governance.policy import MappedAccessFilter, Policy, hide_rows
from quayside.governance.tags import (
    TagMaskingPolicy,
    TagStore,
    list_column_paths,
    hide_tagged_table,
)
from tests.support import (
    to_multiset,
    evaluate_column_function,
    get_physical_plan,
    values,
)

TABLE = ("db", "care", "records")


@pytest.fixture
def records(spark):
    rows = [(1, "F70", "61727"), (2, "J09", "61799"), (3, None, None), (4, "f70", "9")]
    return create_local_df(spark, rows, "id int, diagnosis string, zip_code string")


def test_row_filters_and_masks_evaluate_unmasked_values(records):
    policy = Policy(
        exempt=["ADMIN"],
        rows=hide_rows("zip_code = '61727'"),
        masks={
            "zip_code": masks.prefix(2, "*"),
            "diagnosis": masks.where("zip_code = '61799'", masks.NULL_MASK),
        },
    )
    expected = [(2, None, "61*"), (3, None, None), (4, "f70", "9*")]
    assert to_multiset(policy.view(records, "admin")) == to_multiset(expected)
    assert to_multiset(policy.view(records, "ADMIN")) == to_multiset(records)


def test_mask_on_missing_column_raises_instead_of_leaking(records):
    with pytest.raises(ValueError, match="no column zipcode"):
        Policy(masks={"zipcode": masks.NULL_MASK}).view(records, "ANYONE")


def test_first_matching_mask_rule_takes_precedence(spark):
    mask = masks.for_values(
        (["abc"], masks.prefix(1)), (["abc", "d"], masks.constant("00"))
    )
    expected = {"abc": "a", "d": "00", "D": "D", None: None}
    assert evaluate_column_function(spark, mask, expected) == expected
    expected_by_prefix = {"9.1": None, "901": "901", "19.": "19."}
    assert (
        evaluate_column_function(
            spark, masks.for_prefixes(["9."], masks.NULL_MASK), expected_by_prefix
        )
        == expected_by_prefix
    )


def test_fully_masked_column_is_pruned_from_scan(records, workspace):
    policy = Policy(masks={"diagnosis": masks.constant("?")})
    masked_df = policy.view(workspace.store("records", records), "GUEST")
    assert "ReadSchema: struct<id:int,zip_code:string>" in get_physical_plan(
        masked_df, "formatted"
    )


def test_mapped_access_filter_applies_current_grants_to_reads_and_writes(
    spark, records, workspace
):
    access_filter = MappedAccessFilter(
        "diagnosis", workspace.table("classes"), workspace.table("grants")
    )
    access_classes = [("F70", "red"), ("J09", "green"), (None, "green")]
    access_filter.classes.append(
        create_local_df(spark, access_classes, "code string, access_class string")
    )
    grant_schema = "role_name string, access_class string"
    access_filter.grants.append(
        create_local_df(spark, [("DEV", "green")] * 2, grant_schema)
    )
    policy = Policy(rows=access_filter)
    table = workspace.keyed_table("records", "id")
    table.replace(records)

    assert values(policy.view(records, "DEV"), "id") == [2]
    assert policy.view(records, "GUEST").isEmpty()
    assert policy.update(table, "DEV", lit(True), {"zip_code": lit("0")}) == 1
    assert policy.delete(table, "DEV", col("id") == 1) == 0
    access_filter.grants.append(create_local_df(spark, [("DEV", "red")], grant_schema))
    assert policy.delete(table, "DEV", col("id") == 1) == 1
    assert to_multiset(table.read()) == to_multiset(
        [(2, "J09", "0"), (3, None, None), (4, "f70", "9")]
    )


def test_role_subject_to_masking_cannot_write(workspace):
    table = workspace.keyed_table("records", "id")
    with pytest.raises(PermissionError):
        rules.PATIENT_REPORTING_POLICY.update(
            table, "ANALYST", lit(True), {"city": col("zip_code")}
        )


def test_date_shifts_are_uniform_consistent_per_row_and_keyed_by_secret(spark):
    patients = spark.range(3_000).selectExpr(
        "id AS record_id",
        "'O312' AS diagnosis",
        *(
            f"string(NULL) AS {name}"
            for name in ("patient_name", "address_line", "state_code")
        ),
        "int(NULL) AS place_code",
        *(
            f"DATE '2024-02-01' AS {name}"
            for name in ("birth_date", "service_start", "service_end")
        ),
    )

    def collect_shifts(secret):
        masked_rows = (
            rules.build_patient_extract_policy(spark, secret)
            .view(patients, "CONTRACTOR")
            .collect()
        )
        assert all(row.service_start == row.service_end for row in masked_rows)
        return [(row.service_start - date(2024, 2, 1)).days for row in masked_rows]

    counts = Counter(collect_shifts("one"))
    assert sorted(counts) == list(range(5, 15))
    assert 220 < min(counts.values()) <= max(counts.values()) < 380
    assert collect_shifts("one") == collect_shifts("one") != collect_shifts("other")


def test_registered_mask_functions_are_callable_from_sql(spark):
    rules.register_mask_functions(spark)
    masked_df = spark.sql(
        "SELECT mask_state('AA', 4), mask_state('AA', 9), mask_address('x', NULL)"
    )
    assert masked_df.first() == ("XX", "AA", "x")


def test_retagging_updates_masked_columns(spark, records, workspace):
    records = records.withColumn("seen", lit(True))
    tags = TagStore(spark, workspace.path("tags"))
    masks_by_type = {StringType: masks.constant("***"), NumericType: masks.constant(0)}
    masking_policy = TagMaskingPolicy("level", "red", masks_by_type)

    def get_first_row():
        return (
            masking_policy.policy(tags, TABLE, records)
            .view(records.where("id = 1"), "GUEST")
            .first()
        )

    tags.assign([(TABLE[:1], "level", "green"), ((*TABLE, "id"), "level", "green")])
    assert get_first_row() == (1, "F70", "61727", True)
    tags.assign([(TABLE[:1], "level", "red")])
    assert get_first_row() == (1, "***", "***", None)
    tags.remove((*TABLE, "id"), "level")
    assert get_first_row() == (0, "***", "***", None)


def test_inherited_tag_can_hide_all_rows(spark, records, workspace):
    tags = TagStore(spark, workspace.path("tags"))
    policy = Policy(rows=hide_tagged_table(tags, TABLE, "level", "red"))
    assert policy.view(records, "GUEST").count() == 4
    tags.assign([(TABLE[:2], "level", "red")])
    assert policy.view(records, "GUEST").isEmpty()


def test_tag_search_filters_by_name_value_and_object_path(spark, records, workspace):
    tags = TagStore(spark, workspace.path("tags"))
    other_table = ("db", "sales", "records")
    tags.assign(
        [
            (("db",), "level", "green"),
            (TABLE, "level", "red"),
            (other_table[:2], "owner", "me"),
        ]
    )
    column_paths = list_column_paths(
        spark, dict.fromkeys([TABLE, other_table], records.select("id"))
    )
    assert values(tags.search(column_paths, tag_name="level"), "assigned_at") == [
        "database",
        "table",
    ]
    assert values(tags.search(column_paths, tag_value="me"), "assigned_at") == [
        "schema"
    ]
    assert values(tags.search(column_paths, under=TABLE[:2]), "tag_value") == ["red"]
