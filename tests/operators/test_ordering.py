import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, rand, row_number

from quayside.frames import create_local_df
from quayside.operators import paging
from quayside.operators.ordering import (
    OrderedRows,
    ascending,
    range_partition_and_sort,
    with_row_id,
)
from quayside.operators.paging import (
    Cursor,
    get_next_cursor,
    get_page_by_cursor,
    get_page_by_offset,
    paginate,
)
from tests.support import to_multiset, get_largest_partition_share

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None, "", "a", "B", "é", "🙂"]
    rows = [(rng.choice(keys), step, rng.choice([None, 1, 5])) for step in range(400)]
    return create_local_df(spark, rows, "key string, step int, amount int")


@pytest.fixture
def tied(spark):
    start = datetime(2024, 3, 10, 2)
    rows = [(start + timedelta(seconds=i % 3), [None, "a"][i % 2]) for i in range(17)]
    return create_local_df(
        spark, rows + [(None, "z")] * 5, "at timestamp_ntz, name string"
    )


def test_ordered_rows_match_native_window_functions(skewed):
    amount = coalesce("amount", lit(0))
    actual_df = (
        OrderedRows.by(skewed, ["key", "step"])
        .with_row_number("overall")
        .with_row_number("in_key", within=["key"])
        .with_running_sums({"so_far": amount}, within=["key"])
        .with_next("following", "amount", within=["key"])
        .rows()
    )
    key_window = Window.partitionBy("key").orderBy("step")
    expected_df = skewed.select(
        "*",
        row_number().over(Window.orderBy(*ascending(["key", "step"]))),
        row_number().over(key_window),
        F.sum(amount).over(key_window),
        lead("amount").over(key_window),
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_row_number_when_partition_key_is_not_a_sort_prefix(skewed):
    actual_df = (
        OrderedRows.by(skewed, ["step"])
        .with_row_number("in_key", within=["key"])
        .rows()
    )
    expected_row_number = row_number().over(Window.partitionBy("key").orderBy("step"))
    assert to_multiset(actual_df) == to_multiset(
        skewed.select("*", expected_row_number)
    )


def test_row_ids_are_independent_of_row_order_within_partitions(spark):
    df = spark.range(200, numPartitions=4).selectExpr("nullif(id % 7, 0) AS value")
    first_attempt_df, retry_df = (
        df.sortWithinPartitions(rand(seed)) for seed in (1, 2)
    )
    assert to_multiset(with_row_id(first_attempt_df, "row_id")) == to_multiset(
        with_row_id(retry_df, "row_id")
    )


def test_duplicate_rows_are_spread_across_range_partitions(spark):
    duplicates_df = spark.range(4_000).select(lit("same").alias("key"))
    assert (
        get_largest_partition_share(range_partition_and_sort(duplicates_df, ["key"], 8))
        < 0.25
    )


@pytest.mark.parametrize("top_k_rows", [0, 1_000])
def test_offset_page_matches_same_page_from_paginate(tied, monkeypatch, top_k_rows):
    monkeypatch.setattr(paging, "MAX_TOP_K_ROWS", top_k_rows)
    pages_df = paginate(tied, tied.columns, page_size=8)
    for page_no in (2, 3, 4):
        page_df = get_page_by_offset(
            tied, tied.columns, offset=8 * (page_no - 1), page_size=8
        )
        assert to_multiset(page_df) == to_multiset(
            pages_df.where(col("page_no") == page_no).drop("page_no")
        )


def test_cursor_pagination_does_not_skip_or_repeat_tied_rows(tied):
    fetched_rows, cursor = [], Cursor()
    while cursor is not None:
        page_df = get_page_by_cursor(tied, tied.columns, cursor, page_size=2)
        fetched_rows += [row[1:] for row in sorted(page_df.collect())]
        cursor = get_next_cursor(page_df, tied.columns, cursor)
    assert fetched_rows == tied.orderBy(*ascending(tied.columns)).collect()
