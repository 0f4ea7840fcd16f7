"""Compare each join against the naive equivalent that Spark would run as a nested loop join."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from quayside.audience.memberships import build_membership_counts
from quayside.frames import create_local_df
from quayside.operators.grouping import latest_per_key, aggregate_by_key
from quayside.operators.joins import (
    join_any_key,
    join_on_array_element,
    generate_group_pairs,
)
from quayside.operators.skew import HotKeys, skew_join
from tests.support import to_multiset, get_largest_partition_share, get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")

KEYS = [None, "", "a", "A", "b", "c"]


def make_skewed_df(spark, value_col):
    return spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", f"1 AS {value_col}"
    )


def test_join_any_key_matches_or_join_without_nested_loop(spark):
    rng = random.Random(4)
    left_df, right_df = (
        create_local_df(spark, [rng.choices(KEYS, k=2) for _ in range(40)], schema)
        for schema in ("a string, b string", "c string, d string")
    )
    joined_df = join_any_key(left_df, right_df, [("a", "c"), ("b", "d")])
    assert to_multiset(joined_df) == to_multiset(
        left_df.join(right_df, expr("a = c OR b = d"))
    )
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("first", [None, 2])
def test_join_on_array_element_matches_naive_join(spark, first):
    rng = random.Random(5)
    arrays = [None, *(rng.choices(KEYS, k=rng.randint(0, 6)) for _ in range(40))]
    left_df = create_local_df(spark, enumerate(arrays), "id int, items array<string>")
    right_df = create_local_df(spark, [(key,) for key in KEYS * 2], "item string")
    position = expr("array_position(items, item) - 1")
    expected_df = left_df.join(right_df, position.between(0, (first or 99) - 1)).select(
        "id", "item", position
    )
    with_position_df = join_on_array_element(
        left_df, "items", right_df, "item", first, position_as="place"
    )
    assert to_multiset(with_position_df.select("id", "item", "place")) == to_multiset(
        expected_df
    )
    without_position_df = join_on_array_element(
        left_df, "items", right_df, "item", first
    )
    assert to_multiset(without_position_df.select("id", "item")) == to_multiset(
        expected_df.select("id", "item")
    )


@pytest.mark.parametrize("hot_side", [0, 1])
def test_skew_join_spreads_duplicate_hot_key_rows_across_partitions(spark, hot_side):
    input_dfs = [spark.range(30_000).selectExpr("id div 2 AS key", "id AS detail")]
    input_dfs.insert(hot_side, make_skewed_df(spark, "fact"))
    salted_df = skew_join(*input_dfs, "key")
    unsalted_df = input_dfs[0].join(input_dfs[1], "key")
    assert to_multiset(salted_df) == to_multiset(unsalted_df)
    assert (
        get_largest_partition_share(salted_df)
        < 0.35
        < get_largest_partition_share(unsalted_df)
    )


def test_skew_join_emits_each_pair_once_when_key_is_hot_on_both_sides(spark):
    left_df, right_df = (
        spark.range(300).selectExpr("1L AS key", f"id AS {name}") for name in "ab"
    )
    hot_keys = HotKeys.find(left_df, right_df, "key")
    assert len(hot_keys.left) + len(hot_keys.right) == 1
    joined_df = skew_join(left_df, right_df, "key", hot_keys)
    assert joined_df.count() == joined_df.distinct().count() == 300 * 300


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert HotKeys.find(spark.range(10_000), spark.range(10_000), "id") == HotKeys()


def test_aqe_splits_skewed_join_with_per_key_aggregates(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1_000,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1_000,
        }
    )
    facts_df = make_skewed_df(spark, "fact").withColumn("payload", expr("uuid()"))
    joined_df = facts_df.join(aggregate_by_key(facts_df, ["key"], F.sum("fact")), "key")
    assert len(joined_df.collect()) == 29_999
    assert "skew=true" in get_physical_plan(joined_df)


def test_large_group_pairs_are_unique_and_spread_across_partitions(spark):
    groups = {"large": range(200), "small": range(2), "alone": range(1)}
    members = [(name, member) for name, group in groups.items() for member in group]
    members_df = create_local_df(spark, members, "team string, member int")
    pairs_df = generate_group_pairs(members_df, "team", "member", tile_side=20)
    expected = [
        (name, *pair)
        for name, group in groups.items()
        for pair in combinations(group, 2)
    ]
    assert to_multiset(pairs_df) == to_multiset(expected)
    assert get_largest_partition_share(pairs_df) < 0.35


def test_latest_per_key_keeps_one_complete_row_per_key(spark):
    versions = [("a", 1, "old"), ("a", 2, None), ("a", None, "undated"), (None, 1, "x")]
    versions_df = create_local_df(
        spark, versions, "key string, version int, text string"
    )
    latest_df = latest_per_key(versions_df, ["key"], ["version"], count_as="rows")
    assert to_multiset(latest_df) == to_multiset([("a", 2, None, 3), (None, 1, "x", 1)])


def test_left_skew_join_keeps_unmatched_rows_once(spark):
    left_df = make_skewed_df(spark, "fact")
    right_df = spark.range(9_000).selectExpr("id % 2 * 4 AS key")
    assert to_multiset(
        skew_join(left_df, right_df.distinct(), "key", how="left")
    ) == to_multiset(left_df)
    assert (
        skew_join(spark.range(2, 5).toDF("key"), right_df, "key", how="left").count()
        == 2 + 4_500
    )


def test_email_hash_hot_on_both_sides_is_spread_across_partitions_for_small_inputs(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": True})
    feed_df = spark.range(6_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS email_hash", "id AS topic", "0 event_date"
    )
    people_df = spark.range(10_000).selectExpr(
        "if(id % 100 = 0, 0, id) AS hashed", "-id - 1 AS person"
    )
    id_map_df = people_df.selectExpr(
        "hashed AS email_hash", "array(person) AS person_ids"
    )
    for joined_df in (
        join_any_key(
            feed_df, people_df, [("email_hash", "hashed"), ("topic", "person")]
        ),
        build_membership_counts(feed_df, id_map_df),
    ):
        assert (
            joined_df.count() == 2_000 * 100 + 3_960
            and get_largest_partition_share(joined_df) < 0.2
        )
