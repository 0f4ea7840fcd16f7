"""Equi-join rewrites of joins that Spark would otherwise run as nested loop joins.

The two inputs of a join must not share column names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from quayside.functions.arrays import evaluate_once
from quayside.operators.grouping import aggregate_by_key
from quayside.operators.skew import skew_join
from quayside.session import get_shuffle_partitions

_JOIN_KEY = "_join_key"


def join_any_key(
    left: DataFrame, right: DataFrame, key_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Inner join on ``l1 = r1 OR l2 = r2 ...``; rows that match on several keys are joined once.

    Runs one salted equi-join per key pair, excluding matches already found by an earlier pair.
    """
    conditions = [col(left_key) == col(right_key) for left_key, right_key in key_pairs]
    joined_dfs = []
    for index, key_pair in enumerate(key_pairs):
        keyed_dfs = (
            df.withColumn(_JOIN_KEY, col(name))
            for df, name in zip((left, right), key_pair)
        )
        already_matched = reduce(or_, conditions[:index], lit(False)).eqNullSafe(True)
        joined_dfs.append(
            skew_join(*keyed_dfs, _JOIN_KEY).where(~already_matched).drop(_JOIN_KEY)
        )
    return reduce(DataFrame.unionByName, joined_dfs)


def join_on_array_element(
    left: DataFrame,
    array_column: str,
    right: DataFrame,
    right_key: str,
    first: int | None = None,
    position_as: str | None = None,
) -> DataFrame:
    """Inner join where the left row's ``array_column`` contains ``right_key``; the array is dropped.

    Duplicate elements match once. ``first`` limits matching to that many leading elements, and
    ``position_as`` names a column for the 0-based index of the element's first occurrence.
    """
    elements = col(array_column) if first is None else F.slice(array_column, 1, first)
    if position_as is None:
        exploded = explode(array_distinct(elements)).alias(right_key)
    else:
        exploded = inline(_first_positions(elements)).alias(right_key, position_as)
    return skew_join(left.select("*", exploded).drop(array_column), right, right_key)


def generate_group_pairs(
    members_df: DataFrame, group_column: str, member_column: str, tile_side: int = 1_000
) -> DataFrame:
    """Return (group, low, high) for every pair of distinct members in a group, with low < high.

    A plain self-join would generate all pairs of a large group in one task. Instead, members are
    hashed into buckets (bands) of about ``tile_side``, and each bucket pair is a separate tile.
    """
    bucket_counts_df = aggregate_by_key(
        members_df, [group_column], ceil(count("*") / tile_side).alias("bands")
    )
    bucketed_df = members_df.join(bucket_counts_df, group_column).withColumn(
        "band", pmod(xxhash64(member_column), "bands")
    )
    left_df = bucketed_df.selectExpr(
        group_column,
        "band AS tile_row",
        "explode(sequence(band, bands - 1)) AS tile_column",
        member_column,
    )
    right_df = bucketed_df.selectExpr(
        group_column,
        "explode(sequence(0, band)) AS tile_row",
        "band AS tile_column",
        f"{member_column} AS other",
    )
    # Tiles have small inputs but large outputs, so Spark must not coalesce their partitions.
    num_partitions = get_shuffle_partitions(members_df.sparkSession)
    tile_keys = [group_column, "tile_row", "tile_column"]
    return (
        left_df.repartition(num_partitions, *tile_keys)
        .join(right_df.repartition(num_partitions, *tile_keys), tile_keys)
        .where(f"tile_row < tile_column OR {member_column} < other")
        .selectExpr(
            group_column,
            f"least({member_column}, other) AS low",
            f"greatest({member_column}, other) AS high",
        )
    )


def _first_positions(array: Column) -> Column:
    """Pair each distinct element with its first index, using one sort instead of repeated searches."""

    def keep_first_occurrences(sorted_pairs: Column) -> Column:
        def is_first_occurrence(pair: Column, index: Column) -> Column:
            return ~pair["element"].eqNullSafe(get(sorted_pairs, index - 1)["element"])

        return F.filter(sorted_pairs, is_first_occurrence)

    indexed_elements = transform(
        array,
        lambda element, index: struct(element.alias("element"), index.alias("place")),
    )
    return evaluate_once(sort_array(indexed_elements), keep_first_occurrences)
