"""Salted join that distributes hot keys across tasks.

Adaptive query execution splits skewed join partitions by compressed size. Rows with a placeholder
key are similar and compress so well that they can cause stragglers long before reaching that
threshold, so joins on the largest tables detect hot keys by row count and salt them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from quayside.frames import column
from quayside.session import get_shuffle_partitions

MAX_HOT_KEYS = 100

_SALTS_PER_PARTITION = 8
# Salts are hash-partitioned, so fewer would leave tasks unbalanced when one key dominates the output.
_MIN_FAN_OUT_SALTS = 256
_SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys on each side of a join, and the number of salt buckets to use.

    ``fans_out`` is true when a hot key is frequent on both sides, making the join output much
    larger than its inputs.
    """

    left: Collection[int] = ()
    right: Collection[int] = ()
    salts: int = 1
    fans_out: bool = False

    @classmethod
    def find(cls, left: DataFrame, right: DataFrame, key: str) -> HotKeys:
        """Detect keys whose join output exceeds half a partition, using fixed-size top-k sketches.

        Only the join key is read. A missed hot key affects performance, not correctness.
        """
        left_hashes_df, right_hashes_df = (
            df.select(key)
            .dropna()
            .select(lit(side).alias("side"), _hash_key(key).alias("mark"))
            for side, df in enumerate((left, right))
        )
        sketch_expr = f"approx_top_k(mark, {MAX_HOT_KEYS})"
        top_k_exprs = (f"{sketch_expr} FILTER (WHERE side = {side})" for side in (0, 1))
        *top_k_by_side, total_rows = (
            left_hashes_df.union(right_hashes_df)
            .selectExpr(*top_k_exprs, "count(*)")
            .first()
        )
        left_counts, right_counts = (Counter(dict(top_k)) for top_k in top_k_by_side)
        pair_counts = {
            h: max(1, left_counts[h]) * max(1, right_counts[h])
            for h in left_counts | right_counts
        }
        total_rows += sum(pair_counts.values()) - (left_counts | right_counts).total()
        rows_per_partition = total_rows / get_shuffle_partitions(left.sparkSession)
        hot_hashes = [
            h for h in pair_counts if pair_counts[h] > max(1, rows_per_partition / 2)
        ]
        if not hot_hashes:
            return cls()
        fans_out = any(min(left_counts[h], right_counts[h]) > 1 for h in hot_hashes)
        num_salts = math.ceil(
            _SALTS_PER_PARTITION * max(pair_counts.values()) / rows_per_partition
        )
        # A key that is hot on both sides is salted on the side where it has more rows.
        return cls(
            left=[h for h in hot_hashes if left_counts[h] >= right_counts[h]],
            right=[h for h in hot_hashes if left_counts[h] < right_counts[h]],
            salts=max(num_salts, _MIN_FAN_OUT_SALTS) if fans_out else num_salts,
            fans_out=fans_out,
        )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: HotKeys | None = None,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Return ``left.join(right, key, how)`` with hot keys salted. The key types must match.

    Rows with a hot key are distributed across ``hot_keys.salts`` buckets, and matching rows on the
    other side are replicated to every bucket. Pass ``hot_keys`` if they can be detected from
    cheaper inputs.
    """
    if left.schema[key].dataType != right.schema[key].dataType:
        raise TypeError(f"{key} must have the same type on both sides")
    hot_keys = hot_keys or HotKeys.find(left, right, key)
    if how == "left":
        # A replicated left row with no match in its bucket would be emitted as an unmatched row.
        hot_keys = replace(hot_keys, right=())
    if not (hot_keys.left or hot_keys.right):
        return left.join(right, key, how)

    def add_salt(
        df: DataFrame, split_hashes: Collection[int], replicated_hashes: Collection[int]
    ) -> DataFrame:
        hashable_columns = [
            column(name)
            for name, dtype in df.dtypes
            if not re.search("map|variant", dtype)
        ]
        # The partition ID spreads exact duplicates and, unlike a random number, is stable on retry.
        row_salt = pmod(
            xxhash64(*hashable_columns, spark_partition_id()), hot_keys.salts
        ).cast("int")
        salts = (
            when(_hash_key(key).isin(*split_hashes) | isnull(key), array(_SALT_COLUMN))
            .when(
                _hash_key(key).isin(*replicated_hashes),
                sequence(lit(0), lit(hot_keys.salts - 1)),
            )
            .otherwise(lit([0]))
        )
        keyed_df = df if how == "left" and df is left else df.where(isnotnull(key))
        keyed_df = keyed_df.withColumn(_SALT_COLUMN, row_salt).withColumn(
            _SALT_COLUMN, explode(salts)
        )
        # Spark coalesces partitions by input size, which would undo the split of a large output.
        num_partitions = get_shuffle_partitions(df.sparkSession)
        return (
            keyed_df.repartition(num_partitions, key, _SALT_COLUMN)
            if hot_keys.fans_out
            else keyed_df
        )

    joined_df = add_salt(left, hot_keys.left, hot_keys.right).join(
        add_salt(right, hot_keys.right, hot_keys.left), [key, _SALT_COLUMN], how
    )
    return joined_df.drop(_SALT_COLUMN)


def _hash_key(key: str) -> Column:
    return xxhash64(key)
