"""Per-key aggregation and deduplication, with partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct


def aggregate_by_key(
    df: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key_columns``, or return the distinct keys if no aggregates are given.

    Use this before or after a join that may have a hot key. Spark splits a skewed join partition
    only if no adjacent operator reuses the join's shuffle, as a plain ``groupBy`` on the join key
    would. Grouping by a struct prevents that, at the cost of reshuffling the aggregated rows.
    """
    key_struct = struct(*key_columns).alias("_key")
    if not aggregates:
        return df.select(key_struct).distinct().select("_key.*")
    return df.groupBy(key_struct).agg(*aggregates).select("_key.*", "*").drop("_key")


def latest_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values (nulls rank lowest).

    The remaining columns break ties, so the result is deterministic and never mixes values from
    different rows. ``count_as`` names an extra column holding each key's original row count.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*key_columns, *order_by)),
    ]
    count_exprs = [count("*").alias(count_as)] if count_as else []
    latest_df = aggregate_by_key(
        df, key_columns, F.max(struct(*sort_columns)).alias("_winner"), *count_exprs
    )
    return latest_df.select("*", "_winner.*").select(
        *df.columns, *([count_as] if count_as else [])
    )
