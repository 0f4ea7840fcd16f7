"""Skew-resistant row numbers, running sums and lead values.

A window function sorts each window partition in a single task: the entire table if there is no
partition key, or all rows of a hot key. This module instead range-partitions the rows into evenly
sized slices of the sort order. The window runs within each slice, and per-slice summaries carry
the result across slice boundaries. A summary is moved to a single task or broadcast only if it has
one row per slice, so its size is bounded by the number of shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from quayside.frames import column
from quayside.tables.workspace import materialize

SortKey = Column | str

_SLICE = "_slice"
_POSITION = "_position"
_GROUP = "_group"
_CARRY = "_carry"
_COPY = "_copy"

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def ascending(sort_keys: Sequence[SortKey]) -> list[Column]:
    """Convert column names to ascending, nulls-last sort expressions; leave Columns unchanged."""
    return [asc_nulls_last(key) if isinstance(key, str) else key for key in sort_keys]


def with_row_id(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique ID to every row, including exact duplicates, without a shuffle.

    Sorting within partitions keeps the IDs deterministic across task retries.
    """
    columns = [column(name) for name in df.columns]
    sorted_df = df.sortWithinPartitions(xxhash64(*columns), *columns)
    return sorted_df.withColumn(id_column, monotonically_increasing_id())


def range_partition_and_sort(
    df: DataFrame,
    order_by: Sequence[SortKey],
    num_partitions: int | None = None,
    unique: bool = False,
) -> DataFrame:
    """Sort into evenly sized range partitions, splitting hot keys across partitions.

    Set ``unique`` if the sort keys are known to be unique, which saves a local sort.
    """
    sort_keys = ascending(order_by)
    if not unique:
        df = with_row_id(df, _COPY)
        sort_keys = [*sort_keys, col(_COPY)]
    partitioned_df = df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *sort_keys
    )
    return partitioned_df.sortWithinPartitions(*sort_keys).drop(_COPY)


@dataclass(frozen=True)
class OrderedRows:
    """Rows in a fixed total order. In every method, ``within`` acts as the window partition key."""

    _sliced: DataFrame
    _result: DataFrame

    @classmethod
    def by(
        cls, df: DataFrame, order_by: Sequence[SortKey], unique: bool = False
    ) -> OrderedRows:
        """Sort and materialize ``df``; range boundaries are sampled and would shift if recomputed."""
        position_columns = {
            _SLICE: spark_partition_id(),
            _POSITION: monotonically_increasing_id() % _ROWS_PER_PARTITION,
        }
        sliced_df = materialize(
            range_partition_and_sort(df, order_by, unique=unique).withColumns(
                position_columns
            ),
            "sorted",
        )
        return cls(sliced_df, sliced_df)

    def rows(self) -> DataFrame:
        return self._result.drop(_SLICE, _POSITION)

    def with_row_number(self, name: str, within: Sequence[str] = ()) -> OrderedRows:
        """Add consecutive row numbers starting at 1."""
        if within:
            return self.with_running_sums({name: lit(1)}, within)
        cumulative_count = F.sum(count("*")).over(_cross_slice_window())
        offsets_df = self._sliced.groupBy(_SLICE).agg(
            (cumulative_count - F.max(_POSITION)).alias(_CARRY)
        )
        joined_df = self._result.join(broadcast(offsets_df), _SLICE)
        return self._with(joined_df, {name: col(_POSITION) + col(_CARRY)})

    def with_running_sums(
        self, exprs: Mapping[str, Column], within: Sequence[str] = ()
    ) -> OrderedRows:
        """Add a running sum of each non-null expression, up to and including the current row."""
        preceding_slices_window = (
            Window.partitionBy(_GROUP)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_sums = struct(
            *(
                F.sum(F.sum(expr)).over(preceding_slices_window).alias(name)
                for name, expr in exprs.items()
            )
        )
        slice_groups = self._sliced.select("*", _group(within)).groupBy(_SLICE, _GROUP)
        running_window = _within_slice_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sums = {
            name: F.sum(expr).over(running_window) + coalesce(col(_CARRY)[name], lit(0))
            for name, expr in exprs.items()
        }
        keyed_df = self._result.select("*", _group(within))
        return self._with(
            keyed_df.join(
                slice_groups.agg(preceding_sums.alias(_CARRY)), [_SLICE, _GROUP]
            ),
            running_sums,
        )

    def with_next(
        self, name: str, source_column: str, within: Sequence[str] = ()
    ) -> OrderedRows:
        """Add the next row's value of ``source_column``, like ``lead``; null on the last row.

        The sort order must begin with the ``within`` columns.
        """
        first_row = struct(_group(within), col(source_column).alias("value"))
        next_slice_df = self._sliced.where(col(_POSITION) == 0).select(
            _SLICE, lead(first_row).over(_cross_slice_window()).alias(_CARRY)
        )
        has_next_in_slice = lead(_POSITION).over(_within_slice_window()).isNotNull()
        next_value = when(
            has_next_in_slice, lead(source_column).over(_within_slice_window())
        ).when(col(_CARRY)[_GROUP] == col(_GROUP), col(_CARRY)["value"])
        keyed_df = self._result.select("*", _group(within))
        return self._with(
            keyed_df.join(broadcast(next_slice_df), _SLICE), {name: next_value}
        )

    def _with(self, df: DataFrame, columns: dict[str, Column]) -> OrderedRows:
        result_df = df.withColumns(columns).select(*self._result.columns, *columns)
        return OrderedRows(self._sliced, result_df)


def _group(within: Sequence[str]) -> Column:
    # Wrapping the key in a struct makes equality comparisons null-safe.
    return (struct(*within) if within else lit(0)).alias(_GROUP)


def _within_slice_window() -> WindowSpec:
    return Window.partitionBy(_SLICE, _GROUP).orderBy(_POSITION)


def _cross_slice_window() -> WindowSpec:
    return Window.orderBy(_SLICE)
