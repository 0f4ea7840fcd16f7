"""Per-column statistics of a table. Each function scans the table once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    row_number,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType, VariantType

from quayside.frames import column, create_local_df, get_string_columns
from quayside.functions.numbers import divide_rounded

_SEMI_STRUCTURED_TYPES = (VariantType, ArrayType, MapType, StructType)

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def transpose(
    rows: DataFrame,
    id_columns: Sequence[str] = (),
    overrides: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Unpivot all columns except ``id_columns`` into column_name and column_value (as a string)."""
    rows = rows.withColumns(dict(overrides or {}))
    name_value_pairs = [
        struct(
            lit(name).alias("column_name"),
            _cast_to_string(rows, name).alias("column_value"),
        )
        for name in rows.columns
        if name not in id_columns
    ]
    return rows.select(*id_columns, inline(array(*name_value_pairs)))


def value_counts(rows: DataFrame) -> DataFrame:
    """Count the occurrences (``copies``) of each column_name and column_value, including nulls.

    Every column also gets a null row with a zero count, so it appears even if the table is empty.
    """
    counts_df = transpose(rows).groupBy("column_name", "column_value").count()
    placeholder_rows = [(name, None, 0) for name in rows.columns]
    schema = "column_name string, column_value string, copies bigint"
    return create_local_df(rows.sparkSession, placeholder_rows, schema).union(counts_df)


def fill_rates(rows: DataFrame) -> DataFrame:
    """Return row_count, filled_count and fill_rate per column, skipping semi-structured columns."""
    column_names = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, _SEMI_STRUCTURED_TYPES)
    ]
    counts_df = _aggregate_per_column(
        rows, column_names, lambda col: {"filled_count": count(col)}
    )
    fill_rate = divide_rounded(F.col("filled_count"), F.col("row_count")).cast(
        "decimal(3,2)"
    )
    return counts_df.withColumn("fill_rate", fill_rate)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return row_count, null_count, exact distinct_count and text_length per column.

    text_length is the total length of a string column's values, and null for other types.
    """
    is_string_column = F.col("column_name").isin(get_string_columns(rows))
    text_length = expr("coalesce(sum(length(column_value) * copies), 0)")
    return (
        value_counts(rows)
        .groupBy("column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            expr("sum(if(column_value IS NULL, copies, 0))").alias("null_count"),
            count("column_value").alias("distinct_count"),
            when(is_string_column, text_length).alias("text_length"),
        )
    )


def clustering_candidates(rows: DataFrame) -> DataFrame:
    """Rank columns by ascending cardinality, the preferred column order for a clustering key."""
    rank_window = Window.orderBy("distinct_count", "column_name")
    return profile_columns(rows).select(
        "column_name",
        "row_count",
        "distinct_count",
        try_divide("distinct_count", "row_count").alias("cardinality"),
        row_number().over(rank_window).alias("key_order"),
    )


def estimate_distinct(col: Column, sketch_bits: int = _SKETCH_BITS) -> Column:
    """Return an aggregate for the approximate distinct count, capped at the non-null count."""
    # Hash first to support every data type and to count empty strings, which the sketch ignores.
    hashed = when(col.isNotNull(), xxhash64(col))
    return least(hll_sketch_estimate(hll_sketch_agg(hashed, sketch_bits)), count(col))


def distinct_estimates(rows: DataFrame) -> DataFrame:
    """Return row_count, filled_count and distinct_estimate per column, shuffling only sketches."""
    return _aggregate_per_column(
        rows,
        rows.columns,
        lambda col: {
            "filled_count": count(col),
            "distinct_estimate": estimate_distinct(col),
        },
    )


def _aggregate_per_column(
    rows: DataFrame,
    column_names: Sequence[str],
    build_metrics: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    if not column_names:
        raise ValueError("the table has no column that can be profiled")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            *(
                metric.alias(metric_name)
                for metric_name, metric in build_metrics(column(name)).items()
            ),
        )
        for name in column_names
    ]
    return rows.agg(array(*column_stats).alias("results")).select(inline("results"))


def _cast_to_string(rows: DataFrame, name: str) -> Column:
    data_type = rows.schema[name].dataType
    if isinstance(data_type, _SEMI_STRUCTURED_TYPES):
        return to_json(column(name))
    return (
        F.hex(column(name))
        if data_type == BinaryType()
        else column(name).cast("string")
    )
