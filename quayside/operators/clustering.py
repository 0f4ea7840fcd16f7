"""Write clustered tables for data skipping and measure the clustering quality of a file layout."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, sequence

from quayside.frames import broadcast_if_small, create_local_df
from quayside.operators.ordering import OrderedRows, SortKey, range_partition_and_sort
from quayside.tables.filesystem import estimate_source_bytes
from quayside.tables.table import Table, file_of_row
from quayside.tables.workspace import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024


def write_clustered(
    rows: DataFrame,
    table: Table,
    cluster_keys: Sequence[SortKey],
    files: int | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Overwrite ``table`` with files that are range-partitioned and sorted by ``cluster_keys``.

    Keys are column names or expressions. A hot key spans several adjacent files. One file is
    written per ``file_bytes`` of stored input, with a minimum of ``files``, which defaults to one
    per core.
    """
    if table.partition_by is not None:
        raise ValueError(
            "cluster a table without a partition column; lead with that key instead"
        )
    min_files = files or max(table.spark.sparkContext.defaultParallelism, 2)
    table.replace(
        range_partition_and_sort(
            rows,
            cluster_keys,
            max(min_files, math.ceil(estimate_source_bytes(rows) / file_bytes)),
        )
    )


def read_with_file_number(table: Table) -> DataFrame:
    """Read a clustered table and add file_number, the 1-based index of each file in key order."""
    files = table.files()
    file_numbers_df = create_local_df(
        table.spark, enumerate(files, start=1), "file_number int, _file string"
    )
    df = table.read().withColumn("_file", file_of_row())
    return df.join(broadcast_if_small(file_numbers_df, len(files)), "_file").drop(
        "_file"
    )


def compute_file_ranges(
    rows: DataFrame, column: str, file: Column | None = None
) -> DataFrame:
    """Return the min (low) and max (high) non-null value per ``file``, by default the Parquet file."""
    file = col("_metadata.file_path") if file is None else file
    ranges_df = rows.groupBy(file.alias("file")).agg(
        F.min(column).alias("low"), F.max(column).alias("high")
    )
    return ranges_df.where("low IS NOT NULL")


def compute_overlap_and_depth(
    ranges_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return is_constant, overlaps and depth for each row of :func:`compute_file_ranges`.

    ``overlaps`` is the number of other files whose range intersects this one. ``depth`` is the
    maximum number of files that a point lookup in this range must read. Ranges are compared only
    inside the groups defined by ``within``.

    In a poorly clustered table all files overlap, so a sweep line is used instead of a self-join.
    Running counts of range starts and ends give the overlaps and the depth at each endpoint.
    """
    endpoints_df = ranges_df.selectExpr(
        *within,
        "file",
        "low = high AS is_constant",
        "stack(2, low, 0, high, 1) AS (value, closes)",
    )
    running_counts_df = (
        OrderedRows.by(endpoints_df, [*within, "value", "closes", "file"], unique=True)
        .with_running_sums({"opened": 1 - col("closes"), "closed": col("closes")})
        .rows()
    )
    points_df = materialize(
        running_counts_df.withColumn("place", F.expr("opened + closed")), "range-ends"
    )
    file_stats_df = points_df.groupBy(*within, "file", "is_constant").agg(
        F.expr("max(opened) - min(closed) - 1").alias("overlaps"),
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
    )
    point_depths_df = points_df.selectExpr("place", "opened - closed AS depth")
    return _compute_max_depth(
        file_stats_df, point_depths_df, levels=points_df.count().bit_length()
    )


def compute_depth_histogram(files: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`compute_overlap_and_depth` to one row per depth, with the group's totals."""

    def sum_over_group(expr: Column) -> Column:
        return F.sum(F.sum(expr)).over(Window.partitionBy(*within))

    file_count = sum_over_group(lit(1))
    return files.groupBy(*within, "depth").agg(
        count("*").alias("files_at_depth"),
        file_count.alias("file_count"),
        sum_over_group(col("is_constant").cast("int")).alias("constant_files"),
        (sum_over_group(col("overlaps")) / file_count).alias("average_overlaps"),
        (sum_over_group(col("depth")) / file_count).alias("average_depth"),
    )


def report(ranges_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Return :func:`compute_depth_histogram` for each column's :func:`compute_file_ranges`."""

    # One struct field per column lets bounds of different types be sorted in the same pass.
    def wrap_bounds_in_struct(index: int, ranges_df: DataFrame) -> DataFrame:
        bounds = [
            f"named_struct('of_{index}', {bound}) AS {bound}"
            for bound in ("low", "high")
        ]
        return ranges_df.selectExpr("CAST(file AS string) AS file", *bounds)

    range_dfs = (
        wrap_bounds_in_struct(index, ranges_df).withColumn("column_name", lit(name))
        for index, (name, ranges_df) in enumerate(ranges_by_column.items())
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), range_dfs
    )
    return compute_depth_histogram(
        compute_overlap_and_depth(combined_df, ["column_name"]), ["column_name"]
    )


def _compute_max_depth(
    files: DataFrame, point_depths_df: DataFrame, levels: int
) -> DataFrame:
    """Compute the maximum depth between each file's first_place and last_place with an equi-join.

    Positions are grouped into aligned blocks of size 1, 2, 4, ... Any range is covered by the
    first and last block of each size that it fully contains.
    """
    level = explode(sequence(lit(0), lit(levels))).alias("level")
    block_depths_df = (
        point_depths_df.select("*", level)
        .groupBy("level", F.expr("shiftright(place, level)").alias("block"))
        .agg(F.max("depth").alias("depth"))
    )
    block_ranges_df = files.select("*", level).selectExpr(
        "*",
        "shiftright(first_place - 1, level) + 1 AS first_block",
        "shiftright(last_place + 1, level) - 1 AS last_block",
    )
    contained_blocks_df = block_ranges_df.where("first_block <= last_block").withColumn(
        "block", explode(array("first_block", "last_block"))
    )
    group_columns = [
        name for name in files.columns if name not in ("first_place", "last_place")
    ]
    return (
        contained_blocks_df.join(block_depths_df, ["level", "block"])
        .groupBy(*group_columns)
        .agg(F.max("depth").alias("depth"))
    )
