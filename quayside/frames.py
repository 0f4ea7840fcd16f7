"""Helpers for reading, creating, combining and caching DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

# One million input splits at the default split size cover 128 TB.
MAX_BROADCAST_ENTRIES = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from a directory of ``<name>.parquet`` datasets."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    row = lit(None).cast(schema.toNullable()).alias("row")
    return spark.range(1).select(row).select("row.*").limit(0)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few config rows, so the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    columns = [list(values) for values in zip(*rows)]
    if not columns:
        return create_empty_df(spark, struct)
    return spark.createDataFrame(pa.table(columns, names=struct.names), struct)


def broadcast_if_small(df: DataFrame, max_row_count: int) -> DataFrame:
    """Broadcast per-file or per-split metadata if its maximum row count is within the limit."""
    return broadcast(df) if max_row_count <= MAX_BROADCAST_ENTRIES else df


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL, including names that contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quote_identifier(name))


def get_string_columns(rows: DataFrame) -> list[str]:
    return [name for name, data_type in rows.dtypes if data_type == "string"]


def union_with_label(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames by name, prepending a ``label_column`` that holds each one's label."""
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*")
        for name, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor memory and disk for the duration of the ``with`` block."""
    # Spark shares a cache entry between identical plans. The unique tag isolates concurrent jobs.
    cached_df = rows.withColumn("_cache_tag", lit(uuid.uuid4().hex)).persist()
    try:
        yield cached_df.drop("_cache_tag")
    finally:
        cached_df.unpersist()
