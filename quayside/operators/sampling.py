"""Deterministic row-level and partition-level sampling.

``DataFrame.sample`` samples per partition, so its result depends on cluster size. These functions
hash the stored data instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from quayside.frames import create_local_df
from quayside.functions.fingerprint import fingerprint
from quayside.tables.table import Table

_SAMPLE_HASH_BITS = 53


def build_sample_predicate(
    percent: float, seed: int, *key_columns: Column | str
) -> Column:
    """Return a deterministic predicate that selects each key with ``percent`` probability."""
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, not {percent}")
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), *key_columns), 64 - _SAMPLE_HASH_BITS
    )
    return sample_hash < int(percent / 100 * 2**_SAMPLE_HASH_BITS)


def sample_rows(scan_df: DataFrame, percent: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet scan independently, including exact duplicates."""
    predicate = build_sample_predicate(
        percent, seed, "_metadata.file_name", "_metadata.row_index", *scan_df.columns
    )
    return scan_df.where(predicate)


def sample_by_row_hash(df: DataFrame, percent: float, seed: int) -> DataFrame:
    """Sample any DataFrame, such as a join, by row hash. Duplicates are kept or dropped together."""
    return df.where(build_sample_predicate(percent, seed, fingerprint(df.columns)))


def sample_partitions(table: Table, percent: float, seed: int) -> DataFrame:
    """Sample whole partitions regardless of size, skipping file listing for the rest."""
    partitions_df = create_local_df(
        table.spark, zip([*table.partitions(), None]), "block string"
    )
    sampled_partitions = partitions_df.where(
        build_sample_predicate(percent, seed, "block")
    ).collect()
    return table.read_partitions(row.block for row in sampled_partitions)
