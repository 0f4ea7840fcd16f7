"""Row-level equality checks between DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


class CheckFailed(Exception):
    """Raised when a data quality check fails."""


def diff_rows(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the two DataFrames, using a single shuffle.

    ``surplus`` is positive for extra rows in ``actual_df`` and negative for missing ones.
    """
    signed_df = actual_df.withColumn("surplus", lit(1)).unionByName(
        expected_df.withColumn("surplus", lit(-1))
    )
    net_counts_df = signed_df.groupBy(*expected_df.columns).agg(
        F.sum("surplus").alias("surplus")
    )
    return net_counts_df.where("surplus != 0")


def assert_same_rows(expected_df: DataFrame, actual_df: DataFrame, label: str) -> None:
    """Raise :class:`CheckFailed` unless both DataFrames have the same rows, including duplicates."""
    mismatch_count = diff_rows(expected_df, actual_df).count()
    if mismatch_count:
        raise CheckFailed(
            f"{label} differs from what was expected in {mismatch_count} distinct rows"
        )
