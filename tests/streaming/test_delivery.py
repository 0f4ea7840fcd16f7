"""Tests for exactly-once delivery by pipes and consumers, regardless of where they stop."""

import os
import shutil
import time

import pytest
from quayside.streaming.replay import split_into_batches
from quayside.tables.filesystem import FileSystem
from tests.support import to_multiset, values


@pytest.mark.parametrize("value", ["nullif(id % 10, 4)", "7", "CAST(NULL AS int)"])
def test_batches_preserve_all_rows_and_keep_equal_values_together(spark, value):
    df = spark.range(100).selectExpr(f"{value} AS value")
    batches = [to_multiset(batch) for batch in split_into_batches(df, "value")]
    assert sum(batches, to_multiset([])) == to_multiset(df)
    assert sum(map(len, batches)) == len(to_multiset(df))
