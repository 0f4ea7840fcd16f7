"""Replay stored rows as a stream to populate the tables that consumers maintain."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from quayside.streaming.consumer import Consumer, Sink
from quayside.streaming.derived import DerivedTable
from quayside.tables.table import Table


def split_into_batches(df: DataFrame, by: str, num_batches: int = 3) -> list[DataFrame]:
    """Split rows into ascending, roughly equal-sized ranges of a numeric or time column.

    Rows with the same value stay in the same batch, and nulls go in the first batch.
    """
    if num_batches < 2:
        return [df]
    fractions = [i / num_batches for i in range(1, num_batches)]
    (quantiles,) = df.agg(
        percentile_approx(by, fractions, 100).cast("array<string>")
    ).first()
    if not quantiles:
        return [df]
    value = col(by)
    bounds = [
        lit(quantile).cast(df.schema[by].dataType)
        for quantile in dict.fromkeys(quantiles)
    ]
    return [
        df.where(value.isNull() | (value <= bounds[0])),
        *(df.where((value > low) & (value <= high)) for low, high in pairwise(bounds)),
        df.where(value > bounds[-1]),
    ]


def replay(
    batches: Iterable[DataFrame],
    source: Table,
    sink: Sink,
    downstream: Sequence[DerivedTable] = (),
) -> int:
    """Append the batches to ``source``, stream them to ``sink`` and return the sink's position."""
    for batch in batches:
        source.append(batch)
    return Consumer(source, sink, downstream=downstream, writes_per_batch=1).run()
