"""Start the Structured Streaming query for a continuous job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_query(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch; a batch may be redelivered after a failure.

    The query polls at ``trigger_interval``, such as ``"5 minutes"``. Without an interval, it
    processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
