"""Stream the rows appended to a table into a sink with exactly-once semantics."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.streaming.derived import DerivedTable
from quayside.streaming.queries import start_query
from quayside.streaming.sinks import AppendSink
from quayside.tables.keyed_table import KeyedTable
from quayside.tables.table import Positions, Table
from quayside.tables.workspace import freeing_scratch

_log = logging.getLogger(__name__)


class SourceReplacedError(Exception):
    """Consumed rows were removed from the source. The sink cannot retract them; rebuild it."""


class Sink(Protocol):
    """Incrementally updates ``table`` from batches of new rows."""

    table: Table | KeyedTable

    def apply(self, rows: DataFrame, positions: Positions) -> None:
        """Apply ``rows`` and commit the new ``positions`` in a single write."""


@dataclass(frozen=True)
class Consumer:
    """Incrementally loads unprocessed rows from ``source`` into ``sink``.

    The stream tracks the source's versions rather than its data files, so each micro-batch holds
    up to ``writes_per_batch`` complete commits, in order. The position (source offset) is committed
    together with the output, so it advances only after a successful write and replaying a batch is
    a no-op. Consumers of the same source are independent. The ``downstream`` tables are refreshed
    after every batch.

    If consumed rows are later overwritten or deleted, :class:`AppendSink` recomputes its rows. Any
    other sink fails the stream with :class:`SourceReplacedError`.
    """

    source: Table
    sink: Sink
    _: KW_ONLY
    downstream: Sequence[DerivedTable] = ()
    writes_per_batch: int = 1_000

    def position(self) -> int:
        """Return the last consumed source version."""
        return self.sink.table.positions().get(self.source.name, 0)

    def has_data(self) -> bool:
        return self.source.version().number > self.position()

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the streaming query in the background, polling at ``trigger_interval`` if set."""
        versions_df = self.source.version_stream(self.writes_per_batch)
        checkpoint_path = f"{self.sink.table.path}/consumer/{self.source.name}"
        return start_query(
            versions_df, self._consume, checkpoint_path, trigger_interval
        )

    def run(self) -> int:
        """Consume new commits and return the position. No query is started if there are none."""
        if self.has_data():
            self.start().awaitTermination()
        # A previous run may have stopped after the sink write but before the downstream refresh.
        self._refresh_downstream()
        return self.position()

    def _consume(self, versions_df: DataFrame) -> None:
        latest_version = max(
            (version.number for version in versions_df.collect()), default=0
        )
        if (position := self.position()) < latest_version:
            with freeing_scratch():
                self._advance(position, latest_version)
            _log.info(
                "%s has consumed %s up to %d",
                self.sink.table.name,
                self.source.name,
                latest_version,
            )
        self._refresh_downstream()

    def _advance(self, position: int, latest_version: int) -> None:
        consumed_folders, current_folders = (
            self.source.version(number).folders for number in (position, latest_version)
        )
        if set(consumed_folders) <= set(current_folders):
            new_rows_df = self.source.read_new_since(position, latest_version)
            self.sink.apply(new_rows_df, {self.source.name: latest_version})
        elif isinstance(self.sink, AppendSink):
            self.sink.rederive(self.source, position, latest_version)
        else:
            raise SourceReplacedError(
                f"{self.source.name} lost rows that {self.sink.table.name} reflects"
            )

    def _refresh_downstream(self) -> None:
        if self.sink.table.exists():
            for table in self.downstream:
                table.refresh()


def run_concurrently(consumers: Iterable[Consumer]) -> None:
    """Run consumers that have new data concurrently and wait until all have caught up."""
    for query in [consumer.start() for consumer in consumers if consumer.has_data()]:
        query.awaitTermination()
