"""Continuous file ingestion from a folder, loading each path exactly once."""

from __future__ import annotations

from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.loading.loader import Loader
from quayside.sources.stage import Stage
from quayside.streaming.queries import start_query
from quayside.tables.filesystem import DeleteCallback
from quayside.tables.workspace import freeing_scratch


@dataclass(frozen=True)
class Pipe:
    """Ingests new files under a stage's ``folder`` using ``loader``.

    The stream contains only file names. Executors read the files through the bulk loader, so a pipe
    produces the same line numbers, rejected records and load history. The history also prevents
    duplicate loads after a micro-batch replay or checkpoint loss. Files that Spark's file stream
    does not report are loaded at startup and with every batch.
    """

    stage: Stage
    folder: str
    loader: Loader
    _: KW_ONLY
    files_per_batch: int = 10_000
    purge: DeleteCallback | None = None

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start loading in the background, polling at ``trigger_interval`` if given."""
        with freeing_scratch():
            if not (missed_files := self.stage.stragglers(self.folder)).isEmpty():
                self.loader.load(self.stage, missed_files, purge=self.purge)
        file_stream = self.stage.arrivals(self.folder, self.files_per_batch)
        return start_query(
            file_stream, self._load, f"{self.loader.target.path}/pipe", trigger_interval
        )

    def run(self) -> None:
        """Load all available files, creating the target table even if there are none."""
        self.start().awaitTermination()
        self.loader.create_target(self.stage)

    def _load(self, listing: DataFrame) -> None:
        with freeing_scratch():
            candidate_files = self.stage.stragglers(self.folder).unionByName(listing)
            self.loader.load(self.stage, candidate_files, purge=self.purge)
