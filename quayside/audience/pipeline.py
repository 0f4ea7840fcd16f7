"""Daily job that incrementally loads topic files into a rolling memberships table."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.audience.memberships import memberships
from quayside.feeds.suppliers import TOPICS
from quayside.operators.retention import drop_expired_partitions
from quayside.sources.stage import Stage
from quayside.streaming.consumer import Consumer
from quayside.streaming.pipe import Pipe
from quayside.streaming.sinks import AppendSink
from quayside.tables.filesystem import DeleteCallback
from quayside.tables.table import Table

RETENTION_DAYS = 7

_log = logging.getLogger(__name__)


class MembershipPipeline:
    """Maintains the date-partitioned ``raw_topics`` and ``memberships`` tables in ``warehouse``.

    Each step commits its output and its checkpoint atomically, so the job can be interrupted at
    any point and safely rerun. Its cost scales with the new signals rather than the full history.
    """

    def __init__(self, spark: SparkSession, warehouse: str, id_map: DataFrame):
        self.raw = Table(spark, f"{warehouse}/raw_topics", partition_by="event_date")
        self.members = Table(
            spark, f"{warehouse}/memberships", partition_by="event_date"
        )
        self._id_map = id_map
        self._consumer = Consumer(self.raw, AppendSink(self.members, self._derive))

    def run(
        self,
        stage: Stage,
        today: date,
        retention_days: int = RETENTION_DAYS,
        remove: DeleteCallback | None = None,
    ) -> None:
        """Ingest new files, append their memberships and expire old ones. Raw rows are kept."""
        self.ingest(stage)
        self.extend()
        self.expire(today, retention_days, remove)

    def ingest(self, stage: Stage) -> None:
        """Append new topic files to the raw table."""
        Pipe(stage, TOPICS.folder, TOPICS.loader(self.raw)).run()

    def add_signals(self, topics: DataFrame) -> None:
        """Append signals directly from a DataFrame, such as history migrated from elsewhere."""
        self.raw.append(topics.select("email_hash", "topic", "event_date"))

    def extend(self) -> None:
        """Append memberships for any raw rows that have not been consumed yet."""
        self._consumer.run()

    def rebuild(self) -> None:
        """Recompute all memberships from the raw table, for example after an ID map update."""
        version = self.raw.version().number
        members_df = self._derive(self.raw.read(version))
        self.members.replace(members_df, positions={self.raw.name: version})

    def expire(
        self,
        today: date,
        retention_days: int = RETENTION_DAYS,
        remove: DeleteCallback | None = None,
    ) -> list[date]:
        """Drop membership partitions older than the retention period and return their dates."""
        return drop_expired_partitions(self.members, today, retention_days, remove)

    def backfill(self, stage: Stage, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days`` in both tables from the currently staged files.

        Only those days' files are read, and a day without records ends up empty. The files are
        marked as loaded, so a later :meth:`ingest` skips them.
        """
        files = TOPICS.files(stage, days=days)
        TOPICS.loader(self.raw).load(stage, files, replace=days)
        self.extend()
        _log.info("replaced %d days from %d files", len(days), len(files))

    def _derive(self, topics: DataFrame) -> DataFrame:
        return range_partition_memberships(memberships(topics, self._id_map))


def range_partition_memberships(members: DataFrame) -> DataFrame:
    """Range-partition and sort so each task writes few days and each segment spans few files.

    person_id is in the sort key only so that a very large segment can span multiple partitions.
    """
    sort_columns = ("event_date", "segment", "person_id")
    return members.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
