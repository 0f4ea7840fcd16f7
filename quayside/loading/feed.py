"""Feed definitions for recurring deliveries of files that share a format and layout."""

from __future__ import annotations

from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.loading.layout import Layout
from quayside.loading.loader import Loader, LoadResult, OnError
from quayside.sources.formats import FileFormat
from quayside.sources.stage import FileSizes, Stage, collect_files
from quayside.tables.table import Table


@dataclass(frozen=True)
class Feed:
    """Files that land under a stage's ``folder``, in one ``dt=YYYYMMDD`` partition per delivery.

    Attributes:
        gzip: Whether the supplier compresses the files. Loads accept both gzipped and plain files.
        pattern: A regular expression matching the full path of the feed's files.
        keep_raw: Whether to store the raw records alongside the typed table.
    """

    folder: str
    file_format: FileFormat
    layout: Layout
    _: KW_ONLY
    gzip: bool = False
    pattern: str | None = None
    keep_raw: bool = False

    def listing(self, stage: Stage, **filters) -> DataFrame:
        """List the feed's files, passing ``filters`` to :meth:`Stage.listing`."""
        return stage.listing(self.folder, pattern=self.pattern, **filters)

    def files(self, stage: Stage, **filters) -> FileSizes:
        """Collect the files that :meth:`listing` returns for the same arguments."""
        return collect_files(self.listing(stage, **filters))

    def latest_files(self, stage: Stage) -> FileSizes:
        """Return the files of the latest delivery, or raise if there are no deliveries."""
        listing = self.listing(stage)
        (latest_date,) = listing.agg(F.max("delivered_on")).first()
        if latest_date is None:
            raise FileNotFoundError(f"no delivery below {stage.root}/{self.folder}")
        return collect_files(listing.where(col("delivered_on") == latest_date))

    def loader(
        self, target: Table, on_error: OnError = OnError.CONTINUE, **options
    ) -> Loader:
        return Loader(
            target,
            self.file_format,
            self.layout,
            on_error,
            keep_raw=self.keep_raw,
            **options,
        )

    def load(self, stage: Stage, target: Table, **options) -> LoadResult:
        """Append new files, quarantining invalid records. See :meth:`Loader.load`."""
        return self.loader(target).load(stage, self.listing(stage), **options)

    def reload_latest(self, stage: Stage, target: Table) -> LoadResult:
        """Overwrite the table with the latest delivery, without reading older files."""
        return self.loader(target).load(stage, self.latest_files(stage), replace=True)
