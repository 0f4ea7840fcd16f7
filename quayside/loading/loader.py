"""Load staged files into a target table."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass
from enum import StrEnum
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from quayside.frames import broadcast_if_small, cached, create_local_df
from quayside.functions.times import utc_now
from quayside.loading.layout import (
    ERROR,
    IS_RECORD,
    LINE,
    Layout,
    extract_rejects,
    mask_header_lines,
)
from quayside.loading.log import LoadLog
from quayside.sources.formats import FileFormat
from quayside.sources.stage import FileSizes, Stage, collect_files
from quayside.tables.filesystem import DeleteCallback
from quayside.tables.table import Table
from quayside.tables.workspace import freeing_scratch

LOADED = "LOADED"
PARTIALLY_LOADED = "PARTIALLY_LOADED"
LOAD_FAILED = "LOAD_FAILED"

# Load input: explicit files, a listing DataFrame, or None for the whole stage. A listing is
# anti-joined with the load history on the cluster, so only pending files are collected.
CandidateFiles = FileSizes | DataFrame | None


class OnError(StrEnum):
    """How to handle an invalid record: abort the load, skip its file, or skip only the record."""

    ABORT_STATEMENT = "ABORT_STATEMENT"
    SKIP_FILE = "SKIP_FILE"
    CONTINUE = "CONTINUE"


class LoadAborted(Exception):
    """Raised when an invalid record aborts a load or preview. The target table is unchanged."""


@dataclass(frozen=True)
class LoadResult:
    """The files that a load read, out of the candidates in the ``offered`` listing."""

    load_id: str
    files: FileSizes
    offered: DataFrame

    @property
    def skipped(self) -> list[str]:
        """Collect the paths that were skipped because they were already loaded."""
        return [path for path in collect_files(self.offered) if path not in self.files]


@dataclass(frozen=True)
class Loader:
    """Incrementally appends records from staged files to ``target``, loading each file once.

    Files are identified by path. With ``match_content`` they are identified by path and checksum,
    so modified files are reloaded. ``keep_raw`` also stores the raw records.
    """

    target: Table
    file_format: FileFormat
    layout: Layout
    on_error: OnError = OnError.ABORT_STATEMENT
    _: KW_ONLY
    match_content: bool = False
    keep_raw: bool = False

    @cached_property
    def log(self) -> LoadLog:
        return LoadLog(self.target)

    def create_target(self, stage: Stage) -> None:
        """Create the empty target table and its audit tables if they do not exist."""
        if not (self.target.exists() and self.log.exists()):
            self.load(stage, {})

    def load(
        self,
        stage: Stage,
        files: CandidateFiles = None,
        *,
        force: bool = False,
        replace: bool | Collection[object] = False,
        purge: DeleteCallback | None = None,
        load_id: str | None = None,
        **format_options,
    ) -> LoadResult:
        """Load the new files in ``files``, which defaults to the whole stage.

        Args:
            force: Reload previously loaded files, even if this creates duplicate rows.
            replace: Atomically overwrite the whole table (``True``) or the listed partitions
                with these files.
            purge: Called after the load with the full path of each file that had no errors.
            load_id: An idempotency key. Rerunning a completed load with the same id is a no-op.
            format_options: File format overrides for this call.
        """
        listing = _to_listing(stage, files)
        load_id = load_id or uuid.uuid4().hex
        if self.target.has_batch(load_id):
            return LoadResult(load_id, {}, listing)
        pending, checksums = self._choose(
            stage, listing, skip_known=not (force or replace)
        )
        if pending or replace or not (self.target.exists() and self.log.exists()):
            with freeing_scratch(), self._read_once(
                stage, pending, format_options
            ) as parsed_df:
                self._store(parsed_df, checksums, load_id, replace)
        if purge is not None:
            loaded_files = self.report(load_id).where(col("status") == LOADED)
            for row in loaded_files.select("file_path").toLocalIterator():
                purge(f"{stage.root}/{row.file_path}")
        return LoadResult(load_id, pending, listing)

    def report(self, load_id: str) -> DataFrame:
        """Return the history rows for the given load."""
        return self.log.history().where(col("load_id") == load_id)

    def validate(
        self,
        stage: Stage,
        files: CandidateFiles = None,
        *,
        include_partially_loaded: bool = False,
        **format_options,
    ) -> DataFrame:
        """Return the records that a load would reject, without writing anything."""
        pending = self._pending(stage, files, include_partially_loaded)
        parsed_df = self._check(stage, pending, format_options)
        return extract_rejects(parsed_df)

    def preview(
        self, stage: Stage, rows: int, files: CandidateFiles = None, **format_options
    ) -> DataFrame:
        """Return the first records as table rows, or raise if any is invalid. Writes nothing."""
        parsed_df = self._check(stage, self._pending(stage, files), format_options)
        preview_df = (
            parsed_df.where(IS_RECORD).orderBy("file_path", "line_no").limit(rows)
        )
        if first_error := _describe_first_error(preview_df):
            raise LoadAborted(first_error)
        return self.layout.good_rows(preview_df)

    def _pending(
        self, stage: Stage, files: CandidateFiles, include_partial: bool = False
    ) -> FileSizes:
        return self._choose(stage, _to_listing(stage, files), True, include_partial)[0]

    def _choose(
        self,
        stage: Stage,
        listing: DataFrame,
        skip_known: bool,
        include_partial: bool = False,
    ) -> tuple[FileSizes, dict[str, str | None]]:
        """Return the files to read and their checksums (None unless ``match_content`` is set)."""
        if self.match_content:
            candidates = stage.with_checksums(listing)
            join_keys = ["file_path", "md5"]
        else:
            candidates = listing.withColumn("md5", lit(None))
            join_keys = ["file_path"]
        if skip_known and self.log.exists():
            # Files that were skipped or aborted by the error policy are retried.
            is_done = col("status") == LOADED
            if not include_partial:
                is_done = is_done | (col("on_error") == OnError.CONTINUE.value)
            candidates = candidates.join(
                self.log.history().where(is_done), join_keys, "left_anti"
            )
        pending = sorted(candidates.select("file_path", "size", "md5").collect())
        return {path: size for path, size, _ in pending}, {
            path: md5 for path, _, md5 in pending
        }

    def _as_frame(self, checksums: dict[str, str | None]) -> DataFrame:
        return create_local_df(
            self.target.spark, checksums.items(), "file_path string, md5 string"
        )

    def _check(self, stage: Stage, files: FileSizes, format_options: dict) -> DataFrame:
        file_format = self.file_format.with_options(**format_options)
        parsed_df = self.layout.check(file_format.lines(stage, files), file_format)
        return mask_header_lines(parsed_df, file_format)

    @contextmanager
    def _read_once(
        self, stage: Stage, files: FileSizes, format_options: dict
    ) -> Iterator[DataFrame]:
        """Cache the parsed lines for all writes of a load, deriving line numbers from the cache."""
        file_format = self.file_format.with_options(**format_options)
        raw_line = when(lit(self.keep_raw) | col(ERROR).isNotNull(), col(LINE))
        if file_format.joins_lines:
            with cached(
                self._check(stage, files, format_options).withColumn(LINE, raw_line)
            ) as df:
                yield df
            return
        parsed_df = self.layout.check(
            stage.scan(files, file_format.line_end), file_format
        )
        with cached(parsed_df.withColumn(LINE, raw_line)) as df, cached(
            stage.splits(df)
        ) as splits:
            yield mask_header_lines(stage.numbered(df, splits, files), file_format)

    def _store(
        self,
        parsed_df: DataFrame,
        checksums: dict[str, str | None],
        load_id: str,
        replace: bool | Collection[object],
    ) -> None:
        now = utc_now()
        first_error = (
            _describe_first_error(parsed_df)
            if self.on_error == OnError.ABORT_STATEMENT
            else None
        )
        report = self._file_report(
            parsed_df, checksums, aborted=first_error is not None
        )
        rejects = extract_rejects(parsed_df)
        if first_error:
            self.log.record(load_id, now, report, rejects, aborted=True)
            raise LoadAborted(first_error)
        raw_df = parsed_df.where(IS_RECORD).selectExpr(
            "file_path", "line_no", f"{LINE} AS record"
        )
        self.log.record(
            load_id, now, report, rejects, raw_df if self.keep_raw else None
        )
        accepted_df = parsed_df
        if self.on_error == OnError.SKIP_FILE:
            bad_files = broadcast_if_small(
                rejects.select("file_path").distinct(), len(checksums)
            )
            accepted_df = parsed_df.join(bad_files, "file_path", "left_anti")
        valid_df = self.layout.good_rows(accepted_df)
        if replace is True:
            self.target.replace(valid_df, batch=load_id)
        elif replace:
            self.target.replace_partitions(replace, valid_df, batch=load_id)
        else:
            self.target.append(valid_df, batch=load_id)

    def _file_report(
        self, parsed_df: DataFrame, checksums: dict[str, str | None], aborted: bool
    ) -> DataFrame:
        # Union with the file list so that empty files also get a report row.
        lines = parsed_df.select("file_path", "line_no", IS_RECORD, ERROR).unionByName(
            self._as_frame(checksums), allowMissingColumns=True
        )
        parsed_count = count_if(col(IS_RECORD))
        error_count = count(ERROR)
        is_skipped = (
            lit(aborted) if self.on_error != OnError.SKIP_FILE else error_count > 0
        )
        loaded_count = when(is_skipped, 0).otherwise(parsed_count - error_count)
        status = (
            when(is_skipped | ((error_count > 0) & (loaded_count == 0)), LOAD_FAILED)
            .when(error_count > 0, PARTIALLY_LOADED)
            .otherwise(LOADED)
        )
        return lines.groupBy("file_path").agg(
            lit(self.on_error.value).alias("on_error"),
            parsed_count.alias("rows_parsed"),
            error_count.alias("errors_seen"),
            expr(f"min(line_no) FILTER (WHERE {ERROR} IS NOT NULL)").alias(
                "first_error_line"
            ),
            loaded_count.alias("rows_loaded"),
            status.alias("status"),
            (F.max("md5") if self.match_content else lit(None).cast("string")).alias(
                "md5"
            ),
        )


def _to_listing(stage: Stage, files: CandidateFiles) -> DataFrame:
    if isinstance(files, Mapping):
        return create_local_df(
            stage.spark, files.items(), "file_path string, size bigint"
        )
    return (stage.listing() if files is None else files).select("file_path", "size")


def _describe_first_error(parsed_df: DataFrame) -> str | None:
    reject = extract_rejects(parsed_df).orderBy("file_path", "line_no").first()
    if reject is None:
        return None
    column_suffix = f", column {reject.column_name}" if reject.column_name else ""
    return f"{reject.file_path}, line {reject.line_no}{column_suffix}: {reject.message}"
