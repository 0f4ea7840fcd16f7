"""A stage is a landing folder whose files can be listed, filtered and read line by line."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Collection, Iterator, Mapping
from datetime import date
from itertools import batched, chain
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    exists,
    expr,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    timestamp_millis,
    url_decode,
)

from quayside.frames import broadcast_if_small, create_local_df
from quayside.functions.paths import delivery_day, file_name
from quayside.functions.text import is_full_match
from quayside.session import get_size_setting_bytes
from quayside.sources.raw_files import copy_files, add_file_checksums
from quayside.tables.filesystem import FileEntry, FileSystem, escape_glob
from quayside.tables.workspace import Workspace, new_scratch_path

# Selected files in a stage, as a mapping from stage-relative path to size in bytes.
FileSizes = Mapping[str, int]

# Matches marker files and files that are still being written.
INCOMPLETE_FILE_PATTERN = r"_SUCCESS|_temporary|.*\.(?:_COPYING_|uploading)"

# Pass as ``line_end`` to read each file as a single multiline document.
WHOLE_FILE_SEPARATOR = ""

# The file stream tracks seen paths for this long and ignores older files.
_MAX_FILE_AGE_DAYS = 7
# Spark's readers silently skip or fail on these paths.
_SPECIAL_PATH_PATTERN = r"(?:^|/)[_.]|:|\._COPYING_$"
_LISTED_AT_ONCE = 200_000
_ENTRY_SCHEMA = "path string, length bigint, millis bigint"
_SPLIT_KEY_COLUMNS = ["_uri", "_split_start"]
_SCAN_SCHEMA = "_uri string, _split_start bigint, _serial bigint, line string"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def collect_files(listing_df: DataFrame) -> dict[str, int]:
    """Collect a listing into a path-to-size mapping for Spark's readers, without reading files."""
    return dict(sorted(listing_df.select("file_path", "size").collect()))


class Stage:
    """The files under ``root``, including empty ones. All paths are relative to ``root``.

    Files and folders are excluded only if their name fully matches the ``ignored`` regex.
    """

    def __init__(
        self, spark: SparkSession, root: str, ignored: str = INCOMPLETE_FILE_PATTERN
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ignored = ignored
        self._fs = FileSystem(spark, self.root)

    def listing(
        self,
        prefix: str = "",
        *,
        names: Collection[str] | None = None,
        pattern: str | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """List files without opening them.

        Files can be filtered by path ``prefix``, an explicit list of paths, a regex that must match
        the full path, and the date of their ``dt=YYYYMMDD`` partition. The result has the columns
        file_path, file_name, delivered_on, size and modified_at.
        """
        folder = prefix[: prefix.rfind("/") + 1]

        def should_include(path: str) -> bool:
            is_ignored = re.fullmatch(self.ignored, posixpath.basename(path))
            return (folder + path).startswith(prefix) and not is_ignored

        entries_df = self._as_table(
            self._fs.walk(f"{self.root}/{folder}", should_include)
        )
        listing_df = _select_file_metadata(
            entries_df, concat(lit(folder), "path"), timestamp_millis("millis")
        )
        if names is not None:
            listing_df = listing_df.where(col("file_path").isin(*names))
        if pattern is not None:
            listing_df = listing_df.where(is_full_match(col("file_path"), pattern))
        if days is not None:
            listing_df = listing_df.where(col("delivered_on").isin(*days))
        return listing_df

    def files(self, prefix: str = "", **filters) -> dict[str, int]:
        """Return the result of :meth:`listing` as a path-to-size mapping."""
        return collect_files(self.listing(prefix, **filters))

    def deliveries(self, prefix: str = "", **filters) -> dict[date, dict[str, int]]:
        """Return files grouped by ``dt=`` partition, in ascending date order."""
        dated_files_df = (
            self.listing(prefix, **filters)
            .select("delivered_on", "file_path", "size")
            .dropna()
        )
        files_by_day: dict[date, dict[str, int]] = {}
        for day, path, size in sorted(dated_files_df.collect()):
            files_by_day.setdefault(day, {})[path] = size
        return files_by_day

    def arrivals(self, folder: str = "", files_per_batch: int = 10_000) -> DataFrame:
        """Return a streaming listing of a subfolder. See :meth:`stragglers` for files it may miss."""
        source_path = f"{self.root}/{folder}"
        self._fs.make_folder(source_path)
        stream_df = (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .options(recursiveFileLookup=True, maxFileAge=f"{_MAX_FILE_AGE_DAYS}d")
            .option("maxFilesPerTrigger", files_per_batch)
            .load(escape_glob(source_path))
        )
        listing_df = _select_file_metadata(
            stream_df, self._relative(col("path")), col("modificationTime")
        )
        path_parts = split("file_path", "/")
        return listing_df.where(
            ~exists(path_parts, lambda name: is_full_match(name, self.ignored))
        )

    def stragglers(self, folder: str = "") -> DataFrame:
        """List files that Spark's file streams may skip: empty, old or with unsupported names."""
        is_old = expr(f"modified_at < now() - INTERVAL {_MAX_FILE_AGE_DAYS - 1} DAYS")
        is_skipped = (
            col("file_path").rlike(_SPECIAL_PATH_PATTERN) | (col("size") == 0) | is_old
        )
        return self.listing(posixpath.join(folder, "")).where(is_skipped)

    def with_checksums(self, listing_df: DataFrame) -> DataFrame:
        """Add an ``md5`` column with the checksum of each listed file's raw bytes."""
        return add_file_checksums(listing_df, self._fs.uri(self.root))

    def lines(self, files: FileSizes, line_end: str | None = None) -> DataFrame:
        """Read compressed or uncompressed files as file_path, line_no (1-based) and line.

        Large files are read in parallel splits without shuffling or persisting any lines. A first
        pass counts the lines per split, which gives the second pass each split's line offset.
        If ``line_end`` is not set, lines are terminated by LF, CR or CRLF.
        """
        self._pin_split_size()
        scan_df = self.scan(files, line_end)
        return self.numbered(scan_df, self.splits(scan_df), files)

    def scan(self, files: FileSizes, line_end: str | None = None) -> DataFrame:
        """Read each ``line`` along with its split position, held in ``_``-prefixed columns.

        Caching the result, or a DataFrame derived from it, allows line numbering in a single read.
        """
        special_paths = {
            path for path in files if re.search(_SPECIAL_PATH_PATTERN, path)
        }
        regular_paths = [
            f"{self.root}/{path}" for path in files if path not in special_paths
        ]
        scan_df = self._read(regular_paths, line_end)
        return (
            scan_df.union(self._read_copies(special_paths, line_end))
            if special_paths
            else scan_df
        )

    def splits(self, scan_df: DataFrame) -> DataFrame:
        """Return the file path and line number offset for each split of a :meth:`scan`."""
        cumulative_lines = F.sum(count("*")).over(
            Window.partitionBy("_uri").orderBy("_split_start")
        )
        decoded_uri = url_decode(replace("_uri", lit("+"), lit("%2B")))
        offsets_df = scan_df.groupBy(*_SPLIT_KEY_COLUMNS).agg(
            (cumulative_lines - F.max("_serial")).alias("_shift")
        )
        return offsets_df.withColumn("file_path", self._relative(decoded_uri))

    def numbered(
        self, scan_df: DataFrame, splits_df: DataFrame, files: FileSizes
    ) -> DataFrame:
        """Replace the split position columns of a :meth:`scan` with file_path and line_no."""
        data_columns = scan_df.drop(*_SPLIT_KEY_COLUMNS, "_serial").columns
        joined_df = scan_df.join(
            broadcast_if_small(splits_df, self._most_splits(files)), _SPLIT_KEY_COLUMNS
        )
        return joined_df.select(
            "file_path", expr("_serial + _shift AS line_no"), *data_columns
        )

    def _as_table(self, entries: Iterator[FileEntry]) -> DataFrame:
        """Build a DataFrame of entries, spilling large listings page by page to bound memory."""
        pages = batched(entries, _LISTED_AT_ONCE)
        first_page = next(pages, ())
        if len(first_page) < _LISTED_AT_ONCE:
            return create_local_df(self.spark, first_page, _ENTRY_SCHEMA)
        folder = new_scratch_path(self.spark, "listing")
        for page in chain([first_page], pages):
            create_local_df(self.spark, page, _ENTRY_SCHEMA).write.parquet(
                folder, mode="append"
            )
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(folder)

    def _read(self, paths: Collection[str], line_end: str | None) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], _SCAN_SCHEMA)
        text_df = self.spark.read.text(
            [escape_glob(path) for path in paths],
            wholetext=line_end == WHOLE_FILE_SEPARATOR,
            lineSep=line_end or None,
            recursiveFileLookup=True,
        )
        return text_df.selectExpr(
            "_metadata.file_path AS _uri",
            "_metadata.file_block_start AS _split_start",
            "monotonically_increasing_id() AS _serial",
            "value AS line",
        )

    def _read_copies(self, paths: Collection[str], line_end: str | None) -> DataFrame:
        """Read files via temporary copies with Spark-safe names, reporting the original URIs."""
        folder = Workspace(self.spark, "copies").root
        folder, root = FileSystem(self.spark, folder).uri(folder), self._fs.uri(
            self.root
        )
        source_uris = [f"{root}/{path}" for path in paths]
        # Preserve the file extension, which Spark uses to infer the compression codec.
        extensions = (re.search(r"(\.[a-z0-9]+)?$", path)[0] for path in paths)
        copy_uris = [
            f"{folder}/{index}{extension}" for index, extension in enumerate(extensions)
        ]
        copy_files(self.spark, dict(zip(source_uris, copy_uris)))
        file_index = substring_index(file_name(col("_uri")), ".", 1).cast("int")
        original_uri = get(
            lit([quote(uri, safe="/:") for uri in source_uris]), file_index
        )
        return self._read(copy_uris, line_end).withColumn("_uri", original_uri)

    def _pin_split_size(self) -> None:
        """Ensure both passes use the same splits; the default size varies with executor count."""
        config_key = "spark.sql.files.minPartitionNum"
        if self.spark.conf.get(config_key, None) is None:
            self.spark.conf.set(config_key, self.spark.sparkContext.defaultParallelism)

    def _most_splits(self, files: FileSizes) -> int:
        split_bytes = get_size_setting_bytes(
            self.spark, "spark.sql.files.maxPartitionBytes"
        )
        default_parallelism = str(self.spark.sparkContext.defaultParallelism)
        min_partitions = int(
            self.spark.conf.get("spark.sql.files.minPartitionNum", default_parallelism)
        )
        return len(files) + max(min_partitions, sum(files.values()) // split_bytes)

    def _relative(self, uri: Column) -> Column:
        absolute_path = regexp_replace(uri, "^[^/]*:(//[^/]*)?", "")
        root = self._fs.absolute(f"{self.root}/").rstrip("/") + "/"
        return substr(absolute_path, lit(len(root) + 1))


def _select_file_metadata(
    files_df: DataFrame, path: Column, modified_at: Column
) -> DataFrame:
    return files_df.select(
        path.alias("file_path"),
        file_name(path).alias("file_name"),
        delivery_day(path).alias("delivered_on"),
        col("length").alias("size"),
        modified_at.alias("modified_at"),
    )
