"""Checksum and copy files by streaming their raw bytes on the executors.

Spark's binary file source loads each file into a single value and skips certain file names. To
support any size and name, files are opened through ``pyarrow.fs`` instead, using the credentials
in the executors' environment.
"""

from __future__ import annotations

import hashlib
import shutil
import sys
from collections.abc import Callable, Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from quayside.frames import create_local_df
from quayside.session import get_shuffle_partitions

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 8 * 1024 * 1024


def resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the file system and path for a Hadoop-style URI that is not percent-encoded."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe="/:@")
    )


def open_input_stream(uri: str) -> pa.NativeFile:
    fs, path = resolve_uri(uri)
    return fs.open_input_stream(path, compression=None)


def add_file_checksums(listing_df: DataFrame, root_uri: str) -> DataFrame:
    """Add an ``md5`` column to a listing whose file_path is relative to ``root_uri``."""

    def compute_md5(path: str) -> str:
        digest = hashlib.md5(usedforsecurity=False)
        with open_input_stream(f"{root_uri}/{path}") as stream:
            while chunk := stream.read(_BUFFER_BYTES):
                digest.update(chunk)
        return digest.hexdigest()

    return _map_files(listing_df, compute_md5, "md5")


def copy_files(spark: SparkSession, destinations: Mapping[str, str]) -> None:
    """Copy each source URI to its destination. Destination folders must already exist."""

    def copy_file(source_uri: str) -> str:
        fs, path = resolve_uri(destinations[source_uri])
        with open_input_stream(source_uri) as reader, fs.open_output_stream(
            path, None
        ) as writer:
            shutil.copyfileobj(reader, writer, _BUFFER_BYTES)
        return path

    sources_df = create_local_df(spark, zip(destinations), "file_path string")
    _map_files(sources_df, copy_file, "copy").write.save(
        format="noop", mode="overwrite"
    )


def _map_files(
    listing_df: DataFrame, func: Callable[[str], str], output_col: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [func(path) for path in batch["file_path"].to_pylist()]
            yield batch.append_column(output_col, pa.array(results, pa.string()))

    repartitioned_df = listing_df.repartition(
        get_shuffle_partitions(listing_df.sparkSession), "file_path"
    )
    schema = StructType([*listing_df.schema, StructField(output_col, StringType())])
    return repartitioned_df.mapInArrow(process_batches, schema)
