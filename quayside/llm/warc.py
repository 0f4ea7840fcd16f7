"""Reads and writes web archives (WARC) as DataFrames of payload chunks.

A payload is represented as rows keyed by record_id and chunk_no, and is compressed, decompressed
and hashed one chunk at a time. Neither the writer nor the reader buffers a whole record, regardless
of its size.

Tasks stream files through ``pyarrow.fs`` because Spark has no raw byte writer and can only read
binary files in full. ``pyarrow.fs`` takes its credentials from the executor environment.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    format_string,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.warc_format import read_records, write_record
from quayside.operators.grouping import aggregate_by_key
from quayside.operators.skew import skew_join
from quayside.sources.raw_files import resolve_uri, open_input_stream
from quayside.tables.filesystem import FileSystem, escape_glob
from quayside.tables.workspace import materialize

CHUNK_BYTES = 64 * 1024
CHUNK_SCHEMA = """archive string, record_id string, chunk_no bigint, data binary,
    bytes_so_far bigint, digest_so_far string, is_last boolean, headers map<string, string>,
    http_header binary"""

# Standard WARC profile for a revisit record whose payload digest matches the original's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROW_BATCH_SIZE = 256


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (page_id, url, html) and list the new archives.

    Identical payloads of at least ``min_revisit_bytes`` bytes are deduplicated: the lowest page_id
    becomes the response record and the rest become revisit records that refer to it. Null html is
    written as an empty payload and a null url as ``about:blank``. Duplicate rows produce one record.
    """
    payloads = pages.select(
        "page_id",
        "url",
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
        _record_id(lit(captured_at.isoformat()), "page_id", "url", xxhash64("html")),
    )
    metadata_df = payloads.select(
        "page_id",
        "url",
        "record_id",
        length("payload").alias("size"),
        sha2("payload", 256).alias("digest"),
    )
    metadata_df = materialize(metadata_df, "payload-digests")
    original = F.min(struct("page_id", "record_id", "url")).alias("original")
    originals = aggregate_by_key(
        metadata_df.where(col("size") >= min_revisit_bytes), ["digest"], original
    )

    is_revisit = col("original.record_id") != col("record_id")
    warc_date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _uri(col("url")),
        "WARC-Page-ID": col("page_id").cast("string"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, _uri(col("original.url"))),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    records = skew_join(metadata_df, originals, "digest", how="left").select(
        "record_id",
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        format_string(_HTTP_HEADER, "size").cast("binary").alias("http_header"),
        when(is_revisit, 0).otherwise(col("size")).alias("payload_bytes"),
    )
    return write_archives(records, chunk_payloads(payloads, chunk_bytes), folder)


def chunk_payloads(payloads: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split (record_id, payload) rows into (record_id, chunk_no, data) rows."""
    last_chunk_no = expr(f"greatest(length(payload) - 1, 0) DIV {chunk_bytes}")
    exploded_df = payloads.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    )
    data = col("payload").substr(col("chunk_no") * chunk_bytes + 1, lit(chunk_bytes))
    return exploded_df.select("record_id", "chunk_no", data.alias("data"))


def write_archives(
    records: DataFrame,
    chunks: DataFrame,
    folder: str,
    archive_bytes: int = 10**9,
    level: int = 3,
) -> DataFrame:
    """Write ``.warc.gz`` files to a new folder and return each file's name, record count and size.

    ``records`` has record_id, headers, http_header and payload_bytes, and ``chunks`` has record_id,
    chunk_no and data. Chunks are skipped if their record is missing or has no payload. The writer
    rolls over to a new archive after the record that reaches ``archive_bytes``. Each archive is
    renamed to its final name only when complete. Task retries are idempotent: they write the same
    archives under the same names.
    """
    fs = FileSystem(records.sparkSession, folder)
    if fs.count(folder):
        raise FileExistsError(folder)
    fs.make_folder(folder)
    combined_df = records.select(
        "record_id", "headers", "http_header", "payload_bytes"
    ).unionByName(
        chunks.select("record_id", "chunk_no", "data"), allowMissingColumns=True
    )
    sorted_df = combined_df.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    write_partition = partial(
        _write_partition,
        folder=fs.uri(folder),
        archive_bytes=archive_bytes,
        level=level,
    )
    manifest_df = sorted_df.mapInArrow(
        write_partition, "archive string, records bigint, bytes bigint"
    )
    return materialize(manifest_df, "archives")


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into a chunk table (``CHUNK_SCHEMA``).

    Each chunk has the payload's cumulative length and SHA-256. The last chunk of a record also has
    the headers.
    """
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    files_df = spark.read.load(
        escape_glob(folder),
        "binaryFile",
        pathGlobFilter="*.warc{,.gz}",
        recursiveFileLookup=True,
    )
    read_partition = partial(
        _read, chunk_bytes=chunk_bytes, schema=to_arrow_schema(schema)
    )
    return files_df.select("path").mapInArrow(read_partition, schema)


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Index the responses and revisits in a chunk table, resolving revisits to their original payload.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to (a page_id), url and
    archive. For a revisit whose response is missing from ``chunks``, payload_bytes, payload_digest
    and refers_to are null.
    """
    records = chunks.where("is_last").selectExpr(
        "try_cast(headers['warc-page-id'] AS bigint) AS page_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-refers-to'] AS original_id",
        "headers['warc-target-uri'] AS url",
        "bytes_so_far AS payload_bytes",
        "digest_so_far AS payload_digest",
        "record_id",
        "archive",
    )
    records = materialize(
        records.where("record_type IN ('response', 'revisit')"), "records"
    )
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS original_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = skew_join(revisits, originals, "original_id", how="left")
    return resolved_revisits.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "archive",
    )


def _record_id(*parts: Column | str) -> Column:
    """Return a name-based (version 3) UUID, so a row's id is deterministic across recomputations."""
    digest = md5(to_json(struct(*parts)))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>").alias(
        "record_id"
    )


def _uri(url: Column) -> Column:
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(quote(char)))
    return coalesce(url, lit("about:blank"))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    task_context = TaskContext.get()
    fs, folder = resolve_uri(folder)
    sub_batches = (
        sub_batch
        for batch in batches
        for sub_batch in pa.table(batch).to_batches(_ROW_BATCH_SIZE)
    )
    records = _group_records(
        row for sub_batch in sub_batches for row in sub_batch.to_pylist()
    )
    for file_idx, first_record in enumerate(records):
        name = f"{task_context.partitionId():06d}-{file_idx:03d}.warc.gz"
        temp_path = f"{folder}/.{name}.{task_context.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            for record_count, record in enumerate(chain([first_record], records), 1):
                write_record(file, *record, level)
                if (size := file.tell()) >= archive_bytes:
                    break
        fs.move(temp_path, f"{folder}/{name}")
        yield pa.record_batch(
            {"archive": [name], "records": [record_count], "bytes": [size]}
        )


def _group_records(rows: Iterator[dict]) -> Iterator[tuple]:
    """Group sorted rows into records whose chunks are consumed lazily as they are written."""
    unique_rows = (
        next(duplicates)
        for _, duplicates in groupby(rows, itemgetter("record_id", "chunk_no"))
    )
    for _, record_rows in groupby(unique_rows, itemgetter("record_id")):
        first_row = next(record_rows)
        if first_row["chunk_no"] is None:
            chunks = (
                map(itemgetter("data"), record_rows)
                if first_row["payload_bytes"]
                else ()
            )
            yield dict(first_row["headers"]), first_row["http_header"], first_row[
                "payload_bytes"
            ], chunks


def _read(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for archive in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_input_stream(archive) as raw:
            file = (
                gzip.GzipFile(fileobj=raw)
                if archive.endswith(".gz")
                else io.BufferedReader(raw)
            )
            for chunks in batched(read_records(file, chunk_bytes), _ROW_BATCH_SIZE):
                yield pa.record_batch(
                    [[archive] * len(chunks), *zip(*chunks)], schema=schema
                )
