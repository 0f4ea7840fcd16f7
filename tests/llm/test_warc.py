"""Tests for WARC reading and writing, using synthetic pages and deliberately corrupted archives."""

import gzip
import hashlib
import io
import tracemalloc
import zlib
from datetime import UTC, datetime
from itertools import repeat

import pytest

from quayside.frames import create_local_df
from quayside.llm import warc
from quayside.llm.warc_format import read_records, write_record
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values

CAPTURED_AT = datetime(2024, 2, 29, 12, tzinfo=UTC)
RECORD_LIKE_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nX: a\r\n b\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def pages(spark, htmls):
    urls = [
        None,
        "https://pages.example/a b\r\nWARC-Type: revisit",
        "https://pages.example/é",
    ]
    rows = [(page_id, urls[page_id % 3], html) for page_id, html in enumerate(htmls)]
    df = create_local_df(spark, rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df).repartition(3)


def test_deduplicates_payloads_and_round_trips_all_pages(
    spark, tmp_path, like_a_cluster
):
    htmls = [
        *EDGE_CASE_TEXTS,
        RECORD_LIKE_PAYLOAD,
        *["é" * 50, "x" * 99] * 3,
        *[generate_text(1, 40)] * 30,
    ]
    pages_df = pages(spark, htmls)
    output_dir = str(tmp_path / "crawl [1] 100%")
    manifest_df = warc.archive_pages(
        pages_df.union(pages_df), output_dir, CAPTURED_AT, chunk_bytes=64
    )
    assert sum(row.records for row in manifest_df.collect()) == len(htmls)

    expected = []
    for page_id, html in enumerate(htmls):
        payload = (html or "").encode()
        first_page_id = htmls.index(html)
        type_and_ref = (
            ("revisit", first_page_id)
            if len(payload) >= 100 and first_page_id < page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    index = collect_sorted_by_id(
        warc.build_page_index(warc.read_chunks(spark, output_dir))
    )
    assert [row[:5] for row in index] == expected
    assert index[0].url == "about:blank"
    assert index[1].url.endswith("a%20b%0D%0AWARC-Type:%20revisit")


def test_reads_large_payload_as_chunks_with_running_digests(spark, tmp_path):
    payload = generate_text(2, 200_000).encode()
    warc.archive_pages(pages(spark, [payload.decode()]), str(tmp_path), CAPTURED_AT)
    chunks = (
        warc.read_chunks(spark, str(tmp_path), 100_000).orderBy("chunk_no").collect()
    )
    assert b"".join(chunk.data for chunk in chunks) == payload
    assert [chunk.is_last for chunk in chunks] == [False] * (
        len(payload) // 100_000
    ) + [True]
    for chunk in chunks:
        assert (
            chunk.digest_so_far
            == hashlib.sha256(payload[: chunk.bytes_so_far]).hexdigest()
        )

    (archive,) = tmp_path.iterdir()
    decompressor = zlib.decompressobj(wbits=31)
    warc_header, http_header, body = decompressor.decompress(
        archive.read_bytes()
    ).split(b"\r\n\r\n", 2)
    assert (
        decompressor.eof
        and not decompressor.unused_data
        and body == payload + b"\r\n\r\n"
    )
    assert (
        warc_header.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2024-02-29T12:00:00Z" in warc_header
    )
    assert warc_header.endswith(
        b"Content-Length: %d" % (len(http_header) + 4 + len(payload))
    )


def test_rolls_over_archives_and_rejects_non_empty_output_dir(spark, tmp_path):
    records_df = spark.range(5).selectExpr(
        "string(id) AS record_id",
        "map('WARC-Record-ID', string(id)) AS headers",
        "binary('') AS http_header",
        "binary('abc') AS payload",
        "3 AS payload_bytes",
    )
    manifest_df = warc.write_archives(
        records_df, warc.chunk_payloads(records_df, 2), str(tmp_path), archive_bytes=1
    )
    assert values(manifest_df, "archive") == sorted(
        file.name for file in tmp_path.iterdir()
    )
    chunks_df = warc.read_chunks(spark, str(tmp_path)).select("record_id", "data")
    assert (
        collect_sorted_by_id(chunks_df) == [(str(i), b"abc") for i in range(5)]
        and manifest_df.count() == 5
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(records_df, warc.chunk_payloads(records_df), str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.archive_pages(pages(spark, []), str(tmp_path), CAPTURED_AT).isEmpty()
    assert warc.build_page_index(warc.read_chunks(spark, str(tmp_path))).isEmpty()


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(RECORD * 2)
    chunks = warc.read_chunks(spark, str(tmp_path)).collect()
    assert [(chunk.data, chunk.headers["x"]) for chunk in chunks] == [
        (b"hello", "a b")
    ] * 2


@pytest.mark.parametrize(
    "broken",
    [
        RECORD[:-6],
        RECORD[:30],
        RECORD + b"junk",
        RECORD.replace(b"Length: 5", b"Length: 4"),
        RECORD.replace(b"X: a\r\n b", b"WARC-Payload-Digest: sha256:" + b"0" * 64),
    ],
)
def test_raises_on_corrupt_record(broken):
    with pytest.raises(ValueError, match="record"):
        list(read_records(io.BytesIO(broken), 2))


def test_streams_50_mb_record_with_peak_memory_under_2_mb():
    buffer, chunk = io.BytesIO(), bytes(50_000)
    tracemalloc.start()
    write_record(buffer, {}, b"", 1_000 * len(chunk), repeat(chunk, 1_000), level=1)
    buffer.seek(0)
    bytes_read = max(
        part.bytes_so_far for part in read_records(gzip.open(buffer), len(chunk))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == 50_000_000 and peak_bytes < 2_000_000
