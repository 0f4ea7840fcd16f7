"""Streaming reader and writer for the WARC 1.1 format (ISO 28500), using bounded-size chunks."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from typing import BinaryIO, NamedTuple

_RECORD_END = b"\r\n\r\n"
_MAX_LINE_BYTES = 16 * 1024 * 1024
_GZIP_WBITS = 31


class Chunk(NamedTuple):
    """A slice of a payload, with the payload's cumulative length and SHA-256 through this slice.

    ``headers`` and ``http_header`` are set only on the last chunk of a record.
    """

    record_id: str | None
    chunk_no: int
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    is_last: bool
    headers: dict[str, str] | None
    http_header: bytes | None


def write_record(
    file: BinaryIO,
    headers: Mapping[str, str | None],
    http_header: bytes,
    payload_bytes: int,
    chunks: Iterable[bytes],
    level: int,
) -> None:
    """Write a record as a single gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(http_header) + payload_bytes}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    if any("\n" in line or "\r" in line for line in lines):
        raise ValueError(f"a header holds a line break: {lines}")
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    file.write(
        compressor.compress(
            "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_header
        )
    )
    for chunk in chunks:
        payload_bytes -= len(chunk)
        file.write(compressor.compress(chunk))
    if payload_bytes:
        raise ValueError(f"the chunks do not add up to the stated length: {lines}")
    file.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_records(file: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of each record in an uncompressed stream. An empty payload yields one chunk.

    Header names are lowercased. Raises ValueError if a record is malformed or truncated, or if its
    payload does not match the hex SHA-256 digest declared in its header.
    """
    while version := file.readline(_MAX_LINE_BYTES):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:40]!r}")
        headers = _parse_fields(_read_header(file, _MAX_LINE_BYTES))
        record_id = headers.get("warc-record-id")
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(f"record {record_id} states no length")
        remaining = int(headers["content-length"])
        http_header = b""
        if headers.get("content-type", "").startswith("application/http"):
            http_header = _read_header(file, remaining)
        payload_bytes = remaining = remaining - len(http_header)
        digest = hashlib.sha256()
        for chunk_no in count():
            data = file.read(min(remaining, chunk_bytes))
            digest.update(data)
            remaining -= len(data)
            chunk_fields = (
                record_id,
                chunk_no,
                data,
                payload_bytes - remaining,
                digest.hexdigest(),
            )
            if not (remaining and data):
                break
            yield Chunk(*chunk_fields, False, None, None)
        if remaining or file.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(f"record {record_id} does not end where its length says")
        if _get_declared_sha256(headers) not in (None, digest.hexdigest()):
            raise ValueError(f"record {record_id} does not match its digest")
        yield Chunk(*chunk_fields, True, headers, http_header)


def _read_header(file: BinaryIO, limit: int) -> bytes:
    """Read up to and including an empty line, but no more than ``limit`` bytes."""
    header = bytearray()
    while line := file.readline(limit - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }


def _get_declared_sha256(headers: Mapping[str, str]) -> str | None:
    algorithm, _, value = headers.get("warc-payload-digest", "").lower().partition(":")
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-segment-number" not in headers
    )
    return (
        value
        if has_full_payload and algorithm == "sha256" and len(value) == 64
        else None
    )
