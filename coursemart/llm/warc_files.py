"""Executor-side helpers for rewriting and reading the records of a single WARC file."""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

RECORD_END = "\r\n\r\n"
INDEX_SUFFIX = ".idx"

_CHUNK_BYTES, _MAX_HEADER_BYTES = 1 << 20, 1 << 26
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")


class MalformedArchiveError(ValueError):
    """Raised when a decompressed stream is not a sequence of complete WARC records."""


def resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", location
    ).groups("")
    return FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}{quote(path)}"
    )


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a record header into a dict keyed by lowercase field name."""
    lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\n")
    parts = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip(" \t\r") for name, colon, value in parts if colon}


def _read_next_header(stream: BinaryIO) -> bytes:
    """Read the next header, including its terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        continue
    if line and not line.startswith(b"WARC/"):
        raise MalformedArchiveError("a record does not start with a WARC version")
    header = bytearray(line)
    while line not in (b"", b"\n", b"\r\n"):
        header += (line := stream.readline(_MAX_HEADER_BYTES - len(header)))
    if header and not line:
        raise MalformedArchiveError("a header does not end")
    return bytes(header)


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, gzip member) for each record in a decompressed stream."""
    while header := _read_next_header(stream):
        fields = parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise MalformedArchiveError("a record has no Content-Length")
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        parts = [compressor.compress(header)]
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
                raise MalformedArchiveError("a record is cut short")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(RECORD_END.encode()), compressor.flush()]
        )


@contextmanager
def _open_atomic_writer(location: str) -> Iterator[BinaryIO]:
    """Open a hidden temporary file for writing and rename it to `location` on success."""
    fs, path = resolve_location(location)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def normalise_file(source: str, target: str, level: int) -> tuple[int, int, str | None]:
    """Rewrite `source` to `target` with an index; return (record count, bytes, error or None).

    The output is deterministic, so retries and concurrent attempts are safe.
    """
    fs, path = resolve_location(source)
    n_records, offset, error_message = 0, 0, None
    with (
        _open_atomic_writer(target + INDEX_SUFFIX) as index,
        _open_atomic_writer(target) as archive,
        fs.open_input_stream(path, compression=None) as compressed,
    ):
        try:
            for fields, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=compressed, mode="rb"), level
            ):
                entry = {
                    "archive": target.rpartition("/")[2],
                    "offset": offset,
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except (MalformedArchiveError, gzip.BadGzipFile, zlib.error, EOFError) as error:
            error_message = str(error)
    return n_records, offset, error_message


def parse_member(member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a gzip member into header fields and payload (the raw body for HTTP messages)."""
    header, rest = _BLANK_LINE.split(zlib.decompress(member, _GZIP_FORMAT), maxsplit=1)
    fields = parse_header_fields(header)
    payload = rest[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        payload = b"".join(_BLANK_LINE.split(payload, maxsplit=1)[1:])
    return fields, payload
