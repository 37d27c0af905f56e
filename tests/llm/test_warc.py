"""Tests for WARC archives: exact round trips, one gzip member per record, and corrupt files."""

import gzip
import json
import random
import zlib
from collections import Counter

import pytest

from coursemart.llm.warc import (
    normalise_archives,
    read_pages,
    read_records,
    write_archives,
)
from coursemart.llm.warc_files import normalise_file
from tests.llm.support import pages, random_text
from tests.support import rows, values


def make_warc_record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


BLOCKS = [
    b"",
    b"plain",
    make_warc_record(99, b"a record within"),
    random.Random(1).randbytes(3_000_000),
]
RECORDS = [make_warc_record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def normalise_and_read_ranges(folder, content: bytes):
    """Normalise an archive; return any error and each indexed byte range, decompressed separately."""
    (folder / "in.gz").write_bytes(content)
    n_records, n_bytes, error = normalise_file(
        f"file:{folder}/in.gz", f"file:{folder}/out %41.gz", 6
    )
    archive = (folder / "out %41.gz").read_bytes()
    index = list(map(json.loads, (folder / "out %41.gz.idx").read_text().splitlines()))
    members = [archive[entry["offset"] :][: entry["length"]] for entry in index]
    assert (b"".join(members), len(members), len(archive)) == (
        archive,
        n_records,
        n_bytes,
    )
    return error, [zlib.decompress(member, 31) for member in members]


@pytest.mark.parametrize("cut", [0, 10, 200])
def test_writes_one_gzip_member_per_record_regardless_of_input_split(tmp_path, cut):
    raw_warc = b"".join(RECORDS)
    content = gzip.compress(raw_warc[:cut]) + gzip.compress(raw_warc[cut:], 1)
    assert (
        normalise_and_read_ranges(tmp_path, content)
        == normalise_and_read_ranges(tmp_path, content)
        == (None, RECORDS)
    )


@pytest.mark.parametrize(
    ("damaged", "intact"),
    [
        (gzip.compress(b"".join(RECORDS), 1)[:-5_000], 3),
        (gzip.compress(RECORDS[1] + RECORDS[2][:-20]), 1),
        (gzip.compress(RECORDS[0] + RECORDS[1][:30]), 1),
        (gzip.compress(RECORDS[0] + b"something else"), 1),
        (gzip.compress(b"WARC/1.0\r\nContent-Length: many\r\n\r\n"), 0),
        (b"not gzip at all", 0),
    ],
    ids=["stream", "block", "header", "stray text", "length", "format"],
)
def test_corrupt_file_keeps_intact_records_and_reports_error(tmp_path, damaged, intact):
    # These archives are corrupted on purpose.
    error, members = normalise_and_read_ranges(tmp_path, damaged)
    assert error and len(members) == intact and set(members) <= set(RECORDS)


def test_pages_round_trip(spark, at_scale, tmp_path, target):
    shared_html = "é" * 50
    short_html = "x" * 99
    nested_warc = RECORDS[2].decode()
    responses = [
        *((1, "http://a/1", shared_html), (1, "http://a/1", shared_html)),
        *(
            (4, "http://a/4", short_html),
            (5, "http://a/5", short_html),
            (6, "u", ""),
            (7, "u", None),
        ),
        *(
            (8, "http://a/ü", nested_warc),
            (None, "u", "no id"),
            (9, "u", random_text(1, 1_000_000)),
        ),
    ]
    revisits = [
        (2, "http://a/2", shared_html),
        (None, "u", shared_html),
        (1, "http://b/1", shared_html),
    ]
    invalid_url_rows = [
        (10, None, "\x00"),
        (11, "http://a/\r\nWARC-Type: revisit", "\r\n\r\n"),
    ]
    write_archives(
        pages(spark, revisits + responses + invalid_url_rows),
        str(tmp_path / "raw 100%"),
    )
    report_df = normalise_archives(spark, str(tmp_path / "raw 100%"), target)
    assert set(values(report_df, "fault")) == {None}

    actual = rows(
        read_pages(spark, target), "page_id", "url", "html", "record_type", "refers_to"
    )
    responses += [
        (10, "about:blank", "\x00"),
        (11, "http://a/%0D%0AWARC-Type: revisit", "\r\n\r\n"),
    ]
    expected = [
        (page_id, url, html or "", "response", None) for page_id, url, html in responses
    ]
    assert Counter(actual) == Counter(
        expected + [(*row, "revisit", 1) for row in revisits]
    )
    assert values(read_records(spark, target, "url = 'http://a/ü'"), "payload") == [
        RECORDS[2]
    ]
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(tmp_path / "raw 100%"), target)


def test_empty_input_returns_no_rows(spark, tmp_path, target):
    write_archives(pages(spark, []), str(tmp_path / "raw"))
    normalise_archives(spark, str(tmp_path / "raw"), target)
    assert not read_pages(spark, target).collect()
