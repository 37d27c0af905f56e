"""Write pages as WARC records, make the archives seekable, and read them back.

A single-stream gzip file, as produced by Spark's writer or `gzip`, is not splittable: one task must
read it from the start. `normalise_archives` decompresses each file once and rewrites every record
as a separate gzip member, with a sidecar offset index. Any number of tasks can then read a file in
parallel, and filtered reads fetch only the bytes of the selected records.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.llm.frames import materialize_and_cleanup
from coursemart.llm.tasks import BATCH_BYTES, Columns, map_batches
from coursemart.llm.warc_files import (
    INDEX_SUFFIX,
    RECORD_END,
    resolve_location,
    normalise_file,
    parse_member,
)
from coursemart.operators.joins import salted_lookup
from coursemart.session import shuffle_partitions
from coursemart.sources.files import create_text, list_folder, qualify_path

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_REPORT_SCHEMA = (
    "source string, archive string, n_records long, n_bytes long, fault string"
)
_README = "Each *.warc.gz holds one gzip member per record; its *.idx lists them as JSON lines.\n"


def _record_id(page_id: Column, url: Column, digest: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same record."""
    name_hash = F.md5(F.concat_ws(" ", digest, page_id.cast("string"), url))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: dt.datetime | None = None,
) -> None:
    """Write one WARC record per row of `pages` to a new `folder`, with one gzip stream per task.

    Payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` (nulls last,
    ties broken by lowest URL) is written as a response and the rest as revisits of it. Exact
    duplicates of the response row are also written as responses. Null `html` becomes an empty
    payload and null `url` becomes `about:blank`. Line breaks in URLs are percent-encoded. Other
    columns are ignored.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for character in "\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    page_id = F.col("page_id").cast("long")
    captures = pages.select(
        F.struct(page_id.isNull(), page_id.alias("id"), url.alias("url")).alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    page, first, digest, payload = map(F.col, ("page", "first", "digest", "payload"))
    duplicates = (
        captures.filter(F.octet_length(payload) >= min_revisit_bytes)
        .groupBy(digest)
        .agg(F.min(page).alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = F.coalesce(page != first, F.lit(False))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length(payload),
    }
    block = F.concat(
        _format_header("HTTP/1.1 200 OK", http_fields),
        F.when(is_revisit, "").otherwise(payload),
    )
    timestamp = (captured_at or dt.datetime.now()).astimezone(dt.timezone.utc)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(page["id"], page["url"], digest),
        "WARC-Date": timestamp.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), digest),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id(first["id"], first["url"], digest)
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, first["url"]),
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length("block"),
    }
    joined = salted_lookup(
        captures, materialize_and_cleanup(duplicates), "digest", page, "left"
    )
    records = joined.withColumn("block", block).select(
        F.concat(_format_header("WARC/1.1", warc_fields), "block")
    )
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(folder, compression="gzip", lineSep=RECORD_END)


def _normalise_batch(sources: pa.Array, folder: str, level: int) -> Iterator[Columns]:
    for source in sources.to_pylist():
        name = source.rpartition("/")[2]
        name = name if name.endswith(".warc.gz") else f"{name}.warc.gz"
        n_records, n_bytes, error_message = normalise_file(
            source, f"{folder}/{name}", level
        )
        yield [source], [name], [n_records], [n_bytes], [error_message]


def normalise_archives(
    spark: SparkSession, folder: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite the `*.gz` archives in `folder` to a new `target` folder, returning a report.

    Record bytes and order are preserved regardless of the input's gzip member boundaries. Each task
    streams one file and buffers one compressed record at a time. The report has one row per file,
    with `source`, `archive`, `n_records`, `n_bytes` and `fault`. For a corrupt file, the records
    before the corruption are kept and `fault` holds the error message.
    """
    if list_folder(spark, target):
        raise FileExistsError(target)
    create_text(spark, f"{target}/README", _README)
    files = (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter="*.gz")
        .select("path")
    )
    rewrite = partial(_normalise_batch, folder=qualify_path(spark, target), level=level)
    return materialize_and_cleanup(map_batches(files, rewrite, _REPORT_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `archive`, `offset`, `length`, `record_type`, `record_id` and `url`."""
    return spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def _fetch_records(*entries: pa.Array, folder: str) -> Iterator[Columns]:
    batch, n_bytes = [], 0
    for name, ranges in groupby(
        zip(*(column.to_pylist() for column in entries)), itemgetter(0)
    ):
        fs, path = resolve_location(f"{folder}/{name}")
        with fs.open_input_file(path) as archive:
            for _, offset, length in ranges:
                fields, payload = parse_member(archive.read_at(length, offset))
                batch.append((list(fields.items()), payload))
                if (n_bytes := n_bytes + len(payload)) > BATCH_BYTES:
                    yield list(zip(*batch))
                    batch, n_bytes = [], 0
    if batch:
        yield list(zip(*batch))


def read_records(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read the header `fields` and `payload` of records whose index entries match `where`."""
    entries = (
        read_index(spark, folder).filter(where).select("archive", "offset", "length")
    )
    partitioned = entries.repartitionByRange(
        shuffle_partitions(spark), "archive", "offset"
    )
    return map_batches(
        partitioned.sortWithinPartitions("archive", "offset"),
        partial(_fetch_records, folder=qualify_path(spark, folder)),
        "fields map<string, string>, payload binary",
    )


def read_pages(spark: SparkSession, folder: str, **payload_exprs: Column) -> DataFrame:
    """Read responses and revisits from normalised archives, deriving columns from `payload`.

    `payload_exprs` are evaluated on the full payload and default to the payload itself, as `html`.
    The other columns are `page_id`, `url`, `record_type` and `refers_to`. A revisit inherits the
    derived columns of its original response, whose page id is in `refers_to`. These are all null
    if that response is missing from the archives.
    """
    payload_exprs = payload_exprs or {"html": F.col("payload").cast("string")}
    fields = F.col("fields")
    record_type = F.col("record_type")
    records = materialize_and_cleanup(
        read_records(spark, folder, record_type.isin(RESPONSE, REVISIT)).select(
            fields["page-id"].try_cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "holder"
            ),
            *(expr.alias(name) for name, expr in payload_exprs.items()),
        )
    )
    responses = records.filter(record_type == RESPONSE)
    revisits = records.filter(record_type == REVISIT)
    revisited = responses.join(
        revisits.select("holder").distinct(), "holder", "left_semi"
    )
    originals = revisited.select(
        "holder", F.col("page_id").alias("refers_to"), *payload_exprs
    )
    originals = materialize_and_cleanup(originals.dropDuplicates(["holder"]))
    salt_by = F.struct("page_id", "url")
    resolved = salted_lookup(
        revisits.drop(*payload_exprs), originals, "holder", salt_by, "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("holder")
