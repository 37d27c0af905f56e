"""Helpers for running Python functions on executors over size-limited Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from coursemart.operators.frames import as_schema
from coursemart.sources.files import create_file, qualify_path
from coursemart.sources.scratch import scratch_folder

# An operator's intermediate arrays are roughly 30 times the size of its input text batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Row-wise functions gain little from batches that large, so they receive chunks of this size.
CHUNK_BYTES = 1 << 20

Columns = Sequence[pa.Array | np.ndarray | Sequence]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHIPPING_LOCK = threading.Lock()
_shipped_app_ids: set[str] = set()


def _ship_package(spark: SparkSession) -> None:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    zip_path = qualify_path(spark, f"{scratch_folder(spark, _PACKAGE_DIR.name)}.zip")
    create_file(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and set the Arrow batch size limit if it is unset."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    with _SHIPPING_LOCK:
        app_id = spark.sparkContext.applicationId
        if _PACKAGE_DIR.is_dir() and app_id not in _shipped_app_ids:
            _ship_package(spark)
            _shipped_app_ids.add(app_id)


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema such as "id long, name string"."""
    return to_arrow_schema(as_schema(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from columns given as Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_batches(
    df: DataFrame, func: Callable[..., Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch; it takes input columns and yields sets of output columns."""
    prepare_executors(df.sparkSession)
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(*batch.columns):
                yield to_record_batch(columns, output_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def split_batch(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Split a batch's columns into chunks of rows averaging at most `CHUNK_BYTES`."""
    n_rows = len(columns[0])
    total_bytes = sum(column.nbytes for column in columns)
    chunk_rows = max(n_rows * CHUNK_BYTES // max(total_bytes, CHUNK_BYTES), 1)
    return (
        [column.slice(start, chunk_rows) for column in columns]
        for start in range(0, n_rows, chunk_rows)
    )


def make_struct_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF returning a struct; `func` maps input columns to the struct's fields."""
    prepare_executors(spark)
    output_schema = arrow_schema(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            to_record_batch(func(*chunk), output_schema).to_struct_array()
            for chunk in split_batch(columns)
        ]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, pa.struct(output_schema)).combine_chunks()

    return F.arrow_udf(apply, as_schema(schema))


def utf8_bytes(col_name: str) -> Column:
    """Cast a text column to binary, empty for null. Unlike strings, it need not be valid UTF-8."""
    return (
        F.coalesce(F.col(col_name).cast("string"), F.lit(""))
        .cast("binary")
        .alias(col_name)
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert a `utf8_bytes` column to a NumPy array of bytes objects."""
    return texts.to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> Iterator[str]:
    """Decode a `utf8_bytes` column to strings, replacing malformed bytes with U+FFFD."""
    return (text.decode(errors="replace") for text in as_bytes(texts))
