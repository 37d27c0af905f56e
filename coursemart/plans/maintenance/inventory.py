"""Table scans and row counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.operators.frames import union_all
from coursemart.schema import PROGRESS, TABLES, Table
from coursemart.sources.warehouse import Source, Warehouse, open_warehouse


def row_counts(tables: Sequence[Table], **snapshots: Warehouse) -> DataFrame:
    """Return one row per `table_name`, with its row count in each named warehouse snapshot."""
    counts = union_all(
        warehouse[table].agg(
            F.lit(table.name).alias("table_name"),
            F.lit(snapshot).alias("state"),
            F.count("*").alias("rows"),
        )
        for snapshot, warehouse in snapshots.items()
        for table in tables
    )
    return counts.groupBy("table_name").agg(
        *(
            F.max(F.when(F.col("state") == snapshot, F.col("rows"))).alias(snapshot)
            for snapshot in snapshots
        )
    )


def scan_table(
    spark: SparkSession,
    source: Source,
    table: str = PROGRESS.name,
    columns: Sequence[str] | None = None,
    key: Mapping[str, Any] | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Read a table with its declared schema, optionally filtering on `key` and selecting `columns`.

    `order_by` sorts in ascending order with nulls last, as relational databases commonly do.
    """
    df = open_warehouse(spark, source)[TABLES[table]]
    for name, value in (key or {}).items():
        df = df.filter(F.col(name) == value)
    if order_by:
        df = df.orderBy(*map(F.asc_nulls_last, order_by))
    return df.select(*(columns or df.columns))


def unfinished_required_attempts(spark: SparkSession, source: Source) -> DataFrame:
    """Return incomplete attempts at required elements, ordered by course and end time."""
    filters = {"is_required": True, "is_completed": False}
    order_by = ["course_id", "end_time"]
    columns = ["course_id", "end_time", "progress_id", "student_id", "element_id"]
    return scan_table(
        spark, source, PROGRESS.name, columns, filters, [*order_by, "progress_id"]
    )
