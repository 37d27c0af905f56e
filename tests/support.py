"""Test helpers for building small warehouses and comparing results."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from coursemart import Warehouse, schema
from coursemart.operators.frames import literal_frame
from coursemart.schema import Table

EXPORTS = [name for name in schema.TABLES if name != schema.DATES.name]

# Disable auto-broadcast and partition coalescing so tiny tables are planned like large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_TABLES = {
    "element_types": schema.ELEMENT_TYPES,
    "topics": schema.TOPICS,
    "students": schema.STUDENTS,
    "courses": schema.COURSES,
    "modules": schema.MODULES,
    "lessons": schema.LESSONS,
    "elements": schema.ELEMENTS,
    "registrations": schema.REGISTRATIONS,
    "progress": schema.PROGRESS,
    "attempt_feed": schema.ATTEMPT_FEED,
    "dimension_feed": schema.DIMENSION_FEED,
    "kv_dump": schema.KV_DUMP,
}

at = dt.datetime.fromisoformat


def make_table(
    spark: SparkSession, table: Table, partial_rows: list[dict]
) -> DataFrame:
    """Build a DataFrame for `table` from rows that specify only the columns a test needs.

    By default, ids are sequential from 1, other required columns get a placeholder value,
    and optional columns are null.
    """

    def get_default_value(field: schema.Field, row_number: int):
        if not field.required:
            return None
        if field.type == schema.TEXT:
            return f"{field.name} {row_number}"
        if field.type == schema.TIME:
            return at("2022-06-15 12:00")
        return row_number if field.name == table.key else 1

    assert all(set(row) <= set(table.columns) for row in partial_rows)
    full_rows = [
        [
            row.get(field.name, get_default_value(field, row_number))
            for field in table.fields
        ]
        for row_number, row in enumerate(partial_rows, 1)
    ]
    return literal_frame(spark, full_rows, table.schema)


def make_warehouse(spark: SparkSession, **tables: list[dict]) -> Warehouse:
    """Build a warehouse from partial rows (see `make_table`). Omitted tables are empty."""
    dfs = {
        _TABLES[name].name: make_table(spark, _TABLES[name], data)
        for name, data in tables.items()
    }
    return Warehouse.from_frames(spark, dfs)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows, comparing float columns last so rounding error does not affect order."""
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )

    def sort_key(value) -> tuple:
        return value is not None, repr(value) if isinstance(value, list) else value

    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(records, key=lambda row: [sort_key(row[i]) for i in sort_indices])


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as tuples sorted with nulls first, selecting only `columns` if given."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in rows(df, column)]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with the exports in `folder` as tables and other datasets as views."""
    connection = duckdb.connect()
    for table in EXPORTS:
        connection.sql(f"CREATE TABLE {table} AS FROM '{folder}/{table}.parquet'")
    for path in Path(folder).glob("*.parquet"):
        if path.stem not in EXPORTS:
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def derive_exports(source: str, folder: Path, script: str) -> str:
    """Apply the SQL `script` to a copy of the exports in `source` and write them to `folder`."""
    connection = connect_duckdb(source)
    connection.execute(script)
    for table in EXPORTS:
        connection.sql(
            f"COPY {table} TO '{folder}/{table}.parquet' (ROW_GROUP_SIZE 2048)"
        )
    return str(folder)


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that `df` matches the schema and rows of `query` run in DuckDB against `folder`."""
    expected = connect_duckdb(folder).sql(query).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = rows(df)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
