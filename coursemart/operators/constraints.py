"""Validate rows against a table's constraints. Nulls violate only the not-null constraint."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.schema import Table


def null_violations(table: Table) -> dict[str, Column]:
    """Return an is-null predicate for each required column. Empty strings are not missing."""
    return {
        field.name: F.col(field.name).isNull()
        for field in table.fields
        if field.required
    }


def length_violations(table: Table) -> dict[str, Column]:
    """Return a too-long predicate for each column with a `max_length`, in code points."""
    limited_fields = [field for field in table.fields if field.max_length]
    return {
        field.name: F.length(field.name) > field.max_length for field in limited_fields
    }


def range_violations(table: Table) -> dict[str, Column]:
    """Return an out-of-range predicate for each column with bounds."""
    bounded_fields = [field for field in table.fields if field.bounds]
    return {
        field.name: ~F.col(field.name).between(*field.bounds)
        for field in bounded_fields
    }


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with logical OR."""
    return reduce(or_, conditions, F.lit(False))


def row_violations(table: Table) -> dict[str, Column]:
    """Return row-level violation predicates by name, with the most basic check first."""
    return {
        "missing_value": any_of(null_violations(table).values()),
        "too_long": any_of(length_violations(table).values()),
        "out_of_range": any_of(range_violations(table).values()),
    }


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return duplicate `key` values and their row counts (`holders`), ignoring keys with nulls."""
    grouped = df.dropna(subset=list(key)).groupBy(*key)
    return grouped.agg(F.count("*").alias("holders"), *agg_exprs).filter(
        F.col("holders") > 1
    )


def with_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add missing columns that have a declared default. Explicit nulls are preserved."""
    missing = [
        f for f in table.fields if f.default is not None and f.name not in df.columns
    ]
    return df.withColumns({field.name: F.lit(field.default) for field in missing})


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Conform `df` to the schema of `table`, filling missing optional columns with defaults."""
    missing = [f.name for f in table.fields if f.required and f.name not in df.columns]
    if missing:
        raise ValueError(f"Rows for {table.name} lack the required columns {missing}.")
    return with_defaults(df, table).to(table.schema)
