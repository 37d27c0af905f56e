"""Shuffle-free helpers for creating and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name, prefixing `name` with underscores until unused in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def as_schema(schema: StructType | str) -> StructType:
    """The schema itself, or the one that a text such as "id long, name string" describes."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it needs no Python worker and has size statistics."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_schema(schema)
    ]
    return spark.range(0).select(*null_cols).limit(0)


def apply_optional_filters(df: DataFrame, **filters: object) -> DataFrame:
    """Apply an equality filter for each column in `filters`, skipping None values."""
    for col_name, value in filters.items():
        if value is not None:
            df = df.where(F.col(col_name) == value)
    return df


def explode_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Emit each row once per rule whose condition is true, with the rule name in `output_col`."""
    any_violated = reduce(or_, rules.values())
    labels = F.array(
        *(F.when(is_violated, label) for label, is_violated in rules.items())
    )
    violations_df = df.where(any_violated).withColumn(output_col, F.explode(labels))
    return violations_df.where(F.col(output_col).isNotNull())


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first case whose condition is true, or `otherwise` if none is."""
    labels = [F.when(condition, label) for label, condition in cases.items()]
    return F.coalesce(*labels, F.lit(otherwise).cast("string"))
