"""Helpers for adding results to input DataFrames, regardless of their ids and other columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.operators.frames import unique_column_name
from coursemart.session import default_settings
from coursemart.sources.scratch import materialize, materialize_and_measure

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df`, then delete its upstream shuffle files.

    This limits a job's local disk usage to its largest step rather than the sum of all steps.
    """
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def materialize_with_metrics(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize_and_cleanup`, but also compute global aggregates in the same pass."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_and_measure(df, **measures)


def text_version_hash() -> Column:
    """Return a content hash that distinguishes different texts with the same id."""
    return F.xxhash64(F.col("text").cast("string")).alias("version")


def document_key() -> Column:
    """Return a non-null join key shared only by rows with the same id and text."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_version_hash()
    ).alias("document")


DOCUMENT_KEY_SCHEMA = "document struct<doc_id: long, version: long>"


def join_document_results(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left-join `results` to `docs` as a temporary struct; return the DataFrame and column name.

    `results` must have at most one row per `document_key`. The column is null for unmatched rows.
    """
    join_key = unique_column_name("document", docs)
    result_col = unique_column_name("found", docs)
    result_struct = F.struct(*results.drop("document").columns)
    keyed_results = results.select(
        F.col("document").alias(join_key), result_struct.alias(result_col)
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(keyed_results, join_key, "left")
        .drop(join_key),
        result_col,
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive `struct` expression into columns, replacing any with the same name.

    Exploding a single-element array stops Spark from inlining the expression into later filters.
    """
    temp_col = unique_column_name("fields", df)
    with_struct = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
