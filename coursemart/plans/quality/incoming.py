"""Pre-load data quality checks for the feeds.

Each check reports every violation of one constraint type, whereas a load stops at a record's first
error. Duplicate records count once; deduplication runs on the violations, which are few, rather
than on the full feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart import schema
from coursemart.functions.dates import elapsed, interval_to_rounded_seconds
from coursemart.functions.text import DECIMAL_PATTERN, full_match, parse_score
from coursemart.operators import constraints
from coursemart.operators.frames import (
    explode_rule_violations,
    first_matching_label,
    union_all,
)
from coursemart.schema import Table
from coursemart.sources.feeds import incoming_rows, extract_records
from coursemart.sources.warehouse import Source, open_warehouse

_LOCATION_COLUMNS = ["record_id", "entry_path"]


def _table_name(table: Table) -> Column:
    return F.lit(table.name).alias("table_name")


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find missing required values in the feeds, including elements nested in course outlines."""
    warehouse = open_warehouse(spark, source)

    def find_violations(table: Table) -> DataFrame:
        df = incoming_rows(warehouse, table)
        violations = explode_rule_violations(
            df, constraints.null_violations(table), "column_name"
        )
        return violations.select(_table_name(table), *_LOCATION_COLUMNS, "column_name")

    return union_all(map(find_violations, schema.INCOMING_TABLES)).distinct()


def check_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming strings that exceed their warehouse column's maximum length in code points."""
    warehouse = open_warehouse(spark, source)

    def compute_lengths(table: Table) -> DataFrame:
        length_structs = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.length(field.name).alias("actual_length"),
                F.lit(field.max_length).alias("max_length"),
            )
            for field in table.fields
            if field.max_length
        ]
        return incoming_rows(warehouse, table).select(
            *_LOCATION_COLUMNS, F.inline(F.array(*length_structs))
        )

    tables = [
        table
        for table in schema.INCOMING_TABLES
        if any(f.max_length for f in table.fields)
    ]
    violations = union_all(map(compute_lengths, tables)).filter(
        "actual_length > max_length"
    )
    return violations.withColumnRenamed("record_id", "feed_id").distinct()


def check_range(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored and incoming elements whose difficulty is outside the declared range."""
    warehouse = open_warehouse(spark, source)
    stored = warehouse.elements.select(
        F.lit("stored").alias("origin"),
        F.col("element_id").alias("record_id"),
        F.lit("").alias("entry_path"),
        "difficulty_level",
    )
    incoming = incoming_rows(warehouse, schema.INCOMING_ELEMENTS).select(
        F.lit("incoming").alias("origin"), *_LOCATION_COLUMNS, "difficulty_level"
    )
    is_out_of_range = constraints.range_violations(schema.ELEMENTS)["difficulty_level"]
    return stored.unionByName(incoming).filter(is_out_of_range).distinct()


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find topic names, emails and enrollments that appending the feed would duplicate."""
    warehouse = open_warehouse(spark, source)

    def find_duplicates(table: Table) -> DataFrame:
        key = table.natural_key
        incoming = (
            extract_records(warehouse.dimension_feed, table)
            .select("feed_id", *key)
            .distinct()
        )
        combined = incoming.unionByName(
            warehouse[table].select(*key), allowMissingColumns=True
        )
        duplicates = constraints.find_duplicate_keys(
            combined,
            key,
            F.count("feed_id").alias("incoming_rows"),
            F.min("feed_id").alias("first_feed_id"),
        )
        return duplicates.select(
            _table_name(table),
            F.concat_ws(":", *key).alias("key_text"),
            (F.col("holders") - F.col("incoming_rows")).alias("stored_rows"),
            "incoming_rows",
            "first_feed_id",
        )

    return union_all(
        find_duplicates(table) for table in schema.INCOMING_TABLES if table.natural_key
    )


def apply_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Return the value each incoming row would store for every flag that has a default.

    Defaults apply only to columns absent from the feed. Explicit nulls are preserved.
    """
    warehouse = open_warehouse(spark, source)
    flag_dfs = []
    for feed_table in schema.INCOMING_TABLES:
        target_table = schema.TABLES[feed_table.name]
        default_columns = [
            field.name for field in target_table.fields if field.default is not None
        ]
        if default_columns:
            provided_columns = [
                name for name in default_columns if name in feed_table.columns
            ]
            df = (
                incoming_rows(warehouse, feed_table)
                .select(*_LOCATION_COLUMNS, *provided_columns)
                .distinct()
            )
            filled = constraints.with_defaults(df, target_table)
            values = filled.unpivot(
                _LOCATION_COLUMNS, default_columns, "column_name", "flag_value"
            )
            flag_dfs.append(values.select(_table_name(target_table), "*"))
    return union_all(flag_dfs)


def conform_types(spark: SparkSession, source: Source) -> DataFrame:
    """Cast uploaded scores and durations to their declared types, with a reason for each null."""
    attempts = open_warehouse(spark, source).attempt_feed
    seconds = interval_to_rounded_seconds(elapsed("start_time", "end_time")).alias(
        "seconds"
    )
    raw = attempts.select(
        "attempt_id", F.col("score").alias("text"), seconds
    ).distinct()
    typed = raw.withColumns(
        {
            "score": parse_score("text"),
            "duration_seconds": F.col("seconds").try_cast(schema.INT),
        }
    )
    score_errors = {
        "missing": F.col("text").isNull(),
        "malformed": ~full_match("text", DECIMAL_PATTERN),
        "overflow": F.col("score").isNull(),
    }
    duration_errors = {
        "missing": F.col("seconds").isNull(),
        "overflow": F.col("duration_seconds").isNull(),
    }
    return typed.select(
        "attempt_id",
        "score",
        first_matching_label(score_errors, "ok").alias("score_status"),
        "duration_seconds",
        first_matching_label(duration_errors, "ok").alias("duration_status"),
    )
