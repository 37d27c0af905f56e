"""Extract incoming rows for the warehouse tables from the two raw feeds.

The dimension feed is a single log with several record types, and each course record contains a
nested outline. These functions only select and flatten, so they also work on streaming DataFrames.
Feeds can resend records; duplicates are kept so each job can deduplicate where it is cheapest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart import schema
from coursemart.schema import Table
from coursemart.sources.warehouse import Warehouse

RECORD_TYPES = {
    schema.TOPICS.name: "topic",
    schema.STUDENTS.name: "student",
    schema.REGISTRATIONS.name: "registration",
    schema.COURSES.name: "course",
}

# Outline levels, outermost first, mapped to their array column and position column.
OUTLINE_LEVELS = {
    schema.MODULES.name: ("modules", "module_order"),
    schema.LESSONS.name: ("lessons", "lesson_order"),
    schema.ELEMENTS.name: ("elements", "element_order"),
}


def extract_records(
    dimension_feed: DataFrame, table: Table, *extra_cols: str
) -> DataFrame:
    """Return the feed records for `table`, selecting `feed_id`, its columns and `extra_cols`."""
    records_df = dimension_feed.filter(F.col("record_type") == RECORD_TYPES[table.name])
    return records_df.select("feed_id", *table.columns, *extra_cols)


def extract_outlines(dimension_feed: DataFrame) -> DataFrame:
    """Return the course records with their nested `modules`."""
    return extract_records(dimension_feed, schema.INCOMING_COURSES, "modules")


def unnest(parent_df: DataFrame, level: Table, *keep_cols: str) -> DataFrame:
    """Explode the array for `level` into rows of `keep_cols`, entry position and entry fields.

    Positions are 1-based. A null array yields no rows, and a null entry yields null fields.
    """
    array_col, position_col = OUTLINE_LEVELS[level.name]
    exploded_df = parent_df.select(
        *keep_cols, F.posexplode(array_col).alias("offset", "entry")
    )
    return exploded_df.select(
        *keep_cols, (F.col("offset") + 1).alias(position_col), "entry.*"
    )


def explode_outline_entries(courses_df: DataFrame, table: Table) -> DataFrame:
    """Flatten outlines into modules, lessons or elements, with `feed_id` and array positions."""
    df, path_cols = courses_df, ["feed_id"]
    for level, (_, position_col) in OUTLINE_LEVELS.items():
        df = unnest(df, schema.TABLES[level], *path_cols)
        path_cols.append(position_col)
        if level == table.name:
            return df.select(*path_cols, *table.columns)
    raise ValueError(f"{table.name} is no level of a course outline.")


def incoming_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the incoming rows for `table`, with `record_id`, `entry_path` and its columns.

    `entry_path` holds an outline entry's dot-separated positions. It is empty for top-level records.
    """
    if table.name == schema.PROGRESS.name:
        df = warehouse.attempt_feed.withColumnRenamed("attempt_id", "feed_id")
    elif table.name in RECORD_TYPES:
        df = extract_records(warehouse.dimension_feed, table)
    else:
        df = explode_outline_entries(extract_outlines(warehouse.dimension_feed), table)
    position_cols = [name for _, name in OUTLINE_LEVELS.values() if name in df.columns]
    return df.select(
        F.col("feed_id").alias("record_id"),
        F.concat_ws(".", *position_cols).alias("entry_path"),
        *table.columns,
    )
