"""On-demand slices and a full cube of progress by time, difficulty, topic and element type."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.bitsets import count_bits
from coursemart.functions.dates import to_day, month_start, timestamp_literal
from coursemart.functions.scores import mean_score
from coursemart.functions.text import contains_ignore_case
from coursemart.operators.frames import apply_optional_filters
from coursemart.operators.groups import build_id_bitsets
from coursemart.operators.joins import lookup_join_filtered
from coursemart.operators.skew import estimate_partition_count
from coursemart.plans.catalog.lookups import (
    lessons_with_topic_name,
    elements_with_type_name,
    with_topic_id,
)
from coursemart.sources.warehouse import Source, open_warehouse

# Maps each cube dimension to its bit in the `rolled_up` mask, set when it is rolled up.
CUBE_DIMENSIONS = {
    "start_year": 8,
    "difficulty_level": 4,
    "topic_id": 2,
    "element_type_id": 1,
}
# After aggregation, an attempt's 16 grouping-set rows use the memory of about this many rows.
CUBE_ROW_WEIGHT = 3


def _dimension_columns() -> dict[str, Column]:
    fact_columns = ["student_id", "course_id", "module_id", "lesson_id", "element_id"]
    lookup_columns = ["difficulty_level", "type_name", "topic_name"]
    return {
        "start_day": to_day("start_time"),
        "start_month": month_start("start_time"),
        "start_year": F.year("start_time"),
        **{name: F.col(name) for name in fact_columns + lookup_columns},
    }


def _measure_columns() -> dict[str, Column]:
    return {
        "attempts": F.count("*"),
        "students": F.count_distinct("student_id"),
        "completed": F.count_if("is_completed"),
        "total_seconds": F.sum("duration_seconds"),
        "avg_duration": F.avg("duration_seconds"),
        "max_duration": F.max("duration_seconds"),
        "avg_score": mean_score("score"),
    }


def _select_named_columns(
    available: Mapping[str, Column], names: Sequence[str]
) -> list[Column]:
    unknown = [name for name in names if name not in available]
    if unknown:
        raise ValueError(f"Unknown names {unknown}: choose from {list(available)}.")
    return [available[name].alias(name) for name in names]


def _element_conditions(
    min_difficulty: int | None, max_difficulty: int | None, types: Sequence[str] | None
) -> list[Column]:
    conditions = []
    if min_difficulty is not None:
        conditions.append(F.col("difficulty_level") >= min_difficulty)
    if max_difficulty is not None:
        conditions.append(F.col("difficulty_level") <= max_difficulty)
    if types is not None:
        conditions.append(F.col("type_name").isin(list(types)))
    return conditions


def progress_slice(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = (),
    measures: Sequence[str] = (
        "attempts",
        "students",
        "completed",
        "total_seconds",
        "avg_score",
    ),
    since: dt.date | None = None,
    before: dt.date | None = None,
    min_difficulty: int | None = None,
    max_difficulty: int | None = None,
    topic_text: str | None = None,
    types: Sequence[str] | None = None,
    course_id: int | None = None,
    module_id: int | None = None,
    lesson_id: int | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """Aggregate `measures` over the dimensions in `by`, applying any combination of filters.

    `since` (inclusive) and `before` (exclusive) bound the attempt start time. `topic_text` is a
    case-insensitive substring of the topic name, and `types` lists exact type names. A dimension
    table is joined only when a filter or grouping needs it, which drops unmatched attempts. IDs
    refer to the fact table's own columns.
    """
    warehouse = open_warehouse(spark, source)
    hierarchy_filters = {
        "course_id": course_id,
        "module_id": module_id,
        "lesson_id": lesson_id,
    }
    attempts = apply_optional_filters(
        warehouse.progress, **hierarchy_filters, student_id=student_id
    )
    if since is not None:
        attempts = attempts.filter(F.col("start_time") >= timestamp_literal(since))
    if before is not None:
        attempts = attempts.filter(F.col("start_time") < timestamp_literal(before))

    if topic_text is not None or "topic_name" in by:
        lessons = lessons_with_topic_name(warehouse).select("lesson_id", "topic_name")
        if topic_text is not None:
            lessons = lessons.filter(contains_ignore_case("topic_name", topic_text))
        attempts = lookup_join_filtered(attempts, lessons, "lesson_id")

    conditions = _element_conditions(min_difficulty, max_difficulty, types)
    element_dimensions = [
        name for name in ("difficulty_level", "type_name") if name in by
    ]
    if conditions or element_dimensions:
        needs_type = types is not None or "type_name" in by
        elements = (
            elements_with_type_name(warehouse) if needs_type else warehouse.elements
        )
        for condition in conditions:
            elements = elements.filter(condition)
        attempts = lookup_join_filtered(
            attempts, elements.select("element_id", *element_dimensions), "element_id"
        )

    return attempts.groupBy(*_select_named_columns(_dimension_columns(), by)).agg(
        *_select_named_columns(_measure_columns(), measures)
    )


def monthly_hadoop_progress(
    spark: SparkSession, source: Source, year: int = 2022
) -> DataFrame:
    """Return monthly progress in `year` for Hadoop videos and tests of difficulty 2 to 4."""
    return progress_slice(
        spark,
        source,
        by=["start_month", "topic_name", "type_name"],
        since=dt.date(year, 1, 1),
        before=dt.date(year + 1, 1, 1),
        min_difficulty=2,
        max_difficulty=4,
        topic_text="hadoop",
        types=["video", "test"],
    )


def progress_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a progress cube over year, difficulty, topic and type, including all subtotals.

    `rolled_up` is a bitmask of the rolled-up dimensions, which distinguishes subtotals from groups
    with a null difficulty. The fact table is first aggregated to the cube's finest grain, with
    student IDs stored as mergeable bitsets for exact distinct counts.

    The bitsets, at most one per cell and word, are repartitioned by word before being expanded
    into the 16 grouping sets. Unlike with `cube`, the expanded rows are therefore merged in the
    task that produces them. The partition count scales with the fact table to avoid disk spill.
    """
    warehouse = open_warehouse(spark, source)
    elements = warehouse.elements.select(
        "element_id", "difficulty_level", "element_type_id"
    )
    attempts = with_topic_id(warehouse.progress.join(elements, "element_id"), warehouse)
    attempts = attempts.withColumn("start_year", F.year("start_time"))
    partial_aggs = _select_named_columns(
        _measure_columns(), ["attempts", "completed", "total_seconds", "max_duration"]
    )
    base_cells = build_id_bitsets(
        attempts, list(CUBE_DIMENSIONS), "student_id", *partial_aggs
    )

    attempt_count = F.sum("attempts").alias("attempts")
    measure_aggs = [
        F.sum("completed").alias("completed"),
        F.sum("total_seconds").alias("total_seconds"),
        F.max("max_duration").alias("max_duration"),
    ]
    grouping_id = F.explode(F.sequence(F.lit(0), F.lit(sum(CUBE_DIMENSIONS.values()))))
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in CUBE_DIMENSIONS.items()
    }
    num_partitions = estimate_partition_count(warehouse.progress, CUBE_ROW_WEIGHT)
    exploded = base_cells.repartition(num_partitions, "word").withColumn(
        "rolled_up", grouping_id
    )
    exploded = exploded.withColumns(masked_dimensions)
    subtotals = exploded.groupBy("word", "rolled_up", *CUBE_DIMENSIONS).agg(
        F.bit_or("bits").alias("bits"), attempt_count, *measure_aggs
    )
    return subtotals.groupBy("rolled_up", *CUBE_DIMENSIONS).agg(
        attempt_count, count_bits("bits").alias("students"), *measure_aggs
    )
