"""Reports on course structure and content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.operators.groups import latest
from coursemart.operators.joins import with_match_flag, lookup_join_filtered
from coursemart.operators.numbering import with_group_row_numbers
from coursemart.plans.catalog.lookups import (
    ELEMENT_ORDER,
    element_paths,
    filter_lessons_by_topic,
)
from coursemart.sources.warehouse import Source, open_warehouse


def course_elements(
    spark: SparkSession, source: Source, course_id: int | None = None
) -> DataFrame:
    """List the elements of one or all courses, with their `course_position` in teaching order."""
    id_cols = ["element_id", "course_id", "module_id", "lesson_id"]
    attribute_cols = ["difficulty_level", "element_type_id"]
    paths_df = element_paths(open_warehouse(spark, source))
    if course_id is not None:
        paths_df = paths_df.filter(F.col("course_id") == course_id)
    paths_df = paths_df.select("course_id", *ELEMENT_ORDER, *attribute_cols)
    numbered_df = with_group_row_numbers(
        paths_df, ["course_id"], ELEMENT_ORDER, "course_position"
    )
    return numbered_df.select(
        *id_cols, *attribute_cols, F.col("course_position").cast("int")
    )


def course_element_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each course's modules, lessons and elements (total, required and attempted).

    Counts are rolled up one level at a time, so each join handles one row per parent.
    """
    warehouse = open_warehouse(spark, source)
    attempted_df = warehouse.progress.select("element_id").distinct()
    elements_df = with_match_flag(
        warehouse.elements, attempted_df, "element_id", "taken"
    )
    counts_df = elements_df.groupBy("lesson_id").agg(
        F.count("*").alias("element_count"),
        F.count_if("is_required").alias("required_count"),
        F.count_if("taken").alias("taken_count"),
    )
    counts_df = _roll_up_counts(
        warehouse.lessons, counts_df, "module_id", "lesson_count"
    )
    counts_df = _roll_up_counts(
        warehouse.modules, counts_df, "course_id", "module_count"
    )
    return (
        warehouse.courses.select("course_id")
        .join(counts_df, "course_id", "left")
        .fillna(0)
    )


def _roll_up_counts(
    level: DataFrame, counts_df: DataFrame, parent_key: str, count_col: str
) -> DataFrame:
    """Count the rows of `level` per `parent_key` as `count_col`, and sum their existing counts."""
    join_key, *metric_cols = counts_df.columns
    joined_df = level.select(join_key, parent_key).join(counts_df, join_key, "left")
    sums = [F.sum(name).alias(name) for name in metric_cols]
    return joined_df.groupBy(parent_key).agg(F.count("*").alias(count_col), *sums)


def elements_with_students(spark: SparkSession, source: Source) -> DataFrame:
    """List attempted elements, each with its lowest student id and earliest start time."""
    warehouse = open_warehouse(spark, source)
    attempted_df = warehouse.progress.groupBy("element_id").agg(
        F.min("student_id").alias("first_student_id"),
        F.min("start_time").alias("first_start"),
    )
    return warehouse.elements.select("element_id", "lesson_id", "title").join(
        attempted_df, "element_id"
    )


def distinct_courses(
    spark: SparkSession,
    source: Source,
    topic_name: str = "Hadoop",
    difficulty_above: int = 3,
) -> DataFrame:
    """List the distinct courses that contain an attempted hard element on the given topic.

    This is the warehouse equivalent of `hard_topic_courses`, so it resolves an element's course as
    the key-value store does: from the latest attempt of the student with the lowest id.
    """
    warehouse = open_warehouse(spark, source)
    lessons_df = filter_lessons_by_topic(warehouse, F.col("topic_name") == topic_name)
    hard_elements_df = warehouse.elements.filter(
        F.col("difficulty_level") > difficulty_above
    )
    hard_elements_df = hard_elements_df.join(
        lessons_df, "lesson_id", "left_semi"
    ).select("element_id", "difficulty_level")
    attempts_df = warehouse.progress.withColumn(
        "student_reversed", F.bitwise_not("student_id")
    )
    order_by = ["student_reversed", "start_time", "progress_id"]
    element_courses_df = latest(
        attempts_df.select("element_id", "course_id", *order_by),
        ["element_id"],
        order_by,
    )
    # Spark pushes this semi join below the aggregation whenever it can broadcast the elements.
    element_courses_df = lookup_join_filtered(
        element_courses_df, hard_elements_df, "element_id", "left_semi"
    )
    by_course = element_courses_df.join(hard_elements_df, "element_id").groupBy(
        "course_id"
    )
    return by_course.agg(
        F.count("*").alias("element_count"),
        F.max("difficulty_level").alias("max_difficulty"),
    )
