"""Typed views for the progress store's access patterns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.dates import TERM_START, format_date, in_year, previous_year
from coursemart.operators.groups import latest, collect_member_lists
from coursemart.operators.joins import lookup_join
from coursemart.plans.catalog.lookups import (
    lessons_with_topic_name,
    elements_with_type_name,
    with_topic_id,
)
from coursemart.schema import RECORD_KEY
from coursemart.sources.warehouse import Source, Warehouse, open_warehouse

# Progress record fields, in storage order.
RECORD_FIELDS = [
    "course_id",
    "module_id",
    "lesson_id",
    "topic_id",
    "duration_seconds",
    "score",
    "completed",
]

# Sort key that orders attempts from oldest to newest.
RECENCY_COLUMNS = ["start_time", "progress_id"]


def get_latest_records(
    attempts: DataFrame, warehouse: Warehouse, *measures: Column
) -> DataFrame:
    """Return the latest record per student and element, including its `RECENCY_COLUMNS`.

    The topic is null if the latest attempt's lesson is unknown. `measures` are aggregated over all
    attempts for that student and element.
    """
    latest_attempts = latest(
        attempts.drop("end_time", "is_required"), RECORD_KEY, RECENCY_COLUMNS, *measures
    )
    measure_columns = [
        name for name in latest_attempts.columns if name not in attempts.columns
    ]
    records = with_topic_id(latest_attempts, warehouse, "left")
    records = records.withColumnRenamed("is_completed", "completed")
    return records.select(
        *RECORD_KEY, *RECORD_FIELDS, *RECENCY_COLUMNS, *measure_columns
    )


def progress_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current progress record for each student and attempted element.

    The whole record comes from the attempt with the latest start time, so an unfinished retry
    replaces a completed attempt, but a late-arriving older attempt does not.
    """
    warehouse = open_warehouse(spark, source)
    return get_latest_records(warehouse.progress, warehouse).drop(*RECENCY_COLUMNS)


def completed_elements(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student's completed elements in ascending order, regardless of later retries."""
    completed = open_warehouse(spark, source).progress.filter("is_completed")
    element_lists = collect_member_lists(
        completed, "student_id", "element_id", {"element_ids": F.lit(True)}
    )
    return element_lists.withColumn("element_count", F.size("element_ids").cast("long"))


def students_by_element(spark: SparkSession, source: Source) -> DataFrame:
    """Build an inverted index of who attempted and who completed each element, by ascending id."""
    filters = {
        "student_ids": F.lit(True),
        "completed_student_ids": F.col("is_completed"),
    }
    student_lists = collect_member_lists(
        open_warehouse(spark, source).progress, "element_id", "student_id", filters
    )
    student_count = F.size("student_ids").cast("long").alias("student_count")
    return student_lists.select(
        "element_id", "student_ids", student_count, "completed_student_ids"
    )


def element_metadata(spark: SparkSession, source: Source) -> DataFrame:
    """Return each element's type name, topic name and difficulty, or null if not in the catalog."""
    warehouse = open_warehouse(spark, source)
    lessons = lessons_with_topic_name(warehouse).select("lesson_id", "topic_name")
    enriched = lookup_join(
        elements_with_type_name(warehouse, "left"), lessons, "lesson_id", "left"
    )
    return enriched.select("element_id", "type_name", "topic_name", "difficulty_level")


def student_registration_dates(
    spark: SparkSession, source: Source, as_of: dt.date | None = None
) -> DataFrame:
    """Return each student's registration date as a string, and whether it was last year.

    Last year is the calendar year before `as_of`, which defaults to today.
    """
    return open_warehouse(spark, source).students.select(
        "student_id",
        format_date("registration_date").alias("reg_date"),
        in_year("registration_date", previous_year(as_of)).alias("signed_up_last_year"),
    )


def registration_dates_at_term_start(spark: SparkSession, source: Source) -> DataFrame:
    """Return student registration dates, flagging those in the calendar year before `TERM_START`."""
    return student_registration_dates(spark, source, as_of=TERM_START)
