"""Topic popularity reports based on distinct student counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemart.functions.dates import TERM_START, in_year, previous_year
from coursemart.operators.groups import count_distinct_ids
from coursemart.operators.joins import filter_to_max
from coursemart.plans.catalog.lookups import with_topic_id
from coursemart.schema import ENROLLMENT_KEY
from coursemart.sources.warehouse import Source, Warehouse, open_warehouse


def _distinct_student_lessons(warehouse: Warehouse) -> DataFrame:
    """Deduplicate attempts by student, course and lesson to reduce the input to later joins."""
    return warehouse.progress.select(*ENROLLMENT_KEY, "lesson_id").distinct()


def top_topics_last_year(
    spark: SparkSession, source: Source, as_of: dt.date | None = None
) -> DataFrame:
    """Return the topics with the most distinct students in last year's enrollments, including ties.

    Last year is the calendar year before `as_of`, which defaults to today. The filter applies to
    the enrollment date, not the attempt time.
    """
    warehouse = open_warehouse(spark, source)
    enrollments = warehouse.registrations.filter(
        in_year("registration_date", previous_year(as_of))
    )
    # A semi join would be pushed below the aggregate. Duplicates don't affect the distinct count.
    attempts = _distinct_student_lessons(warehouse).join(
        enrollments.select(ENROLLMENT_KEY), ENROLLMENT_KEY
    )
    attempts = with_topic_id(attempts, warehouse).filter(F.col("topic_id").isNotNull())
    counts = count_distinct_ids(attempts, ["topic_id"], "student_id", "student_count")
    top_topics = filter_to_max(counts, "student_count")
    return top_topics.join(warehouse.topics, "topic_id").select(
        "topic_id", "topic_name"
    )


def top_topics_at_term_start(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top topics for the calendar year before `TERM_START`."""
    return top_topics_last_year(spark, source, as_of=TERM_START)


def topic_student_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each topic's exact distinct student count and rank per enrollment year.

    Each partition of the ranking window holds only one row per topic.
    """
    warehouse = open_warehouse(spark, source)
    reg_year = F.year("registration_date").alias("reg_year")
    enrollments = warehouse.registrations.select(*ENROLLMENT_KEY, reg_year)
    student_lessons = _distinct_student_lessons(warehouse).join(
        enrollments, ENROLLMENT_KEY
    )
    student_lessons = with_topic_id(student_lessons, warehouse)
    counts = count_distinct_ids(
        student_lessons, ["reg_year", "topic_id"], "student_id", "student_count"
    )
    rank_window = Window.partitionBy("reg_year").orderBy(F.desc("student_count"))
    return counts.withColumn("topic_rank", F.rank().over(rank_window))
