"""The two recurring key-value store queries, run against a dump."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.dates import TERM_START, previous_year
from coursemart.functions.text import parse_id, parse_level
from coursemart.plans.keyvalue.imports import pivot_element_values
from coursemart.schema import RECORD_KEY
from coursemart.sources import keyvalue as kv
from coursemart.sources.warehouse import Source, open_warehouse

# Report line template. Arguments: course id (empty if unknown), element id, difficulty level.
LINE_FORMAT = "Course %s (element %s, difficulty %s)"


def hard_topic_courses(
    spark: SparkSession,
    source: Source,
    topic_name: str = "Hadoop",
    difficulty_above: int = 3,
) -> DataFrame:
    """Return elements above the difficulty threshold for this exact topic, with their course.

    The store has no catalog, so the course is read from the progress record of the element's
    lowest student id, and is null if missing there. Elements with no students are excluded.
    """
    dump = open_warehouse(spark, source).kv_dump
    elements = pivot_element_values(
        dump,
        {
            "on_topic": (kv.ELEMENT_TOPIC, F.col("text_value") == topic_name),
            "difficulty_level": (kv.ELEMENT_DIFFICULTY, parse_level("text_value")),
            "student_id": (kv.STUDENTS_BY_ELEMENT, F.array_min(kv.member_ids())),
        },
    )
    hard_elements = elements.filter(
        F.col("on_topic") & (F.col("difficulty_level") > difficulty_above)
    )
    course_id = parse_id(kv.hash_field("course_id")).alias("course_id")
    courses = kv.PROGRESS.read(dump).select(*RECORD_KEY, course_id).distinct()
    element_courses = hard_elements.filter(F.col("student_id").isNotNull()).join(
        courses, RECORD_KEY, "left"
    )
    course_text = F.coalesce(F.col("course_id").cast("string"), F.lit(""))
    line = F.format_string(LINE_FORMAT, course_text, "element_id", "difficulty_level")
    return element_courses.select(
        "course_id", "element_id", "difficulty_level", line.alias("line")
    )


def students_registered_last_year(
    spark: SparkSession, source: Source, as_of: dt.date | None = None
) -> DataFrame:
    """Return students who registered in the calendar year before `as_of`, which defaults to today.

    Dates are stored as free text, so they are matched by year prefix.
    """
    registration_dates = kv.STUDENT_REG_DATE.read(open_warehouse(spark, source).kv_dump)
    registered_last_year = registration_dates.filter(
        F.col("text_value").startswith(str(previous_year(as_of)))
    )
    return registered_last_year.select("student_id").distinct()


def new_students_at_term_start(spark: SparkSession, source: Source) -> DataFrame:
    """Return students in the store who registered in the calendar year before `TERM_START`."""
    return students_registered_last_year(spark, source, as_of=TERM_START)
