"""Ad hoc SQL queries and a denormalized attempts table for analysts."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.operators.joins import lookup_join, skewed_lookup
from coursemart.plans.catalog.lookups import (
    lessons_with_topic_name,
    elements_with_type_name,
)
from coursemart.schema import ENROLLMENT_KEY, TABLES
from coursemart.sources.warehouse import Source, open_warehouse

TOPIC_ACTIVITY_BY_COURSE_SQL = """
SELECT topic.topic_name,
       attempt.course_id,
       count(*) AS attempts,
       count(DISTINCT attempt.student_id) AS students,
       max(attempt.duration_seconds) AS max_duration
FROM dim_topics AS topic
JOIN dim_lessons AS lesson ON lesson.topic_id = topic.topic_id
JOIN fact_student_progress AS attempt ON attempt.lesson_id = lesson.lesson_id
WHERE array_contains(:topics, topic.topic_name) AND attempt.start_time >= :since
GROUP BY topic.topic_name, attempt.course_id
"""


def _ensure_read_only(spark: SparkSession, statement: str) -> None:
    if re.search(
        r"\b(insert|update|delete|merge|truncate)\b", statement, re.IGNORECASE
    ):
        plan = (
            spark._jsparkSession.sessionState()
            .sqlParser()
            .parsePlan(statement)
            .treeString()
        )
        if re.search(
            r"(?m)^\W*(InsertInto|UpdateTable|DeleteFrom|MergeInto|Truncate)", plan
        ):
            raise ValueError("run_sql only reads. Use append_rows or truncate_cascade.")


def run_sql(
    spark: SparkSession,
    source: Source,
    statement: str,
    parameters: Mapping[str, Any] | Sequence[Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement against the source tables, registered as same-named temp views.

    `parameters` is a mapping for `:name` markers or a sequence for `?` markers. Values are bound
    rather than interpolated, which prevents SQL injection. Spark errors for invalid SQL propagate,
    and statements that modify rows raise `ValueError`.
    """
    _ensure_read_only(spark, statement)
    warehouse = open_warehouse(spark, source)
    for table in TABLES.values():
        if (
            re.search(f"{table.name}|identifier|show", statement.lower())
            and table in warehouse
        ):
            warehouse[table].createOrReplaceTempView(table.name)
    if isinstance(parameters, Mapping):
        return spark.sql(
            statement,
            {name: _to_sql_parameter(value) for name, value in parameters.items()},
        )
    return spark.sql(
        statement, [_to_sql_parameter(value) for value in parameters or ()]
    )


def _to_sql_parameter(value: Any) -> Any:
    """Convert a naive datetime to TIMESTAMP_NTZ to match the columns it is compared with."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
    return value


def topic_activity_by_course(
    spark: SparkSession,
    source: Source,
    topics: Sequence[str] = ("Analyst's toolbox", "Hadoop"),
    since: dt.datetime = dt.datetime(2022, 1, 1),
) -> DataFrame:
    """Run the saved query that summarizes recent activity on the given topics per course."""
    topic_names = F.array(*map(F.lit, topics))
    return run_sql(
        spark,
        source,
        TOPIC_ACTIVITY_BY_COURSE_SQL,
        {"topics": topic_names, "since": since},
    )


def join_snowflake(spark: SparkSession, source: Source) -> DataFrame:
    """Denormalize attempts by joining their element, type, lesson, topic and enrollment.

    Attempts with no match in any one of these tables are dropped. Enrollments are too large to
    broadcast, so they are joined first, while the rows to shuffle are still narrow.
    """
    warehouse = open_warehouse(spark, source)
    date_columns = ["registration_date", "completion_date"]
    elements = elements_with_type_name(warehouse).select(
        "element_id",
        "title",
        "type_name",
        "difficulty_level",
        F.col("lesson_id").alias("element_lesson_id"),
        F.col("is_required").alias("element_is_required"),
    )
    lessons = lessons_with_topic_name(warehouse).select(
        "lesson_id", "lesson_name", "topic_id", "topic_name"
    )
    attempts = warehouse.progress.drop("module_id", "end_time")
    enrollments = warehouse.registrations.select(*ENROLLMENT_KEY, *date_columns)
    joined = skewed_lookup(attempts, enrollments, ENROLLMENT_KEY, "progress_id")
    joined = lookup_join(
        lookup_join(joined, elements, "element_id"), lessons, "lesson_id"
    )
    return joined.select(
        *attempts.columns, *elements.columns[1:], *lessons.columns[1:], *date_columns
    )
