"""Enrollment status reports: progress, next element and inactivity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.bitsets import collect_bits, count_bits, word_index
from coursemart.functions.dates import TERM_START, to_day, timestamp_literal
from coursemart.operators.groups import find_first_gap
from coursemart.operators.joins import lookup_join, lookup_join_aggregated
from coursemart.operators.numbering import with_group_row_numbers
from coursemart.plans.catalog.lookups import ELEMENT_ORDER, element_paths
from coursemart.schema import ENROLLMENT_KEY, RECORD_KEY
from coursemart.sources.scratch import materialize
from coursemart.sources.warehouse import Source, Warehouse, open_warehouse

_ENROLLMENT_COLUMNS = ["registration_id", *ENROLLMENT_KEY]
_TRACK_KEY = ["course_id", "required_only"]


def enrollment_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Compute completed element counts (total and required) and time spent per enrollment.

    Attempts are attributed to their element's course in the catalog, not to their own `course_id`.
    """
    warehouse = open_warehouse(spark, source)
    elements = element_paths(warehouse).select("element_id", "course_id", "is_required")
    element_counts = elements.groupBy("course_id").agg(
        F.count("*").alias("element_count"),
        F.count_if("is_required").alias("required_count"),
    )
    completed_element_id = F.when(F.col("is_completed"), F.col("element_id"))
    attempts = lookup_join(
        warehouse.progress.drop("course_id", "is_required"), elements, "element_id"
    )
    completion_bitsets = attempts.groupBy(
        *ENROLLMENT_KEY, word_index("element_id")
    ).agg(
        collect_bits(completed_element_id).alias("completed"),
        collect_bits(F.when(F.col("is_required"), completed_element_id)).alias(
            "required"
        ),
        F.sum("duration_seconds").alias("seconds"),
        F.max("start_time").alias("last_start"),
    )
    progress_totals = completion_bitsets.groupBy(ENROLLMENT_KEY).agg(
        count_bits("completed").alias("completed_count"),
        count_bits("required").alias("required_completed"),
        F.sum("seconds").alias("total_seconds"),
        F.max("last_start").alias("last_start"),
    )
    with_counts = lookup_join_aggregated(
        warehouse.registrations.select(_ENROLLMENT_COLUMNS),
        element_counts,
        "course_id",
        "left",
    )
    enrollments = with_counts.join(progress_totals, ENROLLMENT_KEY, "left").fillna(0)
    return enrollments.select(
        *_ENROLLMENT_COLUMNS,
        "element_count",
        "required_count",
        "completed_count",
        "required_completed",
        F.try_divide("completed_count", "element_count").alias("progress_share"),
        "total_seconds",
        "last_start",
    )


def _build_course_tracks(warehouse: Warehouse) -> DataFrame:
    """Build two tracks per course, all elements and required only, with a 1-based `position`."""
    track_flags = F.when(F.col("is_required"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    track_elements = element_paths(warehouse).select(
        "course_id", F.explode(track_flags).alias("required_only"), *ELEMENT_ORDER
    )
    numbered = with_group_row_numbers(
        track_elements, _TRACK_KEY, ELEMENT_ORDER, "position"
    )
    return materialize(numbered.select(*_TRACK_KEY, "position", "element_id"))


def next_element(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first incomplete element, overall and required, for each unfinished enrollment.

    To avoid expanding enrollments into one row per course element, find the first gap in the
    student's completed positions and look up the element at that position.
    """
    warehouse = open_warehouse(spark, source)
    tracks = _build_course_tracks(warehouse)
    completed = warehouse.progress.filter("is_completed").select(RECORD_KEY)
    gaps = find_first_gap(
        completed.join(tracks, "element_id"), ["student_id", *_TRACK_KEY], "position"
    )

    unfinished = warehouse.registrations.filter(F.col("completion_date").isNull())
    enrollment_tracks = unfinished.select(
        *_ENROLLMENT_COLUMNS, F.explode(F.lit([False, True])).alias("required_only")
    )
    next_positions = enrollment_tracks.join(gaps, ["student_id", *_TRACK_KEY], "left")
    next_positions = next_positions.withColumn("position", F.coalesce("gap", F.lit(1)))
    next_positions = next_positions.join(tracks, [*_TRACK_KEY, "position"], "left")

    def get_track_value(required_only: bool, column: str) -> Column:
        return F.max(F.when(F.col("required_only") == required_only, F.col(column)))

    enrollments = next_positions.groupBy(_ENROLLMENT_COLUMNS).agg(
        get_track_value(False, "element_id").alias("next_element_id"),
        get_track_value(True, "element_id").alias("next_required_id"),
        get_track_value(False, "present").alias("done"),
    )
    element_counts = tracks.groupBy("course_id").agg(
        F.max("position").alias("element_count")
    )
    remaining = (F.zeroifnull("element_count") - F.zeroifnull("done")).alias(
        "remaining"
    )
    with_counts = lookup_join_aggregated(
        enrollments, element_counts, "course_id", "left"
    )
    return with_counts.select(
        *_ENROLLMENT_COLUMNS, "next_element_id", "next_required_id", remaining
    )


def dormant_enrollments(
    spark: SparkSession,
    source: Source,
    as_of: dt.date | None = None,
    idle_days: int = 30,
) -> DataFrame:
    """Return unfinished enrollments in active courses that have been idle for at least `idle_days`.

    `last_seen` is the later of the registration date and the latest attempt before `as_of`, which
    defaults to today. The student's email is included for reminders.
    """
    warehouse = open_warehouse(spark, source)
    cutoff = timestamp_literal(as_of or dt.date.today())
    prior_attempts = warehouse.progress.filter(F.col("start_time") < cutoff)
    activity = prior_attempts.groupBy(ENROLLMENT_KEY).agg(
        F.max("start_time").alias("last_start")
    )
    enrollments = (
        warehouse.registrations.filter(F.col("completion_date").isNull())
        .join(warehouse.courses.filter("is_active"), "course_id", "left_semi")
        .join(activity, ENROLLMENT_KEY, "left")
        .withColumn("last_seen", F.greatest("registration_date", "last_start"))
        .withColumn("idle_days", F.datediff(to_day(cutoff), to_day("last_seen")))
        .filter(F.col("idle_days") >= idle_days)
        .join(warehouse.students.select("student_id", "email"), "student_id")
    )
    ever_started = F.col("last_start").isNotNull().alias("ever_started")
    return enrollments.select(
        *_ENROLLMENT_COLUMNS, "email", "last_seen", "idle_days", ever_started
    )


def dormant_at_term_start(spark: SparkSession, source: Source) -> DataFrame:
    """Return enrollments that had been idle for at least 30 days as of `TERM_START`."""
    return dormant_enrollments(spark, source, as_of=TERM_START)
