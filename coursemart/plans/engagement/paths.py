"""Learning path analysis: lesson funnels, lesson transitions and study sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemart.functions.bitsets import count_bits
from coursemart.functions.dates import interval_to_seconds
from coursemart.operators import sequences
from coursemart.operators.groups import build_id_bitsets
from coursemart.operators.joins import lookup_join
from coursemart.operators.numbering import with_group_row_numbers, with_running_totals
from coursemart.operators.skew import apply_with_skew_split, estimate_partition_count
from coursemart.plans.catalog.lookups import LESSON_ORDER, lesson_paths
from coursemart.schema import ENROLLMENT_KEY
from coursemart.sources.scratch import materialize
from coursemart.sources.warehouse import Source, open_warehouse


def lesson_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Measure drop-off by counting enrolled students who visit, reach and stop at each lesson.

    A student stops at the furthest lesson they visited, and has reached every lesson up to it.
    """
    warehouse = open_warehouse(spark, source)
    position_key = ["course_id", "lesson_position"]
    lessons = with_group_row_numbers(
        lesson_paths(warehouse), ["course_id"], LESSON_ORDER, "lesson_position"
    )
    lessons = lessons.select("lesson_id", *position_key)
    visits = lookup_join(
        warehouse.progress.select("student_id", "lesson_id").distinct(),
        lessons,
        "lesson_id",
    )
    visits = materialize(
        visits.join(warehouse.registrations, ENROLLMENT_KEY, "left_semi")
    )

    visit_counts = visits.groupBy(position_key).agg(F.count("*").alias("visited"))
    max_positions = visits.groupBy(ENROLLMENT_KEY).agg(
        F.max("lesson_position").alias("lesson_position")
    )
    stop_counts = max_positions.groupBy(position_key).agg(F.count("*").alias("stopped"))
    counts = (
        lessons.join(visit_counts, position_key, "left")
        .join(stop_counts, position_key, "left")
        .fillna(0)
    )
    funnel = with_running_totals(
        counts,
        [F.desc("lesson_position")],
        {"reached": F.col("stopped")},
        within=["course_id"],
    )
    position = F.col("lesson_position").cast("int")
    return funnel.select(
        "lesson_id", "course_id", position, "visited", "reached", "stopped"
    )


def lesson_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count lesson transitions per course, with each one's share of its source lesson's total."""
    sequence_args = (ENROLLMENT_KEY, "start_time", "progress_id", "lesson_id")
    attempts = open_warehouse(spark, source).progress
    num_partitions = estimate_partition_count(attempts)
    transitions = apply_with_skew_split(
        attempts,
        ENROLLMENT_KEY,
        ordinary=lambda df: sequences.changes(
            df.repartition(num_partitions, *ENROLLMENT_KEY), *sequence_args
        ),
        hot=lambda df: sequences.changes_by_slots(df, *sequence_args),
    )
    transitions = transitions.withColumnsRenamed(
        {"previous": "from_lesson_id", "current": "to_lesson_id"}
    )
    transition_key = ["course_id", "from_lesson_id", "to_lesson_id"]
    student_bitsets = build_id_bitsets(
        transitions, transition_key, "student_id", F.count("*").alias("moves")
    )
    transition_counts = student_bitsets.groupBy(transition_key).agg(
        F.sum("moves").alias("moves"), count_bits("bits").alias("students")
    )
    total_outgoing = F.sum("moves").over(
        Window.partitionBy("course_id", "from_lesson_id")
    )
    return transition_counts.withColumn("move_share", F.col("moves") / total_outgoing)


def study_sessions(
    spark: SparkSession, source: Source, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each student's attempts and compute active time without double-counting overlaps.

    A session ends after more than `gap_minutes` of inactivity. An attempt whose end time is null
    or precedes its start time has zero duration.
    """
    if gap_minutes < 1:
        raise ValueError("The break between two sittings must be at least one minute.")
    session_args = (
        "student_id",
        "start_time",
        "end_time",
        dt.timedelta(minutes=gap_minutes),
    )
    progress = open_warehouse(spark, source).progress

    def sessionize_regular_keys(attempts: DataFrame) -> DataFrame:
        by_student = attempts.repartition(
            estimate_partition_count(progress), "student_id"
        )
        return _aggregate_sessions(
            sequences.sessionize(by_student, *session_args), F.count("*")
        )

    def sessionize_hot_keys(attempts: DataFrame) -> DataFrame:
        grouped = attempts.groupBy("student_id", "start_time", "element_id")
        intervals = grouped.agg(
            F.max("end_time").alias("end_time"), F.count("*").alias("attempts")
        )
        return _aggregate_sessions(
            sequences.sessionize_by_slots(intervals, *session_args), F.sum("attempts")
        )

    attempts = progress.withColumn("end_time", F.greatest("start_time", "end_time"))
    return apply_with_skew_split(
        attempts, ["student_id"], sessionize_regular_keys, sessionize_hot_keys
    )


def _aggregate_sessions(intervals: DataFrame, attempt_count: Column) -> DataFrame:
    return intervals.groupBy("student_id", "session_no").agg(
        F.min("start_time").alias("session_start"),
        F.max("end_time").alias("session_end"),
        attempt_count.alias("attempts"),
        F.count_distinct("element_id").alias("elements"),
        interval_to_seconds(F.sum("covers")).alias("active_seconds"),
    )
