"""Activity and cohort metrics by day, enrollment month and sign-up month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.bitsets import count_bits
from coursemart.functions.dates import (
    calendar_attributes,
    to_day,
    month_start,
    calendar_months_between,
    timestamp_literal,
)
from coursemart.operators.groups import build_id_bitsets
from coursemart.schema import ENROLLMENT_KEY
from coursemart.sources.calendar import FIRST_DAY, LAST_DAY, calendar
from coursemart.sources.warehouse import Source, open_warehouse

DAYS_PER_WEEK = 7


def daily_activity(
    spark: SparkSession,
    source: Source,
    first_day: dt.date = FIRST_DAY,
    last_day: dt.date = LAST_DAY,
) -> DataFrame:
    """Count attempts, enrollments and exact daily and 7-day active students per calendar day.

    Each day's student bitset is exploded into the seven trailing windows that contain it. This
    takes a single pass over the attempts and avoids a range join.
    """
    warehouse = open_warehouse(spark, source)
    scan_start = first_day - dt.timedelta(days=DAYS_PER_WEEK - 1)
    scan_end = last_day + dt.timedelta(days=1)
    start = F.col("start_time")
    attempts = warehouse.progress.filter(
        (start >= timestamp_literal(scan_start)) & (start < timestamp_literal(scan_end))
    )
    attempts = attempts.withColumn("day", to_day(start))
    daily_bitsets = build_id_bitsets(
        attempts, ["day"], "student_id", F.count("*").alias("attempts")
    )

    is_same_day = F.col("days_later") == 0
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
    exploded = daily_bitsets.repartition("word").withColumn("days_later", day_offset)
    rolling_bitsets = exploded.groupBy(
        F.date_add("day", "days_later").alias("full_date"), "word"
    ).agg(
        F.sum(F.when(is_same_day, F.col("attempts"))).alias("attempts"),
        F.bit_or(F.when(is_same_day, F.col("bits"))).alias("day_bits"),
        F.bit_or("bits").alias("week_bits"),
    )
    activity = rolling_bitsets.groupBy("full_date").agg(
        F.sum("attempts").alias("attempts"),
        count_bits("day_bits").alias("active_students"),
        count_bits("week_bits").alias("active_students_7d"),
    )
    enrollments = warehouse.registrations.groupBy(
        to_day("registration_date").alias("full_date")
    )
    return (
        calendar(spark, first_day, last_day)
        .select("full_date", "is_weekend")
        .join(activity, "full_date", "left")
        .join(enrollments.agg(F.count("*").alias("enrollments")), "full_date", "left")
        .fillna(0)
    )


def seasonal_activity(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("quarter", "month_name", "day_name", "is_weekend"),
) -> DataFrame:
    """Return attempt and exact distinct student counts by calendar attributes, such as weekday."""
    attempts = open_warehouse(spark, source).progress.withColumn(
        "day", to_day("start_time")
    )
    daily_bitsets = build_id_bitsets(
        attempts, ["day"], "student_id", F.count("*").alias("attempts")
    )
    attributes = calendar_attributes("day")
    attempt_count = F.sum("attempts").alias("attempts")
    by_period = daily_bitsets.groupBy(
        *(attributes[name].alias(name) for name in by), "word"
    )
    period_bitsets = by_period.agg(attempt_count, F.bit_or("bits").alias("bits"))
    return period_bitsets.groupBy(*by).agg(
        attempt_count, count_bits("bits").alias("students")
    )


def cohort_completion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the completion funnel and median days to complete per course and enrollment month.

    The median is exact. Its aggregation state holds one count per distinct duration in days, so it
    is bounded by the date range rather than the cohort size.
    """
    warehouse = open_warehouse(spark, source)
    started_keys = warehouse.progress.select(*ENROLLMENT_KEY).distinct()
    enrollments = warehouse.registrations.join(
        started_keys.withColumn("has_started", F.lit(True)), ENROLLMENT_KEY, "left"
    )
    days_to_complete = F.datediff(
        to_day("completion_date"), to_day("registration_date")
    )
    cohorts = enrollments.groupBy(
        "course_id", month_start("registration_date").alias("reg_month")
    )
    return cohorts.agg(
        F.count("*").alias("enrolled"),
        F.count("has_started").alias("started"),
        F.count("completion_date").alias("finished"),
        (F.count("completion_date") / F.count("*")).alias("completion_rate"),
        F.median(days_to_complete).alias("median_days"),
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each sign-up cohort active in each month from sign-up onward."""
    warehouse = open_warehouse(spark, source)
    signup_month = month_start("registration_date").alias("signup_month")
    students = warehouse.students.select("student_id", signup_month)
    cohort_sizes = students.groupBy("signup_month").agg(
        F.count("*").alias("cohort_size")
    )

    active_month = month_start("start_time").alias("active_month")
    activity = warehouse.progress.select("student_id", active_month).distinct()
    activity = activity.join(students, "student_id").filter(
        "active_month >= signup_month"
    )
    month_offset = calendar_months_between("signup_month", "active_month").alias(
        "month_offset"
    )
    active_counts = activity.groupBy("signup_month", month_offset).agg(
        F.count("*").alias("active_students")
    )
    return active_counts.join(cohort_sizes, "signup_month").select(
        "signup_month",
        "month_offset",
        "cohort_size",
        "active_students",
        (F.col("active_students") / F.col("cohort_size")).alias("retention"),
    )
