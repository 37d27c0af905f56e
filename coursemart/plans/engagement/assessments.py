"""Test score statistics and leaderboards. Only scores from 0 to 100 are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.scores import hundredths, mean_score, is_valid_score
from coursemart.operators.groups import top_n_per_group
from coursemart.plans.catalog.lookups import elements_of_type
from coursemart.schema import ENROLLMENT_KEY, RECORD_KEY, SCORED_TYPE
from coursemart.sources.scratch import materialize
from coursemart.sources.warehouse import Source, Warehouse, open_warehouse


def scored_elements(warehouse: Warehouse) -> DataFrame:
    """Return the `element_id` and `difficulty_level` of every test."""
    return elements_of_type(warehouse, SCORED_TYPE).select(
        "element_id", "difficulty_level"
    )


def scored_attempts(warehouse: Warehouse) -> DataFrame:
    """Return attempts with a valid score. Nearly all are on tests, so aggregate before joining."""
    return warehouse.progress.filter(is_valid_score("score"))


def first_and_best_scores(attempts: DataFrame) -> DataFrame:
    """Return the `first_score` and `best_score` per student and element."""
    return attempts.groupBy(RECORD_KEY).agg(
        F.min_by("score", F.struct("start_time", "progress_id")).alias("first_score"),
        F.max("score").alias("best_score"),
    )


def score_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute score statistics per test, with mean first and best scores to show retake gains.

    The median is exact and is computed from a score histogram of at most 10,001 rows per test.
    """
    warehouse = open_warehouse(spark, source)
    attempts = scored_attempts(warehouse)
    histogram = attempts.groupBy(
        "element_id", hundredths("score").alias("hundredths")
    ).count()
    distribution = histogram.groupBy("element_id").agg(
        F.sum("count").alias("attempts"),
        (F.sum(F.col("hundredths") * F.col("count")) / (F.sum("count") * 100)).alias(
            "mean_score"
        ),
        (F.percentile("hundredths", 0.5, F.col("count")) / 100).alias("median_score"),
    )
    by_element = first_and_best_scores(attempts).groupBy("element_id")
    retake_stats = by_element.agg(
        F.count("*").alias("students"),
        mean_score("first_score").alias("mean_first_score"),
        mean_score("best_score").alias("mean_best_score"),
    )
    statistics = distribution.join(retake_stats, "element_id")
    return statistics.join(scored_elements(warehouse), "element_id").select(
        "element_id",
        "difficulty_level",
        "attempts",
        "students",
        "mean_score",
        "median_score",
        "mean_first_score",
        "mean_best_score",
    )


def course_leaderboard(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return each course's `top_n` enrolled students by sum of best test scores, including ties."""
    warehouse = open_warehouse(spark, source)
    by_test = scored_attempts(warehouse).groupBy(*ENROLLMENT_KEY, "element_id")
    best_scores = by_test.agg(F.max("score").alias("score")).join(
        scored_elements(warehouse), "element_id"
    )
    totals = best_scores.groupBy(ENROLLMENT_KEY).agg(
        F.count("*").alias("tests"),
        F.sum("score").cast("decimal(18,2)").alias("points"),
    )
    enrolled_totals = totals.join(
        warehouse.registrations.select(ENROLLMENT_KEY), ENROLLMENT_KEY
    )
    student_points = materialize(
        enrolled_totals.select("course_id", "student_id", "tests", "points")
    )
    return top_n_per_group(student_points, "course_id", "points", top_n, "place")
