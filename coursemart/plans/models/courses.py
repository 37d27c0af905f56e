"""Course co-enrollment analysis and recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemart.functions.dates import timestamp_literal
from coursemart.operators.joins import (
    lookup_join,
    lookup_join_aggregated,
    salted_lookup,
)
from coursemart.operators.numbering import with_row_numbers, with_group_row_numbers
from coursemart.operators.overlap import count_cooccurrences
from coursemart.operators.skew import repartition_for_fanout
from coursemart.plans.models.results import write_with_report
from coursemart.schema import ENROLLMENT_KEY
from coursemart.sources.scratch import materialize
from coursemart.sources.warehouse import Source, open_store, open_warehouse

RECOMMENDATIONS_TABLE = "course_recommendations"

# Added to a course's student count to down-weight one-off co-enrollments in small courses.
SMOOTHING = 5


def _count_students_per_course(enrollments: DataFrame) -> DataFrame:
    return enrollments.groupBy("course_id").agg(F.count("*").alias("students"))


def course_co_enrollment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pair of courses that share a student, with its Jaccard similarity (`overlap`)."""
    enrollments = open_warehouse(spark, source).registrations.select(ENROLLMENT_KEY)
    pairs = count_cooccurrences(enrollments, "student_id", "course_id")
    pairs = pairs.toDF("course_a", "course_b", "shared_students")
    for side in "ab":
        sizes = _count_students_per_course(enrollments).toDF(
            f"course_{side}", f"students_{side}"
        )
        pairs = lookup_join_aggregated(pairs, sizes, f"course_{side}")
    shared = F.col("shared_students")
    jaccard = (shared / (F.col("students_a") + F.col("students_b") - shared)).alias(
        "overlap"
    )
    return pairs.select(
        "course_a", "course_b", shared, "students_a", "students_b", jaccard
    )


def _rank_related_courses(history: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return the co-enrolled courses for each `seed` course, with their `score` and `rank`."""
    pairs = count_cooccurrences(
        history.select(ENROLLMENT_KEY), "student_id", "course_id"
    )
    symmetric_pairs = pairs.select(
        F.stack(F.lit(2), "low", "high", "high", "low"), "shared"
    )
    counts = symmetric_pairs.toDF("seed", "course_id", "shared")
    seed_sizes = popularity.select(F.col("course_id").alias("seed"), "students")
    score = (F.col("shared") / (F.col("students") + SMOOTHING)).alias("score")
    related = lookup_join(counts, seed_sizes, "seed").select("seed", "course_id", score)
    related = lookup_join(
        related, popularity.select("course_id", "popularity"), "course_id"
    )
    return with_group_row_numbers(
        related, ["seed"], [F.desc("score"), "popularity"], "rank"
    )


def _candidate_rank_limit(places: int) -> Column:
    """Explode ranks 1 to `taken + places`, enough to leave `places` after removing taken courses."""
    return F.explode(F.sequence(F.lit(1).cast("long"), F.col("taken") + places))


def _popular_candidates(
    students: DataFrame, popularity: DataFrame, places: int
) -> DataFrame:
    ranks = students.select(
        "student_id", _candidate_rank_limit(places).alias("popularity")
    )
    top_courses = materialize(
        popularity.join(ranks.select("popularity").distinct(), "popularity")
    )
    candidates = salted_lookup(ranks, top_courses, "popularity", "student_id")
    return candidates.select(*ENROLLMENT_KEY, "popularity", F.lit(0.0).alias("score"))


def _co_enrollment_candidates(
    students: DataFrame, history: DataFrame, related: DataFrame, places: int
) -> DataFrame:
    """Score related courses, weighting a student's n-th latest course by 1/n for interest drift."""
    seeds = repartition_for_fanout(
        lookup_join_aggregated(history, students, "student_id"), "turn"
    )
    ranks = seeds.select(
        "student_id",
        F.col("course_id").alias("seed"),
        (F.col("last_turn") - F.col("turn") + 1).alias("age"),
        _candidate_rank_limit(places).alias("rank"),
    )
    candidates = salted_lookup(ranks, related, ["seed", "rank"], "student_id")
    score = (F.col("score") / F.col("age")).alias("score")
    return candidates.select(*ENROLLMENT_KEY, "popularity", score)


def _select_top_recommendations(
    candidates: DataFrame, history: DataFrame, places: int
) -> DataFrame:
    scored = candidates.groupBy(ENROLLMENT_KEY).agg(
        F.max("score").alias("score"), F.min("popularity").alias("popularity")
    )
    rank_window = Window.partitionBy("student_id").orderBy(
        F.desc("score"), "popularity"
    )
    rank = F.row_number().over(rank_window).alias("place")
    eligible = scored.join(history, ENROLLMENT_KEY, "left_anti")
    return eligible.select("student_id", rank, "course_id").filter(
        F.col("place") <= places
    )


def _compute_hit_rates(holdout: DataFrame, **recommendations: DataFrame) -> DataFrame:
    """Compute each named list's hit rate: the share of `holdout` students who took a listed course."""
    for name, recommended in recommendations.items():
        hit_flags = recommended.select(*ENROLLMENT_KEY, F.lit(1).alias(name))
        holdout = holdout.join(hit_flags, ENROLLMENT_KEY, "left")
    hits = holdout.groupBy("student_id").agg(
        *(F.max(name).alias(name) for name in recommendations)
    )
    rates = [F.avg(F.zeroifnull(name)).alias(name) for name in recommendations]
    return hits.agg(F.count("*").alias("students"), *rates)


def recommend_courses(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: dt.date = dt.date(2023, 3, 1),
    places: int = 5,
) -> DataFrame:
    """Recommend the top `places` new courses per student, based on enrollments before `cutoff`.

    A candidate's score is its maximum similarity to any of the student's courses: the share of
    that course's students who also took the candidate, weighted by recency. Popularity breaks ties
    and provides fallback candidates. Because the score is a maximum, the best candidates are all
    near the top of some per-course ranking, so the result is exact without cross joining students
    with the catalog.

    The stored report compares the hit rate on later enrollments with a popularity-only baseline.
    """
    enrollments = open_warehouse(spark, source).registrations
    store = open_store(spark, target)
    is_training = F.col("registration_date") < timestamp_literal(cutoff)
    order = ["student_id", "registration_date", "course_id"]
    history = with_row_numbers(
        enrollments.filter(is_training).select(order), order, "turn"
    )
    popularity = with_row_numbers(
        _count_students_per_course(history),
        [F.desc("students"), "course_id"],
        "popularity",
    )
    students = history.groupBy("student_id").agg(
        F.count("*").alias("taken"), F.max("turn").alias("last_turn")
    )
    students = repartition_for_fanout(students, "last_turn")
    fallback = _popular_candidates(students, popularity, places)
    candidates = _co_enrollment_candidates(
        students, history, _rank_related_courses(history, popularity), places
    )

    def build_report(stored: DataFrame) -> DataFrame:
        holdout = enrollments.filter(~is_training).join(
            students, "student_id", "left_semi"
        )
        return _compute_hit_rates(
            holdout,
            hit_rate=stored,
            popular_hit_rate=_select_top_recommendations(fallback, history, places),
        )

    recommended = _select_top_recommendations(
        candidates.unionByName(fallback), history, places
    )
    return write_with_report(store, RECOMMENDATIONS_TABLE, recommended, build_report)
