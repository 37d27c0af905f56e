"""Student segmentation by study volume, frequency, completion rate and time of day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.dates import to_day
from coursemart.plans.models.results import write_with_report
from coursemart.sources.scratch import materialize_and_measure
from coursemart.sources.warehouse import Source, open_store, open_warehouse

SEGMENTS_TABLE = "student_segments"

EVENING_HOUR = 18
HABIT_FEATURES = ["attempts", "active_days", "completed_share", "evening_share"]


def compute_study_habits(attempts: DataFrame) -> DataFrame:
    """Compute each student's attempt count, active days, and completed and evening shares."""
    return attempts.groupBy("student_id").agg(
        F.count("*").alias("attempts"),
        F.count_distinct(to_day("start_time")).alias("active_days"),
        (F.count_if("is_completed") / F.count("*")).alias("completed_share"),
        (F.count_if(F.hour("start_time") >= EVENING_HOUR) / F.count("*")).alias(
            "evening_share"
        ),
    )


def _assign_segments(habits: DataFrame, segments: int, seed: int) -> DataFrame:
    features = F.array(
        F.log("attempts"), F.log("active_days"), "completed_share", "evening_share"
    )
    assembled = habits.withColumn("point", array_to_vector(features))
    scaler = StandardScaler(withMean=True, inputCol="point", outputCol="features")
    scaled = scaler.fit(assembled).transform(assembled)
    k_means = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(scaled).transform(scaled).drop("point", "features")


def _summarize_segments(students: DataFrame) -> DataFrame:
    means = [F.avg(feature).alias(f"mean_{feature}") for feature in HABIT_FEATURES]
    return students.groupBy("segment").agg(F.count("*").alias("students"), *means)


def segment_students(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    segments: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Cluster active students with k-means and return their study habits and `segment`.

    The two counts are log-transformed, and all four features are standardized so that none
    dominates. The stored report gives each segment's size and feature means.
    """
    attempts = open_warehouse(spark, source).progress
    store = open_store(spark, target)
    has_variance = F.min(F.struct(*HABIT_FEATURES)) != F.max(F.struct(*HABIT_FEATURES))
    habits, metrics = materialize_and_measure(
        compute_study_habits(attempts), differ=has_variance
    )
    if metrics["differ"]:
        students = _assign_segments(habits, segments, seed)
    else:
        students = habits.withColumn("segment", F.lit(0))
    return write_with_report(store, SEGMENTS_TABLE, students, _summarize_segments)
