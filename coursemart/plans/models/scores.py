"""Test difficulty calibration and student score prediction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemart.functions.dates import to_day, timestamp_literal
from coursemart.functions.scores import mean_score
from coursemart.operators.effects import fit_item_effects
from coursemart.operators.joins import lookup_join, lookup_join_aggregated
from coursemart.plans.engagement.assessments import (
    first_and_best_scores,
    scored_attempts,
    scored_elements,
)
from coursemart.plans.models.results import write_with_report
from coursemart.schema import RECORD_KEY, SCORE_SCALE
from coursemart.sources.scratch import materialize, materialize_and_measure
from coursemart.sources.warehouse import Source, open_store, open_warehouse

PREDICTIONS_TABLE = "score_predictions"

# Number of pseudo-observations used to shrink each estimate towards its prior.
PRIOR_WEIGHT = 5.0


def calibrate_test_difficulty(
    spark: SparkSession, source: Source, penalty: float = PRIOR_WEIGHT
) -> DataFrame:
    """Estimate each test's `adjusted_score`, the expected first score of an average student.

    The raw mean is biased upwards for tests taken only by strong students, so student and test
    effects are fitted jointly on each student's first score on each test.
    """
    warehouse = open_warehouse(spark, source)
    first_scores = first_and_best_scores(scored_attempts(warehouse)).drop("best_score")
    observations, metrics = materialize_and_measure(
        first_scores.join(scored_elements(warehouse), "element_id"),
        mean=mean_score("first_score"),
    )
    mean = metrics["mean"] or 0.0
    centered = observations.withColumn(
        "centered", F.col("first_score").cast("double") - mean
    )
    item_effects = fit_item_effects(
        centered, "student_id", "element_id", "centered", penalty
    )
    tests = observations.groupBy("element_id", "difficulty_level").agg(
        F.count("*").alias("students"), mean_score("first_score").alias("mean_score")
    )
    adjusted = item_effects.select(
        "element_id", (F.col("effect") + mean).alias("adjusted_score")
    )
    return tests.join(adjusted, "element_id")


def _smoothed_mean(total: Column, count: Column, prior: Column | float) -> Column:
    return (F.zeroifnull(total) + prior * PRIOR_WEIGHT) / (
        F.zeroifnull(count) + PRIOR_WEIGHT
    )


def _expected_scores(training: DataFrame, tests: DataFrame, mean: float) -> DataFrame:
    """Compute each test's `expected` score: its mean, shrunk towards its difficulty level's mean."""
    level = F.coalesce(
        F.col("difficulty_level").cast("string"), F.lit("unrated")
    ).alias("level")
    totals = training.groupBy("element_id").agg(
        F.sum("points").alias("total"), F.count("*").alias("count")
    )
    tests = tests.select("element_id", level).join(totals, "element_id", "left")
    prior = _smoothed_mean(F.sum("total"), F.sum("count"), mean)
    priors = tests.groupBy("level").agg(prior.alias("prior"))
    expected = _smoothed_mean(F.col("total"), F.col("count"), F.col("prior")).alias(
        "expected"
    )
    return materialize(
        lookup_join_aggregated(tests, priors, "level").select("element_id", expected)
    )


def _estimate_student_abilities(attempts: DataFrame) -> DataFrame:
    """Estimate ability per student and `day` as the smoothed mean residual over all earlier days.

    The window runs over daily aggregates, so its size is bounded by days rather than attempts.
    """
    daily_residuals = attempts.groupBy("student_id", "day").agg(
        F.sum(F.col("points") - F.col("expected")).alias("total"),
        F.count("*").alias("count"),
    )
    student_window = Window.partitionBy("student_id").orderBy("day")
    preceding = student_window.rowsBetween(Window.unboundedPreceding, -1)
    ability = _smoothed_mean(
        F.sum("total").over(preceding), F.sum("count").over(preceding), 0.0
    )
    return daily_residuals.select("student_id", "day", ability.alias("ability"))


def predict_test_score(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: dt.date = dt.date(2023, 1, 1),
) -> DataFrame:
    """Predict the score of each test attempt on or after `cutoff`, to help at-risk students early.

    Each test's expected score is learned from attempts before `cutoff`. A prediction adds the
    student's smoothed mean residual from the days before the attempt. The stored report compares
    the RMSE with a baseline that always predicts the training mean.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    tests = scored_elements(warehouse)
    attempts = scored_attempts(warehouse).withColumns(
        {"points": F.col("score").cast("double"), "day": to_day("start_time")}
    )
    is_training = F.col("start_time") < timestamp_literal(cutoff)
    training = attempts.filter(is_training)
    min_score, max_score = map(F.lit, map(float, SCORE_SCALE))
    mean_expr = F.coalesce(mean_score("score"), (min_score + max_score) / 2)
    mean = training.join(tests, "element_id").agg(mean_expr).first()[0]

    attempts = lookup_join(
        attempts, _expected_scores(training, tests, mean), "element_id"
    )
    holdout = attempts.filter(~is_training).join(
        _estimate_student_abilities(attempts), ["student_id", "day"]
    )
    predicted = F.least(
        F.greatest(F.col("expected") + F.col("ability"), min_score), max_score
    )
    predictions = holdout.select(
        "progress_id", *RECORD_KEY, "score", predicted.alias("predicted_score")
    )

    def build_report(stored: DataFrame) -> DataFrame:
        def rmse(estimate: Column | float) -> Column:
            return F.sqrt(F.avg((F.col("score").cast("double") - estimate) ** 2))

        return stored.agg(
            F.count("*").alias("attempts"),
            rmse(F.col("predicted_score")).alias("rmse"),
            rmse(mean).alias("training_mean_rmse"),
        )

    return write_with_report(store, PREDICTIONS_TABLE, predictions, build_report)
