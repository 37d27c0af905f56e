"""Course completion prediction from an enrollment's first two weeks of activity."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.bitsets import collect_bits
from coursemart.functions.dates import elapsed, timestamp_literal
from coursemart.functions.scores import mean_score, is_valid_score
from coursemart.operators.frames import literal_frame
from coursemart.operators.joins import skewed_lookup
from coursemart.plans.models.results import write_with_report
from coursemart.schema import ENROLLMENT_KEY
from coursemart.sources.editions import publish
from coursemart.sources.scratch import materialize_and_measure
from coursemart.sources.warehouse import Source, Warehouse, open_store, open_warehouse

PREDICTIONS_TABLE = "completion_predictions"
MODEL_FOLDER = "_models/completion"

EARLY_PERIOD = dt.timedelta(days=14)


def aggregate_early_activity(warehouse: Warehouse) -> DataFrame:
    """Return each enrollment's `finished` label and activity metrics for its first two weeks."""
    enrollments = warehouse.registrations
    age = elapsed("registration_date", "start_time")
    attempts = skewed_lookup(
        warehouse.progress, enrollments, ENROLLMENT_KEY, "progress_id"
    )
    early_attempts = attempts.filter(
        (age >= F.lit(dt.timedelta(0))) & (age < F.lit(EARLY_PERIOD))
    )
    day = F.extract(F.lit("day"), age)
    activity = early_attempts.groupBy("registration_id").agg(
        F.count("*").alias("early_attempts"),
        F.count_if("is_completed").alias("completed"),
        F.bit_count(collect_bits(day)).alias("active_days"),
        (F.max(day) + 1).alias("last_day"),
        mean_score(F.when(is_valid_score("score"), F.col("score"))).alias("mean_score"),
    )
    is_finished = F.col("completion_date").isNotNull().alias("finished")
    labelled = enrollments.select("registration_id", "registration_date", is_finished)
    return labelled.join(activity, "registration_id", "left").fillna(0)


def _feature_columns() -> list[Column]:
    attempts = F.col("early_attempts")
    features = [
        F.log1p(attempts),
        attempts == 0,
        F.col("completed") / F.greatest(attempts, F.lit(1)),
        F.col("active_days"),
        F.col("last_day"),
        F.col("mean_score"),
        F.col("mean_score") == 0,
    ]
    return [feature.cast("double") for feature in features]


def _with_features(enrollments: DataFrame) -> DataFrame:
    return enrollments.withColumn(
        "features", array_to_vector(F.array(*_feature_columns()))
    )


def train(enrollments: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the early activity of labelled enrollments.

    One all-zero example per class acts as a prior, so training succeeds even on empty input.
    """
    examples = _with_features(enrollments).select(
        "features", F.col("finished").cast("long")
    )
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(_feature_columns())))
    prior = enrollments.sparkSession.range(2, numPartitions=1).select(zero_vector, "id")
    regression = LogisticRegression(labelCol="finished", regParam=0.003, tol=1e-5)
    return regression.fit(examples.union(prior))


def _evaluate_model(predictions: DataFrame, base_rate: float) -> DataFrame:
    """Compute the model's ROC AUC and mean squared error, with a naive baseline for each."""
    predictions = predictions.withColumn("label", F.col("finished").cast("double"))
    count, num_classes, mse, base_rate_mse = predictions.agg(
        F.count("*"),
        F.count_distinct("label"),
        F.avg((F.col("label") - F.col("probability")) ** 2),
        F.avg((F.col("label") - base_rate) ** 2),
    ).first()

    def auc(score_column: str) -> float | None:
        scored = predictions.withColumn(
            "rawPrediction", F.col(score_column).cast("double")
        )
        return (
            BinaryClassificationEvaluator().evaluate(scored)
            if num_classes == 2
            else None
        )

    return literal_frame(
        predictions.sparkSession,
        [(count, auc("probability"), auc("early_attempts"), mse, base_rate_mse)],
        "enrollments long, auc double, early_attempts_auc double, mse double, base_rate_mse double",
    )


def predict_course_completion(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: dt.date = dt.date(2022, 7, 1),
    judged_before: dt.date = dt.date(2023, 3, 1),
) -> DataFrame:
    """Predict the completion `probability` of each enrollment made on or after `cutoff`.

    The model is trained on earlier enrollments, saved under `target`, and reloaded for scoring.
    The stored report evaluates it on enrollments made before `judged_before`, which have had time
    to finish.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    is_training = F.col("registration_date") < timestamp_literal(cutoff)
    enrollments, training_metrics = materialize_and_measure(
        aggregate_early_activity(warehouse),
        base_rate=F.coalesce(
            F.avg(F.when(is_training, F.col("finished").cast("int"))), F.lit(0.5)
        ),
    )
    trained_model = train(enrollments.filter(is_training))
    model_path = publish(spark, f"{store.root}/{MODEL_FOLDER}", trained_model.save)
    model = LogisticRegressionModel.load(model_path)
    predictions = model.transform(
        _with_features(enrollments.filter(~is_training))
    ).select(
        "registration_id",
        "registration_date",
        "finished",
        "early_attempts",
        vector_to_array("probability")[1].alias("probability"),
    )

    def build_report(stored: DataFrame) -> DataFrame:
        holdout = stored.filter(
            F.col("registration_date") < timestamp_literal(judged_before)
        )
        return _evaluate_model(holdout, training_metrics["base_rate"])

    stored_predictions = write_with_report(
        store, PREDICTIONS_TABLE, predictions, build_report
    )
    return stored_predictions.drop("registration_date")
