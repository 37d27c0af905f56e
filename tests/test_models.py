"""Tests that validate the models against holdout data and reference solutions."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursemart import TableStore, Warehouse, open_warehouse, schema
from coursemart.functions.dates import timestamp_literal
from coursemart.plain_sql import load_statements
from coursemart.plans.models import completion, courses, scores, segments
from coursemart.plans.models.results import report_table_name
from tests.support import at, connect_duckdb, rows, values, make_warehouse

MODELS = [
    scores.calibrate_test_difficulty,
    scores.predict_test_score,
    completion.predict_course_completion,
    courses.recommend_courses,
    segments.segment_students,
]


def read_stored_report(spark, target, table):
    return TableStore(spark, target).read(report_table_name(table))


def override_warehouse_tables(spark, folder, **overrides):
    warehouse = open_warehouse(spark, folder)
    dfs = {table.name: warehouse[table] for table in schema.EXPORTED_TABLES}
    return Warehouse.from_frames(spark, dfs | overrides)


@pytest.mark.parametrize("job", MODELS)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert rows(job(spark, empty)) == []


def test_predictions_fall_back_to_priors_without_history(spark):
    holdout_time = at("2023-02-01")
    source = make_warehouse(
        spark,
        element_types=[{"type_name": "test"}],
        elements=[{}],
        registrations=[{"registration_date": holdout_time}],
        progress=[{"start_time": holdout_time, "score": 90}],
    )
    assert values(scores.predict_test_score(spark, source), "predicted_score") == [50.0]
    assert rows(completion.predict_course_completion(spark, source)) == [
        (1, False, 1, 0.5)
    ]
    assert rows(segments.segment_students(spark, source)) == [(1, 1, 1, 0.0, 0.0, 0)]


def test_adjusted_scores_match_closed_form_ridge_solution(spark, damaged):
    observed = connect_duckdb(damaged).sql(
        f"""SELECT student_id, element_id, first(score ORDER BY start_time, progress_id)::DOUBLE
            FROM ({load_statements()["scored_tests"]}) GROUP BY ALL"""
    )
    student_ids, test_ids, first_scores = map(np.array, zip(*observed.fetchall()))
    test_one_hot = test_ids[:, None] == np.unique(test_ids)
    design = np.hstack(
        [test_one_hot, student_ids[:, None] == np.unique(student_ids)]
    ).astype(float)
    normal_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    test_effects = np.linalg.solve(
        normal_matrix, design.T @ (first_scores - first_scores.mean())
    )[: test_one_hot.shape[1]]

    result_df = scores.calibrate_test_difficulty(spark, damaged).drop(
        "difficulty_level"
    )
    expected = [
        np.unique(test_ids),
        test_one_hot.sum(0),
        first_scores @ test_one_hot / test_one_hot.sum(0),
        first_scores.mean() + test_effects,
    ]
    np.testing.assert_allclose(
        rows(result_df), np.transpose(expected), rtol=0, atol=1e-5
    )


class TestScorePrediction:
    def test_outperforms_training_mean_baseline(self, spark, medium, target):
        scored_tests = connect_duckdb(medium).sql(load_statements()["scored_tests"])
        (train_mean,) = (
            scored_tests.filter("start_time < '2023-01-01'").avg("score").fetchall()[0]
        )
        holdout_ids = (
            scored_tests.filter("start_time >= '2023-01-01'")
            .select("progress_id")
            .fetchall()
        )

        predictions_df = scores.predict_test_score(spark, medium, target)
        assert rows(predictions_df, "progress_id") == sorted(holdout_ids)
        actual, predicted = np.array(
            rows(predictions_df, "score", "predicted_score"), dtype=float
        ).T
        rmse = [
            np.sqrt(np.mean((actual - estimate) ** 2))
            for estimate in (predicted, train_mean)
        ]
        assert (
            rmse[0] <= 0.85 * rmse[1]
            and 0 <= predicted.min()
            and predicted.max() <= 100
        )
        (report,) = rows(read_stored_report(spark, target, scores.PREDICTIONS_TABLE))
        assert report == pytest.approx((len(holdout_ids), *rmse))

    def test_no_leakage_from_current_or_future_attempts(self, spark, medium):
        attempts_df = open_warehouse(spark, medium).progress
        is_before_cutoff = F.col("start_time") < timestamp_literal(dt.date(2023, 5, 10))
        perturbed_df = attempts_df.filter(
            F.col("start_time") < timestamp_literal(dt.date(2023, 5, 11))
        ).withColumn(
            "score",
            F.when(is_before_cutoff, F.col("score")).otherwise(100 - F.col("score")),
        )
        actual, expected = (
            dict(
                rows(
                    scores.predict_test_score(spark, source),
                    "progress_id",
                    "predicted_score",
                )
            )
            for source in (
                override_warehouse_tables(
                    spark, medium, fact_student_progress=perturbed_df
                ),
                medium,
            )
        )
        assert actual.keys() & set(
            values(perturbed_df.filter(~is_before_cutoff), "progress_id")
        )
        assert actual == pytest.approx(
            {progress_id: expected[progress_id] for progress_id in actual}
        )


class TestCompletionPrediction:
    def test_meets_auc_and_brier_baselines_on_holdout(self, spark, medium, target):
        enrollments = (
            connect_duckdb(medium)
            .sql(
                """SELECT registration_id, completion_date IS NOT NULL, count(progress_id),
                      registration_date
               FROM dim_course_registrations r LEFT JOIN fact_student_progress f
                 ON (f.student_id, f.course_id) = (r.student_id, r.course_id)
                AND start_time >= registration_date
                AND start_time < registration_date + INTERVAL 14 DAY
               GROUP BY ALL ORDER BY ALL"""
            )
            .fetchall()
        )
        base_rate = np.mean(
            [row[1] for row in enrollments if row[3] < at("2022-07-01")]
        )
        holdout = [row for row in enrollments if row[3] >= at("2022-07-01")]

        predictions = rows(completion.predict_course_completion(spark, medium, target))
        assert [row[:3] for row in predictions] == [row[:3] for row in holdout]
        eval_rows = [
            row
            for row, enrollment in zip(predictions, holdout)
            if enrollment[3] < at("2023-03-01")
        ]
        _, labels, early_attempts, probability = np.array(eval_rows).T

        def compute_auc(score):
            return (
                np.sign(score[labels == 1, None] - score[labels == 0]).mean() + 1
            ) / 2

        brier_scores = [
            np.mean((labels - estimate) ** 2) for estimate in (probability, base_rate)
        ]
        auc_scores = [compute_auc(probability), compute_auc(early_attempts)]
        assert (
            auc_scores[0] >= auc_scores[1] - 0.02
            and brier_scores[0] <= 0.85 * brier_scores[1]
        )
        (report,) = rows(
            read_stored_report(spark, target, completion.PREDICTIONS_TABLE)
        )
        assert report == pytest.approx((len(eval_rows), *auc_scores, *brier_scores))

    def test_no_leakage_from_holdout_labels(self, spark, damaged):
        is_training = F.col("registration_date") < timestamp_literal(
            dt.date(2022, 7, 1)
        )
        outcome_columns = ("completion_date", "is_active")
        masked_columns = {
            name: F.when(is_training, F.col(name)) for name in outcome_columns
        }
        masked_df = open_warehouse(spark, damaged).registrations.withColumns(
            masked_columns
        )
        actual, expected = (
            rows(completion.predict_course_completion(spark, source).drop("finished"))
            for source in (
                override_warehouse_tables(
                    spark, damaged, dim_course_registrations=masked_df
                ),
                damaged,
            )
        )
        np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize("exports", ["medium", "damaged"])
def test_recommendations_match_brute_force_ranking(spark, request, target, exports):
    folder = request.getfixturevalue(exports)
    train = defaultdict(list)
    holdout = defaultdict(list)
    enrollments_df = open_warehouse(spark, folder).registrations
    for student, registered_at, course in rows(
        enrollments_df, "student_id", "registration_date", "course_id"
    ):
        (train if registered_at < at("2023-03-01") else holdout)[student].append(course)
    popularity = Counter(course for history in train.values() for course in history)
    cooccurrences = Counter(
        frozenset((course, other))
        for history in train.values()
        for i, course in enumerate(history)
        for other in history[i + 1 :]
    )

    def get_top_courses(history, seeds):
        def sort_key(course):
            similarities = [
                cooccurrences[frozenset((seed, course))] / (popularity[seed] + 5)
                for seed in seeds
            ]
            weighted = [
                similarity / recency_rank
                for recency_rank, similarity in enumerate(reversed(similarities), 1)
            ]
            return -max(weighted, default=0), -popularity[course], course

        return sorted(popularity.keys() - history, key=sort_key)[:5]

    model_recs = {
        student: get_top_courses(history, history) for student, history in train.items()
    }
    baseline_recs = {
        student: get_top_courses(history, []) for student, history in train.items()
    }
    assert rows(courses.recommend_courses(spark, folder, target)) == [
        (student, *ranked_course)
        for student, top_courses in model_recs.items()
        for ranked_course in enumerate(top_courses, 1)
    ]
    eval_students = train.keys() & holdout.keys()
    hit_rates = [
        np.mean(
            [bool({*recs[student]} & {*holdout[student]}) for student in eval_students]
        )
        for recs in (model_recs, baseline_recs)
    ]
    (report,) = rows(read_stored_report(spark, target, courses.RECOMMENDATIONS_TABLE))
    assert (
        report == pytest.approx((len(eval_students), *hit_rates))
        and hit_rates[0] >= 1.5 * hit_rates[1]
    )


@pytest.mark.parametrize(("oldest", "companion"), [(20, 21), (30, 31)])
def test_oldest_of_ten_courses_affects_recommendations(spark, oldest, companion):
    histories = {1: [oldest, *range(1, 10)], 2: [20, 21], 3: [30, 31], 4: [40], 5: [40]}
    enrollments = [
        {
            "student_id": student,
            "course_id": course,
            "registration_date": at(f"2022-{month:02}-01"),
        }
        for student, history in histories.items()
        for month, course in enumerate(history, 1)
    ]
    recs_df = courses.recommend_courses(
        spark, make_warehouse(spark, registrations=enrollments), places=1
    )
    assert rows(recs_df)[0] == (1, 1, companion)


@pytest.mark.parametrize("exports", ["medium", "damaged"])
def test_segments_are_compact_and_match_nearest_centroid(
    spark, request, target, exports
):
    folder = request.getfixturevalue(exports)
    expected_features = connect_duckdb(folder).sql(
        """SELECT student_id, count(*), count(DISTINCT start_time::DATE),
                  avg((is_completed IS TRUE)::INTEGER), avg((hour(start_time) >= 18)::INTEGER)
           FROM fact_student_progress GROUP BY ALL ORDER BY ALL"""
    )
    result = np.array(rows(segments.segment_students(spark, folder, target)))
    np.testing.assert_allclose(result[:, :5], expected_features.fetchall())

    features, labels = np.hstack([np.log(result[:, 1:3]), result[:, 3:5]]), result[
        :, 5
    ].astype(int)
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array([features[labels == label].mean(0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert np.mean(squared_distances.argmin(1) == labels) >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.58 * (features**2).sum()
    sizes = rows(
        read_stored_report(spark, target, segments.SEGMENTS_TABLE),
        "segment",
        "students",
    )
    assert dict(sizes) == Counter(labels.tolist())


def test_recommendations_exclude_already_enrolled_courses(spark):
    pairs = [(1, 1), (1, 2), (1, 3), (2, 3), (-3, 2), (-3, 3)]
    enrollments = [
        {"student_id": student, "course_id": course} for student, course in pairs
    ]
    holdout_enrollment = {
        "student_id": 4,
        "course_id": 4,
        "registration_date": at("2023-03-01"),
    }
    source = make_warehouse(spark, registrations=[*enrollments, holdout_enrollment])
    assert rows(courses.recommend_courses(spark, source)) == [
        (-3, 1, 1),
        (2, 1, 2),
        (2, 2, 1),
    ]


def test_four_distinct_activity_profiles_map_to_four_segments(spark):
    profiles = [
        (completed, time_of_day)
        for completed in (True, None)
        for time_of_day in ("17:59:59", "18:00:00")
    ]
    attempts = [
        {
            "student_id": student_id,
            "is_completed": completed,
            "start_time": at(f"2022-01-01 {time_of_day}"),
        }
        for student_id, (completed, time_of_day) in enumerate(profiles * 15)
    ]
    segments_df = segments.segment_students(
        spark, make_warehouse(spark, progress=attempts)
    )
    segment_profiles = set(
        rows(segments_df, "segment", "completed_share", "evening_share")
    )
    assert sorted(segment for segment, *_ in segment_profiles) == [0, 1, 2, 3]


def test_calibration_uses_first_valid_score_per_student_and_test(spark):
    attempts = [
        {"element_id": element, "start_time": dt.datetime(2022, 1, day), "score": score}
        for element, day, score in [(1, 3, 100), (1, 2, 40), (1, 1, 101), (2, 1, 60)]
    ]
    source = make_warehouse(
        spark,
        element_types=[{"type_name": "test"}],
        elements=[{}, {"difficulty_level": 2}],
        progress=[*attempts, {"element_id": 99, "score": 0}, {"score": None}],
    )
    assert rows(scores.calibrate_test_difficulty(spark, source)) == [
        (1, None, 1, 40.0, pytest.approx(50 - 10 / 6)),
        (2, 2, 1, 60.0, pytest.approx(50 + 10 / 6)),
    ]
