"""Test reports on small, hand-written datasets whose expected results are easy to verify."""

import datetime as dt
from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from coursemart import TableStore
from coursemart.plans.reports import estimates
from coursemart.plans.reports.ad_hoc import run_sql
from coursemart.plans.reports.cohort_duration import (
    cohort_max_duration,
    refresh_cohort_report,
)
from coursemart.plans.reports.delivery import export_reports
from coursemart.plans.reports.slices import progress_slice
from coursemart.plans.reports.topic_popularity import top_topics_last_year
from tests.support import at, connect_duckdb, rows, values, make_warehouse

DATE_IN_2023 = dt.date(2023, 6, 1)


def build_school_warehouse(spark, **overrides):
    """Build a warehouse where lesson n has topic n, element 1 is a hard video and student 1 enrolled in March 2022."""
    tables = {
        "element_types": [{"type_name": "video"}, {"type_name": "Video"}],
        "topics": [
            {"topic_name": "Hadoop"},
            {"topic_name": "Applied HADOOP"},
            {"topic_name": "HDFS", "parent_topic_id": 1},
        ],
        "lessons": [{"topic_id": n} for n in (1, 2, 3, 4)],
        "elements": [
            {"difficulty_level": 4},
            {"difficulty_level": 3},
            {"difficulty_level": None},
            {"difficulty_level": 5, "element_type_id": 2},
        ],
        "registrations": [{"registration_date": at("2022-03-05")}],
    }
    return make_warehouse(spark, **(tables | overrides))


class TestCohortMaxDuration:
    def test_filters_on_lesson_topic_and_ignores_parent_topic(self, spark):
        attempts = [{"lesson_id": n, "duration_seconds": n} for n in (3, 2, 1)]
        report = cohort_max_duration(
            spark, build_school_warehouse(spark, progress=attempts)
        ).collect()
        assert report == [(2022, 3, 1, 1), (2022, 3, 2, 2)]

    def test_type_difficulty_and_topic_filters_are_configurable(self, spark):
        attempts = [{"element_id": n, "duration_seconds": n * 10} for n in (1, 2, 3, 4)]
        source = build_school_warehouse(spark, progress=attempts)

        def get_max_durations(**filters):
            return values(cohort_max_duration(spark, source, **filters), "max_duration")

        assert get_max_durations() == [10]
        assert get_max_durations(difficulty_above=0) == [20]
        assert get_max_durations(type_name="Video") == [40]
        assert (
            get_max_durations(type_name="audio")
            == get_max_durations(topic_text="applied")
            == []
        )

    def test_keeps_open_attempts_and_excludes_unenrolled_attempts(self, spark):
        source = build_school_warehouse(
            spark, progress=[{}, {"course_id": 2, "duration_seconds": 99}]
        )
        assert rows(cohort_max_duration(spark, source)) == [(2022, 3, 1, None)]

    def test_refresh_is_idempotent(self, spark, medium, target):
        columns = ["reg_year", "reg_month", "lesson_id", "max_duration"]
        first_df = refresh_cohort_report(spark, medium, target)
        second_df = refresh_cohort_report(spark, medium, target)
        assert set(values(first_df, "merge_action")) == {
            "inserted",
            "updated",
            "unchanged",
        }
        assert set(values(second_df, "merge_action")) == {"unchanged"}
        assert rows(TableStore(spark, target).read("cohort_max_duration")) == rows(
            first_df, *columns
        )


class TestTopTopics:
    def test_keeps_ties_and_counts_distinct_students(self, spark):
        source = build_school_warehouse(
            spark, progress=[{"lesson_id": n} for n in (1, 1, 1, 3)]
        )
        assert rows(top_topics_last_year(spark, source, DATE_IN_2023)) == [
            (1, "Hadoop"),
            (3, "HDFS"),
        ]
        assert rows(top_topics_last_year(spark, source, dt.date(2022, 12, 31))) == []

    def test_returns_no_rows_when_top_topic_is_missing_from_dimension(self, spark):
        source = build_school_warehouse(
            spark,
            registrations=[{"student_id": 1}, {"student_id": 2}],
            progress=[
                {"lesson_id": 1},
                {"lesson_id": 4},
                {"lesson_id": 4, "student_id": 2},
            ],
        )
        assert rows(top_topics_last_year(spark, source, DATE_IN_2023)) == []

    def test_reference_date_defaults_to_today(self, spark):
        last_year = dt.datetime(dt.date.today().year - 1, 7, 1)
        source = build_school_warehouse(
            spark, registrations=[{"registration_date": last_year}], progress=[{}]
        )
        assert rows(top_topics_last_year(spark, source)) == [(1, "Hadoop")]


class TestDelivery:
    @staticmethod
    def delivered(spark, root):
        part_files = sorted(Path(root).rglob("part-*"))
        return "".join(part_file.read_text("utf-8") for part_file in part_files)

    def test_output_is_sorted_and_overwritten_on_rerun(self, spark, target):
        source = build_school_warehouse(
            spark, progress=[{"lesson_id": 2, "duration_seconds": 7}, {"lesson_id": 1}]
        )
        export_reports(spark, source, target, DATE_IN_2023)
        assert self.delivered(spark, f"{target}/cohort_max_duration") == (
            "reg_year\treg_month\tlesson_id\tmax_duration\n2022\t3\t1\tNone\n2022\t3\t2\t7\n"
        )
        export_reports(spark, source, target, dt.date(2030, 1, 1))
        assert (
            self.delivered(spark, f"{target}/top_topics_last_year")
            == "topic_id\ttopic_name\n"
        )

    def test_failed_report_raises(self, spark, tmp_path, target):
        with pytest.raises(AnalysisException):
            export_reports(spark, str(tmp_path / "nowhere"), target)


class TestRunSql:
    def test_parameter_binding_prevents_sql_injection(self, spark):
        statement = "SELECT topic_id FROM dim_topics WHERE topic_name = "
        assert rows(
            run_sql(spark, build_school_warehouse(spark), statement + "?", ["HDFS"])
        ) == [(3,)]
        assert (
            rows(
                run_sql(
                    spark,
                    build_school_warehouse(spark),
                    statement + ":n",
                    {"n": "x' OR 'a' = 'a"},
                )
            )
            == []
        )

    def test_timestamp_parameter_is_timezone_naive(self, spark):
        dst_gap_timestamp = at("2022-03-13 02:30")
        result_df = run_sql(
            spark,
            build_school_warehouse(spark),
            "SELECT ? AS moment",
            [dst_gap_timestamp],
        )
        assert rows(result_df) == [(dst_gap_timestamp,)]

    def test_invalid_statement_raises(self, spark):
        with pytest.raises(AnalysisException):
            run_sql(
                spark, build_school_warehouse(spark), "SELECT nothing FROM dim_topics"
            )


class TestProgressSlice:
    @pytest.mark.parametrize(
        ("filters", "attempts"),
        [
            ({}, 5),
            ({"min_difficulty": 4}, 2),
            ({"max_difficulty": 4, "topic_text": "applied"}, 1),
            ({"types": ["Video"]}, 1),
            ({"types": []}, 0),
            ({"since": dt.date(2022, 1, 2), "before": dt.date(2022, 1, 4)}, 2),
        ],
    )
    def test_combines_filters_and_joins_only_required_dimensions(
        self, spark, filters, attempts
    ):
        progress = [
            {"element_id": n, "lesson_id": n, "start_time": dt.datetime(2022, 1, n)}
            for n in range(1, 6)
        ]
        source = build_school_warehouse(spark, progress=progress)
        counts_df = progress_slice(spark, source, measures=["attempts"], **filters)
        assert rows(counts_df) == [(attempts,)]

    def test_unknown_grouping_column_error_lists_valid_options(self, spark):
        with pytest.raises(ValueError, match="start_month"):
            progress_slice(spark, build_school_warehouse(spark), by=["month"])


@pytest.mark.parametrize("exports", ["medium", "damaged"])
class TestEstimates:
    def test_approx_student_counts_are_within_tolerance(self, spark, request, exports):
        folder = request.getfixturevalue(exports)
        exact = connect_duckdb(folder).sql(
            """SELECT topic_id, coalesce(year(start_time)::VARCHAR, 'all'), count(*),
                      count(DISTINCT student_id)
               FROM fact_student_progress JOIN dim_lessons USING (lesson_id)
               GROUP BY topic_id, ROLLUP (year(start_time)) ORDER BY ALL"""
        )
        estimated = rows(estimates.approx_topic_students(spark, folder))
        for estimate, expected in zip(estimated, exact.fetchall(), strict=True):
            assert estimate[:3] == expected[:3]
            assert estimate[3] == pytest.approx(expected[3], rel=0.03, abs=1)

    def test_approx_quantiles_are_within_rank_tolerance(self, spark, request, exports):
        folder = request.getfixturevalue(exports)
        exact = connect_duckdb(folder).sql(
            """SELECT type_name, difficulty_level, list_sort(list(duration_seconds))
               FROM fact_student_progress JOIN dim_learning_elements USING (element_id)
               JOIN dim_element_types ON type_id = element_type_id
               WHERE duration_seconds >= 0 GROUP BY ALL ORDER BY ALL NULLS FIRST"""
        )
        estimated = rows(estimates.approx_duration_quantiles(spark, folder))
        for estimate, (*group, durations) in zip(
            estimated, exact.fetchall(), strict=True
        ):
            n = len(durations)
            tolerance = 0.002 * len(durations) + 1
            assert [*estimate[:3], estimate[-1]] == [*group, n, durations[-1]]
            for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:6]):
                min_rank = bisect_left(durations, value) + 1
                max_rank = bisect_right(durations, value)
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance <= quantile * n <= max_rank + tolerance
                )


def test_estimates_are_exact_for_small_inputs(spark):
    attempts = [
        {
            "start_time": dt.datetime(year, 1, 1),
            "element_id": 3,
            "duration_seconds": seconds,
        }
        for year, seconds in [(2021, 0), (2022, 8), (2022, 8), (2022, -1), (2022, None)]
    ]
    source = build_school_warehouse(
        spark, progress=[*attempts, {"lesson_id": 99, "element_id": 99}]
    )
    assert rows(estimates.approx_topic_students(spark, source)) == [
        (1, "2021", 1, 1),
        (1, "2022", 4, 1),
        (1, "all", 5, 1),
    ]
    quantiles_df = estimates.approx_duration_quantiles(spark, source)
    assert rows(quantiles_df) == [("video", None, 3, 8, 8, 8, 8)]
