"""Tests that task count scales with attempts while task size stays bounded. Data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from coursemart import schema
from coursemart.operators import skew
from coursemart.plans.engagement.paths import lesson_transitions, study_sessions
from coursemart.plans.reports import drilldown
from coursemart.plans.reports.slices import progress_cube
from coursemart.sources.scratch import materialize
from tests.support import get_executed_plan, rows, make_warehouse


@pytest.fixture(params=[2, 4])
def students(spark, request):
    return request.param * max(spark.sparkContext.defaultParallelism, 8)


@pytest.fixture
def source(spark, students, monkeypatch):
    """Build a warehouse where each student takes two lessons of one module, at two rows per task."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2, raising=False)
    progress = [
        {
            "student_id": 64 * student,
            "lesson_id": n,
            "element_id": n,
            "is_completed": n == 1,
        }
        for student in range(students)
        for n in (1, 2)
    ]
    elements = [{"lesson_id": 1}, {"lesson_id": 2}]
    return make_warehouse(
        spark, modules=[{}], lessons=[{}, {}], elements=elements, progress=progress
    )


def get_shuffle_partition_counts(plan, *keys):
    """Return the partition count of each shuffle that hash-partitions on exactly these keys."""
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return [
        int(count)
        for count in re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\)", plan)
    ]


def test_cube_subtotal_partition_count_scales_with_input(spark, source, students):
    cube_df = progress_cube(spark, source)
    assert get_shuffle_partition_counts(get_executed_plan(cube_df), "word") == [
        3 * students
    ]
    assert rows(cube_df, "attempts", "students") == [(2 * students, students)] * 16


def test_study_sessions_partition_count_scales_with_input(spark, source, students):
    sessions_df = study_sessions(spark, source)
    assert get_shuffle_partition_counts(
        get_executed_plan(sessions_df), "student_id"
    ) == [students]
    assert (
        rows(sessions_df, "session_no", "attempts", "elements")
        == [(1, 2, 2)] * students
    )


def test_lesson_transitions_partition_count_scales_with_input(spark, source, students):
    transitions_df = lesson_transitions(spark, source)
    assert get_shuffle_partition_counts(
        get_executed_plan(transitions_df), "student_id", "course_id"
    ) == [students]
    assert rows(transitions_df, "from_lesson_id", "to_lesson_id", "students") == [
        (1, 2, students)
    ]


def test_drilldown_aggregates_all_levels_with_bounded_task_size(
    spark, source, students, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(drilldown, "materialize", materialize_spy)
    totals_df = drilldown.course_drilldown(spark, source).filter("student_id IS NULL")
    last_shuffle = plans[0].split("Exchange")[1]
    assert get_shuffle_partition_counts(last_shuffle, "student_id", "course_id") == [
        students
    ]
    assert rows(
        totals_df, "unit_level", "lesson_id", "students", "completed_share"
    ) == [
        ("course", None, students, 0.5),
        ("lesson", 1, students, 1.0),
        ("lesson", 2, students, 0.0),
        ("module", None, students, 0.5),
    ]


def test_routed_write_allows_concurrent_file_writer_per_table(
    spark, store, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    columns_by_table = {"even": ["id"], "odd": ["id"]}

    def check_conf_and_write(writer, path):
        assert int(spark.conf.get(conf_key)) > len(columns_by_table)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_conf_and_write)
    route = F.when(F.col("id") % 2 == 0, "even").otherwise("odd")
    even, odd = store.stage_routed(spark.range(0, 4, 1, 1), route, columns_by_table)
    assert (rows(even.rows), rows(odd.rows)) == ([(0,), (2,)], [(1,), (3,)])
    assert spark.conf.get(conf_key, None) is None
