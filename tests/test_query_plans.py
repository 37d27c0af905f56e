"""Test physical plan properties that results on small tables would not reveal."""

import re

import pytest

from coursemart import open_warehouse
from coursemart.jobs import discover_jobs
from coursemart.operators import skew
from coursemart.plans.keyvalue.export import build_kv_dump
from coursemart.plans.models.completion import aggregate_early_activity
from coursemart.plans.progress.merge import with_merge_action
from coursemart.sources.scratch import materialize
from tests.support import (
    LARGE_TABLE_SETTINGS,
    derive_exports,
    get_executed_plan,
    rows,
    settings,
)

JOBS = discover_jobs()

# Lower the AQE thresholds so that a partition of a few kilobytes counts as skewed.
AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "64KB",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_job_plan(spark, name, folder, **extra_settings):
    base_settings = {"spark.sql.maxMetadataStringLength": "2000"}
    with settings(spark, base_settings | extra_settings):
        return get_executed_plan(JOBS[name](spark, folder))


def get_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "cohort_max_duration",
        "top_topics_at_term_start",
        "topic_student_counts",
        "monthly_hadoop_progress",
        "progress_cube",
        "progress_state",
        "daily_activity",
        "cohort_retention",
        "enrollment_progress",
        "next_element",
        "study_sessions",
        "random_rows",
    ],
)
def test_report_scans_fact_table_once_without_python_udfs_or_cross_joins(
    spark, small, name
):
    plan = get_job_plan(spark, name, small, **LARGE_TABLE_SETTINGS)
    assert len(get_file_scans(plan, "fact_student_progress")) == 1
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)


def test_cohort_max_duration_prunes_columns_and_pushes_down_filters(spark, small):
    plan = get_job_plan(spark, "cohort_max_duration", small)
    (fact_scan,) = get_file_scans(plan, "fact_student_progress")
    assert fact_scan.split("ReadSchema:")[1].count(":") == 5
    assert (
        "GreaterThan(difficulty_level,3)"
        in get_file_scans(plan, "dim_learning_elements")[0]
    )


def test_cohort_max_duration_avoids_fact_shuffle_when_filtered_dimensions_are_small(
    spark, medium
):
    low_broadcast_threshold = {"spark.sql.autoBroadcastJoinThreshold": "3KB"}
    plan = get_job_plan(spark, "cohort_max_duration", medium, **low_broadcast_threshold)
    assert not re.search(r"hashpartitioning\((element|lesson)_id", plan)


def test_year_and_key_prefix_filters_are_pushed_down(spark, small):
    plan = get_job_plan(spark, "top_topics_at_term_start", small)
    assert "LessThan(registration_date,2023-01-01T00:00)" in plan
    plan = get_job_plan(spark, "new_students_at_term_start", small)
    assert "StringStartsWith(store_key,student_reg_date:)" in plan


def test_study_sessions_shuffles_once_without_skew(spark, small):
    assert get_job_plan(spark, "study_sessions", small).count("Exchange") == 1


@pytest.fixture(scope="module")
def skewed(medium, tmp_path_factory):
    """Return exports in which every third attempt has the same student, course and element."""
    script = """
        UPDATE fact_student_progress SET student_id = 2, course_id = 1, element_id = 4
        WHERE progress_id % 3 = 0
    """
    return derive_exports(medium, tmp_path_factory.mktemp("skewed"), script)


@pytest.mark.parametrize(
    "name", ["cohort_max_duration", "join_snowflake", "audit_fact_hierarchy"]
)
def test_fact_shuffle_join_splits_skewed_partition(spark, skewed, name):
    assert "skew=true" in get_job_plan(
        spark, name, skewed, **LARGE_TABLE_SETTINGS, **AGGRESSIVE_SKEW_JOIN_SETTINGS
    )


def early_activity_in(spark, folder):
    return aggregate_early_activity(open_warehouse(spark, folder))


@pytest.mark.parametrize(
    "job", [JOBS["join_snowflake"], JOBS["audit_fact_measures"], early_activity_in]
)
def test_salting_hot_enrollment_keys_preserves_results(spark, small, monkeypatch, job):
    expected = rows(job(spark, small))
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 20)
    with settings(spark, LARGE_TABLE_SETTINGS):
        result_df = job(spark, small)
        assert re.search(
            r"hashpartitioning\(student_id.*_salt", get_executed_plan(result_df)
        )
        assert rows(result_df) == expected


@pytest.mark.parametrize(
    "name",
    [
        "unenrolled_activity",
        "distinct_courses",
        "cohort_completion",
        "progress_state",
        "top_topics_at_term_start",
        "topic_student_counts",
    ],
)
def test_facts_are_partially_aggregated_before_first_shuffle(spark, small, name):
    plan = get_job_plan(spark, name, small, **LARGE_TABLE_SETTINGS)
    (scan,) = get_file_scans(plan, "fact_student_progress")
    assert "Aggregate" in plan.split(scan)[0].rsplit("Exchange", 1)[1]


def test_kv_dump_does_not_rescan_fact_table(spark, small):
    assert not get_file_scans(
        get_executed_plan(build_kv_dump(open_warehouse(spark, small))),
        "fact_student_progress",
    )


def test_small_merge_does_not_shuffle_existing_state(spark, medium):
    state_df = open_warehouse(spark, medium).progress.select(
        "student_id", "element_id", "start_time"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10KB"}):
        plan = get_executed_plan(
            with_merge_action(materialize(state_df.limit(5)), state_df)
        )
    (scan,) = get_file_scans(plan, "fact_student_progress")
    assert "BroadcastHashJoin" in plan.split(scan)[0].rsplit("Exchange", 1)[1]


def test_progress_slice_pushes_down_id_filters(spark, small):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            JOBS["progress_slice"](spark, small, course_id=1, student_id=2)
        )
    assert "EqualTo(course_id,1)" in plan and "EqualTo(student_id,2)" in plan
