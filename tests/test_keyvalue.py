"""Consistency tests for the key-value export and the dump readers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coursemart import Warehouse, open_warehouse
from coursemart.plans.catalog.courses import distinct_courses
from coursemart.plans.keyvalue import lookups
from coursemart.plans.keyvalue.export import kv_export
from coursemart.plans.keyvalue.health import kv_index_audit
from coursemart.plans.keyvalue.imports import kv_import_elements, kv_import_progress
from coursemart.plans.keyvalue.questions import (
    hard_topic_courses,
    students_registered_last_year,
)
from coursemart.plans.progress import views
from coursemart.schema import RECORD_KEY
from tests.support import at, rows, make_warehouse


@pytest.fixture(scope="module")
def exported(spark, medium):
    return Warehouse.from_frames(spark, {"kv_dump": kv_export(spark, medium)})


def test_progress_records_round_trip(spark, medium, exported):
    imported_df = (
        kv_import_progress(spark, exported).filter("bad_fields = 0").drop("bad_fields")
    )
    assert rows(imported_df) == rows(views.progress_state(spark, medium))


def test_element_metadata_round_trip(spark, medium, exported):
    assert rows(kv_import_elements(spark, exported)) == rows(
        views.element_metadata(spark, medium)
    )


def test_audit_of_fresh_export_flags_only_retried_completed_elements(
    spark, medium, exported
):
    ever_completed_df = open_warehouse(spark, medium).progress.filter("is_completed")
    currently_completed_df = views.progress_state(spark, medium).filter("completed")
    retried_keys = set(rows(ever_completed_df, *RECORD_KEY)) - set(
        rows(currently_completed_df, *RECORD_KEY)
    )
    expected = [("completed", *key, "remove") for key in sorted(retried_keys)]
    assert rows(kv_index_audit(spark, exported)) == expected


def test_hard_topic_courses_match_warehouse(spark, medium, exported):
    elements_by_course = hard_topic_courses(
        spark, exported, difficulty_above=2
    ).groupBy("course_id")
    expected = rows(distinct_courses(spark, medium, difficulty_above=2))
    assert (
        expected
        and rows(elements_by_course.agg(F.count("*"), F.max("difficulty_level")))
        == expected
    )


def test_students_registered_last_year_match_warehouse(spark, medium, exported):
    as_of = dt.date(2022, 1, 1)
    registered_df = views.student_registration_dates(spark, medium, as_of).filter(
        "signed_up_last_year"
    )
    expected = rows(registered_df, "student_id")
    assert (
        expected
        and rows(students_registered_last_year(spark, exported, as_of)) == expected
    )


def test_hard_element_without_progress_record_has_null_course(spark):
    def make_element_entries(element_id, members):
        return [
            {
                "store_key": f"element_topic:{element_id}",
                "kind": "string",
                "text_value": "Hadoop",
            },
            {
                "store_key": f"element_difficulty:{element_id}",
                "kind": "string",
                "text_value": " 4",
            },
            {
                "store_key": f"students_by_element:{element_id}",
                "kind": "set",
                "members": members,
            },
        ]

    record = {"kind": "hash", "hash_fields": [("course_id", "5")]}
    hashes = [
        {"store_key": f"progress:10:{element_id}", **record} for element_id in (1, 2)
    ]
    dump = [
        *make_element_entries(1, ["10", "11"]),
        *make_element_entries(2, ["10", "9"]),
        *make_element_entries(3, ["guest"]),
        *hashes,
    ]
    assert rows(hard_topic_courses(spark, make_warehouse(spark, kv_dump=dump * 2))) == [
        (None, 2, 4, "Course  (element 2, difficulty 4)"),
        (5, 1, 4, "Course 5 (element 1, difficulty 4)"),
    ]


def test_incomplete_retry_overwrites_state_but_keeps_completed_elements(spark):
    retry = {"start_time": at("2022-02-02"), "is_completed": False}
    late_arrival = {
        "start_time": at("2022-02-01"),
        "is_completed": True,
        "duration_seconds": 9,
    }
    source = make_warehouse(spark, progress=[retry, late_arrival])
    state_df = views.progress_state(spark, source)
    assert rows(state_df, "duration_seconds", "completed") == [(None, False)]
    assert rows(views.completed_elements(spark, source)) == [(1, [1], 1)]


def test_batch_lookups_fetch_keys_by_value_type(spark, tmp_path):
    dump = [
        {"store_key": "a:1", "kind": "string", "text_value": "text"},
        {"store_key": "a:2", "kind": "set", "members": ["x", "y", "x"]},
        {
            "store_key": "b:1",
            "kind": "hash",
            "hash_fields": [("f", "first"), ("f", "second")],
        },
    ]
    source = make_warehouse(spark, kv_dump=dump * 2)
    keys_path = tmp_path / "keys.txt"
    keys_path.write_text("a:1\na:2\nb:1\nb:1\n")
    assert rows(lookups.kv_scan(spark, source, "a:")) == [
        ("a:1", "string"),
        ("a:2", "set"),
    ]
    strings_df = lookups.fetch_strings(spark, source, str(keys_path))
    assert rows(strings_df) == [("a:1", "text"), ("a:2", None), ("b:1", None)]
    fields_df = lookups.fetch_fields(spark, source, str(keys_path), "f")
    assert rows(fields_df) == [("a:1", None), ("a:2", None), ("b:1", "first")]
    assert rows(lookups.fetch_members(spark, source, str(keys_path))) == [
        ("a:2", "x"),
        ("a:2", "y"),
    ]
