"""Tests that loads preserve warehouse integrity and are idempotent and resumable."""

import pytest

from coursemart import TableStore, open_warehouse, schema
from coursemart.plans.loads.all_feeds import load_all_feeds, refused_records
from coursemart.plans.loads.attempts import (
    attempt_outcomes,
    build_progress_fact,
    validated_load,
)
from coursemart.plans.loads.outlines import load_course_outlines
from coursemart.plans.loads.people import load_students
from coursemart.plans.loads.topics import get_or_create_keys, load_topics
from coursemart.plans.quality.foreign_keys import ORPHANS_TABLE, check_foreign_keys
from tests.support import at, rows, values, make_warehouse

NOON = at("2023-10-01 12:00")


def student(email, **overrides):
    # The accounts in these tests are synthetic.
    defaults = {"first_name": "Test", "last_name": "Account", "registration_date": NOON}
    return {"record_type": "student", "email": email, **defaults, **overrides}


def make_outline(*modules):
    course = {"record_type": "course", "course_name": "New", "creation_date": NOON}
    return {**course, "modules": list(modules)}


def module(*topics):
    element = {"title": "e", "type_name": "test"}
    lessons = [
        {"lesson_name": "l", "topic_name": name, "elements": [element]}
        for name in topics
    ]
    return {"module_name": "m", "lessons": lessons}


def make_upload(**overrides):
    return {"student_id": 1, "element_id": 1, "start_time": NOON, **overrides}


def make_minimal_warehouse(spark, **extra_tables):
    """Build a warehouse with one row (id 1) per student and catalog table, plus `extra_tables`."""
    default_tables = {
        name: [{}] for name in ("students", "courses", "modules", "lessons", "elements")
    }
    lookup_tables = {
        "element_types": [{"type_name": "test"}],
        "topics": [{"topic_name": "Stored"}],
    }
    return make_warehouse(spark, **default_tables, **lookup_tables, **extra_tables)


def read_store_tables(spark, root):
    store = TableStore(spark, root)
    return {
        table.name: rows(store.read(table.name)) for table in schema.EXPORTED_TABLES
    }


def test_load_resumed_after_repeated_failures_matches_clean_run(
    spark, tmp_path, monkeypatch
):
    enrollment = {"record_type": "registration", "registration_date": NOON}
    source = make_minimal_warehouse(
        spark,
        dimension_feed=[
            make_outline(module("Fresh")),
            {"record_type": "topic", "topic_name": "Fresh"},
            student("new@example.com"),
            *(
                {**enrollment, "student_id": s, "course_id": c}
                for s, c in [(1, 1), (2, 1), (1, 2)]
            ),
        ],
        attempt_feed=[
            make_upload(),
            make_upload(student_id=2),
            make_upload(element_id=2),
        ],
    )
    clean_path = str(tmp_path / "clean")
    resumed_path = str(tmp_path / "stopped")
    expected = rows(load_all_feeds(spark, source, clean_path))
    rows_added = {name: count for name, _, count, _ in expected}
    assert rows_added == {table.name: 1 for table in schema.EXPORTED_TABLES} | {
        "dim_element_types": 0
    }

    original_commit = TableStore.commit
    for failing_table in (schema.STUDENTS, schema.REGISTRATIONS, schema.PROGRESS):

        def commit_or_fail(store, *changes, table=failing_table.name, **kwargs):
            if table in store and any(change.table == table for change in changes):
                raise OSError("stopped")
            original_commit(store, *changes, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(TableStore, "commit", commit_or_fail)
            load_all_feeds(spark, source, resumed_path)
    assert rows(load_all_feeds(spark, source, resumed_path)) == expected
    assert read_store_tables(spark, resumed_path) == read_store_tables(
        spark, clean_path
    )
    assert rows(refused_records(spark, resumed_path)) == [
        ("dim_course_registrations", 5, "unknown_student"),
        ("dim_course_registrations", 6, "unknown_course"),
        ("fact_student_progress", 2, "unknown_student"),
        ("fact_student_progress", 3, "unknown_element"),
    ]


def test_deduplicates_students_across_overlapping_feeds(spark, target):
    first_feed = [student("a@example.com", last_name=None), student("a@example.com")]
    second_feed = [*first_feed, student("a@example.com"), student("A@example.com")]
    load_students(
        spark, make_minimal_warehouse(spark, dimension_feed=first_feed), target
    )
    outcomes_df = load_students(
        spark, make_minimal_warehouse(spark, dimension_feed=second_feed), target
    )
    assert rows(outcomes_df, "feed_id", "outcome", "student_id") == [
        (1, "missing_value", None),
        (2, "loaded", 2),
        (3, "duplicate", None),
        (4, "loaded", 3),
    ]
    assert values(TableStore(spark, target).read("dim_students"), "student_id") == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(
    ("job", "flag"), [(load_topics, "is_new"), (get_or_create_keys, "created")]
)
def test_topic_ids_are_stable_across_reloads(spark, medium, target, job, flag):
    first_df = job(spark, medium, target)
    second_df = job(spark, medium, target)
    assert True in values(first_df, flag) and True not in values(second_df, flag)
    assert rows(second_df.drop(flag)) == rows(first_df.drop(flag))


def test_rejected_batch_stays_rejected_and_no_batch_is_published_twice(spark, target):
    first_feed = [
        make_upload(batch_id=1),
        make_upload(batch_id=2),
        make_upload(batch_id=2, score="87,5"),
    ]
    validated_load(
        spark, make_minimal_warehouse(spark, attempt_feed=first_feed), target
    )
    updated_source = make_minimal_warehouse(
        spark, attempt_feed=[*first_feed, make_upload(batch_id=2)]
    )
    assert rows(validated_load(spark, updated_source, target)) == [
        (1, 1, 0, True, 1),
        (2, 3, 1, False, 0),
    ]
    outcomes_df = attempt_outcomes(TableStore(spark, target))
    assert rows(outcomes_df, "attempt_id", "outcome", "score_text") == [
        (1, "loaded", None),
        (2, "held_back", None),
        (3, "bad_value", "87,5"),
        (4, "held_back", None),
    ]


def test_orphan_rows_are_stored_with_their_ids(spark, target):
    duplicates = [make_upload(attempt_id=5, element_id=8)] * 2
    source = make_minimal_warehouse(
        spark, progress=[{}, {"student_id": 9}], attempt_feed=duplicates
    )
    check_foreign_keys(spark, source, target)
    assert rows(TableStore(spark, target).read(ORPHANS_TABLE)) == [
        ("attempt_feed", "element_id", "dim_learning_elements", 8, 5),
        ("fact_student_progress", "student_id", "dim_students", 9, 2),
    ]


def test_backfills_attempts_loaded_before_fact_table_existed(spark, small, target):
    loaded_count = build_progress_fact(spark, small, target).count()
    rows_added = dict(
        rows(load_all_feeds(spark, small, target), "table_name", "rows_added")
    )
    assert rows_added[schema.PROGRESS.name] == loaded_count > 0


def test_outline_load_is_idempotent(spark, small, target):
    first_run, second_run = (
        rows(load_course_outlines(spark, small, target)) for _ in range(2)
    )
    assert first_run == second_run != []


def test_late_arriving_invalid_row_rolls_back_batch(spark, store, target):
    def load_uploads(*uploads):
        dimensions = dict.fromkeys(
            ["students", "element_types", "modules", "lessons", "elements"], [{}]
        )
        feed = [
            {
                "attempt_id": attempt_id,
                "batch_id": batch_id,
                "student_id": 1,
                "element_id": 1,
                "start_time": start_time,
            }
            for attempt_id, batch_id, start_time in uploads
        ]
        return rows(
            validated_load(
                spark, make_warehouse(spark, attempt_feed=feed, **dimensions), target
            )
        )

    store.create({schema.PROGRESS.name: schema.PROGRESS.schema})
    assert load_uploads((1, 7, NOON), (2, 7, NOON), (3, 8, NOON))[0] == (
        7,
        2,
        0,
        True,
        2,
    )
    assert load_uploads((4, 7, None)) == [(7, 3, 1, False, 0), (8, 1, 0, True, 1)]
    assert values(open_warehouse(spark, target).progress, "progress_id") == [3]
