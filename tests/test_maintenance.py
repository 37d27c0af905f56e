import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq

from coursemart import TableStore, open_warehouse, schema
from coursemart.plans.maintenance import rewrite
from coursemart.plans.maintenance.append import append_rows, compact_store
from coursemart.plans.maintenance.inventory import scan_table
from coursemart.plans.maintenance.setup import create_warehouse, seed_dimensions
from coursemart.plans.maintenance.truncate import truncate, truncate_cascade
from coursemart.sources.editions import get_current_version
from tests.support import (
    LARGE_TABLE_SETTINGS,
    get_executed_plan,
    rows,
    settings,
    values,
    make_warehouse,
)


def names(tables):
    return [table.name for table in tables]


def test_dependent_tables_and_load_order_follow_foreign_keys():
    assert schema.get_dependent_tables(schema.STUDENTS) == [
        schema.REGISTRATIONS,
        schema.PROGRESS,
    ]
    assert schema.get_dependent_tables(schema.TOPICS) == [
        schema.LESSONS,
        schema.ELEMENTS,
        schema.PROGRESS,
    ]
    loaded = set()
    for group in schema.load_order(schema.WAREHOUSE_TABLES):
        assert all(
            key.parent in {*loaded, t.name} for t in group for key in t.foreign_keys
        )
        loaded.update(names(group))
    assert len(loaded) == 10


def test_creates_empty_warehouse_and_seeds_idempotently(spark, tmp_path, target):
    assert (
        values(create_warehouse(spark, str(tmp_path), target), "row_count") == [0] * 10
    )
    first_df, second_df = (seed_dimensions(spark, target, target) for _ in range(2))
    assert (
        values(first_df, "is_new") == [True] * 24
        and values(second_df, "is_new") == [False] * 24
    )
    topics = rows(
        open_warehouse(spark, target).topics,
        "topic_id",
        "topic_name",
        "parent_topic_id",
    )
    assert topics[:2] == [(1, "Hadoop", None), (2, "HDFS", 1)] and topics[6] == (
        7,
        "Python",
        None,
    )
    for table in (schema.TOPICS, schema.COURSES):
        assert all(values(open_warehouse(spark, target)[table], "description"))


def test_seeding_keeps_existing_rows_and_continues_id_sequence(spark):
    source = make_warehouse(
        spark, element_types=[{"type_id": 30, "type_name": "image"}]
    )
    types_df = seed_dimensions(spark, source).filter("table_name = 'dim_element_types'")
    assert rows(types_df, "id", "name", "is_new")[:3] == [
        (30, "image", False),
        (31, "text", True),
        (32, "animation", True),
    ]


def test_truncated_tables_stay_readable_and_others_are_not_rewritten(
    spark, small, target
):
    truncate_cascade(spark, small, target, table="dim_students")
    store = TableStore(spark, target)
    student_folders = store.folders("dim_students")
    truncated_tables = [
        schema.MODULES,
        schema.LESSONS,
        schema.ELEMENTS,
        schema.PROGRESS,
    ]
    assert truncate(store, schema.MODULES) == names(truncated_tables)
    assert store.folders("dim_students") == student_folders
    for table in (schema.MODULES, schema.REGISTRATIONS, schema.PROGRESS):
        assert (store.read(table.name).schema, rows(store.read(table.name))) == (
            table.schema,
            [],
        )


def test_append_validates_against_existing_rows(spark, target):
    existing_topics = [{"topic_name": "a"}]
    incoming_topics = [
        *existing_topics,
        {"topic_name": "a"},
        {"parent_topic_id": 1},
        {"parent_topic_id": 2},
    ]
    for topics in (existing_topics, incoming_topics):
        report_df = append_rows(
            spark, make_warehouse(spark, topics=topics), target, "dim_topics"
        )
    assert rows(report_df) == [("dim_topics", 1, 2)]
    assert rows(
        TableStore(spark, target).read("rejected_dim_topics"), "topic_id", "reason"
    ) == [
        (2, "duplicate"),
        (4, "unknown_parent_topic_id"),
    ]


def test_compaction_preserves_rows_and_lists_superseded_folders_without_deleting(
    spark, store
):
    for i in range(3):
        store.commit(store.stage_upsert("numbers", spark.range(i + 1), ["id"]))
    superseded = sorted(f"{store.root}/{folder}" for folder in store.folders("numbers"))
    assert (
        values(compact_store(spark, store.root, min_folders=3), "folder") == superseded
    )
    assert all(Path(folder).exists() for folder in superseded)
    assert values(TableStore(spark, store.root).read("numbers"), "id") == [0, 1, 2]


def test_scan_filters_projects_and_sorts_nulls_last(spark):
    levels = [{"difficulty_level": level} for level in (None, 5, 1)]
    source = make_warehouse(spark, elements=[*levels, {"lesson_id": 2}])
    options = {
        "columns": ["element_id"],
        "key": {"lesson_id": 1},
        "order_by": ["difficulty_level"],
    }
    result_df = scan_table(spark, source, "dim_learning_elements", **options)
    assert result_df.collect() == [(3,), (2,), (1,)]


def test_removed_duplicates_reference_retained_attempt(spark, target):
    source = make_warehouse(spark, progress=[{}, {"duration_seconds": 1}, {}, {}])
    deduplicated_df = rewrite.remove_repeated_attempts(spark, source, target)
    assert rows(deduplicated_df, "progress_id", "copies") == [(1, 3), (2, 1)]
    assert rows(TableStore(spark, target).read(rewrite.REMOVED_TABLE)) == [
        (3, 1),
        (4, 1),
    ]


def test_clustered_layout_is_sorted_and_lookup_prunes_partitions(spark, small, target):
    attempts_df = open_warehouse(spark, small).progress
    with settings(spark, LARGE_TABLE_SETTINGS):
        rewrite.clustered_write(spark, small, target)
    assert rows(rewrite.read_clustered(spark, target).drop("start_month")) == rows(
        attempts_df
    )
    for part_file in Path(get_current_version(spark, target)).rglob("part-*"):
        sort_keys = [
            (row["student_id"], row["start_time"])
            for row in pq.read_table(part_file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)

    student_id, start_time = rows(attempts_df, "student_id", "start_time")[-1]
    result_df = rewrite.read_clustered(spark, target, start_time.date(), student_id)
    month = dt.date(start_time.year, start_time.month, 1)
    assert set(rows(result_df, "student_id", "start_month")) == {(student_id, month)}
    assert "PartitionFilters: [isnotnull(start_month" in get_executed_plan(result_df)
