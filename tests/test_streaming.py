"""Test that streaming jobs produce the same tables regardless of arrival order or restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from coursemart import TableStore, Warehouse, open_warehouse, schema
from coursemart.jobs import discover_jobs
from coursemart.operators.keys import build_id_range_filter
from coursemart.plain_sql import load_statements
from coursemart.plans.loads.attempts import build_progress_fact
from coursemart.plans.loads.people import load_registrations
from coursemart.streaming import cohorts, hourly, loads, progress, runtime
from coursemart.streaming.runtime import REPLAY_BATCHES, read_stream
from tests.support import (
    assert_matches_sql,
    at,
    rows,
    make_table,
    values,
    make_warehouse,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


class FileStreamHarness:
    """Write test records to a folder and read them back as a file stream."""

    def __init__(self, spark, folder: Path, table: schema.Table):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._table = table

    def receive(self, *records: dict):
        if records:
            df = make_table(self._spark, self._table, list(records))
            df.coalesce(1).write.mode("append").parquet(self._folder)
        return read_stream(self._spark, self._table, self._folder)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: FileStreamHarness(spark, tmp_path / table.name, table)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_recovers_from_failures_before_and_after_commit(
    spark, small, target, monkeypatch, name
):
    original_commit = TableStore.commit
    failure_points = {0: "after", 1: "before"}
    batch_ids = set()

    def commit_with_failure(store, *changes, marks=None):
        batch_id = next(
            (marks[mark] for mark in marks or {} if mark.startswith("last_batch")), None
        )
        batch_ids.add(batch_id)
        failure_point = failure_points.pop(batch_id, None)
        if failure_point != "before":
            original_commit(store, *changes, marks=marks)
        if failure_point:
            raise OSError("stopped")

    monkeypatch.setattr(TableStore, "commit", commit_with_failure)
    monkeypatch.setattr(runtime, "MAX_FOLDERS", 2)
    for _ in range(len(failure_points)):
        with pytest.raises(StreamingQueryException, match="stopped"):
            STREAMING_JOBS[name](spark, small, target)
    assert_matches_sql(
        STREAMING_JOBS[name](spark, small, target), small, load_statements()[name]
    )
    assert batch_ids >= set(range(REPLAY_BATCHES))


def test_multi_file_export_is_replayed_without_copying(spark, small, tmp_path, target):
    exports = open_warehouse(spark, small)
    folder = tmp_path / "exports"
    for table in (schema.PROGRESS, schema.LESSONS):
        exports[table].repartition(5).write.parquet(f"{folder}/{table.name}.parquet")
    state_df = progress.stream_progress_state(spark, str(folder), target)
    assert_matches_sql(state_df, small, load_statements()["progress_state"])
    assert not Path(target, "_inbox").exists()
    with pytest.raises(ValueError, match="replayed another"):
        progress.stream_progress_state(spark, small, target)


def test_batch_and_streaming_loads_can_alternate_on_same_store(spark, small, target):
    exports = open_warehouse(spark, small)
    table_dfs = {table.name: exports[table] for table in schema.EXPORTED_TABLES}
    first_half = {"attempt_feed": exports.attempt_feed.filter("attempt_id % 2 = 0")}
    build_progress_fact(
        spark, Warehouse.from_frames(spark, table_dfs | first_half), target
    )
    outcomes_df = loads.stream_load_attempts(spark, small, target)
    assert_matches_sql(outcomes_df, small, load_statements()["stream_load_attempts"])

    streamed_count = loads.stream_registrations(spark, small, target).count()
    load_registrations(spark, small, target)
    assert open_warehouse(spark, target).registrations.count() == streamed_count


def test_resumed_stream_skips_rows_already_loaded_by_batch_job(
    spark, small, tmp_path, target
):
    exports = open_warehouse(spark, small)
    folder = str(tmp_path / "inbox")
    for parity in (0, 1):
        exports.attempt_feed.filter(f"attempt_id % 2 = {parity}").write.parquet(
            folder, mode="append"
        )
        uploads_df = read_stream(spark, schema.ATTEMPT_FEED, folder)
        loads.start_attempt_load(
            uploads_df, exports, TableStore(spark, target)
        ).awaitTermination()
        facts_df = build_progress_fact(spark, small, target)
    assert_matches_sql(facts_df, small, load_statements()["build_progress_fact"])


def test_long_running_query_compacts_output_and_supports_data_skipping(
    spark, store, inbox
):
    uploads = inbox(schema.ATTEMPT_FEED)
    history_df = make_warehouse(spark).progress
    query = progress.start_completed_elements(
        uploads.receive(), history_df, store, "0 seconds"
    )
    try:
        for student in range(30):
            uploads.receive(
                {"student_id": student * 5_000, "element_id": 1, "is_completed": True}
            )
            query.processAllAvailable()
            assert len(store.folders(progress.COMPLETED_TABLE)) <= runtime.MAX_FOLDERS
    finally:
        query.stop()
    completed_df = store.read(progress.COMPLETED_TABLE)
    assert values(completed_df, "student_id") == list(range(0, 150_000, 5_000))

    filtered_df = completed_df.filter(
        build_id_range_filter(completed_df.filter("student_id = 145000"), "student_id")
    )
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1


def test_small_upserts_are_compacted_without_rewriting_the_table(spark, store):
    store.commit(
        store.stage_replace("t", spark.range(50_000).selectExpr("id", "hash(id) AS v"))
    )
    base_folders = store.folders("t")
    for value in range(1, 5):
        updates_df = spark.range(value, 6, numPartitions=1).selectExpr(
            "id", f"{value} AS v"
        )
        store.commit(store.stage_upsert("t", updates_df, ["id"]))
        if value == 3:
            store.commit(store.stage_compaction("t", ["id"]))
    assert store.folders("t")[:-2] == base_folders
    assert rows(store.read("t").filter("id BETWEEN 1 AND 5")) == [
        (n, min(n, 4)) for n in range(1, 6)
    ]


def test_late_arriving_attempt_does_not_overwrite_newer_state(spark, store, inbox):
    attempts = inbox(schema.PROGRESS)
    catalog = make_warehouse(spark)
    arrivals = [("2022-05-02", 2), ("2020-01-01", 2), ("2022-05-02", 4)]
    for progress_id, (start, expected) in enumerate(arrivals, 2):
        record = {
            "progress_id": progress_id,
            "start_time": at(start),
            "duration_seconds": progress_id,
        }
        progress.start_progress_state(
            attempts.receive(record), catalog, store
        ).awaitTermination()
        assert values(store.read(progress.STATE_TABLE), "duration_seconds") == [
            expected
        ]


def test_out_of_order_registrations_keep_earliest_feed_record(spark, store, inbox):
    feed = inbox(schema.DIMENSION_FEED)
    warehouse = make_warehouse(
        spark, students=[{}, {}, {}], courses=[{}], registrations=[{}]
    )

    def make_registration(feed_id, student_id):
        common_fields = {
            "record_type": "registration",
            "registration_date": at("2023-10-01"),
        }
        return {
            "feed_id": feed_id,
            "student_id": student_id,
            "course_id": 1,
            **common_fields,
        }

    for batch in ([(20, 2), (21, 9)], [(10, 2), (11, 1), (30, 3), (21, 9)]):
        stream_df = feed.receive(*(make_registration(*ids) for ids in batch))
        loads.start_registrations(stream_df, warehouse, store).awaitTermination()
    enrollments_df = store.read("dim_course_registrations")
    assert rows(enrollments_df, "registration_id", "student_id", "feed_id") == [
        (1, 1, None),
        (2, 2, 10),
        (3, 3, 30),
    ]
    invalid_df = store.read(loads.INVALID_REGISTRATIONS_TABLE)
    assert rows(invalid_df, "feed_id", "fault") == [(21, "unknown_student")]


def test_attempt_is_buffered_until_enrollment_arrives_and_counted_once(
    spark, store, inbox
):
    attempts = inbox(schema.PROGRESS)
    enrollments = inbox(schema.REGISTRATIONS)
    catalog = make_warehouse(
        spark,
        element_types=[{"type_name": "video"}],
        topics=[{"topic_name": "Hadoop"}],
        lessons=[{}],
        elements=[{"difficulty_level": 5}],
    )

    def run_query(*streams):
        cohorts.start_cohort_max_duration(*streams, catalog, store).awaitTermination()
        unmatched_ids = values(cohorts.get_unmatched_attempts(store), "progress_id")
        return (
            rows(store.read(cohorts.REPORT_TABLE), "max_duration", "attempts"),
            unmatched_ids,
        )

    early_attempt = {"progress_id": 1, "duration_seconds": 50}
    late_attempt = {"progress_id": 2}
    assert run_query(attempts.receive(early_attempt), enrollments.receive()) == (
        [],
        [1],
    )
    assert run_query(attempts.receive(early_attempt), enrollments.receive({})) == (
        [(50, 1)],
        [],
    )
    assert run_query(attempts.receive(late_attempt), enrollments.receive({})) == (
        [(50, 2)],
        [],
    )


def test_running_query_quarantines_late_future_and_null_event_times(
    spark, store, inbox
):
    uploads = inbox(schema.ATTEMPT_FEED)
    catalog = make_warehouse(spark, modules=[{}], lessons=[{}], elements=[{}])

    def make_upload(attempt_id, start):
        timestamps = {
            "received_at": at("2023-10-02 10:15"),
            "start_time": start and at(start),
        }
        return {
            "attempt_id": attempt_id,
            "student_id": 1,
            "element_id": 1,
            **timestamps,
        }

    first_batch = list(
        map(
            make_upload,
            (1, 2, 3),
            ("2023-10-01 10:15", "2023-10-01 10:14:59.999999", None),
        )
    )
    query = hourly.start_hourly_activity(
        uploads.receive(*first_batch), catalog, store, "0 seconds"
    )
    try:
        query.processAllAvailable()
        uploads.receive(
            *first_batch,
            make_upload(4, "2023-10-01 10:59"),
            make_upload(5, "2023-10-02 10:16"),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store.read(hourly.REPORT_TABLE)) == [
        (1, at("2023-10-01 10:00"), 2, 1, 0)
    ]
    assert values(store.read(hourly.UNTIMELY_TABLE), "attempt_id") == [2, 3, 5]
