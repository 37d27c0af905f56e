"""Incremental updates to the cohort duration report from attempt and enrollment streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursemart.operators.joins import anti_join_small_left
from coursemart.operators.keys import build_id_range_filter
from coursemart.plans.reports.cohort_duration import (
    REPORT_KEY,
    cohort_columns,
    filter_hard_attempts,
)
from coursemart.schema import ENROLLMENT_KEY, PROGRESS, REGISTRATIONS
from coursemart.session import map_concurrently
from coursemart.sources.scratch import materialize
from coursemart.sources.store import StagedChange, TableStore
from coursemart.sources.warehouse import Source, Warehouse, open_store, open_warehouse
from coursemart.streaming.runtime import replay_as_stream, start

REPORT_TABLE = "live_cohort_max_duration"
ATTEMPTS_TABLE = "live_cohort_attempts"
ENROLLMENTS_TABLE = "live_cohort_enrollments"

_REPORT_SCHEMA = (
    "reg_year int, reg_month int, lesson_id long, max_duration int, attempts long"
)
_SORT_COLUMNS = {
    REPORT_TABLE: ["lesson_id"],
    ATTEMPTS_TABLE: [*ENROLLMENT_KEY, "progress_id"],
    ENROLLMENTS_TABLE: ENROLLMENT_KEY,
}


def _update_report_groups(matched_attempts: DataFrame, report: DataFrame) -> DataFrame:
    """Merge newly matched attempts into the `report` aggregates and return the affected groups."""
    measures = F.max("duration_seconds").alias("max_duration"), F.count("*").alias(
        "attempts"
    )
    deltas = materialize(matched_attempts.groupBy(REPORT_KEY).agg(*measures))
    existing = report.filter(build_id_range_filter(deltas, "lesson_id")).join(
        deltas, REPORT_KEY, "left_semi"
    )
    totals = F.max("max_duration").alias("max_duration"), F.sum("attempts").alias(
        "attempts"
    )
    return deltas.unionByName(existing).groupBy(REPORT_KEY).agg(*totals)


def _stage_micro_batch(
    store: TableStore,
    attempts: DataFrame,
    enrollments: DataFrame,
    student_filter: Column,
) -> list[StagedChange]:
    """Stage new rows and report updates, counting an attempt once it and its enrollment arrive."""
    state = {
        name: store.read(name).filter(student_filter)
        for name in (ATTEMPTS_TABLE, ENROLLMENTS_TABLE)
    }

    def stage_new_rows(table_input: tuple[str, DataFrame, list[str]]) -> StagedChange:
        table, incoming, key = table_input
        existing = state[table]
        deduplicated = materialize(
            incoming.select(existing.columns).dropDuplicates(key)
        )
        return store.stage_append(
            table, anti_join_small_left(deduplicated, existing, key)
        )

    table_inputs = [
        (ATTEMPTS_TABLE, attempts, ["progress_id"]),
        (ENROLLMENTS_TABLE, enrollments, ENROLLMENT_KEY),
    ]
    new_attempts, new_enrollments = map_concurrently(
        store.spark, stage_new_rows, table_inputs
    )
    all_enrollments = state[ENROLLMENTS_TABLE].unionByName(new_enrollments.rows)
    matched_new = new_attempts.rows.join(all_enrollments, ENROLLMENT_KEY)
    matched_pending = state[ATTEMPTS_TABLE].join(new_enrollments.rows, ENROLLMENT_KEY)
    updates = _update_report_groups(
        matched_new.unionByName(matched_pending), store.read(REPORT_TABLE)
    )
    return [
        new_attempts,
        new_enrollments,
        store.stage_upsert(REPORT_TABLE, updates, REPORT_KEY),
    ]


def start_cohort_max_duration(
    attempts: DataFrame,
    registrations: DataFrame,
    catalog: Warehouse,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the report from streams of fact rows and enrollments that arrive in any order.

    A stream-stream join would put all attempts for a hot key in a single task's state. To avoid
    that skew, qualifying attempts and enrollments are stored in tables that any task can read.
    """
    attempts = attempts.select(
        "progress_id", *ENROLLMENT_KEY, "lesson_id", "element_id", "duration_seconds"
    )
    enrollments = registrations.select(*ENROLLMENT_KEY, *cohort_columns())
    store.create(
        {
            ATTEMPTS_TABLE: attempts.schema,
            ENROLLMENTS_TABLE: enrollments.schema,
            REPORT_TABLE: _REPORT_SCHEMA,
        }
    )

    def stage_batch(batch: DataFrame) -> list[StagedChange]:
        is_attempt = F.col("progress_id").isNotNull()
        hard_attempts = filter_hard_attempts(batch.filter(is_attempt), catalog)
        student_filter = build_id_range_filter(batch, "student_id")
        return _stage_micro_batch(
            store, hard_attempts, batch.filter(~is_attempt), student_filter
        )

    events = attempts.unionByName(enrollments, allowMissingColumns=True)
    return start(
        events, store, REPORT_TABLE, stage_batch, _SORT_COLUMNS, trigger_interval
    )


def get_unmatched_attempts(store: TableStore) -> DataFrame:
    """Return the qualifying attempts that have no matching enrollment yet."""
    enrollments = store.read(ENROLLMENTS_TABLE)
    return store.read(ATTEMPTS_TABLE).join(enrollments, ENROLLMENT_KEY, "left_anti")


def stream_cohort_max_duration(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the fact table and enrollments as two streams and return the cohort duration report."""
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    tables = [PROGRESS, REGISTRATIONS]
    streams = map_concurrently(
        spark, lambda table: replay_as_stream(warehouse, table, store), tables
    )
    start_cohort_max_duration(*streams, warehouse, store).awaitTermination()
    return store.read(REPORT_TABLE)
