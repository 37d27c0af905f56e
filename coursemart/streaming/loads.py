"""Streaming ingestion of attempts and enrollments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursemart.operators.groups import first_row_per_group
from coursemart.operators.keys import last_id, build_id_range_filter
from coursemart.operators.numbering import with_row_numbers
from coursemart.plans.loads.attempts import (
    attempt_outcomes,
    backfill_pending_attempts,
    validate_attempts,
    stage_validated_attempts,
)
from coursemart.plans.loads.ledger import LEDGERS, generation, unjudged
from coursemart.plans.loads.people import validate_registrations
from coursemart.schema import (
    ATTEMPT_FEED,
    DIMENSION_FEED,
    ENROLLMENT_KEY,
    ID,
    PROGRESS,
    RECORD_KEY,
    REGISTRATIONS,
    INCOMING_REGISTRATIONS,
)
from coursemart.sources.feeds import extract_records
from coursemart.sources.scratch import materialize
from coursemart.sources.store import StagedChange, TableStore
from coursemart.sources.warehouse import Source, Warehouse, open_store, open_warehouse
from coursemart.streaming.runtime import replay_as_stream, start

INVALID_REGISTRATIONS_TABLE = "invalid_registrations"


def start_attempt_load(
    uploads: DataFrame,
    reference_data: Warehouse,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load a stream of uploads into the fact table exactly once, quarantining invalid records.

    This job shares its validation rules and tables with the batch load, so the two can alternate:
    each skips attempts that either has already processed.
    """
    backfill_pending_attempts(store)
    max_id = (
        last_id(store.read(PROGRESS.name), PROGRESS.key)
        if PROGRESS.name in store
        else None
    )

    def stage_batch(batch: DataFrame) -> list[StagedChange]:
        nonlocal max_id
        validated = validate_attempts(
            unjudged(batch.distinct(), store, PROGRESS), reference_data
        )
        changes = stage_validated_attempts(store, validated, max_id)
        if max_id is not None:
            max_id += changes[-1].rows.count()
        return changes

    sort_columns = dict.fromkeys(LEDGERS[PROGRESS.name], ["attempt_id"]) | {
        PROGRESS.name: [PROGRESS.key]
    }
    return start(
        uploads,
        store,
        "attempt_load",
        stage_batch,
        sort_columns,
        trigger_interval,
        generation(store, PROGRESS),
    )


def stream_load_attempts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the attempt feed through the streaming load and return each attempt's outcome."""
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    start_attempt_load(
        replay_as_stream(warehouse, ATTEMPT_FEED, store), warehouse, store
    ).awaitTermination()
    derived_columns = [
        "lesson_id",
        "module_id",
        "course_id",
        "duration_seconds",
        "score",
    ]
    source_columns = [*RECORD_KEY, "start_time"]
    return attempt_outcomes(store).select(
        "attempt_id", "outcome", *source_columns, *derived_columns
    )


def _select_registration_upserts(
    valid: DataFrame, enrollments: DataFrame, max_id: int
) -> DataFrame:
    """Return inserts with new ids, and updates whose `feed_id` is lower than the stored row's."""
    earliest = first_row_per_group(valid, ENROLLMENT_KEY, ["feed_id"])
    current = enrollments.join(earliest, ENROLLMENT_KEY, "left_semi").select(
        *ENROLLMENT_KEY,
        F.col("registration_id").alias("current_id"),
        F.col("feed_id").alias("current_feed_id"),
    )
    should_upsert = F.col("current_id").isNull() | (
        F.col("feed_id") < F.col("current_feed_id")
    )
    upserts = earliest.join(current, ENROLLMENT_KEY, "left").filter(should_upsert)
    inserts_first = [F.asc_nulls_first("current_id"), "feed_id"]
    numbered = with_row_numbers(upserts, inserts_first, "registration_id", max_id)
    return numbered.withColumn(
        "registration_id", F.coalesce("current_id", "registration_id")
    )


def start_registrations(
    feed: DataFrame,
    reference_data: Warehouse,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the stored enrollment table from a stream of the dimension feed.

    Adds a `feed_id` column to the table. Pre-existing enrollments have a null `feed_id` and are
    never updated. For every other key, the valid record with the lowest `feed_id` is kept, even if
    it arrives out of order. Invalid records go to `invalid_registrations` with a rejection reason.
    """
    table_name = REGISTRATIONS.name
    enrollments = (
        store.read(table_name) if table_name in store else reference_data.registrations
    )
    if "feed_id" not in enrollments.columns:
        with_feed_id = enrollments.withColumn("feed_id", F.lit(None).cast(ID))
        store.commit(
            store.stage_replace(table_name, with_feed_id.orderBy(ENROLLMENT_KEY))
        )
    max_id = last_id(enrollments, REGISTRATIONS.key)

    def stage_batch(batch: DataFrame) -> list[StagedChange]:
        nonlocal max_id
        validated = materialize(
            validate_registrations(batch.distinct(), reference_data)
        )
        valid, invalid = validated.filter("fault IS NULL"), validated.filter(
            "fault IS NOT NULL"
        )
        existing = store.read(table_name).filter(
            build_id_range_filter(valid, "student_id")
        )
        upserts = _select_registration_upserts(valid, existing, max_id)
        staged_upsert = store.stage_upsert(table_name, upserts, ENROLLMENT_KEY)
        max_id = max(max_id, last_id(staged_upsert.rows, REGISTRATIONS.key))
        return [
            staged_upsert,
            store.stage_upsert(INVALID_REGISTRATIONS_TABLE, invalid, ["feed_id"]),
        ]

    incoming, current_generation = extract_records(
        feed, INCOMING_REGISTRATIONS
    ), generation(store, REGISTRATIONS)
    sort_columns = {
        table_name: ENROLLMENT_KEY,
        INVALID_REGISTRATIONS_TABLE: ["feed_id"],
    }
    return start(
        incoming,
        store,
        "registrations",
        stage_batch,
        sort_columns,
        trigger_interval,
        current_generation,
    )


def stream_registrations(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the dimension feed into the stored enrollments and return the enrollment table."""
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    feed = replay_as_stream(warehouse, DIMENSION_FEED, store)
    start_registrations(feed, warehouse, store).awaitTermination()
    return store.read(REGISTRATIONS.name).drop("registration_id")
