"""Streaming updates to each student's latest progress records and completed elements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursemart.operators.groups import collect_member_lists
from coursemart.operators.joins import anti_join_small_left
from coursemart.operators.keys import build_id_range_filter
from coursemart.plans.progress.views import RECENCY_COLUMNS, get_latest_records
from coursemart.schema import ATTEMPT_FEED, PROGRESS, RECORD_KEY
from coursemart.sources.scratch import materialize
from coursemart.sources.store import StagedChange, TableStore
from coursemart.sources.warehouse import Source, Warehouse, open_store, open_warehouse
from coursemart.streaming.runtime import replay_as_stream, start

STATE_TABLE = "progress_state"
COMPLETED_TABLE = "completed_members"


def start_progress_state(
    attempts: DataFrame,
    catalog: Warehouse,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `progress_state` table from a stream of fact rows.

    The table is the only state. Each batch upserts its latest attempts and key conflicts are
    resolved by recency, so a late-arriving attempt never overwrites a newer one and the cost of
    a batch depends only on its own size.
    """

    def stage_batch(batch: DataFrame) -> list[StagedChange]:
        latest_records = get_latest_records(batch, catalog)
        return [
            store.stage_upsert(
                STATE_TABLE, latest_records, RECORD_KEY, newest_by=RECENCY_COLUMNS
            )
        ]

    return start(
        attempts,
        store,
        STATE_TABLE,
        stage_batch,
        {STATE_TABLE: RECORD_KEY},
        trigger_interval,
    )


def stream_progress_state(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the fact table as a stream and return the final progress records."""
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    start_progress_state(
        replay_as_stream(warehouse, PROGRESS, store), warehouse, store
    ).awaitTermination()
    return store.read(STATE_TABLE).drop(*RECENCY_COLUMNS)


def _completed_set_members(attempts: DataFrame, added: bool) -> DataFrame:
    completed_keys = (
        attempts.filter("is_completed").select(RECORD_KEY).dropna().distinct()
    )
    return completed_keys.withColumn("added", F.lit(added))


def start_completed_elements(
    uploads: DataFrame,
    history: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each student's set of completed elements, seeded from the attempts in `history`.

    Sets are stored as one row per member, so a batch appends new members without rewriting a set.
    """
    if COMPLETED_TABLE not in store:
        initial_members = _completed_set_members(history, added=False).orderBy(
            RECORD_KEY
        )
        store.commit(store.stage_replace(COMPLETED_TABLE, initial_members))

    def stage_batch(batch: DataFrame) -> list[StagedChange]:
        members = materialize(_completed_set_members(batch, added=True))
        existing = store.read(COMPLETED_TABLE).filter(
            build_id_range_filter(members, "student_id")
        )
        return [
            store.stage_append(
                COMPLETED_TABLE, anti_join_small_left(members, existing, RECORD_KEY)
            )
        ]

    return start(
        uploads,
        store,
        COMPLETED_TABLE,
        stage_batch,
        {COMPLETED_TABLE: RECORD_KEY},
        trigger_interval,
    )


def read_completed_sets(store: TableStore) -> DataFrame:
    """Return each student's completed element ids, ascending, and how many the stream added."""
    list_filters = {"element_ids": F.lit(True), "added_ids": F.col("added")}
    completed_sets = collect_member_lists(
        store.read(COMPLETED_TABLE), "student_id", "element_id", list_filters
    )
    return completed_sets.withColumn(
        "added_count", F.size("added_ids").cast("long")
    ).drop("added_ids")


def stream_completed_elements(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Seed the completed sets from the fact table, replay the attempt feed and return the sets."""
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    uploads = replay_as_stream(warehouse, ATTEMPT_FEED, store)
    start_completed_elements(uploads, warehouse.progress, store).awaitTermination()
    return read_completed_sets(store)
