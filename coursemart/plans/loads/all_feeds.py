"""The main load job, which ingests the dimension and attempt feeds into the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.operators.frames import empty_frame, union_all
from coursemart.plans.loads.attempts import stage_attempts
from coursemart.plans.loads.ledger import (
    BEFORE_FEEDS,
    LOADED_ATTEMPTS,
    is_loaded,
    ledgers_of,
)
from coursemart.plans.loads.outlines import stage_outlines
from coursemart.plans.loads.people import stage_registrations, stage_students
from coursemart.plans.loads.topics import stage_topics
from coursemart.plans.maintenance.inventory import row_counts
from coursemart.schema import EXPORTED_TABLES, Table
from coursemart.session import map_concurrently
from coursemart.sources.store import StagedChange, TableStore
from coursemart.sources.warehouse import (
    Source,
    Warehouse,
    open_warehouse,
    open_working_copy,
)


def load_feeds_into_store(
    store: TableStore, dimension_feed: DataFrame, attempt_feed: DataFrame
) -> Warehouse:
    """Load both feeds, parent tables first, and return the pre-load warehouse snapshot.

    Upstream producers cannot know the ids this run assigns, so feed ids are resolved against that
    snapshot. The snapshot is pinned so that a restarted run sees the same state, and the ledgers
    let it skip loads that were already committed.
    """
    snapshot = Warehouse.from_store(store.pinned(BEFORE_FEEDS))

    def stage_and_commit(*independent_stages: Callable[[], list[StagedChange]]) -> None:
        for changes in map_concurrently(
            store.spark, lambda stage: stage(), independent_stages
        ):
            store.commit(*changes)

    stage_and_commit(
        lambda: stage_topics(store, dimension_feed),
        lambda: stage_students(store, dimension_feed),
    )
    stage_and_commit(
        lambda: stage_outlines(store, dimension_feed, Warehouse.from_store(store)),
        lambda: stage_registrations(store, dimension_feed, snapshot),
        lambda: stage_attempts(store, attempt_feed, snapshot),
    )
    store.commit(unpin=BEFORE_FEEDS)
    return snapshot


def load_all_feeds(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the feeds at `source` into the warehouse at `target`, and return rows added per table.

    Tables missing from `target` are first copied from `source`. Errors propagate, and retrying a
    failed load produces the same rows as a single successful run. Use `refused_records` to list
    rejected records.
    """
    warehouse = open_warehouse(spark, source)
    store = open_working_copy(warehouse, target, EXPORTED_TABLES)
    snapshot = load_feeds_into_store(
        store, warehouse.dimension_feed, warehouse.attempt_feed
    )
    counts = row_counts(
        EXPORTED_TABLES, rows_before=snapshot, rows_after=Warehouse.from_store(store)
    )
    rows_added = (F.col("rows_after") - F.col("rows_before")).alias("rows_added")
    return counts.select("table_name", "rows_before", rows_added, "rows_after")


def refused_records(spark: SparkSession, source: str) -> DataFrame:
    """Return all records rejected by loads into the store, with table name and rejection reason."""
    store = TableStore(spark, source)

    def read_rejected_records(table: Table, ledger_name: str) -> DataFrame:
        outcomes = store.read(ledger_name)
        return outcomes.filter(~is_loaded()).select(
            F.lit(table.name).alias("table_name"),
            F.col(outcomes.columns[0]).alias("record_id"),
            F.col("outcome").alias("reason"),
        )

    empty_df = empty_frame(spark, "table_name string, record_id long, reason string")
    ledgers = [
        (table, name) for table in EXPORTED_TABLES for name in ledgers_of(store, table)
    ]
    return union_all(
        [
            empty_df,
            *(
                read_rejected_records(t, name)
                for t, name in ledgers
                if name != LOADED_ATTEMPTS
            ),
        ]
    )
