"""Incremental upserts of uploaded attempts into the latest-attempts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.operators.constraints import any_of, null_violations
from coursemart.operators.frames import first_matching_label
from coursemart.operators.groups import latest
from coursemart.schema import RECORD_KEY, INCOMING_ATTEMPTS
from coursemart.sources.scratch import materialize
from coursemart.sources.store import TableStore
from coursemart.sources.warehouse import Source, open_store, open_warehouse

STATE_TABLE = "latest_attempts"
INCOMPLETE_UPLOADS_TABLE = "incomplete_uploads"


def _get_latest_state(attempts: DataFrame, id_column: str) -> DataFrame:
    completed = F.col("is_completed").alias("completed")
    records = attempts.select(
        *RECORD_KEY, "start_time", "end_time", completed, id_column
    )
    return latest(records, RECORD_KEY, ["start_time", id_column]).drop(id_column)


def with_merge_action(candidates: DataFrame, state: DataFrame) -> DataFrame:
    """Add a `merge_action` to `candidates`. For a small batch, `state` is scanned, not shuffled."""
    matched_state = state.join(candidates, RECORD_KEY, "left_semi")
    stored = matched_state.select(
        *RECORD_KEY, F.col("start_time").alias("stored_start")
    )
    action = first_matching_label(
        {
            "inserted": F.col("stored_start").isNull(),
            "updated": F.col("start_time") >= F.col("stored_start"),
        },
        otherwise="stale",
    )
    actions = candidates.join(stored, RECORD_KEY, "left").withColumn(
        "merge_action", action
    )
    return actions.drop("stored_start")


def merge_uploads(store: TableStore, uploads: DataFrame) -> DataFrame:
    """Upsert `uploads` into the state table and return the `merge_action` for each record key.

    An upload that started before the stored attempt is marked `stale` and ignored. Uploads missing
    a student, element or start time are quarantined in the same commit.
    """
    is_incomplete = any_of(null_violations(INCOMING_ATTEMPTS).values())
    candidates = materialize(
        _get_latest_state(uploads.filter(~is_incomplete), "attempt_id")
    )
    actions = materialize(with_merge_action(candidates, store.read(STATE_TABLE)))
    store.commit(
        store.stage_upsert(
            STATE_TABLE, actions.filter(F.col("merge_action") != "stale"), RECORD_KEY
        ),
        store.stage_upsert(
            INCOMPLETE_UPLOADS_TABLE,
            uploads.filter(is_incomplete).distinct(),
            ["attempt_id"],
        ),
    )
    return actions.select(*RECORD_KEY, "merge_action")


def merge_progress_state(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the attempt feed into the state table and return each row with its `merge_action`.

    The first run initializes the state from the fact table.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    if STATE_TABLE not in store:
        initial_state = _get_latest_state(warehouse.progress, "progress_id")
        store.commit(store.stage_replace(STATE_TABLE, initial_state))
    actions = merge_uploads(store, warehouse.attempt_feed)
    state = store.read(STATE_TABLE).join(actions, RECORD_KEY, "left")
    return state.fillna({"merge_action": "untouched"})
