"""Load attempts uploaded by players as fact rows.

Valid attempts are written to a fact table keyed by the upload's `attempt_id`, and invalid ones are
quarantined. If the store contains the warehouse fact table, valid attempts are also appended to it,
and the first table records each attempt's `progress_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.dates import elapsed, interval_to_rounded_seconds
from coursemart.functions.text import parse_score
from coursemart.operators.constraints import row_violations
from coursemart.operators.frames import first_matching_label
from coursemart.operators.joins import (
    with_match_flag,
    lookup_join,
    lookup_join_aggregated,
)
from coursemart.operators.keys import last_id, with_surrogate_keys
from coursemart.operators.numbering import with_row_numbers
from coursemart.plans.catalog.lookups import elements_with_fact_attributes
from coursemart.plans.loads.ledger import (
    LOADED,
    LOADED_ATTEMPTS,
    QUARANTINED_ATTEMPTS,
    is_loaded,
    unjudged,
)
from coursemart.schema import ATTEMPT_FEED, INT, PROGRESS, INCOMING_ATTEMPTS, TIME
from coursemart.sources.scratch import materialize
from coursemart.sources.store import StagedChange, TableStore
from coursemart.sources.warehouse import Source, Warehouse, open_store, open_warehouse

FACT_COLUMNS = PROGRESS.columns[1:]
RAW_COLUMNS = [
    "score_text" if name == "score" else name for name in ATTEMPT_FEED.columns
]

# Outcome of a valid attempt whose batch contains an invalid attempt.
HELD_BACK_OUTCOME = "held_back"


def validate_attempts(uploads: DataFrame, reference: Warehouse) -> DataFrame:
    """Add the fact columns and an `outcome`: `loaded`, or the first validation error.

    Lesson, module, course and `is_required` are looked up in the catalog. Scores are retained and
    validated only for tests. An enrollment is not required.
    """
    attempts = uploads.withColumnRenamed("score", "score_text")
    attempts = with_match_flag(
        attempts, reference.students, "student_id", "known_student"
    )
    attempts = lookup_join(
        attempts, elements_with_fact_attributes(reference), "element_id", "left"
    ).withColumns(
        {
            "duration_seconds": interval_to_rounded_seconds(
                elapsed("start_time", "end_time")
            ).try_cast(INT),
            "score": F.when(F.col("scored"), parse_score("score_text")),
        }
    )
    invalid_duration = (
        F.col("end_time").isNotNull() & F.col("duration_seconds").isNull()
    )
    invalid_score = (
        F.col("scored") & F.col("score_text").isNotNull() & F.col("score").isNull()
    )
    violations = {
        **row_violations(INCOMING_ATTEMPTS),
        "unknown_student": ~F.col("known_student"),
        "unknown_element": F.col("module_id").isNull(),
        "bad_value": invalid_duration | invalid_score,
    }
    validated = attempts.withColumn("outcome", first_matching_label(violations, LOADED))
    return validated.drop("known_student", "scored")


def backfill_pending_attempts(store: TableStore) -> None:
    """Backfill the warehouse fact table with attempts loaded before it existed in the store."""
    if PROGRESS.name in store and LOADED_ATTEMPTS in store:
        pending = store.read(LOADED_ATTEMPTS)
        if PROGRESS.key not in pending.columns:
            facts = with_surrogate_keys(
                pending, store.read(PROGRESS.name), PROGRESS.key, ["attempt_id"]
            )
            loaded_change = store.stage_replace(LOADED_ATTEMPTS, facts)
            store.commit(loaded_change, store.stage_append(PROGRESS.name, facts))


def stage_validated_attempts(
    store: TableStore, validated: DataFrame, max_id: int | None = None
) -> list[StagedChange]:
    """Stage accepted attempts as facts and quarantine the rest with their raw values.

    Pass the highest `progress_id` as `max_id`, if known, to avoid a table scan.
    """
    loaded, quarantined = store.stage_routed(
        validated,
        route=F.when(is_loaded(), LOADED_ATTEMPTS).otherwise(QUARANTINED_ATTEMPTS),
        columns={
            LOADED_ATTEMPTS: ["attempt_id", "batch_id", *FACT_COLUMNS],
            QUARANTINED_ATTEMPTS: [*RAW_COLUMNS, "outcome"],
        },
    )
    if PROGRESS.name not in store:
        return [loaded, quarantined]
    if max_id is None:
        max_id = last_id(store.read(PROGRESS.name), PROGRESS.key)
    facts = with_row_numbers(loaded.rows, ["attempt_id"], PROGRESS.key, max_id)
    return [
        quarantined,
        *store.stage_appends({LOADED_ATTEMPTS: facts, PROGRESS.name: facts}),
    ]


def stage_attempts(
    store: TableStore, feed: DataFrame, reference: Warehouse
) -> list[StagedChange]:
    """Stage the feed's unprocessed attempts, accepting or rejecting each row independently."""
    backfill_pending_attempts(store)
    return stage_validated_attempts(
        store, validate_attempts(unjudged(feed.distinct(), store, PROGRESS), reference)
    )


def attempt_outcomes(store: TableStore) -> DataFrame:
    """Return the union of loaded and quarantined attempts in `store`, with their `outcome`."""
    loaded = store.read(LOADED_ATTEMPTS).withColumn("outcome", F.lit(LOADED))
    return loaded.unionByName(
        store.read(QUARANTINED_ATTEMPTS), allowMissingColumns=True
    )


def build_progress_fact(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store the feed's valid attempts as fact rows, quarantine the rest, and return the facts."""
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    reference = Warehouse.from_store(store).over(warehouse)
    store.commit(*stage_attempts(store, warehouse.attempt_feed, reference))
    return store.read(LOADED_ATTEMPTS).drop("batch_id", PROGRESS.key)


def _quarantine_published_batches(store: TableStore, batches: DataFrame) -> None:
    """Move the already published attempts of `batches` to quarantine in a single commit."""
    loaded = store.read(LOADED_ATTEMPTS)
    retracted = materialize(loaded.join(batches, "batch_id", "left_semi"))
    if retracted.isEmpty():
        return
    raw_columns = {
        "score_text": F.col("score").cast("string"),
        "received_at": F.lit(None).cast(TIME),
    }
    held_back = retracted.withColumns(raw_columns).withColumn(
        "outcome", F.lit(HELD_BACK_OUTCOME)
    )
    retained = loaded.join(retracted, "attempt_id", "left_anti")
    changes = [store.stage_replace(LOADED_ATTEMPTS, retained)]
    if PROGRESS.name in store:
        facts = store.read(PROGRESS.name).join(retracted, PROGRESS.key, "left_anti")
        changes.append(store.stage_replace(PROGRESS.name, facts))
    store.commit(*changes, store.stage_append(QUARANTINED_ATTEMPTS, held_back))


def stage_atomic_batches(
    store: TableStore, feed: DataFrame, reference: Warehouse
) -> list[StagedChange]:
    """Stage new attempts, rejecting any batch with an invalid attempt in this or a prior load."""
    backfill_pending_attempts(store)
    validated = materialize(
        validate_attempts(unjudged(feed.distinct(), store, PROGRESS), reference)
    )
    rejected_batches = validated.filter(~is_loaded()).select("batch_id")
    if QUARANTINED_ATTEMPTS in store:
        _quarantine_published_batches(store, rejected_batches.distinct())
        rejected_batches = rejected_batches.union(
            store.read(QUARANTINED_ATTEMPTS).select("batch_id")
        )
    rejected_batches = rejected_batches.distinct().withColumn("refused", F.lit(True))
    outcome = F.when(is_loaded() & F.col("refused"), HELD_BACK_OUTCOME).otherwise(
        F.col("outcome")
    )
    outcomes = lookup_join_aggregated(
        validated, rejected_batches, "batch_id", "left"
    ).withColumn("outcome", outcome)
    return stage_validated_attempts(store, outcomes.drop("refused"))


def validated_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish only fully valid batches, and return a load summary for each uploaded batch.

    All attempts are validated before any is written. A rejected batch is quarantined in full:
    invalid attempts with their errors, and the rest as `held_back`. If an invalid attempt arrives
    in a later load, its batch's published rows are retracted first, which rewrites the tables.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    reference = Warehouse.from_store(store).over(warehouse)
    store.commit(*stage_atomic_batches(store, warehouse.attempt_feed, reference))
    is_invalid = ~F.col("outcome").isin(LOADED, HELD_BACK_OUTCOME)
    batches = attempt_outcomes(store).groupBy("batch_id")
    return batches.agg(
        F.count("*").alias("attempts"),
        F.count_if(is_invalid).alias("invalid_attempts"),
        F.every(is_loaded()).alias("published"),
        F.count_if(is_loaded()).alias("published_rows"),
    )


def assign_surrogate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a new `progress_id` to each uploaded attempt, ordered by start time with nulls last.

    IDs continue from the stored ones without gaps, regardless of feed order or partitioning.
    """
    warehouse = open_warehouse(spark, source)
    attempts = warehouse.attempt_feed.select("attempt_id", "start_time").distinct()
    order_by = [F.asc_nulls_last("start_time"), "attempt_id"]
    return with_surrogate_keys(
        attempts, warehouse.progress, PROGRESS.key, order_by
    ).drop("start_time")
