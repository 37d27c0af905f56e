"""Streaming aggregation of activity by course and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursemart.functions.bitsets import count_bits
from coursemart.functions.dates import to_day, elapsed, hour_start
from coursemart.operators.groups import build_id_bitsets
from coursemart.operators.joins import lookup_join, anti_join_small_left
from coursemart.operators.keys import build_id_range_filter
from coursemart.plans.catalog.lookups import element_paths
from coursemart.schema import ATTEMPT_FEED
from coursemart.sources.scratch import materialize
from coursemart.sources.store import StagedChange, TableStore
from coursemart.sources.warehouse import Source, Warehouse, open_store, open_warehouse
from coursemart.streaming.runtime import replay_as_stream, start

REPORT_TABLE = "hourly_activity"
PARTIAL_AGGREGATES_TABLE = "hourly_activity_parts"
UNTIMELY_TABLE = "untimely_attempts"
SEEN_ATTEMPTS_TABLE = "hourly_activity_attempts"

MAX_DELAY = dt.timedelta(hours=24)

_REPORT_KEY = ["course_id", "hour_start"]
_REPORT_KEY_SCHEMA = "course_id long, hour_start timestamp_ntz"
_SCHEMAS = {
    REPORT_TABLE: f"{_REPORT_KEY_SCHEMA}, attempts long, students long, completed long",
    PARTIAL_AGGREGATES_TABLE: f"{_REPORT_KEY_SCHEMA}, day date, word long, bits long, attempts long, completed long",
    SEEN_ATTEMPTS_TABLE: "attempt_id long",
}
_SORT_COLUMNS = {
    REPORT_TABLE: _REPORT_KEY,
    PARTIAL_AGGREGATES_TABLE: ["day", *_REPORT_KEY, "word"],
    UNTIMELY_TABLE: ["attempt_id"],
    SEEN_ATTEMPTS_TABLE: ["attempt_id"],
}


def _is_on_time() -> Column:
    delay = elapsed("start_time", "received_at")
    return F.coalesce(
        delay.between(F.lit(dt.timedelta(0)), F.lit(MAX_DELAY)), F.lit(False)
    )


def _compute_partial_aggregates(attempts: DataFrame) -> DataFrame:
    """Pre-aggregate by course and hour. Distinct counts are not additive, so students use bitsets."""
    counts = F.count("*").alias("attempts"), F.count_if("is_completed").alias(
        "completed"
    )
    by_hour = attempts.withColumn("hour_start", hour_start("start_time"))
    return build_id_bitsets(by_hour, _REPORT_KEY, "student_id", *counts).withColumn(
        "day", to_day("hour_start")
    )


def _merge_partial_aggregates(
    new_partials: DataFrame, stored_partials: DataFrame
) -> DataFrame:
    """Recompute report rows for the hours in `new_partials`. The date filter enables file skipping."""
    first_day, last_day = new_partials.agg(F.min("day"), F.max("day")).first()
    stored_in_range = stored_partials.filter(F.col("day").between(first_day, last_day))
    partials = new_partials.unionByName(
        stored_in_range.join(new_partials, _REPORT_KEY, "left_semi")
    )
    attempts = F.sum("attempts").alias("attempts")
    completed = F.sum("completed").alias("completed")
    bitset_words = partials.groupBy(*_REPORT_KEY, "word").agg(
        F.bit_or("bits").alias("bits"), attempts, completed
    )
    return bitset_words.groupBy(_REPORT_KEY).agg(
        attempts, count_bits("bits").alias("students"), completed
    )


def start_hourly_activity(
    uploads: DataFrame,
    catalog: Warehouse,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `hourly_activity` table from a stream of uploads, ignoring duplicates.

    An attempt is counted if it was received within 24 hours after its start. Unlike a watermark,
    this check depends only on the row, so replays are deterministic. All other attempts are
    written to `untimely_attempts`.
    """
    store.create(_SCHEMAS)
    course_lookup = element_paths(catalog).select("element_id", "course_id")

    def stage_batch(batch: DataFrame) -> list[StagedChange]:
        seen_ids = store.read(SEEN_ATTEMPTS_TABLE).filter(
            build_id_range_filter(batch, "attempt_id")
        )
        new_attempts = materialize(
            anti_join_small_left(batch.distinct(), seen_ids, "attempt_id")
        )
        on_time = lookup_join(
            new_attempts.filter(_is_on_time()), course_lookup, "element_id"
        )
        untimely = new_attempts.filter(~_is_on_time())
        staged_partials, *other_changes = store.stage_appends(
            {
                PARTIAL_AGGREGATES_TABLE: _compute_partial_aggregates(on_time),
                UNTIMELY_TABLE: untimely,
                SEEN_ATTEMPTS_TABLE: new_attempts,
            }
        )
        updates = _merge_partial_aggregates(
            staged_partials.rows, store.read(PARTIAL_AGGREGATES_TABLE)
        )
        return [
            staged_partials,
            *other_changes,
            store.stage_upsert(REPORT_TABLE, updates, _REPORT_KEY),
        ]

    return start(
        uploads, store, REPORT_TABLE, stage_batch, _SORT_COLUMNS, trigger_interval
    )


def stream_hourly_activity(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the attempt feed as a stream and return activity by course and hour."""
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    uploads = replay_as_stream(warehouse, ATTEMPT_FEED, store)
    start_hourly_activity(uploads, warehouse, store).awaitTermination()
    return store.read(REPORT_TABLE)
