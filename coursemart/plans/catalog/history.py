"""SCD Type 2 history of catalog elements, linking each attempt to the version the student saw."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.operators.joins import anti_join_small_left, salted_lookup
from coursemart.schema import LATER_ELEMENTS, LATER_PROGRESS, TIME
from coursemart.sources.scratch import materialize
from coursemart.sources.store import TableStore
from coursemart.sources.warehouse import Source, open_store, open_warehouse

VERSIONS_TABLE = "element_versions"
UNDATED_TABLE = "undated_elements"
ATTEMPT_VERSIONS_TABLE = "attempt_versions"

VERSION_KEY = ["element_id", "version_no"]
TRACKED_COLUMNS = [
    "lesson_id",
    "element_type_id",
    "difficulty_level",
    "title",
    "is_required",
]
_VERSION_COLUMNS = [*VERSION_KEY, "valid_from", "valid_to", *TRACKED_COLUMNS]


def merge_export(store: TableStore, export_df: DataFrame) -> None:
    """Insert a version for each new or changed element in `export_df`, closing the previous one.

    Rows without `updated_at` are quarantined in `UNDATED_TABLE`. Rows no newer than the current
    version are ignored as stale.
    """
    deduped_df = export_df.distinct()
    updated_at = F.col("updated_at")
    current_df = store.read(VERSIONS_TABLE).filter("valid_to IS NULL")
    joined_df = deduped_df.filter(updated_at.isNotNull()).join(
        current_df.select("element_id", F.struct(*_VERSION_COLUMNS).alias("old")),
        "element_id",
        "left",
    )
    has_changed = F.struct(*TRACKED_COLUMNS) != F.struct(
        *(f"old.{name}" for name in TRACKED_COLUMNS)
    )
    is_newer = F.coalesce(updated_at > F.col("old.valid_from"), F.lit(True))
    changed_df = materialize(
        joined_df.filter(F.col("old").isNull() | has_changed & is_newer)
    )
    next_version = F.zeroifnull("old.version_no") + 1
    new_versions_df = changed_df.withColumns(
        {
            "version_no": next_version,
            "valid_from": updated_at,
            "valid_to": F.lit(None).cast(TIME),
        }
    )
    superseded_df = changed_df.filter("old IS NOT NULL").select("old.*", updated_at)
    closed_versions_df = superseded_df.withColumn("valid_to", updated_at)
    versions_df = new_versions_df.select(_VERSION_COLUMNS).union(
        closed_versions_df.select(_VERSION_COLUMNS)
    )
    store.commit(
        store.stage_upsert(VERSIONS_TABLE, versions_df, VERSION_KEY),
        store.stage_upsert(
            UNDATED_TABLE, deduped_df.filter(updated_at.isNull()), ["element_id"]
        ),
    )


def with_version(attempts_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Add the `version_no` valid as of each attempt's start time, or null if there was none."""
    periods = F.collect_list(F.struct("version_no", "valid_from")).alias("periods")
    periods_df = materialize(versions_df.groupBy("element_id").agg(periods))
    joined_df = salted_lookup(
        attempts_df, periods_df, "element_id", "progress_id", "left"
    )
    start_time = F.col("start_time")
    started_periods = F.filter(
        "periods",
        lambda period: F.coalesce(period["valid_from"], start_time) <= start_time,
    )
    return joined_df.select(
        *attempts_df.columns,
        F.array_max(started_periods["version_no"]).alias("version_no"),
    )


def element_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the later export into the element history and count attempts per version.

    The first run initializes the history from the existing elements. Both existing attempts and
    those found only in the later export are stored with their version.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    if VERSIONS_TABLE not in store:
        null_bounds = dict.fromkeys(["valid_from", "valid_to"], F.lit(None).cast(TIME))
        initial_df = warehouse.elements.withColumns(
            {"version_no": F.lit(1), **null_bounds}
        )
        store.commit(
            store.stage_replace(VERSIONS_TABLE, initial_df.select(_VERSION_COLUMNS))
        )
    merge_export(store, warehouse[LATER_ELEMENTS])

    attempt_cols = ["progress_id", "element_id", "student_id", "start_time"]
    existing_df = warehouse.progress.select(attempt_cols)
    incoming_df = warehouse[LATER_PROGRESS].select(attempt_cols)
    new_attempts_df = anti_join_small_left(
        incoming_df.dropna(subset="start_time").distinct(), existing_df, "progress_id"
    )
    versions_df = store.read(VERSIONS_TABLE)
    attempt_versions_df = with_version(
        existing_df.unionByName(new_attempts_df), versions_df
    ).drop("start_time")
    store.commit(store.stage_replace(ATTEMPT_VERSIONS_TABLE, attempt_versions_df))
    agg_exprs = F.count("*").alias("attempts"), F.count_distinct("student_id").alias(
        "students"
    )
    counts_df = store.read(ATTEMPT_VERSIONS_TABLE).groupBy(VERSION_KEY).agg(*agg_exprs)
    return versions_df.join(counts_df, VERSION_KEY, "left").fillna(
        0, ["attempts", "students"]
    )
