"""Cohort report: maximum attempt duration on hard content per enrollment month and lesson."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.text import contains_ignore_case
from coursemart.operators.frames import first_matching_label
from coursemart.operators.joins import lookup_join_filtered, rebalance_for_skew_join
from coursemart.plans.catalog.lookups import elements_of_type, filter_lessons_by_topic
from coursemart.plans.loads.attempts import validate_attempts
from coursemart.plans.loads.ledger import is_loaded
from coursemart.schema import ENROLLMENT_KEY
from coursemart.sources.scratch import materialize
from coursemart.sources.store import TableStore
from coursemart.sources.warehouse import Source, Warehouse, open_store, open_warehouse

REPORT_TABLE = "cohort_max_duration"
REPORT_KEY = ["reg_year", "reg_month", "lesson_id"]


def filter_hard_attempts(
    attempts: DataFrame,
    warehouse: Warehouse,
    topic_text: str = "hadoop",
    type_name: str = "video",
    difficulty_above: int = 3,
) -> DataFrame:
    """Filter attempts by element type, difficulty and topic.

    The element must be of type `type_name` and harder than `difficulty_above`. The topic comes
    from the attempt's own `lesson_id`, and its name must contain `topic_text` (case-insensitive).
    """
    elements = elements_of_type(warehouse, type_name)
    elements = elements.filter(F.col("difficulty_level") > difficulty_above).select(
        "element_id"
    )
    lessons = filter_lessons_by_topic(
        warehouse, contains_ignore_case("topic_name", topic_text)
    )
    hard_attempts = lookup_join_filtered(attempts, elements, "element_id", "left_semi")
    return lookup_join_filtered(hard_attempts, lessons, "lesson_id", "left_semi")


def cohort_columns() -> list[Column]:
    """Return the enrollment year and month columns that define a cohort."""
    return [
        F.year("registration_date").alias("reg_year"),
        F.month("registration_date").alias("reg_month"),
    ]


def aggregate_cohort_max_duration(
    attempts: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Compute the cohort report, pre-aggregating `attempts` by enrollment and lesson."""
    by_lesson = attempts.groupBy(*ENROLLMENT_KEY, "lesson_id")
    max_durations = by_lesson.agg(F.max("duration_seconds").alias("max_duration"))
    cohorts = max_durations.join(registrations, ENROLLMENT_KEY).groupBy(
        *cohort_columns(), "lesson_id"
    )
    return cohorts.agg(F.max("max_duration").alias("max_duration"))


def cohort_max_duration(
    spark: SparkSession,
    source: Source,
    topic_text: str = "hadoop",
    type_name: str = "video",
    difficulty_above: int = 3,
) -> DataFrame:
    """Return the maximum attempt duration, grouped and sorted by enrollment month and lesson.

    The report shows which lessons slow down each cohort, and covers hard Hadoop videos by default.
    Attempts without an enrollment are excluded. Groups with only open attempts are kept, with a
    null duration.
    """
    warehouse = open_warehouse(spark, source)
    attempts = filter_hard_attempts(
        warehouse.progress, warehouse, topic_text, type_name, difficulty_above
    )
    return aggregate_cohort_max_duration(attempts, warehouse.registrations).orderBy(
        REPORT_KEY
    )


def merge_into_report(store: TableStore, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the stored report and return every group with its merge action.

    The merge is idempotent because a stored maximum can only increase.
    """
    stored = store.read(REPORT_TABLE).withColumn("stored", F.lit(True))
    combined = stored.unionByName(updates.withColumn("stored", F.lit(False)))
    groups = combined.groupBy(REPORT_KEY).agg(
        F.max(F.when(F.col("stored"), F.col("max_duration"))).alias("previous_max"),
        F.max("max_duration").alias("max_duration"),
        F.max("stored").alias("stored"),
    )
    max_increased = ~F.col("max_duration").eqNullSafe(F.col("previous_max"))
    action = first_matching_label(
        {"inserted": ~F.col("stored"), "updated": max_increased}, "unchanged"
    )
    merged = materialize(groups.withColumn("merge_action", action).drop("stored"))
    changed = merged.filter(F.col("merge_action") != "unchanged")
    store.commit(store.stage_upsert(REPORT_TABLE, changed, REPORT_KEY))
    return merged


def refresh_cohort_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored cohort report from the attempt feed.

    The fact table is read only on the first run, to initialize the report.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)

    def build_report(attempts: DataFrame) -> DataFrame:
        return aggregate_cohort_max_duration(
            filter_hard_attempts(attempts, warehouse), warehouse.registrations
        )

    if REPORT_TABLE not in store:
        store.commit(
            store.stage_replace(REPORT_TABLE, build_report(warehouse.progress))
        )
    valid_attempts = validate_attempts(
        warehouse.attempt_feed.distinct(), warehouse
    ).filter(is_loaded())
    return merge_into_report(
        store, build_report(rebalance_for_skew_join(valid_attempts))
    )
