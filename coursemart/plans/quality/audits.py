"""Audits for stored rows that satisfy schema constraints but are logically inconsistent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.bitsets import count_bits
from coursemart.functions.dates import elapsed
from coursemart.functions.scores import is_valid_score
from coursemart.operators.frames import explode_rule_violations
from coursemart.operators.groups import build_id_bitsets
from coursemart.operators.joins import with_match_flag, lookup_join, skewed_lookup
from coursemart.plans.catalog.lookups import elements_of_type
from coursemart.plans.loads.people import is_active_enrollment
from coursemart.schema import ENROLLMENT_KEY, SCORED_TYPE
from coursemart.sources.warehouse import Source, open_warehouse

_DENORMALIZED_ID_COLUMNS = ["lesson_id", "module_id", "course_id"]


def audit_fact_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lesson, module or course id on an attempt that does not match the catalog.

    If the element's hierarchy is broken, the catalog id is null and is reported as a mismatch.
    """
    warehouse = open_warehouse(spark, source)
    catalog = (
        warehouse.elements.join(warehouse.lessons, "lesson_id", "left")
        .join(warehouse.modules, "module_id", "left")
        .select(
            "element_id",
            *(
                F.col(name).alias(f"catalog_{name}")
                for name in _DENORMALIZED_ID_COLUMNS
            ),
        )
    )
    attempts = lookup_join(warehouse.progress, catalog, "element_id", "left")
    mismatch_rules = {
        name: ~F.col(name).eqNullSafe(F.col(f"catalog_{name}"))
        for name in _DENORMALIZED_ID_COLUMNS
    }

    def get_mismatched_id(prefix: str) -> Column:
        column_name = F.col("column_name")
        return F.coalesce(
            *(
                F.when(column_name == name, F.col(prefix + name))
                for name in _DENORMALIZED_ID_COLUMNS
            )
        )

    return explode_rule_violations(attempts, mismatch_rules, "column_name").select(
        "progress_id",
        "column_name",
        "element_id",
        get_mismatched_id("").alias("stored_id"),
        get_mismatched_id("catalog_").alias("catalog_id"),
    )


def audit_fact_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row for each timestamp, duration or score rule that an attempt violates.

    The loader is meant to uphold these rules, but the schema cannot enforce them, so violations
    silently distort reports.
    """
    warehouse = open_warehouse(spark, source)
    start = F.col("start_time")
    end = F.col("end_time")
    duration = F.col("duration_seconds")
    columns = ["progress_id", "rule_name", "student_id", "element_id"]

    enrollments = warehouse.registrations.select(*ENROLLMENT_KEY, "registration_date")
    attempts = skewed_lookup(
        warehouse.progress, enrollments, ENROLLMENT_KEY, "progress_id", "left"
    )
    attempts = with_match_flag(
        attempts, elements_of_type(warehouse, SCORED_TYPE), "element_id", "test"
    )
    deviation = F.abs(elapsed(start, end) - duration.cast("interval second"))
    rules = {
        "ends_before_start": end < start,
        "duration_mismatch": (end.isNull() != duration.isNull())
        | (deviation > F.expr("INTERVAL '0.5' SECOND")),
        "before_enrollment": start < F.col("registration_date"),
        "score_out_of_range": ~is_valid_score("score"),
        "score_on_non_test": F.col("score").isNotNull() & ~F.col("test"),
    }
    return explode_rule_violations(attempts, rules, "rule_name").select(columns)


def unenrolled_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize activity that the standard reports exclude because it has no matching enrollment.

    A shared guest account is the usual cause, so attempts are aggregated first to avoid join skew.
    """
    warehouse = open_warehouse(spark, source)
    bitsets = build_id_bitsets(
        warehouse.progress,
        ENROLLMENT_KEY,
        "element_id",
        F.count("*").alias("attempts"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.sum("duration_seconds").alias("total_seconds"),
    )
    activity = bitsets.groupBy(ENROLLMENT_KEY).agg(
        F.sum("attempts").alias("attempts"),
        count_bits("bits").alias("elements"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("total_seconds").alias("total_seconds"),
    )
    return activity.join(warehouse.registrations, ENROLLMENT_KEY, "left_anti")


def registration_status(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each enrollment's active status from its completion date and mark stale flags."""
    return open_warehouse(spark, source).registrations.select(
        "registration_id",
        *ENROLLMENT_KEY,
        is_active_enrollment().alias("is_active"),
        (~F.col("is_active").eqNullSafe(is_active_enrollment())).alias("flag_is_stale"),
    )
