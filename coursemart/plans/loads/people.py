"""Load student accounts and enrollments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.operators.constraints import row_violations
from coursemart.operators.frames import first_matching_label
from coursemart.operators.joins import with_match_flag
from coursemart.plans.loads import ledger
from coursemart.schema import (
    ENROLLMENT_KEY,
    REGISTRATIONS,
    INCOMING_REGISTRATIONS,
    INCOMING_STUDENTS,
    STUDENTS,
)
from coursemart.sources.feeds import extract_records
from coursemart.sources.store import StagedChange, TableStore
from coursemart.sources.warehouse import (
    Source,
    Warehouse,
    open_warehouse,
    open_working_copy,
)


def stage_students(store: TableStore, feed: DataFrame) -> list[StagedChange]:
    """Stage the feed's valid accounts that have a new email. Emails are compared exactly."""
    incoming = ledger.unjudged(
        extract_records(feed, INCOMING_STUDENTS).distinct(), store, STUDENTS
    )
    validated = incoming.withColumn(
        "fault", first_matching_label(row_violations(INCOMING_STUDENTS))
    )
    return ledger.stage_first_valid(store, STUDENTS, validated)


def load_students(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the feed's new accounts to the students table, and return every record's outcome.

    Records are rejected as `missing_value`, `too_long`, or a `duplicate` of an existing email or
    an earlier valid record. Existing students are never updated, and the load is idempotent.
    """
    warehouse = open_warehouse(spark, source)
    store = open_working_copy(warehouse, target, [STUDENTS])
    store.commit(*stage_students(store, warehouse.dimension_feed))
    return store.read(ledger.STUDENT_LEDGER).select(
        "feed_id", "email", "outcome", "student_id"
    )


def is_active_enrollment() -> Column:
    """Return a predicate that is true when an enrollment has no completion date."""
    return F.col("completion_date").isNull()


def validate_registrations(incoming: DataFrame, reference: Warehouse) -> DataFrame:
    """Add `is_active` and `fault` (the first validation error, or null) to registration records."""
    flagged = with_match_flag(
        incoming, reference.students, "student_id", "known_student"
    )
    flagged = with_match_flag(flagged, reference.courses, "course_id", "known_course")
    violations = {
        **row_violations(INCOMING_REGISTRATIONS),
        "unknown_student": ~F.col("known_student"),
        "unknown_course": ~F.col("known_course"),
    }
    error = first_matching_label(violations).alias("fault")
    return flagged.select(
        *incoming.columns, is_active_enrollment().alias("is_active"), error
    )


def stage_registrations(
    store: TableStore, feed: DataFrame, reference: Warehouse
) -> list[StagedChange]:
    """Stage one valid enrollment per student and course. Both must exist in `reference`."""
    incoming = ledger.unjudged(
        extract_records(feed, INCOMING_REGISTRATIONS).distinct(), store, REGISTRATIONS
    )
    return ledger.stage_first_valid(
        store, REGISTRATIONS, validate_registrations(incoming, reference)
    )


def load_registrations(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the feed's new, valid enrollments, and return every record's outcome.

    Records are rejected as `missing_value`, `unknown_student`, `unknown_course` or `duplicate`, in
    that order. The first valid record per student and course is kept, regardless of its dates.
    """
    warehouse = open_warehouse(spark, source)
    store = open_working_copy(warehouse, target, [REGISTRATIONS])
    reference = Warehouse.from_store(store).over(warehouse)
    store.commit(*stage_registrations(store, warehouse.dimension_feed, reference))
    is_active = F.when(ledger.is_loaded(), F.col("is_active")).alias("is_active")
    outcomes = store.read(ledger.REGISTRATION_LEDGER)
    return outcomes.select(
        "feed_id", *ENROLLMENT_KEY, "outcome", is_active, "registration_id"
    )
