"""Populate a warehouse with synthetic data that satisfies all declared constraints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart import schema
from coursemart.functions.dates import TERM_START
from coursemart.operators.joins import lookup_join_aggregated
from coursemart.plans.catalog.lookups import element_paths
from coursemart.plans.loads.ledger import commit_fresh_start
from coursemart.plans.synthesis import tables
from coursemart.schema import Table
from coursemart.session import map_concurrently
from coursemart.sources.calendar import calendar
from coursemart.sources.store import StagedChange, TableStore
from coursemart.sources.warehouse import Source, Warehouse, open_store, open_warehouse


def populate_warehouse(
    store: TableStore,
    element_types: DataFrame,
    topics: DataFrame,
    students: int,
    courses: int,
    now: dt.date,
    seed: int,
) -> None:
    """Regenerate all ten tables in `store` in a single commit, using the given types and topics."""
    spark = store.spark
    staged: dict[str, StagedChange] = {}
    staged_warehouse = Warehouse(
        spark, lambda table: staged[table.name].rows, lambda t: t.name in staged
    )
    date_range = dt.date(now.year - 3, 1, 1), dt.date(now.year, 12, 31)
    builders = {
        schema.ELEMENT_TYPES.name: lambda: element_types,
        schema.TOPICS.name: lambda: topics,
        schema.DATES.name: lambda: calendar(spark, *date_range),
        schema.STUDENTS.name: lambda: tables.students(spark, students, now, seed),
        schema.COURSES.name: lambda: tables.courses(spark, courses, now, seed),
        schema.MODULES.name: lambda: tables.modules(staged_warehouse.courses, seed),
        schema.LESSONS.name: lambda: tables.lessons(
            staged_warehouse.modules, topics, seed
        ),
        schema.ELEMENTS.name: lambda: tables.elements(
            staged_warehouse.lessons, element_types, seed
        ),
        schema.REGISTRATIONS.name: lambda: tables.registrations(
            staged_warehouse.students, staged_warehouse.courses, now, seed
        ),
        schema.PROGRESS.name: lambda: tables.attempts(staged_warehouse, now, seed),
    }

    def stage_table(table: Table) -> StagedChange:
        return store.stage_replace(table.name, builders[table.name]())

    for independent_tables in schema.load_order(schema.WAREHOUSE_TABLES):
        staged.update(
            (change.table, change)
            for change in map_concurrently(spark, stage_table, independent_tables)
        )
    commit_fresh_start(store, schema.WAREHOUSE_TABLES, *staged.values())


def summarize_enrollments(warehouse: Warehouse) -> DataFrame:
    """Return each enrollment with its course element count, attempt count and activity span."""
    element_counts = (
        element_paths(warehouse)
        .groupBy("course_id")
        .agg(F.count("*").alias("element_count"))
    )
    activity = warehouse.progress.groupBy(schema.ENROLLMENT_KEY).agg(
        F.count("*").alias("attempt_count"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )
    enrollments = lookup_join_aggregated(
        warehouse.registrations, element_counts, "course_id", "left"
    )
    return (
        enrollments.join(activity, schema.ENROLLMENT_KEY, "left")
        .drop("registration_id")
        .fillna(0)
    )


def synthesize_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    students: int | None = None,
    courses: int | None = None,
    now: dt.date = TERM_START,
    seed: int = 42,
) -> DataFrame:
    """Generate a synthetic warehouse in `target` and return a summary of its enrollments.

    Element types and topics are copied from the source. `students` and `courses` default to the
    source's row counts.
    """
    source_warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    students = source_warehouse.students.count() if students is None else students
    courses = source_warehouse.courses.count() if courses is None else courses
    populate_warehouse(
        store,
        source_warehouse.element_types,
        source_warehouse.topics,
        students,
        courses,
        now,
        seed,
    )
    return summarize_enrollments(Warehouse.from_store(store))
