"""Initialize a stored warehouse: its tables, seed data and date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.dates import timestamp_literal
from coursemart.operators.constraints import conform_to_schema
from coursemart.operators.frames import literal_frame, union_all
from coursemart.operators.joins import with_match_flag
from coursemart.operators.keys import prepare_inserts
from coursemart.plans.loads.topics import build_new_topics
from coursemart.plans.maintenance.inventory import row_counts
from coursemart.schema import (
    COURSES,
    DATES,
    ELEMENT_TYPES,
    TOPICS,
    WAREHOUSE_TABLES,
    Table,
)
from coursemart.session import map_concurrently
from coursemart.sources import seeds
from coursemart.sources.calendar import FIRST_DAY, LAST_DAY, calendar
from coursemart.sources.store import StagedChange
from coursemart.sources.warehouse import (
    Source,
    Warehouse,
    open_store,
    open_warehouse,
    open_working_copy,
)

_SEED_DATA = {
    ELEMENT_TYPES: (seeds.ELEMENT_TYPES, "type_name string, description string"),
    TOPICS: (seeds.TOPICS, "topic_name string, parent_name string, description string"),
    COURSES: (
        seeds.COURSES,
        "course_name string, is_active boolean, description string",
    ),
}


def create_warehouse(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Create any of the ten warehouse tables missing from `target`, and return all row counts.

    New tables are copied from the source without validation, or created empty if it lacks them.
    Use `reload_warehouse` for an untrusted source.
    """
    warehouse = open_warehouse(spark, source)
    store = open_working_copy(
        warehouse, target, [t for t in WAREHOUSE_TABLES if t in warehouse]
    )
    store.create({table.name: table.schema for table in WAREHOUSE_TABLES})
    return row_counts(WAREHOUSE_TABLES, row_count=Warehouse.from_store(store))


def seed_dimensions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Seed missing element types, topics and courses by name, and list all three tables' rows.

    New courses use `as_of` (default: today) as their creation date. Seeding is idempotent.
    """
    store = open_working_copy(open_warehouse(spark, source), target, _SEED_DATA)
    creation_date = timestamp_literal(as_of or dt.date.today())

    def stage_seed_rows(table: Table) -> StagedChange:
        seed_rows, schema_ddl = _SEED_DATA[table]
        records = [(feed_id, *row) for feed_id, row in enumerate(seed_rows)]
        incoming = literal_frame(spark, records, f"feed_id long, {schema_ddl}")
        existing = store.read(table.name)
        if table is TOPICS:
            new_rows = build_new_topics(incoming, existing)
        else:
            new_rows = prepare_inserts(
                incoming, existing, [table.columns[1]], table.key, ["feed_id"]
            )
        with_creation_date = new_rows.withColumn("creation_date", creation_date)
        return store.stage_append(
            table.name, conform_to_schema(with_creation_date, table)
        )

    def list_dimension_rows(table: Table, change: StagedChange) -> DataFrame:
        flagged = with_match_flag(
            store.read(table.name), change.rows, table.key, "is_new"
        )
        return flagged.select(F.lit(table.name), *table.columns[:2], "is_new").toDF(
            "table_name", "id", "name", "is_new"
        )

    changes = map_concurrently(spark, stage_seed_rows, _SEED_DATA)
    store.commit(*changes)
    return union_all(map(list_dimension_rows, _SEED_DATA, changes))


def build_calendar(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store and return the standard date dimension, extended to cover every year with an attempt."""
    attempts = open_warehouse(spark, source).progress
    store = open_store(spark, target)
    first_year, last_year = attempts.agg(
        F.least(F.year(F.min("start_time")), F.lit(FIRST_DAY.year)),
        F.greatest(F.year(F.max("start_time")), F.lit(LAST_DAY.year)),
    ).first()
    days = calendar(spark, dt.date(first_year, 1, 1), dt.date(last_year, 12, 31))
    store.commit(store.stage_replace(DATES.name, days))
    return store.read(DATES.name)
