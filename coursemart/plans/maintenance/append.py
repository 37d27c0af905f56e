"""Append complete rows to stored tables, and compact the appended data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursemart.operators.constraints import conform_to_schema
from coursemart.operators.frames import literal_frame
from coursemart.operators.validation import check_keys, check_parents, check_values
from coursemart.plans.maintenance.inventory import row_counts
from coursemart.plans.maintenance.reload import stage_checked
from coursemart.schema import LATER_REGISTRATIONS, REGISTRATIONS, TABLES, Table
from coursemart.sources.editions import list_previous_versions
from coursemart.sources.scratch import materialize
from coursemart.sources.store import TableStore
from coursemart.sources.warehouse import (
    Source,
    Warehouse,
    open_store,
    open_warehouse,
    open_working_copy,
)


def insert(store: TableStore, table: Table, df: DataFrame, known: Warehouse) -> None:
    """Append valid rows to `table` by column name, and store rejected rows with their reason.

    Missing columns are filled with their defaults. Foreign keys must reference rows in `known`.
    """
    validated = check_keys(
        check_values(conform_to_schema(df, table), table), table, stored=known[table]
    )
    validated = check_parents(validated, table, lambda name: known[TABLES[name]])
    store.commit(*stage_checked(store, table, validated))


def append_rows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str = REGISTRATIONS.name,
) -> DataFrame:
    """Append the rows of a newer export whose IDs are not yet in the stored table.

    All table constraints are enforced. Returns the row counts before and after the append.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    table_def = TABLES[table]
    store.create({table: table_def.schema})
    before = Warehouse.from_store(store)
    new_rows = warehouse[table_def].join(before[table_def], table_def.key, "left_anti")
    insert(store, table_def, new_rows, known=before.over(warehouse))
    return row_counts(
        [table_def], rows_before=before, rows_after=Warehouse.from_store(store)
    )


def append_later_enrollments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append new enrollments from the later export, and return the full table.

    The export lacks `is_active`, so new rows get the default. Existing rows are unchanged.
    """
    warehouse = open_warehouse(spark, source)
    store = open_working_copy(warehouse, target, [REGISTRATIONS])
    reference = Warehouse.from_store(store).over(warehouse)
    exported = warehouse[LATER_REGISTRATIONS].distinct()
    new_rows = exported.join(reference.registrations, REGISTRATIONS.key, "left_anti")
    insert(store, REGISTRATIONS, materialize(new_rows), reference)
    return Warehouse.from_store(store).registrations


def compact_store(spark: SparkSession, source: str, min_folders: int = 8) -> DataFrame:
    """Compact each table in the store that spans at least `min_folders` folders.

    Returns the folders that the store no longer references. Nothing is deleted: remove them once
    no reader is using an earlier version.
    """
    store = TableStore(spark, source)
    for table in store.tables:
        if len(store.folders(table)) >= min_folders:
            store.commit(
                store.stage_replace(table, store.read(table).hint("rebalance"))
            )
    return literal_frame(
        spark, [(folder,) for folder in store.unused_folders()], "folder string"
    )


def replaced_editions(spark: SparkSession, source: str) -> DataFrame:
    """List the removable folders under `source` superseded by exports or clustered writes."""
    return literal_frame(
        spark, zip(list_previous_versions(spark, source)), "folder string"
    )
