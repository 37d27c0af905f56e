"""Cascading truncation of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.operators.constraints import conform_to_schema
from coursemart.plans.loads.ledger import commit_fresh_start
from coursemart.plans.maintenance.inventory import row_counts
from coursemart.schema import (
    EXPORTED_TABLES,
    TABLES,
    TOPICS,
    Table,
    get_dependent_tables,
)
from coursemart.sources.store import TableStore
from coursemart.sources.warehouse import (
    Source,
    Warehouse,
    open_warehouse,
    open_working_copy,
)


def truncate(
    store: TableStore, table: Table, refill: DataFrame | None = None
) -> list[str]:
    """Truncate `table` and its dependents, and load any `refill` into `table`, in one commit.

    Returns the names of the truncated tables. They keep their schemas and remain readable.
    """
    tables = [table, *get_dependent_tables(table)]
    changes = {tbl.name: store.stage_empty(tbl.name, tbl.schema) for tbl in tables}
    if refill is not None:
        changes[table.name] = store.stage_replace(
            table.name, conform_to_schema(refill, table)
        )
    commit_fresh_start(store, tables, *changes.values())
    return list(changes)


def truncate_cascade(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str = TOPICS.name,
) -> DataFrame:
    """Truncate `table` and its dependents, reload only `table`, and return all row counts."""
    warehouse = open_warehouse(spark, source)
    store = open_working_copy(warehouse, target, EXPORTED_TABLES)
    before = Warehouse.from_store(store)
    truncated_names = truncate(store, TABLES[table], refill=warehouse[TABLES[table]])
    counts = row_counts(
        EXPORTED_TABLES, rows_before=before, rows_after=Warehouse.from_store(store)
    )
    is_truncated = F.col("table_name").isin(truncated_names).alias("emptied")
    return counts.select("table_name", "rows_before", is_truncated, "rows_after")
