"""Referential integrity checks that find orphan rows in the warehouse and the feeds."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart import schema
from coursemart.operators.frames import literal_frame, union_all
from coursemart.schema import Table
from coursemart.sources.feeds import extract_records
from coursemart.sources.scratch import materialize_and_measure
from coursemart.sources.warehouse import Source, Warehouse, open_store, open_warehouse

ORPHANS_TABLE = "orphan_rows"

_FEEDS = (schema.ATTEMPT_FEED, schema.DIMENSION_FEED)
_CHILD_TABLES = [
    table for table in (*schema.EXPORTED_TABLES, *_FEEDS) if table.foreign_keys
]

# All foreign keys. Rows identify one by its list index (`link`) instead of by its table, column
# and parent table names.
_FOREIGN_KEYS = [
    (table, field) for table in _CHILD_TABLES for field in table.foreign_keys
]


def _foreign_key_metadata(spark: SparkSession) -> DataFrame:
    rows = [
        (i, table.name, field.name, field.parent)
        for i, (table, field) in enumerate(_FOREIGN_KEYS)
    ]
    schema_ddl = (
        "link int, table_name string, column_name string, referenced_table string"
    )
    return literal_frame(spark, rows, schema_ddl)


def _foreign_key_values(warehouse: Warehouse, table: Table) -> DataFrame:
    """Unpivot the non-null foreign keys of `table` into rows of `row_id`, `link` and `value`."""
    df = warehouse[table]
    if table is schema.DIMENSION_FEED:
        df = extract_records(df, schema.INCOMING_REGISTRATIONS)
    if table in _FEEDS:
        df = df.dropDuplicates([table.key])
    fk_structs = [
        F.struct(F.lit(i).alias("link"), F.col(field.name).alias("value"))
        for i, (child, field) in enumerate(_FOREIGN_KEYS)
        if child is table
    ]
    unpivoted = df.select(
        F.col(table.key).alias("row_id"), F.inline(F.array(*fk_structs))
    )
    return unpivoted.filter(F.col("value").isNotNull())


def _parent_key_values(warehouse: Warehouse) -> DataFrame:
    """Return a row of `link` and `value` for each parent key that a foreign key can reference."""
    parent_keys = []
    for parent in schema.EXPORTED_TABLES:
        fk_ids = [
            i
            for i, (_, field) in enumerate(_FOREIGN_KEYS)
            if field.parent == parent.name
        ]
        if fk_ids:
            fk_id = F.explode(F.lit(fk_ids)).alias("link")
            value = F.col(parent.key).alias("value")
            parent_keys.append(warehouse[parent].select(fk_id, value))
    return union_all(parent_keys)


def _find_orphan_rows(
    warehouse: Warehouse, orphans: DataFrame, fk_ids: Collection[int]
) -> DataFrame:
    """Find rows with foreign key values in `orphans`, rescanning only the tables for `fk_ids`."""
    children = [
        table
        for table in _CHILD_TABLES
        if any(_FOREIGN_KEYS[i][0] is table for i in fk_ids)
    ]
    empty_df = _foreign_key_values(warehouse, _CHILD_TABLES[0]).limit(0)
    fk_values = union_all(
        [empty_df, *(_foreign_key_values(warehouse, table) for table in children)]
    )
    orphan_rows = fk_values.join(orphans, ["link", "value"], "left_semi")
    return _foreign_key_metadata(warehouse.spark).join(orphan_rows, "link").drop("link")


def check_foreign_keys(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count orphans per foreign key, and write the orphan rows with their ids to `orphan_rows`.

    Each table is scanned once for all its foreign keys and pre-aggregated to a count per value, so
    a single join processes each value once, however many rows share it.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    fk_values = union_all(
        _foreign_key_values(warehouse, table) for table in _CHILD_TABLES
    )
    parent_keys = _parent_key_values(warehouse).withColumn("stored", F.lit(True))
    is_orphan = F.col("stored").isNull()
    value_counts, metrics = materialize_and_measure(
        fk_values.groupBy("link", "value")
        .count()
        .join(parent_keys, ["link", "value"], "left"),
        links=F.collect_set(F.when(is_orphan, F.col("link"))),
    )
    orphan_rows = _find_orphan_rows(
        warehouse, value_counts.filter(is_orphan), metrics["links"]
    )
    store.commit(store.stage_replace(ORPHANS_TABLE, orphan_rows))

    totals = value_counts.groupBy("link").agg(
        F.sum("count").alias("checked_rows"),
        F.sum(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
        F.min(F.when(is_orphan, F.col("value"))).alias("min_orphan"),
    )
    report = _foreign_key_metadata(spark).join(totals, "link", "left").drop("link")
    return report.fillna(0, ["checked_rows", "orphan_rows", "orphan_values"])
