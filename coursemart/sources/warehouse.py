"""Read access to warehouse tables, independent of the storage backend."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from coursemart import schema
from coursemart.operators.frames import empty_frame
from coursemart.schema import Table
from coursemart.session import map_concurrently
from coursemart.sources import files
from coursemart.sources.scratch import scratch_folder
from coursemart.sources.store import TableStore


def _table_property(table: Table) -> property:
    return property(
        lambda warehouse: warehouse[table], doc=f"The rows of {table.name}."
    )


class Warehouse:
    """Exposes the declared tables as DataFrames, opening each lazily on first access.

    `export_of` returns the path of a table stored as plain Parquet, and None otherwise.
    """

    element_types = _table_property(schema.ELEMENT_TYPES)
    topics = _table_property(schema.TOPICS)
    students = _table_property(schema.STUDENTS)
    courses = _table_property(schema.COURSES)
    modules = _table_property(schema.MODULES)
    lessons = _table_property(schema.LESSONS)
    elements = _table_property(schema.ELEMENTS)
    registrations = _table_property(schema.REGISTRATIONS)
    progress = _table_property(schema.PROGRESS)
    attempt_feed = _table_property(schema.ATTEMPT_FEED)
    dimension_feed = _table_property(schema.DIMENSION_FEED)
    kv_dump = _table_property(schema.KV_DUMP)

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[Table], DataFrame],
        holds: Callable[[Table], bool],
        export_of: Callable[[Table], str | None] = lambda table: None,
    ):
        self.spark = spark
        self.export_of = export_of
        self._read = read
        self._holds = holds
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            self._opened[table.name] = self._read(schema.TABLES[table.name])
        return self._opened[table.name]

    def __contains__(self, table: Table) -> bool:
        return self._holds(table)

    @classmethod
    def from_exports(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Open the Parquet files or folders `<folder>/<table>.parquet` with their declared schemas."""

        def export_path(table: Table) -> str:
            return f"{folder}/{table.name}.parquet"

        return cls(
            spark,
            read=lambda table: spark.read.schema(table.schema).parquet(
                export_path(table)
            ),
            holds=lambda table: files.exists(spark, export_path(table)),
            export_of=export_path,
        )

    @classmethod
    def from_store(cls, store: TableStore) -> Warehouse:
        """Create a warehouse from the current snapshot of `store`."""
        snapshot = store.snapshot()
        return cls(
            store.spark,
            read=lambda table: snapshot.read(table.name).select(table.columns),
            holds=lambda table: table.name in snapshot,
        )

    @classmethod
    def from_frames(
        cls, spark: SparkSession, frames: Mapping[str, DataFrame]
    ) -> Warehouse:
        """Create a warehouse from DataFrames keyed by table name. Omitted tables are empty."""

        def read(table: Table) -> DataFrame:
            if table.name in frames:
                return frames[table.name].to(table.schema)
            return empty_frame(spark, table.schema)

        return cls(spark, read, holds=lambda table: True)

    def over(self, fallback: Warehouse) -> Warehouse:
        """Return a view of this warehouse that reads any missing tables from `fallback`."""
        return Warehouse(
            self.spark,
            read=lambda table: self[table] if table in self else fallback[table],
            holds=lambda table: table in self or table in fallback,
        )


Source = str | Warehouse


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Open `source`, which may be a table store root, an export folder or a Warehouse."""
    if isinstance(source, Warehouse):
        return source
    store = TableStore(spark, source)
    return (
        Warehouse.from_store(store)
        if store.version
        else Warehouse.from_exports(spark, source)
    )


def open_store(spark: SparkSession, target: str | None) -> TableStore:
    """Open the store at `target`, defaulting to a new one in shared scratch space for trial runs."""
    return TableStore(spark, target or scratch_folder(spark, "store"))


def open_working_copy(
    warehouse: Warehouse, target: str | None, tables: Iterable[Table]
) -> TableStore:
    """Open the store at `target` and copy any missing `tables` into it from `warehouse`."""
    store = open_store(warehouse.spark, target)
    missing_tables = [table for table in tables if table.name not in store]
    staged_copies = map_concurrently(
        store.spark,
        lambda table: store.stage_replace(table.name, warehouse[table]),
        missing_tables,
    )
    if staged_copies:
        store.commit(*staged_copies)
    return store
