"""A Parquet table store with atomic commits.

Overwriting or appending to a Parquet folder in place leaves a partial table if the job fails.
Instead, each write is *staged* in a new folder that is invisible to readers. A small versioned
manifest then *commits* any number of staged folders by listing each table's current folders:

    <root>/<table>/<random name>/part-*.parquet
    <root>/_commits/<version>.json

A store supports one writer at a time, whose threads may share a `TableStore`. It never deletes
data: `unused_folders` lists the folders that a retention job can remove.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from coursemart.operators.frames import as_schema, empty_frame
from coursemart.operators.groups import latest
from coursemart.schema import INT
from coursemart.session import default_settings, map_concurrently
from coursemart.sources import files

_UPSERT_SEQUENCE_COLUMN = "_upsert_no"
# Concurrent writers let a task write a few output partitions without first sorting by route.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@dataclass(frozen=True)
class StagedChange:
    """The staged rows for one table, and the table metadata that takes effect on commit."""

    table: str
    rows: DataFrame
    layout: dict
    based_on: dict | None


class TableStore:
    """The tables under `root`, as of the latest commit or an earlier `version`."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = self._latest_version() if version is None else version
        self._committing = threading.Lock()
        self._state = {"tables": {}, "marks": {}, "pins": {}}
        if self.version:
            self._state = json.loads(
                files.read_text(spark, self._commit_file(self.version))
            )

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def tables(self) -> list[str]:
        """The names of the committed tables."""
        return list(self._state["tables"])

    def snapshot(self) -> TableStore:
        """Return a snapshot of the store that is unaffected by later commits."""
        return copy.copy(self)

    def mark(self, name: str) -> int | None:
        """Return the last high-water mark committed under `name`, used to track job progress."""
        return self._state["marks"].get(name)

    def pinned(self, name: str) -> TableStore:
        """Return the snapshot pinned as `name`, pinning the current version on first use.

        Pins persist across processes.
        """
        with self._committing:
            if name not in self._state["pins"]:
                self._publish(pins={**self._state["pins"], name: self.version})
        return TableStore(self.spark, self.root, self._state["pins"][name])

    def read(self, table: str) -> DataFrame:
        """Read the committed rows of `table`, merging in any upserts."""
        if table not in self:
            raise KeyError(f"The store at {self.root} has no table {table}.")
        metadata = self._state["tables"][table]
        schema = StructType.fromJson(metadata["schema"])
        base_df = self._scan(metadata["folders"], schema)
        if not metadata["upserts"]:
            return base_df
        key_cols = metadata["key"]
        newest_by = metadata["newest_by"]
        upserts_df = self._scan(
            metadata["upserts"],
            StructType([*schema, StructField(_UPSERT_SEQUENCE_COLUMN, INT)]),
        )
        unmatched_df = base_df.join(upserts_df, key_cols, "left_anti")
        if newest_by:
            matched_df = base_df.join(upserts_df, key_cols, "left_semi")
            upserts_df = upserts_df.unionByName(matched_df, allowMissingColumns=True)
        if newest_by or len(metadata["upserts"]) > 1:
            upserts_df = latest(
                upserts_df, key_cols, [*newest_by, _UPSERT_SEQUENCE_COLUMN]
            )
        return unmatched_df.unionByName(
            upserts_df.drop(_UPSERT_SEQUENCE_COLUMN)
        ).select(schema.names)

    def create(self, schemas: Mapping[str, StructType | str]) -> None:
        """Create and commit an empty table for each entry in `schemas` that does not exist yet."""
        changes = [
            self.stage_empty(table, as_schema(schema))
            for table, schema in schemas.items()
            if table not in self
        ]
        if changes:
            self.commit(*changes)

    def stage_replace(self, table: str, df: DataFrame) -> StagedChange:
        """Stage a full overwrite of `table` with `df`."""
        return self._replaced(table, [self._write(table, df)], df.schema)

    def stage_empty(self, table: str, schema: StructType) -> StagedChange:
        """Stage `table` as an empty table with the given schema."""
        return self._replaced(table, [], schema)

    def stage_append(self, table: str, df: DataFrame) -> StagedChange:
        """Stage an append to `table`, matching columns by name. Creates the table if needed."""
        df = self._aligned(table, df)
        return self._appended(table, [self._write(table, df)], df.schema)

    def stage_appends(
        self, dfs_by_table: Mapping[str, DataFrame]
    ) -> list[StagedChange]:
        """Run `stage_append` for several tables concurrently."""
        return map_concurrently(
            self.spark,
            lambda table: self.stage_append(table, dfs_by_table[table]),
            dfs_by_table,
        )

    def stage_routed(
        self,
        df: DataFrame,
        route: Column,
        columns: Mapping[str, Sequence[str]],
        replace: bool = False,
    ) -> list[StagedChange]:
        """Stage appends or overwrites for several tables in a single pass over `df`.

        `route` gives each row's target table, and `columns` maps each target table to its columns.
        """
        folder = self._new_folder(next(iter(columns)))
        routed_df = df.withColumn("routed_to", route)
        with default_settings(routed_df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            routed_df.write.partitionBy("routed_to").parquet(f"{self.root}/{folder}")
        entries = files.list_folder(self.spark, f"{self.root}/{folder}")
        changes = []
        for table, column_names in columns.items():
            partitions = [
                f"{folder}/{entry}"
                for entry in entries
                if entry == f"routed_to={table}"
            ]
            schema = df.select(*column_names).schema
            changes.append(
                (self._replaced if replace else self._appended)(
                    table, partitions, schema
                )
            )
        return changes

    def stage_upsert(
        self,
        table: str,
        df: DataFrame,
        key_cols: Sequence[str],
        newest_by: Sequence[str] = (),
    ) -> StagedChange:
        """Stage an upsert of `df` into `table` on `key_cols`. Keys must be unique and non-null.

        With `newest_by`, an existing row is replaced only if the incoming row is at least as recent
        by those columns. Only `df` is written; it is merged on read until the table is compacted.
        """
        df = self._aligned(table, df)
        metadata = self._layout(table, df.schema)
        folder = self._write(
            table,
            df.withColumn(_UPSERT_SEQUENCE_COLUMN, F.lit(len(metadata["upserts"]))),
        )
        merge_config = {"key": list(key_cols), "newest_by": list(newest_by)}
        upserts = {"upserts": [*metadata["upserts"], folder]}
        return self._change(table, [folder], metadata | merge_config | upserts)

    def stage_compaction(self, table: str, order_by: Sequence[str]) -> StagedChange:
        """Stage a compaction of two or more of the newest folders of `table` into one sorted folder.

        A folder is rewritten only once newer folders total half its size. This keeps write
        amplification logarithmic and avoids rewriting a large table for small appends.
        """

        def get_size(folder: str) -> int:
            return files.get_folder_size(self.spark, f"{self.root}/{folder}")

        metadata = self._state["tables"][table]
        kind = max("folders", "upserts", key=lambda kind: len(metadata[kind]))
        sizes = list(map(get_size, metadata[kind]))
        schema = StructType.fromJson(metadata["schema"])
        if kind == "upserts" and sum(map(get_size, metadata["folders"])) <= 2 * sum(
            sizes
        ):
            return self.stage_replace(table, self.read(table).orderBy(*order_by))
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
        )
        start = min([*eligible_indices, len(sizes) - 2])
        if kind == "upserts":
            df = self._scan(
                metadata[kind][start:], schema.add(_UPSERT_SEQUENCE_COLUMN, INT)
            )
            df = latest(
                df, metadata["key"], [*metadata["newest_by"], _UPSERT_SEQUENCE_COLUMN]
            )
            df = df.withColumn(_UPSERT_SEQUENCE_COLUMN, F.lit(start))
        else:
            df = self._scan(metadata[kind][start:], schema)
        compacted = self._write(table, df.orderBy(*order_by))
        return self._change(
            table, [compacted], metadata | {kind: [*metadata[kind][:start], compacted]}
        )

    def commit(
        self,
        *changes: StagedChange,
        marks: Mapping[str, int] | None = None,
        unpin: str | None = None,
    ) -> None:
        """Atomically commit all `changes` and `marks`, and release the pin named by `unpin`."""
        with self._committing:
            tables = dict(self._state["tables"])
            pins = dict(self._state["pins"])
            for change in changes:
                if tables.get(change.table) != change.based_on:
                    raise ValueError(
                        f"{change.table} has changed since these rows were staged."
                    )
                tables[change.table] = change.layout
            pins.pop(unpin, None)
            self._publish(
                tables=tables,
                marks={**self._state["marks"], **(marks or {})},
                pins=pins,
            )

    def folders(self, table: str) -> list[str]:
        """Return the folders scanned when reading `table`, relative to the root."""
        metadata = self._state["tables"][table]
        return metadata["folders"] + metadata["upserts"]

    def unused_folders(self) -> list[str]:
        """Return the folders not referenced by this version or any pinned version."""
        referenced = {
            tuple(path.split("/")[:2])
            for snapshot in (self, *map(self.pinned, self._state["pins"]))
            for table in snapshot.tables
            for path in snapshot.folders(table)
        }
        return [
            f"{self.root}/{table}/{name}"
            for table in self.tables
            for name in files.list_folder(self.spark, f"{self.root}/{table}")
            if (table, name) not in referenced
        ]

    def _publish(self, **updates: dict) -> None:
        state = self._state | updates
        files.create_text(
            self.spark, self._commit_file(self.version + 1), json.dumps(state)
        )
        self._state, self.version = state, self.version + 1

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version.

        Versions are contiguous, so a binary search avoids listing a long commit log.
        """
        low, high = 0, 1
        while files.exists(self.spark, self._commit_file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if files.exists(self.spark, self._commit_file(mid)):
                low = mid
            else:
                high = mid
        return low

    def _layout(self, table: str, schema: StructType) -> dict:
        return self._state["tables"].get(table) or _new_table_metadata(schema, [])

    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        schema = StructType.fromJson(self._layout(table, df.schema)["schema"])
        return df.select(*schema.names).to(schema)

    def _new_folder(self, table: str) -> str:
        return f"{table}/{uuid.uuid4().hex}"

    def _write(self, table: str, df: DataFrame) -> str:
        folder = self._new_folder(table)
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{name}" for name in folders)
        )

    def _replaced(
        self, table: str, folders: list[str], schema: StructType
    ) -> StagedChange:
        return self._change(table, folders, _new_table_metadata(schema, folders))

    def _appended(
        self, table: str, folders: list[str], schema: StructType
    ) -> StagedChange:
        metadata = self._layout(table, schema)
        return self._change(
            table, folders, {**metadata, "folders": metadata["folders"] + folders}
        )

    def _change(
        self, table: str, staged_folders: Sequence[str], metadata: dict
    ) -> StagedChange:
        staged_df = self._scan(staged_folders, StructType.fromJson(metadata["schema"]))
        return StagedChange(
            table, staged_df, metadata, based_on=self._state["tables"].get(table)
        )


def _new_table_metadata(schema: StructType, folders: list[str]) -> dict:
    return {
        "schema": schema.toNullable().jsonValue(),
        "folders": folders,
        "upserts": [],
    }
