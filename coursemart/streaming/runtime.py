"""Shared streaming utilities: an exactly-once sink with automatic compaction, and table replay.

A stream's only state is its stored tables, which never expire. They are sorted by key and read
through `build_id_range_filter`, so a batch's cost scales with the batch rather than the history.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coursemart.schema import Table
from coursemart.sources import files
from coursemart.sources.editions import get_current_version, publish
from coursemart.sources.store import StagedChange, TableStore
from coursemart.sources.warehouse import Warehouse

StageFunction = Callable[[DataFrame], Sequence[StagedChange]]

# Minimum batch count and target batch size for a replay. Larger inputs use more batches.
REPLAY_BATCHES, REPLAY_BATCH_BYTES = 3, 64 << 30

# A stream compacts a table once it spans more than this many folders.
MAX_FOLDERS = 12


def read_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a stream, using the schema of `table`."""
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_as_stream(
    warehouse: Warehouse, table: Table, store: TableStore
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches of bounded size.

    The file source batches whole files. An export with enough files is read in place; any other
    table is first written to a staging folder under the store's `_inbox`.

    A restarted replay resumes from its checkpoint and would miss rows from a different input, so
    changing the input raises ValueError.
    """
    df = warehouse[table]
    folder = warehouse.export_of(table)
    if folder is not None and len(df.inputFiles()) >= REPLAY_BATCHES:
        _check_input_fingerprint(store, table, folder)
    else:
        count = df.count()
        _check_input_fingerprint(
            store, table, f"{count} rows in {sorted(df.inputFiles())}"
        )
        folder = _inbox(df, f"{store.root}/_inbox/{table.name}", count)
    file_count = len(store.spark.read.schema(table.schema).parquet(folder).inputFiles())
    batch_count = max(
        REPLAY_BATCHES, files.get_folder_size(store.spark, folder) / REPLAY_BATCH_BYTES
    )
    return read_stream(store.spark, table, folder, math.ceil(file_count / batch_count))


def _check_input_fingerprint(store: TableStore, table: Table, description: str) -> None:
    marker_key = f"replayed_{table.name}"
    fingerprint = zlib.crc32(description.encode())
    if store.mark(marker_key) is None:
        store.commit(marks={marker_key: fingerprint})
    elif store.mark(marker_key) != fingerprint:
        raise ValueError(
            f"The store at {store.root} has replayed another {table.name} before."
        )


def _inbox(df: DataFrame, root: str, count: int) -> str:
    """Return the staging folder, writing the `count` rows of `df` to several files on first use."""
    try:
        return get_current_version(df.sparkSession, root)
    except FileNotFoundError:
        writer = df.write.option("maxRecordsPerFile", math.ceil(count / REPLAY_BATCHES))
        return publish(df.sparkSession, root, writer.parquet)


def start(
    stream: DataFrame,
    store: TableStore,
    name: str,
    stage_batch: StageFunction,
    sort_columns: Mapping[str, Sequence[str]],
    trigger_interval: str | None = None,
    generation: int = 0,
) -> StreamingQuery:
    """Start a query that commits the changes from `stage_batch` exactly once per micro-batch.

    The batch id is committed with the changes, so a batch that Spark retries after a restart is a
    no-op. `sort_columns` gives the sort order used to compact each changed table. A new
    `generation` uses a new checkpoint and reprocesses the stream from the beginning.

    With a `trigger_interval` such as "1 minute", the query runs until stopped. Without one, it
    processes all available data and terminates.
    """
    name = f"{name}_{generation}" if generation else name
    marker_key = f"last_batch_of_{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = store.mark(marker_key)
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        changes = stage_batch(batch)
        store.commit(*changes, marks={marker_key: batch_id})
        for change in changes:
            if len(store.folders(change.table)) > MAX_FOLDERS:
                store.commit(
                    store.stage_compaction(change.table, sort_columns[change.table])
                )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.trigger(**trigger).foreachBatch(commit_batch)
    return writer.start(checkpointLocation=f"{store.root}/_streams/{name}")
