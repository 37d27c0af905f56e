"""Deduplicate the fact table, and cluster it for selective reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.dates import month_start
from coursemart.schema import DAY, PROGRESS
from coursemart.sources.editions import get_current_version, publish
from coursemart.sources.scratch import materialize, scratch_folder
from coursemart.sources.warehouse import Source, open_store, open_warehouse

CLEANED_TABLE = "distinct_attempts"
REMOVED_TABLE = "removed_attempts"


def remove_repeated_attempts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store and return a copy of the fact table, deduplicated on all columns except the ID.

    The lowest ID in each group is kept, with the group size in `copies`. The `removed_attempts`
    table maps each removed ID to the retained one. The input is not modified.
    """
    attempts = open_warehouse(spark, source).progress
    store = open_store(spark, target)
    dedup_columns = PROGRESS.columns[1:]
    deduplicated = attempts.groupBy(dedup_columns).agg(
        F.min("progress_id").alias("progress_id"), F.count("*").alias("copies")
    )
    staged_facts = store.stage_replace(
        CLEANED_TABLE, deduplicated.select(*PROGRESS.columns, "copies")
    )

    survivors = staged_facts.rows.filter(F.col("copies") > 1).withColumnRenamed(
        "progress_id", "kept_id"
    )
    removed_ids = attempts.select("progress_id").join(
        staged_facts.rows, "progress_id", "left_anti"
    )
    duplicates = attempts.join(materialize(removed_ids), "progress_id", "left_semi")
    matched = duplicates.join(
        survivors,
        [duplicates[name].eqNullSafe(survivors[name]) for name in dedup_columns],
    )
    id_mapping = matched.select("progress_id", "kept_id")
    store.commit(staged_facts, store.stage_replace(REMOVED_TABLE, id_mapping))
    return store.read(CLEANED_TABLE)


def write_clustered(attempts: DataFrame, folder: str) -> None:
    """Write attempts partitioned by month, with each file sorted by student and start time.

    Range partitioning on the full sort key, including the ID, spreads a skewed month or student
    evenly across files. Per-file statistics enable data skipping for lookups by student.
    """
    order_by = ["start_month", "student_id", "start_time", "progress_id"]
    with_month = attempts.withColumn("start_month", month_start("start_time"))
    clustered = with_month.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    clustered.write.partitionBy("start_month").parquet(folder)


def read_clustered(
    spark: SparkSession,
    root: str,
    month: dt.date | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """Read attempts under `root`, optionally filtered by student and `month` (any date in it)."""
    read_schema = PROGRESS.schema.add("start_month", DAY)
    attempts = spark.read.schema(read_schema).parquet(get_current_version(spark, root))
    if month is not None:
        attempts = attempts.filter(F.col("start_month") == month.replace(day=1))
    if student_id is not None:
        attempts = attempts.filter(F.col("student_id") == student_id)
    return attempts


def clustered_write(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the fact table clustered by month and student, and summarize each monthly partition.

    The layout substitutes for database indexes. A rerun publishes a new version under `target`.
    """
    attempts = open_warehouse(spark, source).progress
    target = target or scratch_folder(spark, "clustered")
    publish(spark, target, lambda folder: write_clustered(attempts, folder))
    by_month = read_clustered(spark, target).groupBy("start_month")
    return by_month.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("student_id").alias("students"),
        F.min("student_id").alias("min_student_id"),
        F.max("student_id").alias("max_student_id"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.sum("duration_seconds").alias("total_seconds"),
    )
