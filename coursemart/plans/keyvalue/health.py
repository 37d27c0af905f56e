"""Key statistics and index consistency checks for a key-value store dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.text import parse_id
from coursemart.operators.frames import union_all
from coursemart.schema import RECORD_KEY
from coursemart.sources import keyvalue as kv
from coursemart.sources.warehouse import Source, open_warehouse


def kv_key_census(spark: SparkSession, source: Source) -> DataFrame:
    """Return the key count, entry count and largest key per key prefix and kind.

    Unrecognized keys are included. Ties for the largest key go to the first in code point order.
    """
    key, kind = F.col("store_key"), F.col("kind")
    size = F.when(kind == "hash", F.array_size("hash_fields.field_name"))
    size = size.when(kind == "set", F.array_size("members")).otherwise(1)
    dump = open_warehouse(spark, source).kv_dump
    keys = dump.select(
        key, kind, F.coalesce(size, F.lit(0)).cast("long").alias("size")
    ).distinct()
    family = F.when(key.contains(":"), F.substring_index(key, ":", 1)).otherwise("")
    return keys.groupBy(family.alias("family"), kind).agg(
        F.count("*").alias("key_count"),
        F.sum("size").alias("entry_count"),
        F.max("size").alias("max_size"),
        F.min_by(key, F.struct(-F.col("size"), key)).alias("largest_key"),
    )


def kv_index_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the members to `add` or `remove` to reconcile the two set indexes with the hashes.

    Expected and actual members are unioned and compared in one aggregation. Grouping by individual
    member distributes large sets across all tasks.
    """
    dump = open_warehouse(spark, source).kv_dump
    default_indexes = F.lit([kv.STUDENTS_BY_ELEMENT.name])
    all_indexes = F.lit([kv.STUDENTS_BY_ELEMENT.name, kv.COMPLETED.name])
    indexes = F.when(kv.hash_field("completed") == "true", all_indexes).otherwise(
        default_indexes
    )
    expected_members = kv.PROGRESS.read(dump).select(
        F.explode(indexes).alias("family"), *RECORD_KEY, F.lit(True).alias("required")
    )

    def read_index_members(index: kv.KeyFamily, member_col: str) -> DataFrame:
        members = index.read(dump).select(
            *index.ids, F.explode("members").alias(member_col)
        )
        members = members.withColumn(member_col, parse_id(member_col)).dropna(
            subset=member_col
        )
        return members.withColumns(
            {"family": F.lit(index.name), "required": F.lit(False)}
        )

    all_members = union_all(
        [
            expected_members,
            read_index_members(kv.STUDENTS_BY_ELEMENT, "student_id"),
            read_index_members(kv.COMPLETED, "element_id"),
        ]
    )
    repair_action = F.when(F.every("required"), "add").when(
        ~F.some("required"), "remove"
    )
    comparison = all_members.groupBy("family", *RECORD_KEY).agg(
        repair_action.alias("repair")
    )
    return comparison.dropna(subset="repair")
