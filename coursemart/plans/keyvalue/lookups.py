"""Batch versions of the store's four read commands, using one join instead of a call per key.

`keys_path` points to text files with one key per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.sources import keyvalue as kv
from coursemart.sources.warehouse import Source, open_warehouse


def _read_lookup_keys(spark: SparkSession, keys_path: str) -> DataFrame:
    return spark.read.text(keys_path).toDF("store_key").distinct()


def kv_scan(spark: SparkSession, source: Source, prefix: str = "") -> DataFrame:
    """Return the dump's distinct keys and their kinds, optionally filtered by `prefix`."""
    return kv.scan_prefix(open_warehouse(spark, source).kv_dump, prefix).select(
        "store_key", "kind"
    )


def fetch_strings(spark: SparkSession, source: Source, keys_path: str) -> DataFrame:
    """Return the string value for each key, or null if there is none."""
    return kv.get(
        open_warehouse(spark, source).kv_dump, _read_lookup_keys(spark, keys_path)
    )


def fetch_fields(
    spark: SparkSession, source: Source, keys_path: str, field: str
) -> DataFrame:
    """Return the given hash field for each key, or null if the hash or field is missing."""
    return kv.get_field(
        open_warehouse(spark, source).kv_dump,
        _read_lookup_keys(spark, keys_path),
        field,
    )


def fetch_members(spark: SparkSession, source: Source, keys_path: str) -> DataFrame:
    """Return the set members for each key, one row per member."""
    return kv.get_members(
        open_warehouse(spark, source).kv_dump, _read_lookup_keys(spark, keys_path)
    )


def _keys(ids: DataFrame, family: kv.KeyFamily) -> DataFrame:
    return ids.select(family.key.alias("store_key"), *family.ids).dropDuplicates(
        ["store_key"]
    )


def topic_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return all keys with the element topic prefix, regardless of kind."""
    return kv_scan(spark, source, f"{kv.ELEMENT_TOPIC.name}:")


def stored_difficulties(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw difficulty string for each element that has a topic in the store."""
    dump = open_warehouse(spark, source).kv_dump
    return kv.get(dump, _keys(kv.ELEMENT_TOPIC.read(dump), kv.ELEMENT_DIFFICULTY))


def indexed_students(spark: SparkSession, source: Source) -> DataFrame:
    """Return the indexed students for each element that has a topic in the store."""
    dump = open_warehouse(spark, source).kv_dump
    return kv.get_members(
        dump, _keys(kv.ELEMENT_TOPIC.read(dump), kv.STUDENTS_BY_ELEMENT)
    )


def indexed_courses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the progress record's `course_id` for each entry in the students-by-element index."""
    dump = open_warehouse(spark, source).kv_dump
    index = kv.STUDENTS_BY_ELEMENT.read(dump)
    entries = index.select("element_id", F.explode(kv.member_ids()).alias("student_id"))
    return kv.get_field(dump, _keys(entries, kv.PROGRESS), "course_id")
