"""Parse the string values of a key-value store dump into typed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions import text
from coursemart.operators.constraints import any_of
from coursemart.schema import RECORD_KEY
from coursemart.sources import keyvalue as kv
from coursemart.sources.warehouse import Source, open_store, open_warehouse

PROGRESS_TABLE = "imported_progress"

_FIELD_PARSERS = {
    "course_id": text.parse_id,
    "module_id": text.parse_id,
    "lesson_id": text.parse_id,
    "topic_id": text.parse_id,
    "duration_seconds": text.parse_integer,
    "score": text.parse_score,
    "completed": text.parse_flag,
}


def pivot_element_values(
    dump: DataFrame, column_specs: Mapping[str, tuple[kv.KeyFamily, Column]]
) -> DataFrame:
    """Pivot several key families into one row per element, using a single scan and shuffle.

    `column_specs` maps each output column name to a family keyed by element and a value expression.
    """
    families = [family for family, _ in column_specs.values()]
    entries = dump.filter(any_of(family.holds for family in families))
    return entries.groupBy(*families[0].id_columns).agg(
        *(
            F.max(
                F.when(F.col("store_key").startswith(f"{family.name}:"), value)
            ).alias(name)
            for name, (family, value) in column_specs.items()
        )
    )


def kv_import_elements(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each element's three string keys to a typed row. Missing or invalid values are null."""
    return pivot_element_values(
        open_warehouse(spark, source).kv_dump,
        {
            "type_name": (kv.ELEMENT_TYPE, F.col("text_value")),
            "topic_name": (kv.ELEMENT_TOPIC, F.col("text_value")),
            "difficulty_level": (kv.ELEMENT_DIFFICULTY, text.parse_level("text_value")),
        },
    )


def typed_progress(dump: DataFrame) -> DataFrame:
    """Parse the progress hashes into typed rows, counting unparseable values in `bad_fields`."""
    raw = kv.PROGRESS.read(dump).select(
        *RECORD_KEY,
        *(kv.hash_field(name).alias(f"raw_{name}") for name in _FIELD_PARSERS),
    )
    parsed = raw.withColumns(
        {name: parse(f"raw_{name}") for name, parse in _FIELD_PARSERS.items()}
    )
    invalid_flags = [
        F.col(f"raw_{name}").isNotNull() & F.col(name).isNull()
        for name in _FIELD_PARSERS
    ]
    bad_field_count = sum(flag.cast("int") for flag in invalid_flags).alias(
        "bad_fields"
    )
    return parsed.select(*RECORD_KEY, *_FIELD_PARSERS, bad_field_count).distinct()


def kv_import_progress(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store the dump's progress hashes as a typed table, and return that table."""
    store = open_store(spark, target)
    records = typed_progress(open_warehouse(spark, source).kv_dump)
    store.commit(store.stage_replace(PROGRESS_TABLE, records))
    return store.read(PROGRESS_TABLE)
