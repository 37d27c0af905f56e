"""Key families of the progress key-value store, and helpers for reading and building dumps.

A dump is a table with one row per key (`schema.KV_DUMP`). A scan may return a key twice, so readers
can see duplicates. Keys that do not match a family's name, kind or id format are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.functions.text import ID_PATTERN, full_match, parse_id
from coursemart.schema import KV_DUMP

# Maps each kind of key to its value column in the dump.
VALUE_COLUMNS = {"string": "text_value", "hash": "hash_fields", "set": "members"}


@dataclass(frozen=True)
class KeyFamily:
    """Keys of one kind matching `<name>:<id>[:<id>]`. `ids` lists the id column names."""

    name: str
    kind: str
    ids: tuple[str, ...]

    @property
    def holds(self) -> Column:
        """A predicate matching this family's dump rows. Kind and prefix filters are pushed down."""
        return (
            (F.col("kind") == self.kind)
            & F.col("store_key").startswith(f"{self.name}:")
            & full_match("store_key", self.name + f":{ID_PATTERN}" * len(self.ids))
        )

    @property
    def id_columns(self) -> list[Column]:
        """The numeric id columns parsed from `store_key`."""
        parts = F.split("store_key", ":")
        return [
            F.get(parts, i).try_cast("long").alias(name)
            for i, name in enumerate(self.ids, 1)
        ]

    @property
    def key(self) -> Column:
        """The store key built from the family name and a row's id columns."""
        return F.concat_ws(":", F.lit(self.name), *self.ids)

    def read(self, dump_df: DataFrame) -> DataFrame:
        """Return the id and value columns of this family's rows in `dump_df`."""
        return dump_df.filter(self.holds).select(
            *self.id_columns, VALUE_COLUMNS[self.kind]
        )

    def entry(self, value: Column) -> Column:
        """Build a dump row struct containing `value`, or null if `value` is null."""
        cols = {name: F.lit(None) for name in VALUE_COLUMNS.values()}
        cols |= {
            "store_key": self.key,
            "kind": F.lit(self.kind),
            VALUE_COLUMNS[self.kind]: value,
        }
        row = F.struct(
            *(cols[f.name].cast(f.type).alias(f.name) for f in KV_DUMP.fields)
        )
        return F.when(value.isNotNull(), row)


PROGRESS = KeyFamily("progress", "hash", ("student_id", "element_id"))
COMPLETED = KeyFamily("completed", "set", ("student_id",))
STUDENTS_BY_ELEMENT = KeyFamily("students_by_element", "set", ("element_id",))
STUDENT_REG_DATE = KeyFamily("student_reg_date", "string", ("student_id",))
ELEMENT_TYPE = KeyFamily("element_type", "string", ("element_id",))
ELEMENT_TOPIC = KeyFamily("element_topic", "string", ("element_id",))
ELEMENT_DIFFICULTY = KeyFamily("element_difficulty", "string", ("element_id",))


def build_dump(df: DataFrame, *entries: Column) -> DataFrame:
    """Build a dump from the non-null `entries` of each row in `df`."""
    return df.select(F.inline(F.array(*entries))).filter(F.col("store_key").isNotNull())


def to_hash_fields(columns: Sequence[str]) -> Column:
    """Convert `columns` to hash fields in order, omitting nulls, which the store cannot hold."""

    def to_field_array(name: str) -> Column:
        value = F.col(name).cast("string").alias("field_value")
        entry = F.struct(F.lit(name).alias("field_name"), value)
        return F.when(F.col(name).isNotNull(), F.array(entry)).otherwise(F.array())

    return F.concat(*map(to_field_array, columns))


def hash_field(name: str) -> Column:
    """Return the value of the first hash field called `name`, or null if it is missing."""
    position = F.array_position("hash_fields.field_name", name).cast("int")
    return F.get("hash_fields", position - 1)["field_value"]


def member_ids() -> Column:
    """Parse a row's set members as numeric ids, dropping invalid ones."""
    return F.array_compact(F.transform("members", parse_id))


def scan_prefix(dump_df: DataFrame, prefix: str) -> DataFrame:
    """Return the rows whose key starts with `prefix`, deduplicated by key."""
    return dump_df.filter(F.col("store_key").startswith(prefix)).dropDuplicates(
        ["store_key"]
    )


def get(dump_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add the string at each `store_key` to `keys_df` as `value`, or null if missing."""
    return _lookup_values(
        dump_df, keys_df, "string", F.col("text_value").alias("value"), "left"
    )


def get_field(dump_df: DataFrame, keys_df: DataFrame, field: str) -> DataFrame:
    """Add `field` from the hash at each `store_key` to `keys_df` as `value`, or null if missing."""
    return _lookup_values(
        dump_df, keys_df, "hash", hash_field(field).alias("value"), "left"
    )


def get_members(dump_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Expand `keys_df` to one row per `member` of the set at each `store_key`."""
    return _lookup_values(
        dump_df, keys_df, "set", F.explode("members").alias("member"), "inner"
    )


def _lookup_values(
    dump_df: DataFrame, keys_df: DataFrame, kind: str, value: Column, how: str
) -> DataFrame:
    values_df = (
        dump_df.filter(F.col("kind") == kind).select("store_key", value).distinct()
    )
    return keys_df.join(values_df, "store_key", how)
