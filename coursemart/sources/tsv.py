r"""Lossless reading and writing of UTF-8 TSV files with a header.

Backslashes, tabs, line breaks and NUL are escaped as `\\`, `\t`, `\n`, `\r` and `\0`, so each
record is a single line and files of any size are splittable. Strings containing a double quote
are quoted as in CSV, and the empty string is `""`. Nulls are written as a marker, `\N` by default.
Strings that could be mistaken for the marker or a blank line are prefixed with the empty escape `\&`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from coursemart.functions.text import full_match

NULL_MARKER = r"\N"

_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}
_EMPTY_ESCAPE = r"\&"
_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_tsv(df: DataFrame, folder: str, null: str = NULL_MARKER) -> None:
    """Write `df` to a new folder, one file with a header per partition, preserving row order."""
    escaped_df = _map_string_columns(df, lambda text: _escape(text, null))
    escaped_df.write.options(**_OPTIONS, nullValue=null).csv(folder)


def read_tsv(
    spark: SparkSession, folder: str, schema: StructType, null: str = NULL_MARKER
) -> DataFrame:
    """Read files written by `write_tsv`. Fails on a header mismatch or a malformed record."""
    reader = spark.read.schema(schema).options(**_OPTIONS, nullValue=null)
    return _map_string_columns(
        reader.csv(folder, mode="FAILFAST", enforceSchema=False), _unescape
    )


def _map_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: transform(F.col(name)) for name in string_cols})


def _escape(text: Column, null: str) -> Column:
    escaped = text
    for char, escape_seq in {"\\": "\\\\", **_ESCAPES}.items():
        escaped = F.replace(escaped, F.lit(char), F.lit(escape_seq))
    is_ambiguous = (escaped == null) | full_match(text, r"[\x00-\x20]+")
    return F.when(is_ambiguous, F.concat(F.lit(_EMPTY_ESCAPE), escaped)).otherwise(
        escaped
    )


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for char, escape_seq in {**_ESCAPES, "": _EMPTY_ESCAPE}.items():
            segment = F.replace(segment, F.lit(escape_seq), F.lit(char))
        return segment

    # Split on escaped backslashes first, so every remaining backslash starts another escape.
    unescaped = F.array_join(
        F.transform(F.split(text, r"\\\\"), unescape_segment), "\\"
    )
    return F.when(text.contains("\\"), unescaped).otherwise(text)
