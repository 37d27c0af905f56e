"""Surrogate key generation and natural key deduplication for table inserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.functions import ColumnOrName
from coursemart.operators.constraints import any_of
from coursemart.operators.groups import first_row_per_group
from coursemart.operators.joins import anti_join_small_left
from coursemart.operators.numbering import with_row_numbers

MAX_RANGES = 32


def build_id_range_filter(df: DataFrame, id_col: str) -> Column:
    """Build a predicate of a few ranges that together cover every `id_col` value in `df`.

    It is pushed down to the scan, so a table sorted by that id can skip data outside the ranges.
    """
    for low_bits in range(10, 64, 10):
        by_bucket = df.dropna(subset=id_col).groupBy(F.shiftright(id_col, low_bits))
        ranges = by_bucket.agg(F.min(id_col), F.max(id_col)).take(MAX_RANGES + 1)
        if len(ranges) <= MAX_RANGES:
            break
    return any_of(F.col(id_col).between(low, high) for _, low, high in ranges)


def last_id(existing_df: DataFrame, id_col: str) -> int:
    """Return the maximum existing id, or 0 for an empty table."""
    return existing_df.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]


def with_surrogate_keys(
    df: DataFrame, existing_df: DataFrame, id_col: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign consecutive ids in `order_by` order, starting after the maximum existing id."""
    return with_row_numbers(df, order_by, id_col, after=last_id(existing_df, id_col))


def find_new_key_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    natural_key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the first incoming row for each natural key that is not in `existing_df`."""
    deduped_df = first_row_per_group(incoming_df, natural_key, order_by)
    return anti_join_small_left(
        deduped_df, existing_df.select(*natural_key), list(natural_key)
    ).select(incoming_df.columns)


def prepare_inserts(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    natural_key: Sequence[str],
    id_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the rows to insert, one per new natural key, with surrogate keys assigned."""
    return with_surrogate_keys(
        find_new_key_rows(incoming_df, existing_df, natural_key, order_by),
        existing_df,
        id_col,
        order_by,
    )
