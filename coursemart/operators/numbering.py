"""Distributed row numbers and running totals that avoid moving a whole table or group to one task.

Rows are range-partitioned evenly by their sort order. Each partition computes local totals and
adds an offset from the preceding partitions. Range boundaries are sampled, so the partitions are
materialized once: a retried task then reads the same rows, and no number is skipped or repeated.

The sort key must be unique, or the numbering of tied rows would depend on the input partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemart.functions import ColumnOrName
from coursemart.sources.scratch import materialize_and_measure

_PARTITION_COL = "_slice"
_OFFSETS_COL = "_before"

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive bigint row numbers as `output_col`, starting at `after` + 1."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    partitioned_df = _materialize_with_offsets(
        sorted_df.withColumn(output_col, local_index), {output_col: F.count("*")}
    )
    row_number = F.col(_OFFSETS_COL)[output_col] + F.col(output_col) + (after + 1)
    return partitioned_df.withColumn(output_col, row_number).drop(
        _PARTITION_COL, _OFFSETS_COL
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    weights: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total for each named weight, up to and including the current row.

    If `within` is given, the totals restart for each group of those columns. The grouping columns
    and the weights must be non-null.
    """
    weighted_df = df.withColumns(
        {name: weight.cast("long") for name, weight in weights.items()}
    )
    agg_exprs = {name: F.sum(name) for name in weights}
    partitioned_df = _materialize_with_offsets(
        weighted_df.repartitionByRange(*within, *order_by), agg_exprs, within
    )
    window = Window.partitionBy(*within, _PARTITION_COL).orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = {
        name: F.col(_OFFSETS_COL)[name] + expr.over(window)
        for name, expr in agg_exprs.items()
    }
    return partitioned_df.withColumns(running_totals).select(*weighted_df.columns)


def with_group_row_numbers(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add consecutive bigint row numbers, starting at 1 for each `within` group."""
    return with_running_totals(df, order_by, {output_col: F.lit(1)}, within)


def _materialize_with_offsets(
    partitioned_df: DataFrame,
    agg_exprs: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Materialize partition ids and add a struct of each group's totals in earlier partitions."""
    materialized_df, metrics = materialize_and_measure(
        partitioned_df.withColumn(_PARTITION_COL, F.spark_partition_id()),
        last_slice=F.max(_PARTITION_COL),
    )
    if not metrics["last_slice"]:
        return materialized_df.withColumn(
            _OFFSETS_COL, F.struct(*(F.lit(0).alias(name) for name in agg_exprs))
        )
    totals_df = materialized_df.groupBy(*within, _PARTITION_COL).agg(
        *(agg_exprs[name].alias(name) for name in agg_exprs)
    )
    if not within:
        return materialized_df.withColumn(
            _OFFSETS_COL, _collect_partition_offsets(totals_df, list(agg_exprs))
        )
    window = Window.partitionBy(*within).orderBy(_PARTITION_COL)
    offsets = F.struct(
        *((F.sum(name).over(window) - F.col(name)).alias(name) for name in agg_exprs)
    )
    return materialized_df.join(
        totals_df.select(*within, _PARTITION_COL, offsets.alias(_OFFSETS_COL)),
        [*within, _PARTITION_COL],
    )


def _collect_partition_offsets(
    totals_df: DataFrame, total_cols: Sequence[str]
) -> Column:
    """Collect `totals_df` (one row per partition) to the driver and return offsets as literals."""
    by_partition = {row[_PARTITION_COL]: row for row in totals_df.collect()}

    def build_offset(name: str) -> Column:
        totals = (
            by_partition[i][name] if i in by_partition else 0
            for i in range(max(by_partition))
        )
        literals = ", ".join(f"{offset}L" for offset in accumulate(totals, initial=0))
        return F.expr(f"array({literals})")[F.col(_PARTITION_COL)].alias(name)

    return F.struct(*map(build_offset, total_cols))
