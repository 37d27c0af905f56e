"""Many-to-one joins.

A join side is broadcast only if it passes a size check. Larger tables use a shuffle join,
structured so that adaptive query execution (AQE) can split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.functions import ColumnOrName
from coursemart.operators.frames import unique_column_name
from coursemart.operators.skew import apply_with_skew_split
from coursemart.session import shuffle_partitions
from coursemart.sources.scratch import materialize

JoinKeys = str | Sequence[str]


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the total input size of `table` is within the session's broadcast threshold.

    Spark estimates a join's size as the product of its sides, so it overestimates even a tiny join
    of dimensions and starts shuffling the fact table before the real size is known. Filters,
    aggregations and many-to-one joins never add rows, so this sums the leaf input sizes instead.
    An input of unknown size, such as a database table, is treated as too large.
    """
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
        <= threshold
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup `table` that is derived from dimensions and is unique on `keys`."""
    return rows.join(F.broadcast(table) if fits_broadcast(table) else table, keys, how)


def lookup_join_filtered(
    rows: DataFrame, filtered_df: DataFrame, keys: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Variant of `lookup_join` for a small, filtered subset of potentially large dimensions.

    Spark does not estimate filter selectivity. Materializing the subset gives its actual size,
    which is cheap and may avoid shuffling all of `rows`.
    """
    if fits_broadcast(filtered_df):
        return rows.join(F.broadcast(filtered_df), keys, how)
    return lookup_join(rows, materialize(filtered_df), keys, how)


def rebalance_for_skew_join(rows: DataFrame) -> DataFrame:
    """Rebalance `rows` between a join and another operation on the same keys.

    AQE splits a skewed partition only if both join sides come directly from a shuffle and no
    downstream operation relies on the join's partitioning. Two operations on the same keys would
    share one shuffle, leaving the hot key in a single task.
    """
    return rows.hint("rebalance")


def lookup_join_aggregated(
    rows: DataFrame, agg_df: DataFrame, keys: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Variant of `lookup_join` for a table that was just aggregated by `keys`."""
    lookup_df = (
        F.broadcast(agg_df)
        if fits_broadcast(agg_df)
        else rebalance_for_skew_join(agg_df)
    )
    return rows.join(lookup_df, keys, how)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: JoinKeys,
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join that keeps tasks balanced however skewed `rows` is.

    Above the broadcast threshold, `rows` is salted with a hash of `spread_by`, and each row of
    `table` is replicated only for the salts that occur with its key. This scans the keys of `rows`
    a second time, but requires neither a list of hot keys nor AQE.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    keys = [keys] if isinstance(keys, str) else list(keys)
    salt_col = unique_column_name("salt", rows, table)
    num_buckets = shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn(
        salt_col, F.pmod(F.xxhash64(spread_by), F.lit(num_buckets))
    )
    replicated_df = salted_df.select(*keys, salt_col).distinct().join(table, keys)
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def skewed_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join with `salted_lookup` on hot keys only, when most keys have too few rows to need salting.

    Hot keys are detected by row count. AQE detects skew by compressed size, so it misses hot keys
    whose rows are similar and compress well.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    return apply_with_skew_split(
        rows,
        keys,
        ordinary=lambda df: df.join(table, keys, how),
        hot=lambda df: salted_lookup(df, table, keys, spread_by, how),
    )


def anti_join_small_left(
    small_df: DataFrame, large_df: DataFrame, keys: JoinKeys
) -> DataFrame:
    """Return the rows of `small_df` whose keys are not in the much larger `large_df`.

    An anti join cannot broadcast its left side, so it would shuffle all of `large_df`. A semi join
    first lets Spark just scan it, provided `small_df` is small enough to broadcast.
    """
    return small_df.join(large_df.join(small_df, keys, "left_semi"), keys, "left_anti")


def with_match_flag(
    rows: DataFrame, table: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true where a row's key exists in `table`, which must be unique on `key`."""
    flags_df = table.select(key, F.lit(True).alias(flag_col))
    return rows.join(flags_df, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def filter_to_max(rows: DataFrame, metric_col: str) -> DataFrame:
    """Return all rows with the maximum `metric_col`. The broadcast side is a single row."""
    non_null_df = rows.filter(F.col(metric_col).isNotNull())
    max_df = non_null_df.agg(F.max(metric_col).alias(metric_col))
    return non_null_df.join(F.broadcast(max_df), metric_col, "left_semi").select(
        *rows.columns
    )
