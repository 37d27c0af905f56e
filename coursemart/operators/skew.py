"""Skew handling and partition sizing for imbalances that Spark cannot detect."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.functions import ColumnOrName
from coursemart.session import shuffle_partitions
from coursemart.sources.scratch import materialize_and_measure

# Row count above which a key is hot. Far higher than any individual user's activity.
HOT_GROUP_ROWS = 20_000
# A task can sort or aggregate this many narrow rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000

Plan = Callable[[DataFrame], DataFrame]


def apply_with_skew_split(
    df: DataFrame, keys: Sequence[str], ordinary: Plan, hot: Plan
) -> DataFrame:
    """Apply `hot` to the rows of hot keys and `ordinary` to the rest, then union the results.

    Sorting within groups is cheapest with a single shuffle by key, but that fails on hot keys,
    while a skew-tolerant plan needs several shuffles. One count over the key columns routes each
    group to the appropriate plan. Both plans must produce the same results.
    """
    keys = list(keys)
    oversized_df = (
        df.groupBy(keys).count().filter(F.col("count") > HOT_GROUP_ROWS).select(keys)
    )
    hot_keys_df, metrics = materialize_and_measure(oversized_df, groups=F.count("*"))
    if not metrics["groups"]:
        return ordinary(df)
    ordinary_df, hot_df = (
        df.join(hot_keys_df, keys, how) for how in ("left_anti", "left_semi")
    )
    return ordinary(ordinary_df).unionByName(hot(hot_df))


def estimate_partition_count(df: DataFrame, weight: int = 1) -> int:
    """Estimate the partitions needed for each to fit in memory, counting each row `weight` times.

    AQE sizes partitions by compressed bytes, a fraction of the memory a sort or aggregation uses,
    and never exceeds the session's shuffle partition count. This uses the row count instead, which
    reads no columns from a Parquet table. Returns at least one partition per core.
    """
    num_partitions = math.ceil(df.count() * weight / ROWS_PER_TASK)
    return max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)


def repartition_for_fanout(df: DataFrame, unique_col: ColumnOrName) -> DataFrame:
    """Repartition by `unique_col` across all shuffle partitions before a fan-out such as explode.

    AQE sizes partitions by their input, so it would coalesce these rows into very few tasks.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), unique_col)
