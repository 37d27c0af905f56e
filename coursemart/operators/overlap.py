"""Pairwise co-occurrence counts of items across groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.operators.joins import lookup_join_aggregated


def count_cooccurrences(
    members_df: DataFrame, group_col: str, item_col: str, strip_size: int = 128
) -> DataFrame:
    """Count the `shared` groups of each item pair (`low` < `high`) that has at least one.

    `members_df` must be unique on group and item. This is the sparse product of the membership
    matrix with itself, so only co-occurring pairs are generated, and each is counted in the task
    that generates it. Large groups are salted into buckets of about `strip_size` items, which are
    separate join keys and so spread across tasks. The counts remain exact.
    """
    bucket_counts_df = members_df.groupBy(group_col).agg(
        F.ceil(F.count("*") / strip_size).alias("_strips")
    )
    joined_df = lookup_join_aggregated(
        members_df, bucket_counts_df.filter(F.col("_strips") > 1), group_col, "left"
    )
    num_buckets = F.coalesce("_strips", F.lit(1))
    item_bucket = F.pmod(F.xxhash64(item_col), num_buckets).alias("_strip")
    all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_strip")
    left_df = joined_df.select(group_col, item_bucket, F.col(item_col).alias("low"))
    right_df = joined_df.select(group_col, all_buckets, F.col(item_col).alias("high"))
    pairs_df = left_df.join(right_df, [group_col, "_strip"]).filter(
        F.col("low") < F.col("high")
    )
    return pairs_df.groupBy("low", "high").agg(F.count("*").alias("shared"))
