"""Deterministic sampling without replacement. The cost scales with the sample size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemart.functions.draws import KeyedRandom
from coursemart.operators.joins import lookup_join_aggregated, rebalance_for_skew_join
from coursemart.operators.numbering import with_row_numbers
from coursemart.operators.skew import repartition_for_fanout
from coursemart.sources.scratch import materialize

# Samples up to this size use a top-k; larger ones use a distributed sort.
MAX_TOP_K = 100_000

# Oversampling margin of the scan pre-filter, in standard deviations.
MARGIN = 10

# Large groups are hashed into pages of about this many members, only to parallelize the work.
PAGE_SIZE = 2_000


def random_rows(df: DataFrame, key: str, size: int, seed: int, name: str) -> DataFrame:
    """Sample `size` rows uniformly, or all if there are fewer, numbered from 1 in random order.

    Selects the rows with the lowest random values derived from their unique `key`. Values far too
    high to qualify are filtered out in the scan; otherwise every task, possibly a million of them,
    would return its own top rows. Falls back to the full input if the filter leaves too few rows.
    """
    scored_df = df.select(KeyedRandom(seed, key).fraction("row").alias("_draw"), "*")
    row_count = df.count()
    candidates_df = scored_df.filter(
        F.col("_draw") * row_count < size + MARGIN * (math.sqrt(size) + 10)
    )
    if candidates_df.count() >= min(size, row_count):
        scored_df = candidates_df
    if size > MAX_TOP_K:
        numbered_df = with_row_numbers(scored_df, ["_draw", key], name).filter(
            F.col(name) <= size
        )
    else:
        top_df = scored_df.orderBy("_draw", key).limit(size)
        entry = F.struct("_draw", key, F.struct(*df.columns).alias("row"))
        sorted_df = top_df.agg(F.sort_array(F.collect_list(entry)).alias("sample"))
        numbered_df = sorted_df.select(F.posexplode("sample.row"))
        numbered_df = numbered_df.select("col.*", (F.col("pos") + 1).alias(name))
    return numbered_df.select(*df.columns, F.col(name).cast("int"))


def sample_values(
    df: DataFrame, choices: DataFrame, min_size: int, max_size: int, rng: KeyedRandom
) -> DataFrame:
    """Sample a few distinct values per row from `choices`, a single column of distinct values.

    `sample_size` is uniform between `min_size` and `max_size`, both capped at the number of
    choices. To avoid a cross join, each row samples positions and a join looks up their values.
    """
    (value_col,) = choices.columns
    numbered_df = with_row_numbers(choices, [value_col], "_position")
    num_choices = numbered_df.count()
    size = rng.integer("size", min(min_size, num_choices), min(max_size, num_choices))
    positions = rng.few_of(value_col, F.col("sample_size"), num_choices)
    sampled_df = df.withColumn("sample_size", size).withColumn(
        "_position", F.explode(positions)
    )
    return sampled_df.join(numbered_df, "_position").drop("_position")


def sample_one_value(df: DataFrame, choices: DataFrame, rng: KeyedRandom) -> DataFrame:
    """Add one uniformly sampled value of `choices` to each row. Empty `choices` yields no rows."""
    return sample_values(df, choices, 1, 1, rng).drop("sample_size")


def with_sample_size(
    df: DataFrame,
    members: DataFrame,
    group_col: str,
    min_fraction: float,
    rng: KeyedRandom,
) -> DataFrame:
    """Add the group's `population` and a random `sample_size`, dropping rows of empty groups.

    The size is uniform between `min_fraction` of the population (rounded down, at least 1) and the
    full population.
    """
    population = F.col("population")
    min_size = F.greatest(F.floor(population * min_fraction), F.lit(1))
    joined_df = lookup_join_aggregated(
        df, _count_group_members(members, group_col), group_col
    )
    return joined_df.withColumn(
        "sample_size", rng.integer("size", min_size, population)
    )


def sample_group_members(
    df: DataFrame, members: DataFrame, group_col: str, rng: KeyedRandom
) -> DataFrame:
    """Sample `sample_size` distinct `members` of each row's group, numbered by `draw_no` from 1.

    Every subset of that size is equally likely. Intended for samples that are a large fraction of
    their group: the size is allocated across the group's pages as sampling without replacement
    would, and each page is then sampled independently. The sampled rows are never shuffled.
    """
    pages_df = materialize(_paginate_members(members, group_col))
    page_ends_df = pages_df.groupBy(group_col).agg(
        F.sort_array(F.collect_list("_page_end")).alias("_ends")
    )
    totals = F.col("_totals")
    page = F.col("_page")
    page_end = F.col("_page_end")
    allocations_df = (
        lookup_join_aggregated(rebalance_for_skew_join(df), page_ends_df, group_col)
        .withColumn(
            "_totals",
            _cumulative_sample_counts(F.col("sample_size"), F.col("_ends"), rng),
        )
        .select("*", F.posexplode("_ends").alias("_page", "_page_end"))
        .withColumns(
            {"_before": totals[page], "_count": totals[page + 1] - totals[page]}
        )
    )
    joined_df = allocations_df.join(pages_df, [group_col, "_page_end"])

    page_rng = rng.with_key(page_end)
    joined_df = repartition_for_fanout(
        joined_df.filter(F.col("_count") > 0), page_rng.bits("task")
    )
    positions = page_rng.many_of("members", F.col("_count"), F.col("_page_size"))
    # With a plain posexplode, Spark would evaluate `positions` twice more to check for emptiness.
    sampled_df = joined_df.withColumn("_places", positions).select(
        "*", F.posexplode_outer("_places")
    )
    return sampled_df.select(
        *df.columns,
        *(
            F.get(name, F.col("col") - 1).alias(name)
            for name in members.drop(group_col).columns
        ),
        (F.col("_before") + F.col("pos") + 1).alias("draw_no"),
    )


def _cumulative_sample_counts(
    size: Column, page_ends: Column, rng: KeyedRandom
) -> Column:
    """Return the number of uniformly sampled members before each page, followed by the total.

    Uses selection sampling: each position is selected with probability needed / remaining.
    """
    population = F.element_at(page_ends, -1)

    def accumulate_position(num_selected: Column, position: Column) -> Column:
        random_int = rng.with_key(position).integer(
            "split", 0, population - position - 1
        )
        return num_selected + (random_int < size - num_selected).cast("long")

    def accumulate_page(totals: Column, page_end: Column) -> Column:
        positions = F.sequence(
            F.zeroifnull(F.get(page_ends, F.size(totals) - 2)), page_end - 1
        )
        return F.array_append(
            totals,
            F.aggregate(positions, F.element_at(totals, -1), accumulate_position),
        )

    all_but_last = F.slice(page_ends, 1, F.size(page_ends) - 1)
    initial_totals = F.lit([0]).cast("array<bigint>")
    return F.array_append(
        F.aggregate(all_but_last, initial_totals, accumulate_page), size.cast("long")
    )


def _count_group_members(members: DataFrame, group_col: str) -> DataFrame:
    return members.groupBy(group_col).agg(F.count("*").alias("population"))


def _paginate_members(members: DataFrame, group_col: str) -> DataFrame:
    """Return one row per group and page, with member columns as arrays in deterministic order."""
    member_cols = members.drop(group_col).columns
    page = F.pmod(
        F.xxhash64(*member_cols), F.ceil(F.col("population") / PAGE_SIZE)
    ).alias("page")
    joined_df = lookup_join_aggregated(
        members, _count_group_members(members, group_col), group_col
    )
    by_page = rebalance_for_skew_join(joined_df).groupBy(group_col, page)
    pages_df = by_page.agg(
        F.sort_array(F.collect_list(F.struct(*member_cols))).alias("members")
    )
    page_size = F.size("members")
    return pages_df.select(
        group_col,
        *(f"members.{name}" for name in member_cols),
        page_size.alias("_page_size"),
        F.sum(page_size)
        .over(Window.partitionBy(group_col).orderBy("page"))
        .alias("_page_end"),
    )
