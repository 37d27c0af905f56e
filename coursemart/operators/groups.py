"""Per-group operators that use partial (map-side) aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemart.functions import bitsets

# Member ids that differ only in this many low bits share a page, so a page holds at most 65,536.
PAGE_BITS = 16


def latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the last row per group by `order_by`, plus any `agg_exprs` over the whole group.

    All values come from the selected row: its nulls are not filled from other rows.
    """
    return _select_row_per_group(df, keys, order_by, F.max_by, agg_exprs)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the first row per group by `order_by`, plus any `agg_exprs` over the whole group."""
    return _select_row_per_group(df, keys, order_by, F.min_by, agg_exprs)


def _select_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    selector: Callable[[Column, Column], Column],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = selector(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    agg_df = df.groupBy(*keys).agg(selected_row, *agg_exprs)
    return agg_df.select("*", "_row.*").select(
        *df.columns, *agg_df.columns[len(keys) + 1 :]
    )


def build_id_bitsets(
    df: DataFrame, keys: Sequence[str], id_col: str, *agg_exprs: Column
) -> DataFrame:
    """Encode each group's distinct ids as `word` and `bits` rows, with partial `agg_exprs`."""
    by_word = df.groupBy(*keys, bitsets.word_index(id_col).alias("word"))
    return by_word.agg(bitsets.collect_bits(id_col).alias("bits"), *agg_exprs)


def count_distinct_ids(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Return the exact distinct count of `id_col` per group as `output_col`."""
    return (
        build_id_bitsets(df, keys, id_col)
        .groupBy(*keys)
        .agg(bitsets.count_bits("bits").alias(output_col))
    )


def find_first_gap(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Return each group's distinct position count (`present`) and first missing position (`gap`).

    Positions start at 1. The window processes one row per 64-position word, regardless of the
    group's row count.
    """
    words_df = build_id_bitsets(
        df.withColumn(position_col, F.col(position_col) - 1), keys, position_col
    )
    word = F.col("word")
    first_clear_bit = bitsets.lowest_clear_bit("bits")
    next_word = F.lead("word").over(Window.partitionBy(*keys).orderBy("word"))
    is_contiguous = (first_clear_bit == bitsets.WORD_SIZE) & next_word.eqNullSafe(
        word + 1
    )
    words_df = words_df.withColumn(
        "gap", F.when(~is_contiguous, word * bitsets.WORD_SIZE + first_clear_bit + 1)
    )
    return words_df.groupBy(*keys).agg(
        bitsets.count_bits("bits").alias("present"),
        F.when(F.min("word") == 0, F.min("gap")).otherwise(1).alias("gap"),
    )


def collect_member_pages(
    df: DataFrame, key: str, id_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Collect each key's distinct ids into sorted pages of bounded size, numbered by `page`.

    `conditions` maps each output array column to the condition a row must meet to be included.
    Use the pages directly for sets that are too large for a single row.
    """
    by_page = df.groupBy(key, F.shiftright(id_col, PAGE_BITS).alias("page"))
    return by_page.agg(
        *(
            F.sort_array(F.collect_set(F.when(condition, F.col(id_col)))).alias(name)
            for name, condition in conditions.items()
        )
    )


def collect_member_lists(
    df: DataFrame, key: str, id_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key with complete arrays of its distinct ids, in ascending order.

    A hot key's rows are deduplicated and sorted per page across many tasks. The final step only
    concatenates the pages, so it processes no more data than the output row contains.
    """
    pages_df = collect_member_pages(df, key, id_col, conditions)
    sorted_pages = F.sort_array(F.collect_list(F.struct("page", *conditions))).alias(
        "pages"
    )
    flattened_cols = [F.flatten(f"pages.{name}").alias(name) for name in conditions]
    return pages_df.groupBy(key).agg(sorted_pages).select(key, *flattened_cols)


def top_n_per_group(
    df: DataFrame, key: str, metric_col: str, max_rank: int, rank_col: str
) -> DataFrame:
    """Return each group's rows ranked up to `max_rank` by descending `metric_col`, including ties.

    The window runs over the top distinct metric values, which each task limits before the shuffle,
    so neither a large group nor a large set of ties is processed by a single task.
    """
    rank_window = Window.partitionBy(key).orderBy(F.desc(metric_col))
    counts_df = df.groupBy(key, metric_col).count()
    counts_df = counts_df.withColumn("level", F.row_number().over(rank_window))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranked_df = counts_df.filter(F.col("level") <= max_rank).select(
        key, metric_col, rank.alias(rank_col)
    )
    top_df = ranked_df.filter(F.col(rank_col) <= max_rank).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )
    return df.join(top_df, [key, metric_col]).select(*df.columns, rank_col)
