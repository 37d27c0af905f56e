"""Sessionization and change detection over time-ordered rows within a group.

A window partitioned by group sorts all of a group's rows in one task, so each operator has a
`*_by_slots` variant for hot keys, such as a shared guest account. The variant sorts rows only
within short time buckets (slots), and a second window over per-slot aggregates carries state
between slots. The number of slots is bounded by the time range, regardless of the row count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coursemart.functions.dates import elapsed, time_bucket
from coursemart.operators.frames import union_all

# Rows with the same timestamp are further bucketed into ranges of 2**20 tie-breaker ids.
TIE_BITS = 20


def _max_preceding_end(end: str, window: WindowSpec) -> Column:
    return F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _with_session_numbers(
    spans: DataFrame, key: str, start: str, end: str, gap: dt.timedelta
) -> DataFrame:
    """Add `session_no` and `_busy_until`, the latest end time of all preceding spans."""
    window = Window.partitionBy(key).orderBy(start)
    spans = spans.withColumn("_busy_until", _max_preceding_end(end, window))
    is_new_session = F.coalesce(
        F.col(start) > F.col("_busy_until") + F.lit(gap), F.lit(True)
    )
    return spans.withColumn(
        "session_no", F.count_if(is_new_session).over(window).cast("int")
    )


def _with_covered_duration(spans: DataFrame, start: str, end: str) -> DataFrame:
    effective_start = F.least(F.greatest(start, "_busy_until"), F.col(end))
    return spans.withColumn("covers", elapsed(effective_start, end)).drop("_busy_until")


def sessionize(
    spans: DataFrame, key: str, start: str, end: str, gap: dt.timedelta
) -> DataFrame:
    """Add `session_no` (from 1 per key) and `covers`, the duration not covered by earlier spans.

    A span begins a new session if it starts more than `gap` after the latest end of all earlier
    spans. Spans must not end before they start. Summing `covers` gives the total time covered by
    at least one span.
    """
    return _with_covered_duration(
        _with_session_numbers(spans, key, start, end, gap), start, end
    )


def sessionize_by_slots(
    spans: DataFrame, key: str, start: str, end: str, gap: dt.timedelta
) -> DataFrame:
    """Variant of `sessionize` for hot keys. A slot is at most `gap` wide, so it has one session."""
    bucketed_df = spans.withColumn("_slot", time_bucket(start, gap))
    slots_df = bucketed_df.groupBy(key, "_slot").agg(
        F.min(start).alias(start), F.max(end).alias(end)
    )
    bucketed_df = bucketed_df.join(
        _with_session_numbers(slots_df, key, start, end, gap).drop(start, end),
        [key, "_slot"],
    )
    slot_window = Window.partitionBy(key, "_slot").orderBy(start)
    max_previous_end = F.greatest("_busy_until", _max_preceding_end(end, slot_window))
    return _with_covered_duration(
        bucketed_df.withColumn("_busy_until", max_previous_end).drop("_slot"),
        start,
        end,
    )


def changes(
    rows: DataFrame, keys: Sequence[str], time: str, tie_id: str, value: str
) -> DataFrame:
    """Return `keys`, `previous` and `current` wherever `value` differs from the preceding row."""
    previous = F.lag(value).over(Window.partitionBy(*keys).orderBy(time, tie_id))
    transitions_df = rows.select(
        *keys, previous.alias("previous"), F.col(value).alias("current")
    )
    return transitions_df.filter(F.col("previous") != F.col("current"))


def changes_by_slots(
    rows: DataFrame, keys: Sequence[str], time: str, tie_id: str, value: str
) -> DataFrame:
    """Variant of `changes` for hot keys.

    Each row starts as a run with a `first` and a `last` value. Adjacent runs are compared and then
    merged at increasingly coarse levels: a tie-breaker range, an hour, and finally the whole group.
    """
    runs_df = rows.select(
        *keys,
        time_bucket(time, dt.timedelta(hours=1)).alias("_hour"),
        time,
        F.shiftright(tie_id, TIE_BITS).alias("_ties"),
        tie_id,
        F.col(value).alias("first"),
        F.col(value).alias("last"),
    )
    levels = [
        (["_hour", time, "_ties"], [tie_id]),
        (["_hour"], [time, "_ties"]),
        ([], ["_hour"]),
    ]
    transition_dfs = []
    for slot_cols, order_by in levels:
        previous = F.lag("last").over(
            Window.partitionBy(*keys, *slot_cols).orderBy(*order_by)
        )
        transition_dfs.append(
            runs_df.select(*keys, previous, "first").toDF(*keys, "previous", "current")
        )
        runs_df = runs_df.groupBy(*keys, *slot_cols).agg(
            F.min_by("first", F.struct(*order_by)).alias("first"),
            F.max_by("last", F.struct(*order_by)).alias("last"),
        )
    return union_all(transition_dfs).filter(F.col("previous") != F.col("current"))
