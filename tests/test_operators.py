"""Test operators against brute-force results on skewed data, where one key has at least a third of the rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, count, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursemart import schema
from coursemart.operators import constraints, groups, joins, sequences
from coursemart.operators.effects import fit_item_effects
from coursemart.operators.frames import literal_frame
from coursemart.operators.keys import prepare_inserts
from coursemart.operators.numbering import with_row_numbers, with_running_totals
from coursemart.operators.overlap import count_cooccurrences
from coursemart.sources.scratch import materialize
from tests.support import LARGE_TABLE_SETTINGS, at, get_executed_plan, rows, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def rng():
    return random.Random(7)


def skewed_key(rng):
    return 0 if rng.random() < 0.4 else rng.randint(-5, 20)


def group_by_key(records):
    grouped = defaultdict(list)
    for key, *rest in sorted(records):
        grouped[key].append(tuple(rest))
    return grouped


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    spark, rng, partitions
):
    data = [(rng.choice([None, skewed_key(rng)]), n) for n in range(500)]
    df = literal_frame(spark, data, "value int, id int").repartition(partitions)
    numbered_df = with_row_numbers(
        df, [F.asc_nulls_last("value"), "id"], "number", after=2**40
    )
    sorted_data = sorted(data, key=lambda row: (row[0] is None, row))
    assert rows(numbered_df, "number", "id") == list(
        enumerate((n for _, n in sorted_data), 2**40 + 1)
    )


def test_running_totals_accumulate_across_partitions(spark, rng):
    data = [(skewed_key(rng), n, rng.randint(0, 9)) for n in range(500)]
    df = literal_frame(spark, data, "key int, id int, weight int")
    weights = {"total": F.col("weight")}
    global_totals = rows(with_running_totals(df, ["id"], weights), "id", "total")
    assert global_totals == list(enumerate(accumulate(weight for _, _, weight in data)))
    expected = [
        (n, total)
        for members in group_by_key(data).values()
        for (n, _), total in zip(members, accumulate(weight for _, weight in members))
    ]
    assert rows(
        with_running_totals(df, ["id"], weights, ["key"]), "id", "total"
    ) == sorted(expected)


def test_latest_and_first_per_group_return_entire_rows(spark):
    df = literal_frame(
        spark, [(1, 1, "a"), (1, 2, None), (2, 1, "b")], "k int, t int, v string"
    )
    assert rows(groups.latest(df, ["k"], ["t"])) == [(1, 2, None), (2, 1, "b")]
    assert rows(groups.first_row_per_group(df, ["k"], ["t"])) == [
        (1, 1, "a"),
        (2, 1, "b"),
    ]


def test_distinct_ids_are_exact_across_bitmap_word_and_page_boundaries(spark, rng):
    ids = [-(2**63), -65, -1, 0, 63, 64, 65_535, 65_536, 2**63 - 1, *range(100, 300)]
    data = [(skewed_key(rng), rng.choice(ids)) for _ in range(3000)]
    df = literal_frame(spark, [*data, (0, None)], "key int, id long")
    expected = {
        key: sorted({n for (n,) in members})
        for key, members in group_by_key(data).items()
    }
    assert (
        dict(rows(groups.collect_member_lists(df, "key", "id", {"ids": F.lit(True)})))
        == expected
    )
    counts_df = groups.count_distinct_ids(df, ["key"], "id", "ids")
    assert dict(rows(counts_df)) == {
        key: len(members) for key, members in expected.items()
    }


def test_find_first_gap(spark):
    cases = [
        [2],
        [1, 1, 3],
        range(1, 64),
        range(1, 65),
        [*range(1, 65), 129],
        range(1, 200),
        [65],
    ]
    data = [
        (key, position) for key, positions in enumerate(cases) for position in positions
    ]
    gaps_df = groups.find_first_gap(
        literal_frame(spark, data, "key int, at long"), ["key"], "at"
    )
    assert rows(gaps_df) == [
        (key, len(set(positions)), next(n for n in count(1) if n not in positions))
        for key, positions in enumerate(cases)
    ]


def test_top_n_per_group_keeps_ties(spark, rng):
    data = [(skewed_key(rng), n, rng.randint(0, 12)) for n in range(400)]
    df = literal_frame(spark, data, "key int, id int, points int")
    ranked = [
        (*row, 1 + sum(k == row[0] and p > row[2] for k, _, p in data)) for row in data
    ]
    expected = sorted(row for row in ranked if row[-1] <= 3)
    assert rows(groups.top_n_per_group(df, "key", "points", 3, "rank")) == expected


def test_filter_to_max_keeps_ties_and_ignores_nulls(spark):
    df = literal_frame(spark, [(1, 5), (2, 5), (3, 4), (4, None)], "id int, size int")
    assert rows(joins.filter_to_max(df, "size")) == [(1, 5), (2, 5)]
    assert rows(joins.filter_to_max(df.filter("size IS NULL"), "size")) == []


def test_fits_broadcast_respects_threshold(spark, target):
    spark.range(1000).write.parquet(target)
    df = spark.read.parquet(target)
    for threshold, expected in {"10MB": True, "100": False, "-1": False}.items():
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert joins.fits_broadcast(df.join(df, "id")) is expected
            assert not joins.fits_broadcast(spark.range(10**12).join(df, "id", "left"))


def test_aggregated_lookup_join_splits_skewed_partition(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_join_settings):
        joined_df = joins.lookup_join_aggregated(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        )
        assert "skew=true" in get_executed_plan(joined_df)


def test_prepare_inserts_keeps_first_row_per_new_key(spark):
    existing_df = literal_frame(spark, [(7, "a")], "id long, name string")
    incoming_df = literal_frame(
        spark, enumerate(["c", "a", "A", "c"]), "seen int, name string"
    )
    assert rows(
        prepare_inserts(incoming_df, existing_df, ["name"], "id", ["seen"])
    ) == [(0, "c", 8), (2, "A", 9)]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    input_df = literal_frame(spark, [(None,)], "is_completed boolean")
    filled_df = constraints.with_defaults(input_df, schema.PROGRESS)
    assert rows(filled_df, "is_completed", "is_required") == [(None, False)]
    with pytest.raises(ValueError, match="progress_id"):
        constraints.conform_to_schema(input_df, schema.PROGRESS)


@pytest.mark.parametrize(
    "sessionize", [sequences.sessionize, sequences.sessionize_by_slots]
)
def test_sessionize_matches_brute_force(spark, rng, sessionize):
    origin = at("2022-03-12")
    minute = dt.timedelta(minutes=1)
    starts = [(skewed_key(rng), rng.randrange(0, 6000, 5)) for _ in range(600)]
    intervals = [
        (key, start, start + rng.choice([0, 0, 5, 10, 25, 200]))
        for key, start in starts
    ]
    expected = []
    for key, members in group_by_key(intervals).items():
        sessions, max_end = [], None
        for start, end in members:
            if max_end is None or start > max_end + 30:
                sessions.append(set())
            sessions[-1].update(range(start, end))
            max_end = max(end, max_end or 0)
        expected += [
            (key, n, len(minutes) * minute) for n, minutes in enumerate(sessions, 1)
        ]

    data = [
        (key, origin + start * minute, origin + end * minute)
        for key, start, end in intervals
    ]
    df = literal_frame(spark, data, "key int, start timestamp_ntz, end timestamp_ntz")
    sessions = sessionize(df, "key", "start", "end", 30 * minute)
    assert rows(sessions.groupBy("key", "session_no").agg(F.sum("covers"))) == expected


@pytest.mark.parametrize("changes", [sequences.changes, sequences.changes_by_slots])
def test_detects_changes_within_and_across_slots_and_tied_timestamps(
    spark, rng, monkeypatch, changes
):
    monkeypatch.setattr(sequences, "TIE_BITS", 4)
    timestamps = [
        at("2022-01-01") + dt.timedelta(minutes=rng.choice([0, n])) for n in range(900)
    ]
    data = [
        (skewed_key(rng), timestamp, n, rng.randint(1, 3))
        for n, timestamp in enumerate(timestamps)
    ]
    expected = [
        (key, previous[-1], current[-1])
        for key, members in group_by_key(data).items()
        for previous, current in pairwise(members)
        if previous[-1] != current[-1]
    ]
    df = literal_frame(spark, data, "key int, time timestamp_ntz, id long, value int")
    assert rows(changes(df, ["key"], "time", "id", "value")) == sorted(expected)


def test_cooccurrence_counts_are_exact_for_large_groups(spark, rng):
    data = {(skewed_key(rng), rng.randint(1, 60)) for _ in range(300)}
    pair_counts = Counter(
        a + b
        for items in group_by_key(data).values()
        for a, b in combinations(items, 2)
    )
    result_df = count_cooccurrences(
        literal_frame(spark, data, "g int, item int"), "g", "item", strip_size=4
    )
    assert rows(result_df) == sorted(
        (*pair, group_count) for pair, group_count in pair_counts.items()
    )


def test_item_effects_match_closed_form_solution(spark, rng):
    pairs = {(skewed_key(rng) + 5, rng.randrange(30)) for _ in range(400)}
    data = [(subject, item, rng.gauss(item - subject, 10)) for subject, item in pairs]
    design = np.zeros((len(data), 60))
    for row, (subject, item, _) in enumerate(data):
        design[row, [subject, 30 + item]] = 1
    expected = np.linalg.solve(
        design.T @ design + 5 * np.eye(60), design.T @ [y for *_, y in data]
    )

    df = materialize(literal_frame(spark, data, "subject int, item int, value double"))
    effects = dict(rows(fit_item_effects(df, "subject", "item", "value", penalty=5.0)))
    assert effects == pytest.approx(dict(enumerate(expected[30:])), abs=1e-5)
    with pytest.raises(RuntimeError, match="converge"):
        fit_item_effects(df, "subject", "item", "value", penalty=5.0, max_iterations=1)
