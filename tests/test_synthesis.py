"""Tests for sampling uniformity, reproducibility and synthetic warehouse constraints."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from coursemart import Warehouse, open_warehouse, schema
from coursemart.functions.draws import KeyedRandom
from coursemart.operators import sampling
from coursemart.operators.frames import literal_frame
from coursemart.plans.catalog.lookups import element_paths, elements_with_type_name
from coursemart.plans.synthesis import samples
from coursemart.plans.synthesis.warehouse import synthesize_warehouse
from tests.support import (
    LARGE_TABLE_SETTINGS,
    at,
    rows,
    settings,
    values,
    make_warehouse,
)


def assert_binomial_count(observed, trials, probability):
    """Assert that a count is within five standard deviations (plus one) of the binomial mean."""
    stddev = math.sqrt(trials * probability * (1 - probability))
    assert abs(observed - trials * probability) <= 5 * stddev + 1


def assert_uniform(observations, num_outcomes):
    counts = Counter(observations)
    assert len(counts) == num_outcomes
    for observed in counts.values():
        assert_binomial_count(observed, counts.total(), 1 / num_outcomes)


def build_shuffled_warehouse(spark, folder):
    warehouse = open_warehouse(spark, folder)
    frames = {
        table.name: warehouse[table].repartition(5) for table in schema.EXPORTED_TABLES
    }
    return Warehouse.from_frames(spark, frames)


@pytest.mark.parametrize(
    "job",
    [samples.random_rows, samples.sample_k_per_group, samples.sample_share_per_group],
)
def test_sample_depends_on_seed_but_not_partitioning(spark, damaged, empty, job):
    sample = rows(job(spark, damaged))
    assert rows(job(spark, damaged, seed=43)) != sample
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert rows(job(spark, build_shuffled_warehouse(spark, damaged))) == sample
    assert rows(job(spark, empty)) == []


def test_random_rows_are_uniform_and_numbered(spark, medium):
    sample_df = samples.random_rows(spark, medium)
    attempts_df = open_warehouse(spark, medium).progress
    assert values(sample_df, "draw_position") == list(range(1, 1001))
    sampled_attempts_df = sample_df.drop("draw_position")
    assert set(rows(sampled_attempts_df)) <= set(
        rows(attempts_df, *sampled_attempts_df.columns)
    )
    total = attempts_df.count()
    assert_uniform(
        [(row_id - 1) * 10 // total for row_id in values(sample_df, "progress_id")], 10
    )


@pytest.mark.parametrize("size", [100, 10_000])
def test_large_sample_strategy_matches_top_k(spark, small, monkeypatch, size):
    top_k_rows = rows(samples.random_rows(spark, small, size))
    assert len(top_k_rows) == min(size, open_warehouse(spark, small).progress.count())
    monkeypatch.setattr(sampling, "MAX_TOP_K", 10)
    assert rows(samples.random_rows(spark, small, size)) == top_k_rows


@pytest.mark.parametrize("method", ["few_of", "many_of"])
def test_every_subset_is_equally_likely(spark, method):
    subset_col = getattr(KeyedRandom(1, "id"), method)("hand", F.lit(3), F.lit(6))
    subsets = values(
        spark.range(20_000).select(F.sort_array(subset_col).alias("hand")), "hand"
    )
    assert set(map(tuple, subsets)) == set(combinations(range(1, 7), 3))
    assert_uniform(map(tuple, subsets), 20)


@pytest.mark.parametrize("size", [1, 17, 40])
def test_members_are_equally_likely_across_pages(spark, monkeypatch, size):
    monkeypatch.setattr(sampling, "PAGE_SIZE", 6)
    owners_df = spark.range(2000).withColumns(
        {"club": F.lit(1), "sample_size": F.lit(size)}
    )
    members_df = literal_frame(
        spark, [(1, n) for n in range(40)], "club int, member int"
    )
    sample_df = sampling.sample_group_members(
        owners_df, members_df, "club", KeyedRandom(1, "id")
    )
    expected = [
        (owner_id, draw_no)
        for owner_id in range(2000)
        for draw_no in range(1, size + 1)
    ]
    assert rows(sample_df.dropDuplicates(["id", "member"]), "id", "draw_no") == expected
    counts = Counter(values(sample_df, "member"))
    for member in range(40):
        assert_binomial_count(counts[member], 2000, size / 40)


def test_all_subsets_are_equally_likely_across_pages(spark, monkeypatch):
    monkeypatch.setattr(sampling, "PAGE_SIZE", 2)
    owners_df = spark.range(4000).withColumns(
        {"club": F.lit(1), "sample_size": F.lit(3)}
    )
    members_df = literal_frame(
        spark, [(1, n) for n in range(6)], "club int, member int"
    )
    sample = rows(
        sampling.sample_group_members(
            owners_df, members_df, "club", KeyedRandom(1, "id")
        ),
        "id",
        "member",
    )
    subset_counts = Counter(
        tuple(m for _, m in sample[i : i + 3]) for i in range(0, len(sample), 3)
    )
    assert len(subset_counts) == 20
    for count in subset_counts.values():
        assert_binomial_count(count, 4000, 1 / 20)


def test_sample_is_unchanged_when_prefilter_returns_too_few_rows(spark, monkeypatch):
    expected = rows(sampling.random_rows(spark.range(500), "id", 50, 1, "place"))
    monkeypatch.setattr(sampling, "MARGIN", -2)
    assert (
        rows(sampling.random_rows(spark.range(500), "id", 50, 1, "place")) == expected
    )


def test_samples_one_to_three_courses_per_student_uniformly(spark, medium):
    sample = rows(samples.sample_k_per_group(spark, medium))
    sample_sizes = {student_id: size for student_id, _, size in sample}
    assert len(sample_sizes) == open_warehouse(spark, medium).students.count()
    assert Counter(student_id for student_id, _, _ in set(sample)) == sample_sizes
    assert_uniform(sample_sizes.values(), 3)
    course_count = open_warehouse(spark, medium).courses.count()
    assert_uniform([course_id for _, course_id, _ in sample], course_count)


@pytest.mark.parametrize("courses", [0, 1, 2])
def test_sample_size_is_capped_at_course_count(spark, courses):
    source = make_warehouse(spark, students=[{}] * 50, courses=[{}] * courses)
    sample_sizes = values(samples.sample_k_per_group(spark, source), "sample_size")
    assert set(sample_sizes) == set(range(1, courses + 1))


def test_samples_half_to_all_course_elements_per_enrollment(spark, medium):
    warehouse = open_warehouse(spark, medium)
    catalog = defaultdict(set)
    sampled = defaultdict(list)
    for course_id, element_id in rows(
        element_paths(warehouse), "course_id", "element_id"
    ):
        catalog[course_id].add(element_id)
    for enrollment_id, element_id, *metadata in rows(
        samples.sample_share_per_group(spark, medium)
    ):
        sampled[enrollment_id, *metadata].append(element_id)
    enrolled_course_ids = values(warehouse.registrations, "course_id")
    assert len(sampled) == sum(
        course_id in catalog for course_id in enrolled_course_ids
    )
    for (_, course_id, population, size), elements in sampled.items():
        assert (
            population == len(catalog[course_id])
            and max(population // 2, 1) <= size <= population
        )
        assert len(elements) == len(set(elements) & catalog[course_id]) == size
    min_element_count = sum(
        min(catalog[key[1]]) in elements for key, elements in sampled.items()
    )
    mean_fraction = sum(size / population for *_, population, size in sampled) / len(
        sampled
    )
    assert_binomial_count(min_element_count, len(sampled), mean_fraction)
    assert mean_fraction == pytest.approx(0.75, abs=0.02)


def test_sample_includes_single_element_courses_and_skips_empty_courses(spark):
    source = make_warehouse(
        spark,
        modules=[{"course_id": course_id} for course_id in (1, 2, 3)],
        lessons=[{"module_id": module_id} for module_id in (1, 2, 3)],
        elements=[{"lesson_id": 1}, *[{"lesson_id": 2}] * 5, {"lesson_id": 99}],
        registrations=[{"course_id": course_id} for course_id in (1, 2, 3, 4)] * 60,
    )
    sample_df = samples.sample_share_per_group(spark, source)
    expected = {(1, 1, 1), (2, 5, 2), (2, 5, 3), (2, 5, 4), (2, 5, 5)}
    assert set(rows(sample_df, "course_id", "element_count", "sample_size")) == expected


def test_empty_source_produces_empty_warehouse(spark, empty):
    assert rows(synthesize_warehouse(spark, empty)) == []


@pytest.fixture(scope="module")
def root(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("invented"))
    synthesize_warehouse(spark, small, folder, students=300)
    return folder


class TestSyntheticWarehouse:
    def test_copies_types_and_topics_and_generates_sequential_ids(
        self, spark, small, root
    ):
        for table in schema.WAREHOUSE_TABLES:
            written_df = open_warehouse(spark, root)[table]
            if table in (schema.ELEMENT_TYPES, schema.TOPICS):
                assert rows(written_df) == rows(open_warehouse(spark, small)[table])
            else:
                assert values(written_df, table.key) == list(
                    range(1, written_df.count() + 1)
                )

    @pytest.mark.parametrize(
        ("table", "parent", "order", "sizes"),
        [
            (schema.MODULES, "course_id", "module_order", range(3, 6)),
            (schema.LESSONS, "module_id", "lesson_order", range(3, 9)),
            (schema.ELEMENTS, "lesson_id", "element_order", range(3, 11)),
        ],
    )
    def test_children_are_numbered_per_parent(
        self, spark, root, table, parent, order, sizes
    ):
        children = defaultdict(list)
        for parent_id, position in rows(
            open_warehouse(spark, root)[table], parent, order
        ):
            children[parent_id].append(position)
        assert {tuple(c) for c in children.values()} == {
            tuple(range(1, n + 1)) for n in sizes
        }

    def test_enrollments_and_attempts_satisfy_constraints(self, spark, root):
        warehouse = open_warehouse(spark, root)
        dates = rows(warehouse.registrations, "registration_date", "completion_date")
        now = at("2023-09-01")
        assert all(
            at("2022-09-01") <= start <= (end or now) <= now for start, end in dates
        )
        assert_binomial_count(sum(end is not None for _, end in dates), len(dates), 0.3)
        attempts_df = warehouse.progress.join(
            elements_with_type_name(warehouse), "element_id"
        )
        is_invalid = "NOT is_completed OR (type_name = 'test') != (score IS NOT NULL)"
        assert (
            attempts_df.filter(is_invalid).isEmpty()
            and max(values(attempts_df, "end_time")) <= now
        )
        assert (
            attempts_df.select("student_id", "element_id").distinct().count()
            == attempts_df.count()
        )

    def test_tables_are_reproducible_after_repartitioning(
        self, spark, small, root, target
    ):
        with settings(spark, LARGE_TABLE_SETTINGS):
            summary_df = synthesize_warehouse(
                spark, build_shuffled_warehouse(spark, small), target, students=300
            )
        assert all(
            n // 2 <= k <= n
            for k, n in rows(summary_df, "attempt_count", "element_count")
        )
        expected = open_warehouse(spark, root)
        actual = open_warehouse(spark, target)
        for table in schema.WAREHOUSE_TABLES:
            assert rows(actual[table]) == rows(expected[table])
