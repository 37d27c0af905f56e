"""Reproducible random samples of a warehouse: the same seed gives the same rows on any cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.draws import KeyedRandom
from coursemart.operators import sampling
from coursemart.plans.catalog.lookups import element_paths
from coursemart.sources.warehouse import Source, open_warehouse


def random_rows(
    spark: SparkSession, source: Source, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of `size` attempts, numbered in random order by `draw_position`."""
    detail_columns = ["student_id", "course_id", "element_id", "start_time"]
    attempts = open_warehouse(spark, source).progress.select(
        "progress_id", *detail_columns
    )
    sample = sampling.random_rows(attempts, "progress_id", size, seed, "draw_position")
    return sample.select("progress_id", "draw_position", *detail_columns)


def sample_k_per_group(
    spark: SparkSession, source: Source, fewest: int = 1, most: int = 3, seed: int = 42
) -> DataFrame:
    """Sample between `fewest` and `most` courses per student, without replacement."""
    warehouse = open_warehouse(spark, source)
    students = warehouse.students.select("student_id")
    courses = warehouse.courses.select("course_id")
    sample = sampling.sample_values(
        students, courses, fewest, most, KeyedRandom(seed, "student_id")
    )
    return sample.select("student_id", "course_id", F.col("sample_size").cast("int"))


def sample_share_per_group(
    spark: SparkSession, source: Source, min_share: float = 0.5, seed: int = 42
) -> DataFrame:
    """Sample a random fraction, from `min_share` to 1, of each enrollment's course elements."""
    warehouse = open_warehouse(spark, source)
    rng = KeyedRandom(seed, "registration_id")
    elements = element_paths(warehouse).select("course_id", "element_id")
    enrollments = warehouse.registrations.select("registration_id", "course_id")
    sample_sizes = sampling.with_sample_size(
        enrollments, elements, "course_id", min_share, rng
    )
    sample = sampling.sample_group_members(sample_sizes, elements, "course_id", rng)
    element_count = F.col("population").alias("element_count")
    return sample.select(
        "registration_id", "element_id", "course_id", element_count, "sample_size"
    )
