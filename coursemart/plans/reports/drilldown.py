"""Completion drill-down at course, module and lesson level."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from coursemart.operators.frames import first_matching_label, apply_optional_filters
from coursemart.operators.joins import lookup_join, salted_lookup
from coursemart.operators.skew import estimate_partition_count
from coursemart.plans.catalog.lookups import element_paths
from coursemart.schema import ENROLLMENT_KEY, RECORD_KEY
from coursemart.sources.scratch import materialize
from coursemart.sources.warehouse import Source, open_warehouse

HIERARCHY_COLUMNS = ["course_id", "module_id", "lesson_id"]


def _group_by_hierarchy(df: DataFrame, *extra_keys: str) -> GroupedData:
    """Group `df` at the course, module and lesson levels.

    Unlike grouping sets, this needs no shuffle if `df` is partitioned by course and `extra_keys`.
    """
    exploded = df.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.lit(len(HIERARCHY_COLUMNS))))
    )
    masked_keys = {
        name: F.when(F.col("depth") >= depth, F.col(name))
        for depth, name in enumerate(HIERARCHY_COLUMNS[1:], 2)
    }
    return exploded.withColumns(masked_keys).groupBy(*HIERARCHY_COLUMNS, *extra_keys)


def course_drilldown(
    spark: SparkSession,
    source: Source,
    course_id: int | None = None,
    module_id: int | None = None,
    lesson_id: int | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """Summarize progress by course, module and lesson, per student and across all students.

    Rows covering all students have a null `student_id`. Attempts are attributed using their
    element's catalog hierarchy, and the ID arguments filter the result rows.

    Attempts are pre-aggregated per student and element so that every total is additive.
    Repartitioning by enrollment then lets one task of bounded size sum all levels for a student
    and course.
    """
    warehouse = open_warehouse(spark, source)
    paths = apply_optional_filters(
        element_paths(warehouse), course_id=course_id
    ).select("element_id", *HIERARCHY_COLUMNS)
    element_totals = warehouse.progress.groupBy(RECORD_KEY).agg(
        F.count("*").alias("attempts"),
        (F.count_if("is_completed") > 0).cast("long").alias("completed"),
        F.sum("duration_seconds").alias("total_seconds"),
    )
    sums = [
        F.sum(name).alias(name) for name in ("attempts", "completed", "total_seconds")
    ]
    with_hierarchy = lookup_join(element_totals, paths, "element_id")
    with_hierarchy = with_hierarchy.repartition(
        estimate_partition_count(warehouse.progress), *ENROLLMENT_KEY
    )
    student_totals = materialize(
        _group_by_hierarchy(with_hierarchy, "student_id").agg(*sums)
    )
    overall_totals = student_totals.groupBy(HIERARCHY_COLUMNS).agg(
        *sums, F.count("*").alias("students")
    )
    combined = student_totals.withColumn("students", F.lit(1)).unionByName(
        overall_totals, allowMissingColumns=True
    )

    unit_key = F.struct(*HIERARCHY_COLUMNS).alias("unit")
    element_counts = materialize(
        _group_by_hierarchy(paths)
        .count()
        .select(unit_key, F.col("count").alias("element_count"))
    )
    level_conditions = {
        "course": F.col("module_id").isNull(),
        "module": F.col("lesson_id").isNull(),
    }
    completed_share = F.col("completed") / (F.col("students") * F.col("element_count"))
    unit_progress = salted_lookup(
        combined.select("*", unit_key), element_counts, "unit", "student_id"
    ).select(
        first_matching_label(level_conditions, "lesson").alias("unit_level"),
        *(
            *HIERARCHY_COLUMNS,
            "student_id",
            "element_count",
            "attempts",
            "students",
            "completed",
        ),
        completed_share.alias("completed_share"),
        "total_seconds",
    )
    return apply_optional_filters(
        unit_progress, module_id=module_id, lesson_id=lesson_id, student_id=student_id
    )
