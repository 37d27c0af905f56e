"""Approximate distinct counts and quantiles using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.operators.joins import lookup_join
from coursemart.plans.catalog.lookups import elements_with_type_name, with_topic_id
from coursemart.sources.warehouse import Source, Warehouse, open_store, open_warehouse

SKETCH_TABLE = "topic_year_sketches"

# 2**14 HyperLogLog registers: a standard error of 0.8%, in at most 16 KB per sketch.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def topic_year_sketches(warehouse: Warehouse) -> DataFrame:
    """Compute the attempt count and an HLL sketch of student IDs per topic and attempt year."""
    attempts = with_topic_id(warehouse.progress, warehouse)
    return attempts.groupBy("topic_id", F.year("start_time").alias("year")).agg(
        F.count("*").alias("attempts"),
        F.hll_sketch_agg("student_id", SKETCH_PRECISION).alias("sketch"),
    )


def estimate_students_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct students per topic from sketches, by year and overall (period `all`)."""
    period = F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    by_period = sketches.withColumn("period", period).groupBy("topic_id", "period")
    return by_period.agg(
        F.sum("attempts").alias("attempts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_students"),
    )


def approx_topic_students(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store a sketch per topic and year, and estimate distinct students from the stored sketches.

    Sketches are mergeable, so any set of years can be combined later without rescanning attempts.
    """
    store = open_store(spark, target)
    sketches = topic_year_sketches(open_warehouse(spark, source))
    store.commit(store.stage_replace(SKETCH_TABLE, sketches))
    return estimate_students_from_sketches(store.read(SKETCH_TABLE))


def approx_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of non-negative attempt durations per element type and difficulty."""
    warehouse = open_warehouse(spark, source)
    elements = elements_with_type_name(warehouse).select(
        "element_id", "type_name", "difficulty_level"
    )
    valid_attempts = warehouse.progress.filter(F.col("duration_seconds") >= 0)
    quantiles = F.percentile_approx(
        "duration_seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    groups = lookup_join(valid_attempts, elements, "element_id").groupBy(
        "type_name", "difficulty_level"
    )
    return groups.agg(
        F.count("*").alias("attempts"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("duration_seconds").alias("max_duration"),
    )
