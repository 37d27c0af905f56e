"""Queries on the topic hierarchy, which may have arbitrary depth and contain cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.bitsets import count_bits
from coursemart.operators.groups import build_id_bitsets
from coursemart.operators.hierarchy import ancestors
from coursemart.operators.joins import with_match_flag, lookup_join
from coursemart.plans.catalog.lookups import as_parent_topics, with_topic_id
from coursemart.sources.warehouse import Source, Warehouse, open_warehouse


def _topic_paths(warehouse: Warehouse) -> DataFrame:
    paths = ancestors(warehouse.topics, "topic_id", "parent_topic_id")
    return paths.withColumnsRenamed({"node": "topic_id", "ancestor": "ancestor_id"})


def topic_children(
    spark: SparkSession, source: Source, parent_name: str | None = None
) -> DataFrame:
    """Return direct subtopics with their lesson counts, optionally filtered by `parent_name`."""
    warehouse = open_warehouse(spark, source)
    parents = as_parent_topics(warehouse.topics)
    if parent_name is not None:
        parents = parents.filter(F.col("parent_name") == parent_name)
    lesson_counts = warehouse.lessons.groupBy("topic_id").agg(
        F.count("*").alias("lessons")
    )
    children = warehouse.topics.join(parents, "parent_topic_id").join(
        lesson_counts, "topic_id", "left"
    )
    return children.select(
        *parents.columns, "topic_id", "topic_name", "lessons"
    ).fillna(0)


def topic_ancestors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each topic's ancestors, including itself, and flag those that are part of a cycle.

    A topic is part of a cycle if and only if it is an ancestor of its own parent.
    """
    warehouse = open_warehouse(spark, source)
    paths = _topic_paths(warehouse)
    ancestor_topics = warehouse.topics.select(
        F.col("topic_id").alias("ancestor_id"),
        F.col("topic_name").alias("ancestor_name"),
        "parent_topic_id",
    )
    parent_paths = paths.withColumnRenamed("topic_id", "parent_topic_id")
    cyclic_topics = ancestor_topics.join(
        parent_paths, ["ancestor_id", "parent_topic_id"], "left_semi"
    )
    flagged_ancestors = with_match_flag(
        ancestor_topics, cyclic_topics, "ancestor_id", "in_loop"
    )
    return lookup_join(paths, flagged_ancestors, "ancestor_id").select(
        "topic_id", "ancestor_id", "ancestor_name", "distance", "in_loop"
    )


def topic_subtree_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return attempt and exact distinct student counts per topic, including its descendants.

    The fact table is pre-aggregated into a student bitset per topic, so only the bitsets are
    rolled up to the ancestors.
    """
    warehouse = open_warehouse(spark, source)
    paths = _topic_paths(warehouse)
    attempts = with_topic_id(warehouse.progress, warehouse)
    topic_bitsets = build_id_bitsets(
        attempts, ["topic_id"], "student_id", F.count("*").alias("attempts")
    )
    by_ancestor = topic_bitsets.join(paths, "topic_id").groupBy("ancestor_id", "word")
    subtree_bitsets = by_ancestor.agg(
        F.sum(F.when(F.col("distance") == 0, F.col("attempts"))).alias("own_attempts"),
        F.sum("attempts").alias("attempts"),
        F.bit_or("bits").alias("bits"),
    )
    activity = subtree_bitsets.groupBy("ancestor_id").agg(
        F.sum("own_attempts").alias("own_attempts"),
        F.sum("attempts").alias("attempts"),
        count_bits("bits").alias("students"),
    )
    subtree_sizes = paths.groupBy("ancestor_id").agg(
        F.count("*").alias("subtree_topics")
    )
    subtrees = subtree_sizes.join(activity, "ancestor_id", "left").fillna(0)
    return subtrees.withColumnRenamed("ancestor_id", "topic_id")
