"""Shared joins between the catalog tables.

Type and topic ids have low cardinality, so they make poor shuffle keys. They are always resolved
here, on the dimension side, and the fact table is only joined by element or by lesson.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.operators.joins import lookup_join
from coursemart.schema import SCORED_TYPE
from coursemart.sources.warehouse import Warehouse

# Curriculum sort keys. The order columns have gaps and ties, so the ids act as tie-breakers.
LESSON_ORDER = ["module_order", "module_id", "lesson_order", "lesson_id"]
ELEMENT_ORDER = [*LESSON_ORDER, "element_order", "element_id"]


def lesson_paths(warehouse: Warehouse) -> DataFrame:
    """Inner join lessons to modules and return `course_id` and the sort keys."""
    return warehouse.lessons.join(warehouse.modules, "module_id").select(
        "course_id", *LESSON_ORDER
    )


def element_paths(warehouse: Warehouse) -> DataFrame:
    """Return elements with a matching lesson and module, adding the `lesson_paths` columns."""
    return lookup_join(warehouse.elements, lesson_paths(warehouse), "lesson_id")


def type_names(warehouse: Warehouse) -> DataFrame:
    """Return the lookup table from `element_type_id` to `type_name`."""
    return warehouse.element_types.select(
        F.col("type_id").alias("element_type_id"), "type_name"
    )


def elements_with_fact_attributes(warehouse: Warehouse) -> DataFrame:
    """Return the element attributes denormalized into the fact table, plus a `scored` flag."""
    elements = element_paths(warehouse).join(
        type_names(warehouse), "element_type_id", "left"
    )
    is_scored = (F.col("type_name") == SCORED_TYPE).alias("scored")
    id_columns = ["element_id", "lesson_id", "module_id", "course_id"]
    return elements.select(*id_columns, "is_required", is_scored)


def elements_with_type_name(warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Return the elements with their `type_name`."""
    return warehouse.elements.join(type_names(warehouse), "element_type_id", how)


def elements_of_type(warehouse: Warehouse, type_name: str) -> DataFrame:
    """Filter elements by exact `type_name`. An unknown type yields no rows."""
    matching_types = type_names(warehouse).filter(F.col("type_name") == type_name)
    return warehouse.elements.join(matching_types, "element_type_id", "left_semi")


def lessons_with_topic_name(warehouse: Warehouse) -> DataFrame:
    """Inner join lessons to topics to add `topic_name`."""
    return warehouse.lessons.join(
        warehouse.topics.select("topic_id", "topic_name"), "topic_id"
    )


def filter_lessons_by_topic(warehouse: Warehouse, condition: Column) -> DataFrame:
    """Return the ids of lessons whose topic matches `condition`, ignoring parent topics."""
    topics = warehouse.topics.filter(condition)
    return warehouse.lessons.join(topics, "topic_id", "left_semi").select("lesson_id")


def with_topic_id(df: DataFrame, warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Add `topic_id` to `df` by joining to lessons on `lesson_id`."""
    return df.join(warehouse.lessons.select("lesson_id", "topic_id"), "lesson_id", how)


def as_parent_topics(topics: DataFrame) -> DataFrame:
    """Select the topic id and name, aliased as `parent_topic_id` and `parent_name`."""
    return topics.select(
        F.col("topic_id").alias("parent_topic_id"),
        F.col("topic_name").alias("parent_name"),
    )
