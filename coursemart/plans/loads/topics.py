"""Insert new topics. Names are compared exactly, and existing topics are never updated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.operators.constraints import conform_to_schema, row_violations
from coursemart.operators.frames import first_matching_label
from coursemart.operators.joins import with_match_flag
from coursemart.operators.keys import find_new_key_rows, last_id, prepare_inserts
from coursemart.operators.numbering import with_row_numbers
from coursemart.plans.catalog.lookups import as_parent_topics
from coursemart.plans.loads import ledger
from coursemart.schema import INCOMING_LESSONS, INCOMING_TOPICS, TOPICS
from coursemart.sources.feeds import (
    explode_outline_entries,
    extract_outlines,
    extract_records,
)
from coursemart.sources.store import StagedChange, TableStore
from coursemart.sources.warehouse import Source, open_warehouse, open_working_copy


def build_new_topics(valid_records: DataFrame, existing: DataFrame) -> DataFrame:
    """Build the topic rows to insert from valid records, with topic and parent IDs.

    The first record per name is kept. If its parent is undefined, the parent is added as an
    `implied` root. New IDs also skip dangling parent IDs, so orphans are not linked to new topics.
    """
    new_records = find_new_key_rows(
        valid_records, existing, TOPICS.natural_key, ["feed_id"]
    )
    parents = new_records.select(
        "feed_id", F.col("parent_name").alias("topic_name")
    ).dropna()
    candidates = new_records.withColumn("implied", F.lit(False)).unionByName(
        parents.withColumn("implied", F.lit(True)), allowMissingColumns=True
    )
    order_by = ["implied", "feed_id"]
    used_ids = existing.select(
        F.greatest("topic_id", "parent_topic_id").alias("topic_id")
    )
    missing_topics = find_new_key_rows(
        candidates, existing, TOPICS.natural_key, order_by
    )
    new_topics = with_row_numbers(
        missing_topics, order_by, "topic_id", after=last_id(used_ids, "topic_id")
    )
    return new_topics.join(
        as_parent_topics(existing).union(as_parent_topics(new_topics)),
        "parent_name",
        "left",
    )


def stage_topics(store: TableStore, feed: DataFrame) -> list[StagedChange]:
    """Stage the feed's new topics and a ledger entry for each unprocessed record."""
    incoming = ledger.unjudged(
        extract_records(feed, INCOMING_TOPICS).distinct(), store, TOPICS
    )
    validated = incoming.withColumn(
        "fault", first_matching_label(row_violations(INCOMING_TOPICS))
    )
    new_topics = build_new_topics(
        validated.filter(F.col("fault").isNull()), store.read(TOPICS.name)
    )
    outcomes = ledger.with_outcome(
        validated, new_topics.filter(~F.col("implied")), "topic_id"
    )
    return [
        store.stage_append(TOPICS.name, new_topics),
        store.stage_append(ledger.TOPIC_LEDGER, outcomes),
    ]


def load_topics(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert the feed's new topics under their named parents, then return all topics."""
    warehouse = open_warehouse(spark, source)
    store = open_working_copy(warehouse, target, [TOPICS])
    existing = store.read(TOPICS.name)
    store.commit(*stage_topics(store, warehouse.dimension_feed))
    topics = store.read(TOPICS.name)
    with_parent_names = topics.join(as_parent_topics(topics), "parent_topic_id", "left")
    return with_match_flag(with_parent_names, existing, "topic_id", "stored").select(
        "topic_name",
        "topic_id",
        "parent_name",
        "description",
        (~F.col("stored")).alias("is_new"),
    )


def get_or_create_keys(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Resolve each incoming lesson's topic name to an ID, inserting missing topics as roots.

    New IDs are assigned in order of first appearance. Null or overlong names get a null ID.
    """
    warehouse = open_warehouse(spark, source)
    store = open_working_copy(warehouse, target, [TOPICS])
    position_columns = ["feed_id", "module_order", "lesson_order"]
    lessons = explode_outline_entries(
        extract_outlines(warehouse.dimension_feed), INCOMING_LESSONS
    )
    lessons = lessons.select(*position_columns, "topic_name")
    valid_names = lessons.filter(
        F.length("topic_name") <= TOPICS["topic_name"].max_length
    )
    new_topics = prepare_inserts(
        valid_names,
        store.read(TOPICS.name),
        TOPICS.natural_key,
        TOPICS.key,
        position_columns,
    )
    store.commit(store.stage_append(TOPICS.name, conform_to_schema(new_topics, TOPICS)))

    topics = with_match_flag(store.read(TOPICS.name), new_topics, "topic_id", "created")
    resolved = (
        lessons.distinct().join(topics, "topic_name", "left").fillna({"created": False})
    )
    return resolved.select(*position_columns, "topic_name", "topic_id", "created")
