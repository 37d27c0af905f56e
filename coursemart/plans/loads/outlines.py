"""Load nested course outlines into the four catalog tables, each outline atomically."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart import schema
from coursemart.operators.constraints import conform_to_schema, row_violations
from coursemart.operators.frames import first_matching_label, union_all
from coursemart.operators.joins import with_match_flag
from coursemart.operators.keys import last_id
from coursemart.operators.numbering import with_running_totals
from coursemart.plans.catalog.lookups import type_names
from coursemart.plans.loads import ledger
from coursemart.schema import COURSES, ELEMENTS, LESSONS, MODULES, Table
from coursemart.session import map_concurrently
from coursemart.sources.feeds import (
    OUTLINE_LEVELS,
    explode_outline_entries,
    extract_outlines,
)
from coursemart.sources.scratch import materialize
from coursemart.sources.store import StagedChange, TableStore
from coursemart.sources.warehouse import (
    Source,
    Warehouse,
    open_warehouse,
    open_working_copy,
)

CATALOG_TABLES = [COURSES, MODULES, LESSONS, ELEMENTS]


def _find_outline_errors(incoming: DataFrame, reference: Warehouse) -> DataFrame:
    """Return the outermost error of each invalid outline as `fault` and `fault_table`."""

    def find_level_errors(
        feed_table: Table, df: DataFrame, **extra_checks: Column
    ) -> DataFrame:
        # Topic and type names are only lookup keys, so they just need an existence check.
        stored_fields = [
            field
            for field in feed_table.fields
            if field in schema.TABLES[feed_table.name].fields
        ]
        error = first_matching_label(
            {
                **row_violations(Table(feed_table.name, tuple(stored_fields))),
                **extra_checks,
            }
        )
        depth = F.lit(
            [table.name for table in CATALOG_TABLES].index(feed_table.name)
        ).alias("depth")
        error_details = F.struct(
            depth, error.alias("fault"), F.lit(feed_table.name).alias("fault_table")
        )
        return df.filter(error.isNotNull()).select(
            "feed_id", error_details.alias("found")
        )

    lessons = explode_outline_entries(incoming, schema.INCOMING_LESSONS)
    lessons = with_match_flag(lessons, reference.topics, "topic_name", "known")
    elements = explode_outline_entries(incoming, schema.INCOMING_ELEMENTS)
    elements = with_match_flag(elements, reference.element_types, "type_name", "known")
    errors = union_all(
        [
            find_level_errors(schema.INCOMING_COURSES, incoming),
            find_level_errors(
                schema.INCOMING_MODULES,
                explode_outline_entries(incoming, schema.INCOMING_MODULES),
            ),
            find_level_errors(
                schema.INCOMING_LESSONS, lessons, unknown_topic=~F.col("known")
            ),
            find_level_errors(
                schema.INCOMING_ELEMENTS, elements, unknown_type=~F.col("known")
            ),
        ]
    )
    outermost_errors = errors.groupBy("feed_id").agg(F.min("found").alias("found"))
    return outermost_errors.select("feed_id", "found.fault", "found.fault_table")


def _flatten_children(parents: Column, child_field: str) -> Column:
    """Flatten the `child_field` arrays of `parents`, adding each child's position and parent offset."""

    def index_children(parent: Column, offset: Column) -> Column:
        return F.transform(
            parent["entry"][child_field],
            lambda entry, index: F.struct(
                offset.alias("parent"),
                (index + 1).alias("position"),
                entry.alias("entry"),
            ),
        )

    return F.flatten(F.array_compact(F.transform(parents, index_children)))


def _flatten_outline_arrays() -> dict[str, Column]:
    """Map each catalog table to an array of the rows that an outline adds to it."""
    level = F.array(F.struct(F.struct("modules").alias("entry")))
    arrays_by_table = {COURSES.name: level}
    for table, (child_field, _) in OUTLINE_LEVELS.items():
        arrays_by_table[table] = level = _flatten_children(level, child_field)
    return arrays_by_table


def _count_entries(entries: Column, *nested_fields: str) -> Column:
    """Count the items in `entries`, or in the arrays at the `nested_fields` path if given."""
    if not nested_fields:
        return F.zeroifnull(F.array_size(entries))
    child_field, *remaining_fields = nested_fields
    total = F.aggregate(
        entries,
        F.lit(0),
        lambda acc, entry: acc + _count_entries(entry[child_field], *remaining_fields),
    )
    return F.zeroifnull(total)


def _allocate_id_ranges(valid_outlines: DataFrame, store: TableStore) -> DataFrame:
    """Return each outline's `feed_id` and the start of its ID range in each of the four tables.

    A single running total over the outlines allocates all ranges, so child rows need no shuffle.
    """
    modules = F.col("modules")
    range_sizes = valid_outlines.select(
        "feed_id",
        F.lit(1).alias(COURSES.name),
        _count_entries(modules).alias(MODULES.name),
        _count_entries(modules, "lessons").alias(LESSONS.name),
        _count_entries(modules, "lessons", "elements").alias(ELEMENTS.name),
    )
    running_totals = with_running_totals(
        range_sizes,
        ["feed_id"],
        {table.key: F.col(table.name) for table in CATALOG_TABLES},
    )

    def compute_first_id(table: Table) -> Column:
        max_id = last_id(store.read(table.name), table.key)
        return (F.col(table.key) - F.col(table.name) + (max_id + 1)).alias(table.key)

    return materialize(
        running_totals.select(
            "feed_id", *map_concurrently(store.spark, compute_first_id, CATALOG_TABLES)
        )
    )


def _build_catalog_rows(
    outlines_with_ids: DataFrame, reference: Warehouse
) -> dict[str, DataFrame]:
    """Build the rows for each catalog table, with their new surrogate and foreign keys."""
    arrays_by_table = _flatten_outline_arrays()

    def explode_children(table: Table, parent: Table) -> DataFrame:
        children = F.posexplode(arrays_by_table[table.name]).alias("offset", "child")
        return outlines_with_ids.select(table.key, parent.key, children).select(
            (F.col(table.key) + F.col("offset")).alias(table.key),
            (F.col(parent.key) + F.col("child.parent")).alias(parent.key),
            F.col("child.position").alias(OUTLINE_LEVELS[table.name][1]),
            "child.entry.*",
        )

    topics = reference.topics.select("topic_name", "topic_id")
    catalog_dfs = [
        outlines_with_ids,
        explode_children(MODULES, COURSES),
        explode_children(LESSONS, MODULES).join(topics, "topic_name"),
        explode_children(ELEMENTS, LESSONS).join(type_names(reference), "type_name"),
    ]
    return {
        table.name: conform_to_schema(df, table)
        for table, df in zip(CATALOG_TABLES, catalog_dfs)
    }


def stage_outlines(
    store: TableStore, feed: DataFrame, reference: Warehouse
) -> list[StagedChange]:
    """Stage the valid outlines, resolving topics and element types against `reference`.

    Returns the changes for the four tables (parents first) and the ledger. They are committed
    together, so readers never see a child row without its parent.
    """
    deduplicated = extract_outlines(feed).dropDuplicates(["feed_id"])
    incoming = materialize(ledger.unjudged(deduplicated, store, COURSES))
    errors = materialize(_find_outline_errors(incoming, reference))
    first_ids = _allocate_id_ranges(
        incoming.join(errors, "feed_id", "left_anti"), store
    )
    appends = _build_catalog_rows(incoming.join(first_ids, "feed_id"), reference)

    outcomes = ledger.with_outcome(
        incoming.join(errors, "feed_id", "left"), first_ids, COURSES.key
    )
    rejected_modules = F.when(~ledger.is_loaded(), F.col("modules"))
    appends[ledger.OUTLINE_LEDGER] = outcomes.withColumn("modules", rejected_modules)
    return store.stage_appends(appends)


def load_course_outlines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load valid outlines into the catalog, and return all elements loaded from outlines.

    Empty courses, modules and lessons are also loaded, and new courses are active.
    Rejected outlines are retained in full in the ledger, with the rejection reason.
    """
    warehouse = open_warehouse(spark, source)
    store = open_working_copy(warehouse, target, CATALOG_TABLES)
    reference = Warehouse.from_store(store).over(warehouse)
    store.commit(*stage_outlines(store, warehouse.dimension_feed, reference))
    _, modules, lessons, elements = (store.read(table.name) for table in CATALOG_TABLES)
    outcomes = store.read(ledger.OUTLINE_LEDGER).select("feed_id", "course_id")
    parents = lessons.join(modules.join(outcomes, "course_id"), "module_id")
    return elements.join(parents, "lesson_id").select(
        "feed_id",
        *(position for _, position in OUTLINE_LEVELS.values()),
        *(table.key for table in CATALOG_TABLES),
        "topic_id",
        "element_type_id",
        "title",
        "difficulty_level",
        "is_required",
    )
