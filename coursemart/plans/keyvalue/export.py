"""Export the warehouse to the key-value store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.operators.frames import union_all
from coursemart.operators.groups import collect_member_lists
from coursemart.plans.progress import views
from coursemart.plans.progress.views import RECENCY_COLUMNS
from coursemart.schema import KV_DUMP
from coursemart.sources import keyvalue as kv
from coursemart.sources.editions import publish_and_swap
from coursemart.sources.scratch import materialize, scratch_folder
from coursemart.sources.warehouse import Source, Warehouse, open_warehouse


def build_kv_dump(warehouse: Warehouse) -> DataFrame:
    """Convert the warehouse to the store's seven key families, omitting nulls and empty sets.

    A single fact table scan produces one row per student and element, reused by three families.
    """
    spark = warehouse.spark
    member_filters = {"ids": F.lit(True)}
    ever_completed = F.some("is_completed").alias("ever_completed")
    records = materialize(
        views.get_latest_records(warehouse.progress, warehouse, ever_completed).drop(
            *RECENCY_COLUMNS
        )
    )
    completed_by_student = collect_member_lists(
        records.filter("ever_completed"), "student_id", "element_id", member_filters
    )
    students_by_element = collect_member_lists(
        records, "element_id", "student_id", member_filters
    )
    registration_dates = views.student_registration_dates(spark, warehouse)
    return union_all(
        [
            kv.build_dump(
                records, kv.PROGRESS.entry(kv.to_hash_fields(views.RECORD_FIELDS))
            ),
            kv.build_dump(completed_by_student, kv.COMPLETED.entry(F.col("ids"))),
            kv.build_dump(
                students_by_element, kv.STUDENTS_BY_ELEMENT.entry(F.col("ids"))
            ),
            kv.build_dump(
                registration_dates, kv.STUDENT_REG_DATE.entry(F.col("reg_date"))
            ),
            kv.build_dump(
                views.element_metadata(spark, warehouse),
                kv.ELEMENT_TYPE.entry(F.col("type_name")),
                kv.ELEMENT_TOPIC.entry(F.col("topic_name")),
                kv.ELEMENT_DIFFICULTY.entry(F.col("difficulty_level")),
            ),
        ]
    )


def kv_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the warehouse as a single key-value table for bulk loading, and return that table.

    A rerun replaces the Parquet files in `target`.
    """
    dump = build_kv_dump(open_warehouse(spark, source))
    output_path = publish_and_swap(
        spark, target or scratch_folder(spark, "keys"), dump.write.parquet
    )
    return spark.read.schema(KV_DUMP.schema).parquet(output_path)
