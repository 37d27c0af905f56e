"""Purge and merge student accounts. Each job updates all three tables in a single commit."""

from __future__ import annotations

import datetime as dt
import logging
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.dates import timestamp_literal
from coursemart.operators.constraints import find_duplicate_keys
from coursemart.operators.frames import union_all
from coursemart.operators.groups import first_row_per_group, collect_member_lists
from coursemart.operators.joins import with_match_flag, salted_lookup
from coursemart.plans.maintenance.inventory import row_counts
from coursemart.schema import ENROLLMENT_KEY, PROGRESS, REGISTRATIONS, STUDENTS, Table
from coursemart.session import map_concurrently
from coursemart.sources.scratch import materialize
from coursemart.sources.store import StagedChange, TableStore
from coursemart.sources.warehouse import (
    Source,
    Warehouse,
    open_warehouse,
    open_working_copy,
)

ACCOUNT_TABLES = [STUDENTS, REGISTRATIONS, PROGRESS]
PURGED_IDS = "purged_students"
PURGE_REPORT = "purge_report"
MERGED_IDS = "merged_students"
DROPPED_ENROLLMENTS = "dropped_enrollments"

_log = logging.getLogger(__name__)


def _summarize_account_activity(warehouse: Warehouse) -> DataFrame:
    """Return `last_seen` and per-table row counts for each `student_id` in any account table."""

    def select_activity(table: Table, *time_columns: str) -> DataFrame:
        activity_time = F.greatest(*time_columns).alias("seen")
        return warehouse[table].select(
            "student_id", F.lit(table.name).alias("origin"), activity_time
        )

    def count_rows(table: Table) -> Column:
        return F.count_if(F.col("origin") == table.name)

    activity_dfs = [
        select_activity(STUDENTS, "registration_date", "last_login"),
        select_activity(REGISTRATIONS, "registration_date", "completion_date"),
        select_activity(PROGRESS, "start_time", "end_time"),
    ]
    by_student = union_all(activity_dfs).groupBy("student_id")
    return by_student.agg(
        F.max("seen").alias("last_seen"),
        count_rows(STUDENTS).alias("accounts"),
        count_rows(REGISTRATIONS).alias("enrollments"),
        count_rows(PROGRESS).alias("attempts"),
    )


def purge_inactive_accounts(store: TableStore, cutoff: dt.date) -> None:
    """Cascade-delete accounts last seen before `cutoff`, logging their IDs and the row counts."""
    before = Warehouse.from_store(store)
    accounts = _summarize_account_activity(before).filter("accounts > 0")
    inactive = accounts.filter(F.col("last_seen") < timestamp_literal(cutoff))
    purge_log = store.stage_append(PURGED_IDS, inactive.select("student_id"))
    purged_ids = purge_log.rows.withColumn("purged", F.lit(True))

    def stage_purge(table: Table) -> StagedChange:
        df = store.read(table.name)
        flagged = salted_lookup(df, purged_ids, "student_id", table.key, "left")
        return store.stage_replace(
            table.name, flagged.filter("purged IS NULL").select(df.columns)
        )

    changes = map_concurrently(store.spark, stage_purge, ACCOUNT_TABLES)
    after = Warehouse.from_frames(
        store.spark, {change.table: change.rows for change in changes}
    )
    counts = row_counts(ACCOUNT_TABLES, rows_before=before, rows_after=after)
    deleted_counts = counts.selectExpr(
        "table_name", "rows_before - rows_after AS rows_deleted"
    )
    report = store.stage_replace(PURGE_REPORT, deleted_counts)
    store.commit(*changes, purge_log, report)
    _log.info("Rows deleted: %s", dict(report.rows.collect()))


def purge_inactive_students(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: dt.date = dt.date(2022, 9, 1),
) -> DataFrame:
    """Delete long-inactive accounts from `target`, and return the outcome for each source account.

    `last_seen` is the latest timestamp across an account's own row, enrollments and attempts.
    Purged rows remain in older table versions until the folders `compact_store` lists are deleted.
    """
    warehouse = open_warehouse(spark, source)
    store = open_working_copy(warehouse, target, ACCOUNT_TABLES)
    purge_inactive_accounts(store, cutoff)
    before = (
        _summarize_account_activity(warehouse).filter("accounts > 0").alias("before")
    )
    after = _summarize_account_activity(Warehouse.from_store(store)).alias("after")
    return before.join(after, "student_id", "left").select(
        "student_id",
        "before.last_seen",
        (F.zeroifnull("after.accounts") == 0).alias("purged"),
        *(
            F.zeroifnull(f"{snapshot}.{metric}").alias(f"{metric}_{snapshot}")
            for snapshot in ("before", "after")
            for metric in ("enrollments", "attempts")
        ),
    )


def _email_dedup_key() -> Column:
    """Build a deduplication key from the normalized email. Blank emails never match each other."""
    normalized_email = F.translate(
        F.trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    fallback_id = F.when(normalized_email == "", F.col("student_id"))
    return F.struct(normalized_email.alias("address"), fallback_id.alias("id"))


def _remap_student_ids(df: DataFrame, table: Table, id_mapping: DataFrame) -> DataFrame:
    joined = salted_lookup(df, id_mapping, "student_id", table.key, "left")
    resolved_id = F.coalesce("survivor_id", "student_id")
    return joined.withColumn("student_id", resolved_id).select(df.columns)


def _deduplicate_enrollments(enrollments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep the earliest enrollment per account and course, plus all orphaned enrollments."""
    flagged = with_match_flag(enrollments, accounts, "student_id", "known")
    with_orphan_key = flagged.withColumn(
        "alone", F.when(~F.col("known"), F.col("registration_id"))
    )
    order_by = ["registration_date", "registration_id"]
    first_completion = F.min("completion_date").alias("first")
    inherits_completion = F.col("completion_date").isNull() & F.col("first").isNotNull()
    completion_updates = {
        "completion_date": F.coalesce("completion_date", "first"),
        "is_active": F.when(inherits_completion, False).otherwise(F.col("is_active")),
    }
    deduplicated = first_row_per_group(
        with_orphan_key, [*ENROLLMENT_KEY, "alone"], order_by, first_completion
    )
    return deduplicated.withColumns(completion_updates).select(enrollments.columns)


def merge_accounts(store: TableStore) -> None:
    """Merge accounts that share a normalized email into the one with the lowest ID."""
    students, registrations, attempts = (
        store.read(table.name) for table in ACCOUNT_TABLES
    )
    keyed_students = students.withColumn("mailbox", _email_dedup_key())
    latest_login = F.max("last_login")
    survivors = materialize(
        first_row_per_group(
            keyed_students, ["mailbox"], ["student_id"], latest_login.alias("latest")
        )
    )
    merged_students = survivors.withColumn("last_login", F.col("latest")).select(
        students.columns
    )
    staged_accounts = store.stage_replace(STUDENTS.name, merged_students)
    survivor_ids = survivors.select("mailbox", F.col("student_id").alias("survivor_id"))
    id_mapping = salted_lookup(
        keyed_students, survivor_ids, "mailbox", "student_id"
    ).select("student_id", "survivor_id")
    staged_mapping = store.stage_append(
        MERGED_IDS, id_mapping.filter("student_id != survivor_id")
    )

    remapped_enrollments = _remap_student_ids(
        registrations, REGISTRATIONS, staged_mapping.rows
    )
    staged_enrollments = store.stage_replace(
        REGISTRATIONS.name,
        _deduplicate_enrollments(remapped_enrollments, staged_accounts.rows),
    )
    dropped = registrations.join(
        staged_enrollments.rows, REGISTRATIONS.key, "left_anti"
    )
    staged_facts = store.stage_replace(
        PROGRESS.name, _remap_student_ids(attempts, PROGRESS, staged_mapping.rows)
    )

    referenced_ids = union_all(
        change.rows.select("student_id")
        for change in (staged_enrollments, staged_facts)
    ).distinct()
    duplicates = find_duplicate_keys(staged_enrollments.rows, ENROLLMENT_KEY).join(
        staged_accounts.rows, "student_id"
    )
    if not (
        duplicates.isEmpty()
        and referenced_ids.join(staged_mapping.rows, "student_id").isEmpty()
    ):
        raise RuntimeError("The merge would leave a double enrollment or an orphan.")
    store.commit(
        staged_accounts,
        staged_mapping,
        staged_enrollments,
        staged_facts,
        store.stage_append(DROPPED_ENROLLMENTS, dropped),
    )


def merge_duplicate_students(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge accounts by trimmed, case-insensitive email, and return the surviving accounts.

    The survivor keeps the latest login, all attempts, and the earliest enrollment per course,
    which inherits a completion date if it has none. The other enrollments are archived.
    """
    store = open_working_copy(open_warehouse(spark, source), target, ACCOUNT_TABLES)
    merge_accounts(store)
    after = Warehouse.from_store(store)
    id_mapping = store.read(MERGED_IDS).selectExpr(
        "survivor_id AS student_id", "student_id AS merged"
    )

    def collect_ids(df: DataFrame, id_column: str, output_column: str) -> DataFrame:
        return collect_member_lists(
            df, "student_id", id_column, {output_column: F.lit(True)}
        )

    accounts = after.students.select("student_id", "email", "last_login")
    for summary in (
        collect_ids(id_mapping, "merged", "merged_ids"),
        collect_ids(after.registrations, "registration_id", "registration_ids"),
        after.registrations.groupBy("student_id").agg(
            F.count("completion_date").alias("finished")
        ),
        after.progress.groupBy("student_id").agg(F.count("*").alias("attempts")),
    ):
        accounts = accounts.join(summary, "student_id", "left")
    id_arrays = {
        name: F.coalesce(name, F.array()) for name in ("merged_ids", "registration_ids")
    }
    return accounts.withColumns(id_arrays).fillna(0, ["finished", "attempts"])
