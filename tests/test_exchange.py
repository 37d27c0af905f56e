"""Tests for exports to directories and databases, and for account maintenance."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from coursemart import TableStore, schema
from coursemart.operators import skew
from coursemart.operators.joins import salted_lookup, skewed_lookup
from coursemart.plans.catalog.history import element_history
from coursemart.plans.maintenance import accounts
from coursemart.plans.maintenance.append import replaced_editions
from coursemart.plans.maintenance.rewrite import clustered_write
from coursemart.plans.reports.ad_hoc import run_sql
from tests.support import (
    LARGE_TABLE_SETTINGS,
    at,
    rows,
    settings,
    values,
    make_warehouse,
)


def test_lists_superseded_clustered_versions(spark, target):
    for _ in range(2):
        clustered_write(spark, make_warehouse(spark, progress=[{}]), target)
    assert values(replaced_editions(spark, target), "folder") == [
        f"{target}/edition-000001"
    ]


@pytest.mark.parametrize(
    "statement",
    ["DELETE FROM dim_topics", "WITH t AS (SELECT 1) insert into dim_topics TABLE t"],
)
def test_run_sql_rejects_write_statements(spark, statement):
    with pytest.raises(ValueError, match="append_rows"):
        run_sql(spark, make_warehouse(spark), statement)
    quoted_df = run_sql(
        spark, make_warehouse(spark), f"SELECT '{statement}', :n", {"n": 1}
    )
    assert rows(quoted_df) == [(statement, 1)]


def test_account_merge_keeps_earliest_enrollment_and_carries_over_completion(
    spark, target
):
    # The accounts in this test are synthetic.
    emails = ["a@example.org", " A@example.org ", "", " "]
    enrollments = [
        {
            "student_id": 1,
            "registration_date": at("2022-02-01"),
            "completion_date": at("2022-03-01"),
        },
        {"student_id": 2, "registration_date": at("2022-01-01"), "is_active": True},
    ]
    source = make_warehouse(
        spark, students=[{"email": e} for e in emails], registrations=enrollments
    )
    first_run, second_run = (
        rows(accounts.merge_duplicate_students(spark, source, target)) for _ in "12"
    )
    assert first_run == second_run and [row[3] for row in first_run] == [[2], [], []]
    store = TableStore(spark, target)
    merged_enrollment = (2, 1, 1, at("2022-01-01"), at("2022-03-01"), False)
    assert rows(store.read(schema.REGISTRATIONS.name)) == [merged_enrollment]
    assert values(store.read(accounts.DROPPED_ENROLLMENTS), "registration_id") == [1]


@pytest.mark.parametrize("job", [accounts.purge_inactive_students, element_history])
def test_job_is_idempotent(spark, small, target, job):
    assert rows(job(spark, small, target)) == rows(job(spark, small, target))


@pytest.mark.parametrize("join", [salted_lookup, skewed_lookup])
def test_salted_lookup_spreads_hot_key_across_partitions(spark, monkeypatch, join):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 100)
    skewed_df = spark.range(4_000).withColumn("key", F.least("id", F.lit(3)))
    lookup_df = spark.range(2, 6).selectExpr("id AS key", "-id AS name")
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined_df = join(skewed_df, lookup_df, ["key"], "id", "left")
        assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", "left"))
        assert (
            max(
                values(
                    joined_df.groupBy(F.spark_partition_id(), "name").count(), "count"
                )
            )
            < 2_000
        )
