import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from coursemart import TableStore, open_warehouse, schema
from coursemart.operators.frames import literal_frame
from coursemart.plans.reports.cohort_duration import cohort_max_duration
from coursemart.sources import scratch
from coursemart.sources.editions import get_current_version, publish
from coursemart.sources.tsv import read_tsv, write_tsv
from coursemart.sources.warehouse import open_working_copy
from tests import support
from tests.support import at, rows


@pytest.fixture
def pairs(spark):
    return lambda *records: literal_frame(spark, records, "id long, name string")


class TestTableStore:
    def test_staged_rows_are_invisible_until_committed(self, spark, store, pairs):
        store.commit(store.stage_append("a", pairs((1, "old"))))
        changes = [
            store.stage_replace("a", pairs((2, "new"))),
            store.stage_append("b", pairs()),
        ]
        reader = TableStore(spark, store.root)
        assert (reader.tables, rows(reader.read("a"))) == (["a"], [(1, "old")])
        store.commit(*changes)
        assert rows(TableStore(spark, store.root).read("a")) == [(2, "new")]
        assert rows(TableStore(spark, store.root, version=1).read("a")) == [(1, "old")]

    def test_appends_match_columns_by_name(self, store, pairs):
        store.commit(store.stage_append("a", pairs((1, "x"))))
        store.commit(
            store.stage_append("a", pairs((2, "y")).select("name", F.lit(0), "id"))
        )
        assert rows(store.read("a")) == [(1, "x"), (2, "y")]

    def test_upsert_keeps_last_write_per_key(self, spark, store, pairs):
        expected = {0: "base", 9: "base"}
        store.commit(store.stage_replace("a", pairs(*expected.items())))
        for step in range(1, 7):
            updates = {0: f"v{-step}", step % 4 + 1: None if step == 6 else f"w{step}"}
            store.commit(store.stage_upsert("a", pairs(*updates.items()), ["id"]))
            expected |= updates
        assert dict(rows(TableStore(spark, store.root).read("a"))) == expected

    def test_ordered_upsert_does_not_overwrite_newer_rows(self, store, pairs):
        store.commit(store.stage_replace("a", pairs((1, "m"), (2, "m"), (3, "m"))))
        for updates_df in (
            pairs((1, "a"), (2, "z"), (4, "b")),
            pairs((2, "y"), (4, "c")),
        ):
            store.commit(
                store.stage_upsert("a", updates_df, ["id"], newest_by=["name"])
            )
        assert rows(store.read("a")) == [(1, "m"), (2, "z"), (3, "m"), (4, "c")]

    def test_pinned_version_retains_folders_until_unpinned(self, spark, store, pairs):
        store.commit(store.stage_replace("a", pairs((1, "old"))))
        (old_folder,) = store.pinned("before").folders("a")
        store.commit(store.stage_replace("a", pairs((2, "new"))))
        assert rows(TableStore(spark, store.root).pinned("before").read("a")) == [
            (1, "old")
        ]
        assert store.unused_folders() == []
        store.commit(unpin="before")
        assert store.unused_folders() == [f"{store.root}/{old_folder}"]

    def test_rejects_concurrent_commit(self, spark, store, pairs):
        other_writer = TableStore(spark, store.root)
        store.commit(store.stage_append("a", pairs((1, "first"))))
        with pytest.raises(FileExistsError):
            other_writer.commit(other_writer.stage_append("a", pairs((2, "second"))))
        assert rows(TableStore(spark, store.root).read("a")) == [(1, "first")]

    def test_change_cannot_be_committed_twice(self, store, pairs):
        change = store.stage_append("a", pairs((1, "x")))
        store.commit(change)
        with pytest.raises(ValueError, match="has changed"):
            store.commit(change)

    def test_reading_unknown_table_raises(self, store):
        with pytest.raises(KeyError, match="no table a"):
            store.read("a")

    def test_store_can_be_used_as_report_source(self, spark, small, target):
        open_working_copy(open_warehouse(spark, small), target, schema.EXPORTED_TABLES)
        assert rows(cohort_max_duration(spark, target)) == rows(
            cohort_max_duration(spark, small)
        )


class TestScratch:
    def test_materialize_writes_to_session_checkpoint_dir(self, spark, tmp_path):
        spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        with support.settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = scratch.materialize(spark.range(3))
        assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
        assert rows(materialized_df) == [(0,), (1,), (2,)]

    def test_requires_checkpoint_dir_on_cluster(self, spark, monkeypatch):
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.scratch_folder(spark, "table")


def test_failed_publish_keeps_previous_version_current(spark, target):
    def fail_after_writing(folder):
        spark.range(9).write.parquet(folder)
        raise OSError("stopped")

    first_version = publish(spark, target, spark.range(1).write.parquet)
    with pytest.raises(OSError):
        publish(spark, target, fail_after_writing)
    assert get_current_version(spark, target) == first_version
    publish(spark, target, spark.range(2).write.parquet)
    assert spark.read.parquet(get_current_version(spark, target)).count() == 2


class TestTsv:
    @staticmethod
    def assert_survives(df, folder, **options):
        write_tsv(df.repartition(3), folder, **options)
        assert rows(read_tsv(df.sparkSession, folder, df.schema, **options)) == rows(df)

    @pytest.mark.parametrize("null", [r"\N", "None"])
    def test_round_trips_special_characters(self, spark, target, null):
        # The garbled text is intentional, synthetic test data.
        tokens = [*'\\\t\r\n"\0 #,Nnt0&\ufeff\u2028🙂', "None", "a\tb"]
        rng = random.Random(1)
        texts = [
            None,
            *("".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(3000)),
        ]
        data = [*zip(texts, reversed(texts)), ("a", "b"), ("", ""), (None, None)]
        df = literal_frame(spark, data, "a string, b string")
        self.assert_survives(df, target, null=null)

    @settings(max_examples=5, deadline=None, database=None, derandomize=True)
    @given(strategies.lists(strategies.none() | strategies.text(), min_size=30))
    def test_round_trips_single_column_of_arbitrary_text(
        self, spark, tmp_path_factory, texts
    ):
        df = literal_frame(spark, [(text,) for text in [*texts, " ", "a"]], "a string")
        self.assert_survives(df, str(tmp_path_factory.mktemp("tsv") / "out"))

    def test_round_trips_typed_values(self, spark, target):
        record = (
            -(2**63),
            at("2022-03-13 02:30:00.000001"),
            dt.date.min,
            Decimal("-0.10"),
            True,
        )
        schema_ddl = "a long, b timestamp_ntz, c date, d decimal(5,2), e boolean"
        self.assert_survives(
            literal_frame(spark, [record, (None,) * 5], schema_ddl), target
        )

    def test_empty_table_writes_header_only(self, target, pairs):
        write_tsv(pairs(), target)
        assert [file.read_text() for file in Path(target).glob("part-*")] == [
            "id\tname\n"
        ]

    def test_rejects_header_that_does_not_match_schema(self, spark, target, pairs):
        write_tsv(pairs((1, "x")).toDF("id", "title"), target)
        with pytest.raises(Exception, match="header does not conform"):
            read_tsv(spark, target, pairs().schema).collect()
