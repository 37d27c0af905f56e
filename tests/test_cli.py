import json

import pytest
from pyspark.errors import AnalysisException

from coursemart import cli
from coursemart.jobs import discover_jobs
from coursemart.plans.reports.slices import monthly_hadoop_progress
from coursemart.sources.tsv import read_tsv
from tests.support import rows


def test_all_jobs_are_listed_in_help_and_documented(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_parses_options_into_typed_parameters(spark, small, target):
    options = """--by start_month topic_name type_name --since 2022-01-01 --before 2023-01-01
                 --min-difficulty 2 --max-difficulty 4 --topic-text hadoop --types video test"""
    cli.main(
        [
            "progress_slice",
            small,
            *options.split(),
            "--output",
            target,
            "--format",
            "tsv",
        ]
    )
    expected_df = monthly_hadoop_progress(spark, small)
    assert rows(read_tsv(spark, target, expected_df.schema)) == rows(expected_df) != []


def test_prints_results_and_propagates_errors(spark, small, capsys):
    statement = (
        "SELECT concat(type_name, '!') FROM dim_element_types WHERE type_name = :name"
    )
    cli.main(
        [
            "run_sql",
            small,
            "--statement",
            statement,
            "--parameters",
            '{"name": "video"}',
        ]
    )
    assert "video!" in capsys.readouterr().out
    with pytest.raises(AnalysisException):
        cli.main(["run_sql", small, "--statement", "SELECT * FROM nowhere"])
