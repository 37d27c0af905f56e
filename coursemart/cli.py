"""Command-line interface: `python -m coursemart JOB SOURCE [options]`.

Each job is a subcommand, with its parameters exposed as options. On failure, the program prints the
error and exits with a non-zero status.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
import types
import typing
from collections.abc import Mapping, Sequence
from pathlib import Path

from coursemart.jobs import Job, discover_jobs
from coursemart.session import get_session
from coursemart.sources.jdbc import Database
from coursemart.sources.tsv import write_tsv


def _load_database(settings_file: str) -> Database:
    """Load connection settings from a JSON file, which keeps passwords off the command line."""
    return Database(**json.loads(Path(settings_file).read_text("utf-8")))


_SOURCE_HELP = (
    "a folder of exports, the root of a table store, or a database's SETTINGS.json"
)

_ARGPARSE_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    dt.date: {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    dt.datetime: {"type": dt.datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    Sequence: {"nargs": "+"},
    Mapping: {"type": json.loads, "metavar": "JSON"},
    Database: {"type": _load_database, "metavar": "SETTINGS.json"},
}


def _add_job_arguments(job_parser: argparse.ArgumentParser, job: Job) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        hint = hints[name]
        if isinstance(hint, types.UnionType):
            hint = typing.get_args(hint)[0]
        required = parameter.default is inspect.Parameter.empty
        job_parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=(
                None
                if required or parameter.default is None
                else f"default: {parameter.default}"
            ),
            **_ARGPARSE_OPTIONS_BY_TYPE.get(
                typing.get_origin(hint) or hint, {"type": hint}
            ),
        )


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coursemart", description="Run a job of the warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("source", help=_SOURCE_HELP)
        _add_job_arguments(job_parser, job)
        result_group = job_parser.add_argument_group("result")
        result_group.add_argument(
            "--output", help="write the whole result into this new folder"
        )
        result_group.add_argument(
            "--format", choices=["parquet", "tsv"], default="parquet"
        )
        result_group.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named in `argv` and print or write its result.

    `jobs` defaults to the warehouse jobs.
    """
    args = vars(_build_parser(jobs or discover_jobs()).parse_args(argv))
    job, output, file_format, num_rows = map(
        args.pop, ("job", "output", "format", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("coursemart").setLevel(logging.INFO)
    spark, source = get_session(), args.pop("source")
    if source.endswith(".json"):
        source = _load_database(source).warehouse(spark)
    result = job(spark, source, **args)
    if output is None:
        result.show(num_rows, truncate=False)
    elif file_format == "tsv":
        write_tsv(result, output)
    else:
        result.write.parquet(output)
