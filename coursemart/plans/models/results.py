"""Helpers for writing model output together with its evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from coursemart.sources.store import TableStore

_log = logging.getLogger(__name__)


def report_table_name(table: str) -> str:
    """Return the name of the report table for the model output in `table`."""
    return f"{table}_report"


def write_with_report(
    store: TableStore,
    table: str,
    output: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace `table` and its report in one commit, log the report and return the stored output."""
    staged_output = store.stage_replace(table, output)
    staged_report = store.stage_replace(
        report_table_name(table), build_report(staged_output.rows)
    )
    store.commit(staged_output, staged_report)
    if _log.isEnabledFor(logging.INFO):
        for row in staged_report.rows.collect():
            _log.info("%s: %s", table, row.asDict())
    return store.read(table)
