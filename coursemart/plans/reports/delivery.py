"""Export the cohort duration and top topics reports as TSV files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.functions.dates import TERM_START
from coursemart.operators.frames import literal_frame, union_all
from coursemart.operators.numbering import with_row_numbers
from coursemart.plans.reports.cohort_duration import REPORT_KEY, cohort_max_duration
from coursemart.plans.reports.topic_popularity import top_topics_last_year
from coursemart.session import map_concurrently
from coursemart.sources.editions import publish_and_swap
from coursemart.sources.scratch import scratch_folder
from coursemart.sources.tsv import read_tsv, write_tsv
from coursemart.sources.warehouse import Source, open_warehouse

# Null marker expected by downstream consumers of these reports.
NULL_TEXT = "None"


def export_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Run both reports and write each as sorted TSV files to `target/<report>`.

    Returns the lines read back from the exported files, with the header as line 0. A rerun
    overwrites the files, and errors from a failed report propagate.
    """
    warehouse = open_warehouse(spark, source)
    target = target or scratch_folder(spark, "reports")
    top_topics = top_topics_last_year(spark, warehouse, as_of).orderBy("topic_id")
    reports = {
        "cohort_max_duration": (cohort_max_duration(spark, warehouse), REPORT_KEY),
        "top_topics_last_year": (top_topics, ["topic_id"]),
    }

    def export_report(name: str) -> DataFrame:
        report, sort_columns = reports[name]
        folder = publish_and_swap(
            spark, f"{target}/{name}", lambda path: write_tsv(report, path, NULL_TEXT)
        )
        return _to_report_lines(
            name, read_tsv(spark, folder, report.schema, NULL_TEXT), sort_columns
        )

    return union_all(map_concurrently(spark, export_report, reports))


def export_reports_at_term_start(spark: SparkSession, source: Source) -> DataFrame:
    """Run a trial export of both reports to a scratch folder, as of `TERM_START`."""
    return export_reports(spark, source, as_of=TERM_START)


def _to_report_lines(
    name: str, records: DataFrame, sort_columns: list[str]
) -> DataFrame:
    values = [
        F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in records.columns
    ]
    lines = with_row_numbers(records, sort_columns, "line_no").select(
        F.lit(name).alias("report"), "line_no", F.concat_ws("\t", *values).alias("line")
    )
    header = [(name, 0, "\t".join(records.columns))]
    return literal_frame(records.sparkSession, header, lines.schema).unionByName(lines)
