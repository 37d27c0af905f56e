"""Tests that corpus queries match their reference SQL statements."""

import html
import re

import duckdb
import pytest

from coursemart.jobs import get_module_jobs
from coursemart.llm import queries
from coursemart.plain_sql import load_statements

JOBS = get_module_jobs(queries)
SQL = load_statements()


@pytest.mark.parametrize("name", [name for name in JOBS if name in SQL])
def test_query_matches_reference_sql(spark, medium, name):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{medium}/{table}.parquet'")
    actual = JOBS[name](spark, medium).toArrow()
    expected = connection.sql(SQL[name]).to_arrow_table()
    sort_key = actual.column_names[0]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )


def test_main_text_matches_article_element(spark, medium):
    def extract_article_text(page_html: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = queries.read_table(spark, medium, "pages").collect()
    actual = {
        row.page_id: row.text
        for row in queries.page_main_texts(spark, medium).collect()
    }
    assert actual == {page.page_id: extract_article_text(page.html) for page in pages}
