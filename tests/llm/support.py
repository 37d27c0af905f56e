"""Helpers for building small test corpora that cover edge cases."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.llm.tasks import BATCH_SETTING
from coursemart.operators.frames import literal_frame
from tests.support import LARGE_TABLE_SETTINGS

# Disable broadcast joins and spread rows over many Arrow batches.
AT_SCALE_SETTINGS = LARGE_TABLE_SETTINGS | {
    BATCH_SETTING: "2000",
    "spark.sql.shuffle.partitions": "3",
}

# Names that the operators use for temporary columns, plus one that needs quoting.
COLLIDING_COLUMNS = [
    *(
        "document",
        "_document",
        "_FOUND",
        "_fields",
        "_salt",
        "_place",
        "_blocks",
        "_address",
    ),
    *(
        "version",
        "position",
        "root",
        "count",
        "line",
        "fold",
        "target",
        "row",
        "token",
        "a.b c",
    ),
]

# Null, empty, whitespace-only, single-word and non-ASCII texts.
EMPTY_AND_SHORT_TEXTS = [None, "", " \t\r\n", "One", "Ünï\u00a0çode 😀 İ\x00x \x1c y"]


def random_text(seed: int, word_count: int, vocabulary: int = 5_000) -> str:
    """Generate `word_count` random alphabetic words from a vocabulary of the given size."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(word_count))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "aeioutnsrl"))


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Return (id, text) `rows` plus edge-case texts, a duplicate row, null ids and a reused id."""
    (first_id, first_text), (_, second_text) = rows[:2]
    edge_cases = [rows[-1], (None, first_text), (None, None), (first_id, second_text)]
    return [*rows, *enumerate(EMPTY_AND_SHORT_TEXTS, 2**40), *edge_cases]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add the `COLLIDING_COLUMNS` to `df`, each with its own name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def documents(
    spark: SparkSession, rows: list[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    return with_colliding_columns(
        literal_frame(spark, rows, f"doc_id long, text string{extra_columns_ddl}")
    )


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_colliding_columns(
        literal_frame(spark, rows, "page_id long, url string, html string")
    )


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Collect `df`, asserting that column names are unique and `COLLIDING_COLUMNS` are unchanged."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows
