"""Clean and tokenize raw documents for training: `spark-submit corpus_pipeline.py CORPUS OUTPUT`.

Each stage takes the session, the previous stage's output, and the corpus directory, which contains
`labels` and `benchmark`. All stages except the last preserve their input columns, including extra
columns of any name. Long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart import get_session
from coursemart.llm.decontamination import find_contamination
from coursemart.llm.frames import materialize_and_cleanup
from coursemart.llm.queries import TOXICITY_THRESHOLD, read_table, read_training_labels
from coursemart.llm.simhash import drop_near_duplicates
from coursemart.llm.substrings import remove_repeated_passages
from coursemart.llm.subwords import encode_subwords, load_model
from coursemart.llm.toxicity import score_toxicity
from coursemart.llm.toxicity_training import fit_toxicity

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, copying all columns into a `row` struct to avoid overwrites."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents predicted to be toxic.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. If there are no
    labels, all rows are kept.
    """
    scored = score_toxicity(
        _pack_row(docs), fit_toxicity(docs, read_training_labels(spark, sf_dir))
    )
    return scored.filter(F.col("toxicity") < TOXICITY_THRESHOLD).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest id in each cluster.

    Texts with no words form one cluster, and duplicate rows are reduced to one. A row with a null
    id is kept only if every id in its cluster is null.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose all their words.

    `n_chars` is recomputed when the text changes. Texts with no words and rows with a null id are
    unchanged, and duplicate rows get the same result.
    """
    deduplicated = remove_repeated_passages(_pack_row(docs))
    is_unchanged = F.col("n_removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("text").cast(n_chars_type)
        )
        row = row.withField("n_chars", n_chars)
    filtered = deduplicated.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered.select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Texts with no words are kept, ids may be null, and duplicate rows are kept or dropped together.
    """
    flagged = find_contamination(
        _pack_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~F.col("contaminated")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the original text).

    Existing columns with these names are overwritten. No rows are dropped; a null text gets null
    token ids and a token count of 0.
    """
    return encode_subwords(docs, load_model(), verify=True)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize_and_cleanup(docs) if index else docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(get_session(), arguments.corpus).write.parquet(arguments.output)
