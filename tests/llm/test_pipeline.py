"""End-to-end tests that the corpus pipeline removes injected defects and preserves clean documents."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from coursemart.operators.frames import literal_frame
from tests.llm.support import documents, collect_and_check_passthrough, random_text
from tests.llm.test_toxicity import random_toxic_text

RESULT_COLUMNS = [
    "toxicity",
    "fingerprint",
    "n_words",
    "n_removed",
    "contaminated",
    "decoded",
]


def write_corpus(spark, folder, texts, labels, benchmark_items):
    extra_columns = {"n_chars": F.length("text").cast("long")}
    extra_columns |= {name: F.lit(name) for name in RESULT_COLUMNS}
    tables = {
        "documents": documents(spark, texts).withColumns(extra_columns),
        "labels": literal_frame(spark, labels, "doc_id long, toxic int"),
        "benchmark": literal_frame(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return tables["documents"].columns


def test_pipeline_applies_all_stages(spark, target):
    benchmark_text = random_text(900, 30, 300)
    passage = random_text(901, 60, 300)
    clean_docs = {n: random_text(n, 80, 300) for n in range(200)}
    clean_docs |= {
        200: f"{passage}\nThe end.",
        201: random_text(201, 50_000, 300),
        202: None,
    }
    toxic_docs = {n: random_toxic_text(n, 80) for n in range(300, 350)}
    dirty_docs = {
        400: clean_docs[0],
        401: clean_docs[201].upper() + " and a little more",
        402: "",
        403: f"{random_text(403, 40, 300)}\n{passage}",
        404: f"{random_text(404, 40, 300)} {benchmark_text}",
        405: " ".join(clean_docs[201].split()[100:200]),
    }
    texts = [
        *(clean_docs | toxic_docs | dirty_docs).items(),
        (1, clean_docs[1]),
        (None, "Nobody numbered this."),
    ]
    labels = [(n, int(n in toxic_docs)) for n in [*range(200), *range(300, 340)]]
    input_columns = write_corpus(spark, target, texts, labels, [(1, benchmark_text)])

    result_df = corpus_pipeline.run(spark, target)
    assert result_df.columns == [*input_columns, "token_ids", "n_tokens", "round_trip"]
    actual = collect_and_check_passthrough(result_df)
    expected = clean_docs | {
        403: random_text(403, 40, 300),
        None: "Nobody numbered this.",
    }
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        expected.items()
    )
    for row in actual:
        assert row["n_chars"] == (row["text"] and len(row["text"]))
        assert row["round_trip"] and row["n_tokens"] == len(row["token_ids"] or [])
        assert all(row[name] == name for name in RESULT_COLUMNS)


def test_empty_corpus_returns_no_rows(spark, target):
    write_corpus(spark, target, [], [], [])
    assert not corpus_pipeline.run(spark, target).collect()
