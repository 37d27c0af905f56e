"""Tests for quality rules: statistics against a Python reference, and per-host boilerplate removal."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coursemart.llm.quality import QualityThresholds, apply_quality_rules
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    random_text,
    with_edge_case_rows,
)
from tests.support import get_executed_plan, values

BANNER = "Subscribe to our newsletter, issue {}!"


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def test_statistics_match_python_reference(spark):
    texts = [random_text(n, 10 * n, vocabulary=4 + n) for n in range(1, 20)]
    texts += [
        "a a a a",
        "a a a",
        "x\n\n \nx\nx \n \n#1 <b>&",
        "a b c 1 a b c\x01 a b c! a b c",
    ]
    texts += [
        f"{random_text(1, 25)} {random_text(2, size)} {random_text(1, 25)}"
        for size in (49, 50)
    ]
    texts += [f"{random_text(3, 60_000)}\n" * 2, random_text(4, 49), random_text(5, 50)]
    corpus = with_edge_case_rows(list(enumerate(texts)))
    docs_df = documents(spark, corpus).withColumns(
        {"original": F.col("text"), "kept": F.lit(7)}
    )
    actual = collect_and_check_passthrough(
        apply_quality_rules(docs_df, host=F.lit(None))
    )
    assert len(actual) == len(corpus)
    for row in actual:
        assert row.items() >= reference_statistics(row["original"] or "").items()
        assert (row["text"], row["kept"]) == (row["original"], not row["base_failed"])


@pytest.fixture(scope="module")
def hosted(spark):
    def make_articles(host, start_id, count):
        ids = range(start_id, start_id + count)
        return [
            (
                n,
                f"{random_text(n, 60)}\n---\n{BANNER.format(n)}\n{random_text(-n, 5)}",
                host,
            )
            for n in ids
        ]

    boilerplate = random_text(0, 80)
    rows = [
        *make_articles("busy", 10, 4),
        *make_articles("quiet", 20, 3),
        *make_articles(None, 30, 4),
    ]
    rows += [(n, random_text(40, 60), "mirror") for n in range(40, 46)]
    rows += [
        (
            n,
            f"{random_text(n, 9)}\n{boilerplate.upper() if n % 2 else boilerplate}",
            "shop",
        )
        for n in range(50, 54)
    ]
    return documents(spark, [*rows, rows[4]], ", source string")


def test_removes_frequent_lines_per_host(spark, at_scale, hosted):
    result_df = apply_quality_rules(hosted)
    actual = collect_and_check_passthrough(result_df)
    outcomes = {
        (row["source"], tuple(row["removed_lines"]), row["kept"]) for row in actual
    }
    assert outcomes == {
        ("busy", (2,), True),
        (None, (2,), True),
        ("quiet", (), True),
        ("mirror", (), True),
        ("shop", (1,), False),
    }
    text_by_id = {row["doc_id"]: row["text"] for row in actual}
    assert text_by_id[10] == f"{random_text(10, 60)}\n---\n{random_text(-10, 5)}"
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_removes_only_lines_above_max_line_share(hosted):
    result_df = apply_quality_rules(
        hosted, F.lit("one host"), QualityThresholds(max_line_share=0.5)
    )
    assert set(map(tuple, values(result_df, "removed_lines"))) == {(), (2,)}


def test_removes_boilerplate_on_small_and_large_hosts(spark):
    def make_article(n):
        footer = BANNER.format(n) if n < 11 else "The." if n < 21 else ""
        return f"{random_text(n, 8)}\n{footer}"

    host_sizes = {"small": 11, "hot": 2_400}
    articles = [
        (make_article(n), host)
        for host, size in host_sizes.items()
        for n in range(size)
    ]
    rows = [(doc_id, *article) for doc_id, article in enumerate(articles)]
    actual = apply_quality_rules(documents(spark, rows, ", source string")).collect()
    assert not any("Subscribe" in row.text for row in actual)
    assert Counter(row.source for row in actual if row.removed_lines) == {
        "small": 11,
        "hot": 11,
    }


def test_empty_input_returns_no_rows(spark):
    assert not apply_quality_rules(documents(spark, [], ", source string")).collect()
