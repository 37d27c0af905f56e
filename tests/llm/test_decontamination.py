"""Test decontamination against a brute-force sliding window search."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursemart.llm import decontamination
from coursemart.llm.decontamination import find_contamination, winnow
from coursemart.llm.words import TokenizedTexts
from coursemart.operators.frames import literal_frame
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    random_text,
    with_colliding_columns,
    with_edge_case_rows,
)
from tests.support import rows


def make_benchmark(spark, items):
    return with_colliding_columns(
        literal_frame(spark, items, "item_id long, text string")
    )


def reference_tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_hits(text, items):
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = reference_tokenize(item)
        window_size = min(len(item), 13)
        windows = {
            item[n : n + window_size] for n in range(len(item) - window_size + 1)
        } - {()}
        for start in range(len(words) - window_size + 1):
            if words[start : start + window_size] in windows:
                hit_positions.update(range(start, start + window_size))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(matched_ids - {None})


@pytest.mark.parametrize("stretch", [1, 2, 4, 8, 13, 40])
def test_winnow_window_fingerprint_is_independent_of_context(stretch):
    words = random_text(stretch, 200, vocabulary=2).encode().split()
    starts, hashes = winnow(TokenizedTexts.of([b" ".join(words)]), stretch)
    fingerprints = set(zip(starts, hashes))
    for window_start in range(len(words) - stretch + 1):
        (offset,), (hash_value,) = winnow(
            TokenizedTexts.of(
                [b" ".join(words[window_start : window_start + stretch])]
            ),
            stretch,
        )
        assert (window_start + offset, hash_value) in fingerprints


@pytest.mark.parametrize(("stretch", "gram"), [(1, 1), (4, 3), (13, 9), (40, 27)])
def test_winnow_selects_leftmost_minimum_hash_per_window(stretch, gram):
    texts = [
        random_text(1, 200, vocabulary=2),
        "",
        "a " * 50,
        random_text(2, stretch - 1),
        random_text(3, stretch),
    ]
    words = TokenizedTexts.of([text.encode() for text in texts])
    ngram_count = len(words.text) - gram + 1
    hashes = words.window_hashes(np.arange(ngram_count), gram)
    assert words.window_hashes(slice(ngram_count), gram).tolist() == hashes.tolist()
    window_starts = np.flatnonzero(words.remaining >= stretch)
    min_positions = {
        start + hashes[start : start + stretch - gram + 1].argmin()
        for start in window_starts
    }
    assert winnow(words, stretch)[0].tolist() == sorted(min_positions)


@pytest.mark.parametrize("full_sieve", [False, True])
def test_hits_match_brute_force_search(spark, at_scale, monkeypatch, full_sieve):
    if full_sieve:
        saturated_prefilter = np.full(
            2**decontamination.PREFILTER_BITS // 64, 2**64 - 1, np.uint64
        )
        broadcast_prefilter = spark.sparkContext.broadcast(saturated_prefilter)
        monkeypatch.setattr(decontamination, "_sieve", lambda _: broadcast_prefilter)
    items = [(size, random_text(size, size)) for size in (*range(1, 16), 40)]
    items += [
        (50, random_text(50, 60, 2)),
        (51, None),
        (52, "?!"),
        (None, "No Id"),
        (53, items[-1][1]),
    ]
    items += [items[3], (54, "ÜnÏ\u00a0çode"), (55, "Ünï\u00a0çode")]
    long_item = items[15][1].split()
    texts = [
        f"{random_text(n, n % 7)} {text} {random_text(-n, n % 3)}"
        for n, (_, text) in enumerate(items, 99)
    ]
    texts += [" ".join(long_item[n : n + size]) for n in range(20) for size in (12, 13)]
    texts += [
        ",\n".join(long_item).upper(),
        *(random_text(n, 300, 2) for n in range(10)),
    ]
    corpus = with_edge_case_rows(
        list(enumerate([*texts, f"{random_text(7, 20_000)} {items[15][1]}", "no-id"]))
    )

    actual = collect_and_check_passthrough(
        find_contamination(documents(spark, corpus), make_benchmark(spark, items))
    )
    assert len(actual) == len(corpus)
    for row in actual:
        n_words, hit_positions, item_ids = reference_hits(row["text"], items)
        span_positions = [
            n for span in row["hit_spans"] for n in range(span["start"], span["end"])
        ]
        assert (row["n_words"], row["n_hit"], span_positions) == (
            n_words,
            len(hit_positions),
            sorted(hit_positions),
        )
        assert row["item_ids"] == item_ids
        assert row["contaminated"] == (
            bool(hit_positions) and 20 * len(hit_positions) >= n_words
        )


def test_five_percent_contamination_threshold_is_inclusive(spark):
    item = random_text(1, 13)
    docs = documents(spark, [(size, item + " x" * (size - 13)) for size in (260, 261)])
    result = find_contamination(docs, make_benchmark(spark, [(1, item)]))
    assert rows(result, "doc_id", "contaminated") == [(260, True), (261, False)]


def test_counts_words_in_edge_case_texts_without_regex(spark):
    # Synthetic texts, including deliberately malformed UTF-8 and every byte value between two letters.
    texts = [
        None,
        b"",
        b" ?! ",
        b"x",
        b" x_X ",
        b"\xe2\x82 \xf0\x9f,\xff",
        "a\u00a0b 😀".encode(),
    ]
    texts += [b"a%cb" % byte for byte in range(256)]
    binary_docs = literal_frame(spark, enumerate(texts), "doc_id long, text binary")
    docs = binary_docs.withColumn("text", F.col("text").cast("string"))
    regex_count = F.regexp_count("text", F.lit(r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"))
    word_counts = find_contamination(docs, make_benchmark(spark, [(1, "x")])).select(
        "doc_id", "n_words"
    )
    assert rows(word_counts) == rows(
        docs.select("doc_id", F.coalesce(regex_count, F.lit(0)))
    )
    assert "regexp" not in word_counts._jdf.queryExecution().analyzed().toString()


def test_empty_tables(spark):
    assert not find_contamination(
        documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).collect()
    result = find_contamination(
        documents(spark, [(1, "a b")]), make_benchmark(spark, [])
    )
    assert rows(result, "n_words", "n_hit", "item_ids", "contaminated") == [
        (2, 0, [], False)
    ]


def test_handles_repeated_passage_shared_by_many_items(spark, at_scale):
    instructions = random_text(1, 40)
    items = [
        (n, f"{instructions} {n} {random_text(100 + n, 15)}") for n in range(2_000)
    ]
    docs = documents(
        spark, [(1, f"{instructions} " * 2_000), (2, f"7 {random_text(107, 15)}")]
    )
    actual = collect_and_check_passthrough(
        find_contamination(docs, make_benchmark(spark, items))
    )
    assert sorted((row["doc_id"], row["n_hit"], row["item_ids"]) for row in actual) == [
        (1, 80_000, [item_id for item_id, _ in items]),
        (2, 16, [7]),
    ]
