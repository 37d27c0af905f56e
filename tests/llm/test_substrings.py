"""Tests for repeated passage removal against a brute-force index of all word windows."""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from coursemart.llm.substrings import (
    DIFFERENCE_COVERS,
    AnchorScheme,
    anchor_rows,
    remove_repeated_passages,
    window_rows,
)
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    random_text,
    with_edge_case_rows,
)
from tests.support import rows


def reference_substring_removal(corpus: list[tuple], window: int) -> Counter:
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in corpus
    ]
    min_doc_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_doc_id_by_window.setdefault(words[start : start + window], doc_id)
    results = Counter()
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else []
        duplicate_starts = [
            n for n in starts if min_doc_id_by_window[words[n : n + window]] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = tuple(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return results


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a, b in product(cover, cover)} == set(range(period))


@pytest.mark.parametrize("window", [2, 13, 50])
def test_passage_removal_matches_brute_force(spark, at_scale, window):
    # Passages of exactly the window length and one word shorter, at every pair of alignments.
    texts = []
    for n, (offset_a, offset_b, shortfall) in enumerate(
        product(range(8), range(8), range(2))
    ):
        passage = random_text(n, window - shortfall)
        texts += [
            f"{random_text(1_000 + n, offset_a)} {passage}",
            f"{random_text(2_000 + n, offset_b)}\n{passage} x",
        ]
    texts += [random_text(n, 90, vocabulary=2) for n in range(25)]
    texts += [
        f"{random_text(3_000 + n, n % 9)} {random_text(-1, 70)}" for n in range(60)
    ]
    texts += [
        random_text(4_000, 60_000),
        random_text(4_000, 40_000),
        "la " * 400,
        "la " * 70,
    ]
    ids = random.Random(window).sample(range(-500, 500), len(texts))
    corpus = with_edge_case_rows(list(zip(ids, texts)))
    actual = collect_and_check_passthrough(
        remove_repeated_passages(documents(spark, corpus), window)
    )
    assert reference_substring_removal(corpus, window) == Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            tuple((row["text"] or "").encode().split()),
        )
        for row in actual
    )


@pytest.mark.parametrize("copies", [1, 5])
def test_batch_emits_one_row_per_key_for_repetitive_text(copies):
    ids = pa.array(range(copies))
    texts = pa.array([b"la " * 1_000] * copies)
    ((keys, *_),) = anchor_rows(ids, texts, AnchorScheme(13))
    assert len(set(keys)) == len(keys)
    anchors = pa.array([list(range(1_000))] * copies)
    ((keys, *_, first_positions, _, other_positions),) = window_rows(
        ids, ids, texts, anchors, AnchorScheme(13)
    )
    assert len(set(keys)) == len(keys) == copies
    for first, rest in zip(first_positions, other_positions.to_pylist()):
        assert [first, *rest] == list(range(988))


def test_preserves_layout_of_remaining_text(spark):
    texts = [
        "a b c",
        " x  y a b c z\tw ",
        "p\na b c q a b c",
        "a\nb\nc",
        " as  it was\n",
        None,
    ]
    result_df = remove_repeated_passages(
        documents(spark, list(enumerate(texts))), window=3
    )
    assert rows(result_df, "doc_id", "text", "removed_spans") == [
        (0, "a b c", []),
        (1, "x  y z\tw", [{"start": 2, "end": 5}]),
        (2, "p\nq", [{"start": 1, "end": 4}, {"start": 5, "end": 8}]),
        (3, "", [{"start": 0, "end": 3}]),
        (4, " as  it was\n", []),
        (5, None, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeated_passages(documents(spark, [])).collect()
