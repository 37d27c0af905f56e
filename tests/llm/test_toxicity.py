"""Tests for toxicity scoring: maximal segments against a reference, and held-out accuracy."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursemart.llm import toxicity_training
from coursemart.llm.queries import read_table, toxicity_scores
from coursemart.llm.segments import find_maximal_segments
from coursemart.llm.toxicity import Lexicon, ToxicityModel, score_toxicity
from coursemart.llm.toxicity_training import fit_toxicity
from coursemart.operators.frames import literal_frame
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    random_text,
    with_edge_case_rows,
)
from tests.support import rows, values

# Made-up insults, two of which share a stem.
TOXIC_WORDS = ["grumpkin", "grumpish", "zzyx"]


def random_toxic_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    tokens = random_text(seed, n_words, 300).split() + rng.choices(TOXIC_WORDS, k=4)
    return " ".join(rng.sample(tokens, len(tokens)))


def reference_segments(scores, offset=0):
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    total, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0] * 4
    )
    if total <= 0:
        return []
    before = reference_segments(scores[:start], offset)
    after = reference_segments(scores[end:], offset + end)
    return [*before, (offset + start, offset + end, total), *after]


@given(st.lists(st.integers(-5, 5), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        random_toxic_text(n, 60) if n % 5 == 0 else random_text(n, 60, 300)
        for n in range(300)
    ]
    # Near-duplicates of one toxic text must not cause a rare benign word in it to be learned as toxic.
    texts += [f"marmalade {random_toxic_text(-1, 200)} {n}" for n in range(40)]
    labels = [(n, int(n % 5 == 0 or n >= 300)) for n in range(len(texts))]
    labels += [(0, 0), (None, 1), (2**40, 0), (2**40 + 1, None), (10**9, 1)]
    docs_df = documents(spark, with_edge_case_rows(list(enumerate(texts)))).withColumn(
        "toxic", F.lit(1)
    )
    return fit_toxicity(docs_df, literal_frame(spark, labels, "doc_id long, toxic int"))


def test_lexicon_learns_toxic_words_and_shared_stem(model):
    assert set(model.lexicon.words) == set(TOXIC_WORDS)
    assert (
        model.lexicon.log_odds("GRUMPLED") > 1 > 0 > model.lexicon.log_odds("marmalade")
    )


def test_scores_edge_case_rows_and_locates_toxic_passages(spark, at_scale, model):
    passage_a = "Grumpkin, zzyx é grumpish zzyx"
    passage_b = "zzyx zzyx ZZYX grumpkin"
    long_text = f"İİ {random_text(1, 50_000, 300)} {passage_a} {random_text(2, 50_000, 300)} {passage_b}"
    corpus = with_edge_case_rows(
        [
            (1, random_text(901, 80, 300)),
            (2, random_toxic_text(902, 80)),
            (3, long_text),
        ]
    )
    actual = collect_and_check_passthrough(
        score_toxicity(documents(spark, corpus), model)
    )
    assert len(actual) == len(corpus)
    for row in actual:
        assert 0 < row["toxicity"] <= 1
        assert (row["toxicity"] >= 0.5) == any(
            word in (row["text"] or "") for word in TOXIC_WORDS
        )
    spans = next(row["toxic_passages"] for row in actual if row["doc_id"] == 3)
    assert [long_text[span["start"] : span["end"]] for span in spans] == [
        passage_a,
        passage_b,
    ]


def test_score_decreases_with_text_length_and_increases_with_passage_count(spark):
    filler = " a" * 1_000
    texts = ["bad" + filler * 20, "bad" + filler, f"bad{filler} bad"]
    scored_df = score_toxicity(
        documents(spark, [*enumerate(texts)]), ToxicityModel(Lexicon({"bad": 5}))
    )
    (_, long_text_score), (_, one_passage_score), (_, two_passage_score) = rows(
        scored_df, "doc_id", "toxicity"
    )
    assert long_text_score < one_passage_score < two_passage_score


def test_model_fitted_on_empty_input_flags_nothing(spark):
    empty_df = documents(spark, [])
    empty_model = fit_toxicity(
        empty_df, literal_frame(spark, [], "doc_id long, toxic int")
    )
    assert not score_toxicity(empty_df, empty_model).collect()
    assert values(
        score_toxicity(documents(spark, [(1, "zzyx")]), empty_model), "toxicity"
    ) < [0.1]


def test_rejects_lexicon_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(toxicity_training, "MAX_LEXICON_BYTES", 100)
    texts = [
        (n, random_toxic_text(n, 60) if n % 2 else random_text(n, 60, 300))
        for n in range(100)
    ]
    docs_df = documents(spark, texts)
    with pytest.raises(ValueError, match="max_examples"):
        fit_toxicity(docs_df, docs_df.selectExpr("doc_id", "doc_id % 2 AS toxic"))


def test_held_out_recall_and_precision_meet_thresholds(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    predictions_df = toxicity_scores(spark, dataset_dir).join(
        read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    outcomes = rows(predictions_df.filter("held_out"), "toxic", "predicted")
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )
