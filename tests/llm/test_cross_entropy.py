"""Test cross-entropy differences against a pure-Python reference and held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coursemart.llm import cross_entropy
from coursemart.llm.arrays import lengths_to_offsets
from coursemart.llm.cross_entropy import cross_entropy_difference
from coursemart.llm.queries import cross_entropy_scores, read_table
from coursemart.llm.varints import pack, unpack
from coursemart.operators.frames import literal_frame
from tests.llm.support import documents, random_text, with_edge_case_rows
from tests.support import rows


def reference_loss_differences(corpus, order, smoothing):
    """Return per-token target loss minus background loss, keyed by (doc_id, token count)."""
    tokenized = [
        ((text or "").encode().lower().split(), is_target)
        for _, text, is_target in corpus
    ]
    word_counts = Counter(word for words, _ in tokenized for word in words)
    vocab_size = sum(count >= 2 for count in word_counts.values()) + 2
    sequences = [
        ("end", *(w if word_counts[w] >= 2 else "?" for w in words), "end")
        for words, _ in tokenized
    ]

    def ngrams_ending_at(tokens, position):
        return [
            tokens[position - n : position + 1] for n in range(min(order, position + 1))
        ]

    ngram_counts = [
        Counter(g for n in range(1, len(t)) for g in ngrams_ending_at(t, n))
        for t in sequences
    ]
    for tokens, doc_counts in zip(sequences, ngram_counts):
        doc_counts[()] = len(tokens) - 1
    target, background = Counter(), Counter()
    for doc_counts, (_, is_target) in zip(ngram_counts, tokenized):
        background.update(doc_counts)
        target.update(doc_counts if is_target else ())

    def token_loss(model, excluded_counts, ngrams):
        probability = 1 / vocab_size
        prior = smoothing * max(model[()], 1) / max(target[()], 1)
        for ngram in ngrams:
            count, context_count = (
                model[key] - excluded_counts[key] for key in (ngram, ngram[:-1])
            )
            probability = (count + prior * probability) / (context_count + prior)
        return -math.log2(probability)

    return {
        (doc_id, len(tokens) - 1): [
            token_loss(
                target,
                doc_counts if is_target else Counter(),
                ngrams_ending_at(tokens, n),
            )
            - token_loss(background, doc_counts, ngrams_ending_at(tokens, n))
            for n in range(1, len(tokens))
        ]
        for (doc_id, _, is_target), tokens, doc_counts in zip(
            corpus, sequences, ngram_counts
        )
    }


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)), min_size=1))
def test_varint_pack_unpack_round_trip(sequences):
    values = np.array(sum(sequences, []), np.int64)
    offsets = lengths_to_offsets([*map(len, sequences)])
    unpacked, unpacked_offsets = unpack(pack(values, offsets)[1:])
    assert unpacked.tolist() == values[offsets[1] :].tolist()
    assert unpacked_offsets.tolist() == (offsets[1:] - offsets[1]).tolist()


@pytest.mark.parametrize(
    ("order", "any_target"), [(1, True), (2, True), (3, True), (2, False)]
)
def test_scores_match_reference(spark, at_scale, monkeypatch, order, any_target):
    monkeypatch.setattr(cross_entropy, "TOKENS_PER_SHARD", 2_000)
    texts = [
        random_text(n, 20 + n, vocabulary=12 if n % 2 else 40).title()
        for n in range(60)
    ]
    input_rows = with_edge_case_rows(
        [*enumerate(texts), (99, random_text(99, 20_000, 50)), (100, "ta ta ta")]
    )
    target_ids = [*range(1, 60, 2), 1, 100, 2**40, 777] if any_target else []
    corpus = [(*row, row[0] in target_ids) for row in input_rows]
    docs = documents(spark, input_rows)
    target = literal_frame(spark, zip([*target_ids, None]), "doc_id long")
    actual = cross_entropy_difference(
        docs, target, order, smoothing=5, per_token=True
    ).collect()
    expected = reference_loss_differences(corpus, order, smoothing=5)
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in corpus)
    for row in actual:
        differences = expected[row.doc_id, row.n_tokens]
        np.testing.assert_allclose(row.token_scores, differences, atol=1e-5)
        assert row.score == pytest.approx(np.mean(differences))


@pytest.mark.parametrize(("order", "broadcast"), [(2, 100), (3, 0)])
def test_scores_match_reference_when_vocabulary_exceeds_broadcast_limit(
    spark, at_scale, monkeypatch, order, broadcast
):
    monkeypatch.setattr(cross_entropy, "BROADCAST_WORDS", broadcast)
    texts = [
        f"{random_text(n, 20 + n, 8)} {random_text(n % 9, 10)} {random_text(n, 30, 900)}"
        for n in range(40)
    ]
    input_rows = with_edge_case_rows(list(enumerate(texts)))
    docs = documents(spark, input_rows)
    target = spark.range(1, 40, 2).toDF("doc_id")
    actual = cross_entropy_difference(
        docs, target, order, smoothing=5, per_token=True
    ).collect()
    expected = reference_loss_differences(
        [(*row, row[0] in range(1, 40, 2)) for row in input_rows], order, 5
    )
    assert len(actual) == len(input_rows)
    for row in actual:
        np.testing.assert_allclose(
            row.token_scores, expected[row.doc_id, row.n_tokens], atol=1e-5
        )


def test_vocabulary_includes_words_seen_twice_in_large_corpus(spark):
    docs = documents(spark, [(1, "rare words"), (2, "rare words again")]).select(
        "doc_id", "text"
    )
    filler = spark.range(3, 33).selectExpr("id", "repeat('ta ', 100000)")
    scores = cross_entropy_difference(docs.union(filler), documents(spark, []))
    # An empty target model is uniform over the three repeated words and the end and unknown tokens.
    assert [row.target_loss for row in scores.collect()] == pytest.approx(
        [math.log2(5)] * 32
    )


def test_ngram_ids_do_not_collide_when_combined_token_ids_exceed_int64():
    max_uint32 = 2**32 - 1
    ngrams = np.array(
        [
            (1, 5, 5),
            (2, 5, 5),
            (max_uint32, max_uint32, max_uint32),
            (1, 5, 5),
            (2**62, 5, 5),
        ]
    )
    assert cross_entropy._assign_ngram_ids(ngrams.T).tolist() == [0, 1, 2, 0, 3]


def test_empty_input_returns_no_rows(spark):
    assert not cross_entropy_difference(
        documents(spark, []), documents(spark, [])
    ).collect()


def test_held_out_high_quality_documents_score_lower(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labeled_scores = cross_entropy_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    quality, scores = np.array(
        rows(labeled_scores.filter("held_out"), "quality", "score")
    ).T
    assert np.less.outer(scores[quality == 1], scores[quality == 0]).mean() > 0.85
