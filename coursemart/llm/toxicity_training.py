"""Fit the toxicity model to labelled documents.

Tokens are counted per fold. One lexicon is trained on all folds, plus one with each fold held out,
so that the null distribution and the probability calibration are fitted on out-of-fold scores.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.llm.arrays import GOLDEN_RATIO_64
from coursemart.llm.frames import (
    materialize_and_cleanup,
    materialize_with_metrics,
    text_version_hash,
)
from coursemart.llm.tasks import (
    Columns,
    as_bytes,
    as_strings,
    map_batches,
    make_struct_udf,
    utf8_bytes,
)
from coursemart.llm.toxicity import (
    STEM_LENGTH,
    TOKEN_PATTERN,
    NullDistribution,
    Lexicon,
    ToxicityModel,
    find_segments,
)
from coursemart.llm.words import TokenizedTexts

NUM_FOLDS = 4

# Pseudo-documents per token in the Dirichlet prior. They follow the class distribution of the
# token's stem, falling back to that of all tokens.
PRIOR_DOCUMENTS = 2.0

# Minimum G statistic (four standard deviations) and log-odds for a discriminative word or stem.
MIN_G, MIN_LOG_ODDS = 16.0, 1.0

# Lexicons are collected to the driver and broadcast, so their size is checked first. Each entry is
# estimated as the size of its text plus a fixed overhead.
MAX_LEXICON_BYTES, _ENTRY_BYTES = 128 << 20, 100

_SIGNATURES, _SIGNATURE_WORDS = 3, 5
_CALIBRATION_PRIOR = 0.1


def _compute_minhash_signatures(texts: pa.Array) -> Columns:
    """Compute each text's MinHash values. Near-duplicates almost always share at least one."""
    words = TokenizedTexts.of(as_bytes(texts))
    starts = np.flatnonzero(words.remaining >= _SIGNATURE_WORDS)
    hashes = words.window_hashes(starts, _SIGNATURE_WORDS)
    signatures = np.zeros((_SIGNATURES, len(texts)), np.int64)
    for min_hashes in signatures:
        hashes *= GOLDEN_RATIO_64
        np.minimum.at(min_hashes, words.text[starts], hashes.view(np.int64))
    return [[row[row < 0] for row in signatures.T]]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample `text`, `toxic` and `fold`, deduplicating to avoid inflating rare word counts.

    Text is never shuffled. Both broadcasts have one row per id, so at most `max_examples` rows.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    signature = make_struct_udf(
        docs.sparkSession, _compute_minhash_signatures, "minima array<long>"
    )(utf8_bytes("text"))
    dedup_keys = F.array_append(signature["minima"], text_version_hash()).alias("keys")
    labelled = materialize_and_cleanup(
        docs.select("doc_id", "text")
        .join(F.broadcast(materialize_and_cleanup(sample)), "doc_id")
        .select("doc_id", utf8_bytes("text"), "toxic", dedup_keys)
        .withColumn(
            "rank", F.struct(F.xxhash64("text"), F.monotonically_increasing_id())
        )
    )
    candidate = F.struct("rank", "doc_id", F.size("keys").alias("claimed")).alias(
        "claimant"
    )
    candidate_keys = labelled.select(candidate, "toxic", F.explode("keys").alias("key"))
    first_per_key = candidate_keys.groupBy("key", "toxic").agg(
        F.min("claimant").alias("first")
    )
    canonical = (
        first_per_key.groupBy("first")
        .count()
        .filter(F.col("count") == F.col("first.claimed"))
    )
    selected_ranks = canonical.groupBy("first.doc_id").agg(
        F.min("first.rank").alias("rank")
    )
    deduped = labelled.join(F.broadcast(selected_ranks), "rank", "left_semi")
    return deduped.select(
        "text", "toxic", F.pmod(F.hash("text"), F.lit(NUM_FOLDS)).alias("fold")
    )


def _count_tokens(
    texts: pa.Array, toxic: pa.Array, folds: pa.Array
) -> Iterator[Columns]:
    doc_freqs: dict[tuple[bool, int], Counter] = defaultdict(Counter)
    for text, *group in zip(as_strings(texts), toxic.to_pylist(), folds.to_pylist()):
        doc_freqs[tuple(group)].update(set(map(str.lower, TOKEN_PATTERN.findall(text))))
    for (label, fold), counts in doc_freqs.items():
        size = len(counts)
        yield list(counts), np.full(size, label), np.full(size, fold), list(
            counts.values()
        )


def _leave_one_fold_out_sums(doc_freq: Column) -> Column:
    """Return an array of sums excluding each fold in turn, followed by the sum over all folds."""
    sums = (
        F.sum(F.when(F.col("fold") != fold, doc_freq)) for fold in range(NUM_FOLDS + 1)
    )
    return F.array(*(F.coalesce(total, F.lit(0)) for total in sums))


def _enforce_lexicon_size_limit(entries: DataFrame, text: str) -> DataFrame:
    """Materialize lexicon `entries`, raising `ValueError` if they exceed `MAX_LEXICON_BYTES`."""
    size = F.zeroifnull(F.sum(F.octet_length(text) + _ENTRY_BYTES))
    entries, metrics = materialize_with_metrics(entries, size=size)
    if metrics["size"] > MAX_LEXICON_BYTES:
        raise ValueError(
            f"The lexicons need {metrics['size']:,} bytes; lower `max_examples`."
        )
    return entries


def _fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all folds."""
    token_counts = map_batches(
        examples, _count_tokens, "word string, label boolean, fold int, n long"
    )
    word_counts = token_counts.groupBy("word").agg(
        _leave_one_fold_out_sums(F.when(F.col("label"), F.col("n"))).alias("toxic"),
        _leave_one_fold_out_sums(F.when(~F.col("label"), F.col("n"))).alias("clean"),
    )
    splits = range(NUM_FOLDS + 1)
    sums = {
        name: F.array(
            *(F.coalesce(F.sum(F.col(name)[split]), F.lit(0)) + 1 for split in splits)
        )
        for name in ("toxic", "clean")
    }
    word_counts, totals = materialize_with_metrics(word_counts, **sums)

    toxic = F.col("toxic")
    clean = F.col("clean")
    word = F.col("word")
    total_toxic, total_clean = (
        F.lit(totals[name])[F.col("view")] for name in ("toxic", "clean")
    )
    base_rate = total_toxic / (total_toxic + total_clean)

    def smoothed_rate(prior: Column) -> Column:
        return (toxic + PRIOR_DOCUMENTS * prior) / (toxic + clean + PRIOR_DOCUMENTS)

    def log_odds(prior: Column) -> Column:
        return F.log(
            smoothed_rate(prior)
            / (1 - smoothed_rate(prior))
            * total_clean
            / total_toxic
        )

    def g_term(observed: Column, expected_rate: Column) -> Column:
        return F.when(
            observed > 0,
            2 * observed * F.log(observed / (toxic + clean) / expected_rate),
        )

    g_statistic = g_term(toxic, base_rate) + F.coalesce(
        g_term(clean, 1 - base_rate), F.lit(0.0)
    )
    is_discriminative = (g_statistic >= MIN_G) & (log_odds(base_rate) >= MIN_LOG_ODDS)
    stem = F.when(F.length(word) > STEM_LENGTH, F.left(word, F.lit(STEM_LENGTH))).alias(
        "stem"
    )
    split_counts = F.posexplode(F.arrays_zip(toxic, clean)).alias("view", "counts")
    words = word_counts.select(word, split_counts).select(
        "view", word, stem, "counts.*"
    )
    discriminative_stems = (
        words.dropna(subset="stem")
        .groupBy("view", "stem")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(is_discriminative)
        .select(
            "view",
            "stem",
            smoothed_rate(base_rate).alias("prior"),
            log_odds(base_rate).alias("score"),
        )
    )
    stems = _enforce_lexicon_size_limit(discriminative_stems, "stem")
    entries = (
        words.join(F.broadcast(stems.drop("score")), ["view", "stem"], "left")
        .filter(is_discriminative | F.col("prior").isNotNull())
        .select(
            "view",
            word,
            log_odds(F.coalesce("prior", base_rate)).alias("score"),
            toxic,
            clean,
        )
    )
    stem_rows = stems.collect()
    word_rows = _enforce_lexicon_size_limit(entries, "word").collect()

    def build_lexicon(split: int) -> Lexicon:
        split_rows = [row for row in word_rows if row.view == split]
        oov_rates = [
            1 - sum(row[name] for row in split_rows) / totals[name][split]
            for name in sums
        ]
        return Lexicon(
            words={row.word: row.score for row in split_rows},
            stems={row.stem: row.score for row in stem_rows if row.view == split},
            other=min(math.log(oov_rates[0] / oov_rates[1]), Lexicon.other),
        )

    return [build_lexicon(split) for split in splits]


def _fit_logistic_regression(
    evidence: np.ndarray, toxic: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit intercept and slope, weakly regularised towards the defaults so a solution always exists.

    Updates use an upper bound on the curvature, so they cannot overshoot on separable classes.
    """
    prior_mean = np.array([ToxicityModel.intercept, ToxicityModel.slope])
    design = np.column_stack([np.ones(len(evidence)), evidence])
    weights = prior_mean
    for _ in range(2_000):
        margins = np.maximum(np.abs(design @ weights), 1e-9)
        curvature = counts * np.tanh(margins / 2) / (2 * margins)
        weights = np.linalg.solve(
            design.T * curvature @ design + _CALIBRATION_PRIOR * np.eye(2),
            design.T @ (counts * (toxic - 0.5)) + _CALIBRATION_PRIOR * prior_mean,
        )
    return weights


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Train a toxicity model on the `docs` that have a row in `labels` (`doc_id`, `toxic`).

    At most `max_examples` labelled ids are sampled by hash. Lexicons exceeding `MAX_LEXICON_BYTES`
    raise an error rather than being truncated. Null ids and labels are ignored, an id with
    conflicting labels is toxic, and an id with several texts contributes one of them. Duplicates
    count once. With no toxic examples, the lexicon is empty and every text scores as clean.
    """
    examples = materialize_and_cleanup(
        _sample_training_examples(docs, labels, max_examples)
    )
    *fold_lexicons, lexicon = _fit_lexicons(examples)
    scan_result = F.col("found")
    is_clean = ~F.col("toxic")
    score_sum = F.aggregate(
        scan_result["segments"]["log_odds"], F.lit(0.0), lambda acc, x: acc + x
    )
    null_metrics = {
        "tokens": scan_result["n_tokens"],
        "count": F.size(scan_result["segments"]),
        "mass": score_sum,
    }
    segments = find_segments(docs.sparkSession, fold_lexicons, F.col("fold"))
    scanned, totals = materialize_with_metrics(
        examples.select("toxic", segments.alias("found")),
        **{
            name: F.zeroifnull(F.sum(F.when(is_clean, value)))
            for name, value in null_metrics.items()
        },
    )
    # Under the null, segments occur at a constant rate with exponentially distributed scores.
    # Smooth both estimates with one pseudo-observation.
    null_dist = NullDistribution(
        rate=(totals["count"] + 1) / (totals["tokens"] + 1 / NullDistribution.rate),
        decay=(totals["count"] + 1) / (totals["mass"] + 1 / NullDistribution.decay),
    )
    histogram = (
        scanned.groupBy(F.round(null_dist.evidence(scan_result), 2), "toxic")
        .count()
        .collect()
    )
    intercept, slope = _fit_logistic_regression(
        *np.array(sorted(histogram), np.float64).reshape(-1, 3).T
    )
    return ToxicityModel(lexicon, null_dist, float(intercept), max(float(slope), 0.1))
