"""Detect toxic passages as maximal-scoring segments of token log-odds.

Each token is scored by its log-odds of appearing in a toxic text. Neutral tokens score slightly
below zero, so a passage is detectable regardless of the length of the surrounding text. Segments
also occur by chance, and their maximum score follows an extreme-value distribution (Karlin and
Altschul, 1990), which gives a length-adjusted p-value. See `toxicity_training` for model fitting.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemart.llm.frames import evaluate_once, expand_struct
from coursemart.llm.segments import find_maximal_segments
from coursemart.llm.tasks import Columns, as_strings, make_struct_udf, utf8_bytes

TOKEN_PATTERN = re.compile(r"\w+")

# Prefix stemming: longer words that share a prefix of this length are treated as variants.
STEM_LENGTH = 5

# Maximum p-value of a significant passage, relative to clean texts of the same length.
SIGNIFICANCE = 0.05
_SIGNIFICANT_LEVEL = -math.log(-math.log1p(-SIGNIFICANCE))

_SEGMENTS_SCHEMA = (
    "n_tokens long, segments array<struct<start: int, end: int, log_odds: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of discriminative `words`, falling back to `stems` and then to `other`."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    other: float = -0.01

    def log_odds(self, token: str) -> float:
        word = token.lower()
        if word in self.words or len(word) <= STEM_LENGTH:
            return self.words.get(word, self.other)
        return self.stems.get(word[:STEM_LENGTH], self.other)


@dataclass(frozen=True)
class NullDistribution:
    """Distribution of segment scores in clean text.

    A text of n tokens is expected to have `rate` * n * exp(-`decay` * s) segments scoring above s.
    """

    rate: float = 0.001
    decay: float = 1.0

    def level(self, log_odds: Column, n_tokens: Column) -> Column:
        """Normalise a segment score to the standard Gumbel scale."""
        return self.decay * log_odds - F.log(self.rate * n_tokens)

    def evidence(self, scan_result: Column) -> Column:
        """Return the evidence against the null hypothesis: ln(1 - ln p), or 0 without segments.

        The top segment contributes its full score, and the others only their excess over the
        significance threshold.
        """
        levels = F.transform(
            scan_result["segments"],
            lambda seg: self.level(seg["log_odds"], scan_result["n_tokens"]),
        )
        total = F.aggregate(
            levels,
            F.least(F.array_max(levels), F.lit(_SIGNIFICANT_LEVEL)),
            lambda acc, level: acc + F.greatest(level - _SIGNIFICANT_LEVEL, F.lit(0.0)),
        )
        surprisal = evaluate_once(
            total, lambda x: F.when(x > 30, x).otherwise(-F.log(_p_value(x)))
        )
        return F.when(F.size(levels) > 0, F.log1p(surprisal)).otherwise(0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model of toxicity, with log-odds `intercept` + `slope` * evidence."""

    lexicon: Lexicon
    chance: NullDistribution = NullDistribution()
    intercept: float = -5.0
    slope: float = 3.5


def _p_value(level: Column) -> Column:
    return -F.expm1(-F.exp(-level))


def _scan(text: str, scorer: Callable[[str], float]) -> tuple[int, list[tuple]]:
    scores = np.fromiter(map(scorer, TOKEN_PATTERN.findall(text)), np.float64)
    if scores.max(initial=0) <= 0:
        return len(scores), []
    spans = [token.span() for token in TOKEN_PATTERN.finditer(text)]
    segments = find_maximal_segments(scores)
    return len(scores), [
        (spans[start][0], spans[end - 1][1], total) for start, end, total in segments
    ]


def find_segments(
    spark: SparkSession, lexicons: Iterable[Lexicon], lexicon_index: Column
) -> Column:
    """Return a struct of `n_tokens` and all maximal `segments` of the `text` column.

    Each row is scored with the lexicon at `lexicon_index`.
    """
    broadcast_lexicons = spark.sparkContext.broadcast(list(lexicons))

    def scan_batch(texts: pa.Array, lexicon_indices: pa.Array) -> Columns:
        scorers = [cache(lexicon.log_odds) for lexicon in broadcast_lexicons.value]
        pairs = zip(as_strings(texts), lexicon_indices.to_numpy())
        return list(zip(*(_scan(text, scorers[index]) for text, index in pairs)))

    return make_struct_udf(spark, scan_batch, _SEGMENTS_SCHEMA)(
        utf8_bytes("text"), lexicon_index
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` probability and the significant `toxic_passages` to `docs`.

    Each passage has `start` and exclusive `end` (zero-based code point offsets), `log_odds` and
    `p_value`. If nested segments have equal scores, the shorter one is used.

    Scores depend only on the full text, so duplicate rows score the same and ids may be null. Null
    and empty texts have no passages and get the minimum score. Other columns are preserved unless
    they collide with an output column. Empty input gives empty output. No shuffle is required.
    """

    def build_result(scan_result: Column) -> Column:
        def add_p_value(segment: Column) -> Column:
            level = model.chance.level(segment["log_odds"], scan_result["n_tokens"])
            return segment.withField("p_value", _p_value(level))

        log_odds = model.intercept + model.slope * model.chance.evidence(scan_result)
        passages = F.transform(scan_result["segments"], add_p_value)
        significant = F.filter(
            passages, lambda passage: passage["p_value"] <= SIGNIFICANCE
        )
        toxicity = 1 / (1 + F.exp(-log_odds))
        return F.struct(toxicity.alias("toxicity"), significant.alias("toxic_passages"))

    scan_result = find_segments(docs.sparkSession, [model.lexicon], F.lit(0))
    return expand_struct(docs, evaluate_once(scan_result, build_result))
