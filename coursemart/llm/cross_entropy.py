"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

The target and background language models are exact n-gram counts over the target documents and all
documents, respectively. Both grow with the corpus, so neither is broadcast or collected. Documents
are encoded in blocks. Each block pre-aggregates its counts and sends one entry per distinct n-gram
to that n-gram's shard. The shard sums the counts and returns the totals, which the block uses to
score its tokens. This limits even the most frequent n-gram to one entry per block and avoids
shuffling text.

The vocabulary also grows with the corpus and stays distributed. Only frequent words are broadcast.
Each block lists its distinct rare words and looks up their ids with a join.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, enumerate_ragged
from coursemart.llm.frames import materialize_and_cleanup, materialize_with_metrics
from coursemart.llm.tasks import (
    Columns,
    arrow_schema,
    as_bytes,
    map_batches,
    to_record_batch,
    utf8_bytes,
)
from coursemart.llm.varints import pack, unpack
from coursemart.operators.numbering import with_row_numbers
from coursemart.session import shuffle_partitions

# The vocabulary has no size limit and includes every word seen at least MIN_WORD_COUNT times.
MIN_WORD_COUNT, MAX_ORDER = 2, 3
END, UNKNOWN, FIRST_WORD = 1, 2, 3

# Maximum number of words to broadcast. Does not affect scores.
BROADCAST_WORDS = 1_000_000
TOKENS_PER_SHARD = 1_000_000

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, target_loss double, background_loss double, score double, "
    "token_scores array<float>"
)


@dataclass(frozen=True)
class _SharedModelParams:
    """Parameters shared by the target and background models."""

    order: int
    smoothing: float
    symbols: int
    first_rare: int
    """The lowest id of a word that is not broadcast."""
    shards: int
    tokens: tuple[int, int]
    """Token counts of the target and background corpora."""


def _assign_ngram_ids(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Assign a zero-based id to each distinct n-gram, given one word id column per position."""
    keys, *remaining_columns = columns
    for ids in remaining_columns:
        if int(keys.max()).bit_length() + int(ids.max()).bit_length() > 62:
            keys = pd.factorize(keys)[0]
            ids = pd.factorize(ids)[0]
        keys = keys * (ids.max() + 1) + ids
    return pd.factorize(keys)[0]


class _NgramBlock:
    """N-gram index for a block of documents, with distinct n-grams hash-partitioned by shard."""

    def __init__(
        self,
        documents: pa.Array,
        targets: pa.Array,
        rare_ids: pa.Array,
        models: _SharedModelParams,
    ):
        ids, self.bounds = unpack(documents.field("tokens"))
        ids = np.concatenate([np.arange(models.first_rare), rare_ids.to_numpy()])[ids]
        self.lengths = np.diff(self.bounds)
        self.owner, self.position = enumerate_ragged(self.lengths)
        self.in_target = np.isin(np.arange(len(documents)), targets)[self.owner]
        # END also acts as the document's start token. N-grams that extend past it are unused.
        self.previous = np.arange(len(ids)) - 1
        self.previous[self.bounds[:-1]] = self.bounds[1:] - 1
        words = [ids]
        for _ in range(1, models.order):
            words.insert(0, words[0][self.previous])
        # Each key is a row of word ids, left-padded with zeros for lower-order n-grams.
        self.codes = np.empty((models.order, len(ids)), np.int64)
        keys = []
        for length in range(1, models.order + 1):
            codes = _assign_ngram_ids(words[-length:])
            self.codes[length - 1] = codes + sum(map(len, keys))
            keys.append(np.zeros((codes.max() + 1, models.order), np.int64))
            for position in range(-length, 0):
                keys[-1][codes, position] = words[position]
        self.keys = np.concatenate(keys)
        hashes = np.zeros(len(self.keys), np.uint64)
        for column in self.keys.view(np.uint64).T:
            hashes = (hashes + column) * GOLDEN_RATIO_64
        shards = (hashes >> 32) * np.uint64(models.shards) >> 32
        self.shards = shards.astype(np.min_scalar_type(models.shards))
        self.by_shard = np.argsort(self.shards, kind="stable")

    def own_counts(self, codes: np.ndarray) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        pair_ids, _ = pd.factorize(self.owner * len(self.keys) + codes)
        return np.bincount(pair_ids)[pair_ids]


def _count_words(texts: pa.Array) -> Iterator[Columns]:
    counts = Counter(
        chain.from_iterable(text.lower().split() for text in as_bytes(texts))
    )
    yield list(counts), list(counts.values())


def _build_vocabulary(texts: DataFrame) -> tuple[dict[bytes, int], DataFrame]:
    """Return a word-to-id dict of frequent words and a (`word`, `id`) DataFrame of rare words.

    Frequent words are assigned ids in descending order of frequency.
    """
    partial_counts = map_batches(texts, _count_words, "word binary, n long")
    counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")),
        total=F.zeroifnull(F.sum("n")),
    )
    vocabulary = counts.where(F.col("n") >= MIN_WORD_COUNT)
    is_frequent = F.col("n") > metrics["total"] // (BROADCAST_WORDS + 1)
    frequent_counts = vocabulary.where(is_frequent).toArrow()
    ranked = frequent_counts.sort_by([("n", "descending"), ("word", "ascending")])
    frequent = {
        word: word_id
        for word_id, word in enumerate(ranked["word"].to_pylist(), FIRST_WORD)
    }
    rare_words = vocabulary.where(~is_frequent).select("word")
    return frequent, with_row_numbers(
        rare_words, ["word"], "id", after=FIRST_WORD + len(frequent) - 1
    )


def _encode_block(
    doc_ids: pa.Array, texts: pa.Array, frequent: Broadcast
) -> Iterator[Columns]:
    """Encode one block. Words not in `frequent` are listed and given local ids in list order."""
    word_to_id = defaultdict(
        count(FIRST_WORD + len(frequent.value)).__next__, frequent.value
    )
    encoded = [
        np.fromiter(
            chain(map(word_to_id.__getitem__, text.lower().split()), [END]), np.int64
        )
        for text in as_bytes(texts)
    ]
    lengths = np.array([len(ids) for ids in encoded])
    tokens = pack(np.concatenate(encoded), lengths_to_offsets(lengths))
    records = pa.StructArray.from_arrays(
        [doc_ids, lengths, tokens], ["doc_id", "length", "tokens"]
    )
    rare_words = list(islice(word_to_id, len(frequent.value), None))
    yield pa.ListArray.from_arrays([0, len(records)], records), [rare_words], [
        lengths.sum()
    ]


def _lookup_rare_word_ids(blocks: DataFrame, rare_vocab: DataFrame) -> DataFrame:
    """Look up `rare_ids` for each `block` that has rare words, preserving `rare_words` order."""
    entry = F.struct("pos", F.coalesce("id", F.lit(UNKNOWN)).alias("id"))
    return (
        blocks.select("block", F.posexplode("rare_words").alias("pos", "word"))
        .join(rare_vocab, "word", "left")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(entry))["id"].alias("rare_ids"))
    )


def _get_target_positions(blocks: DataFrame, target: DataFrame) -> DataFrame:
    """Return the target documents' positions (`targets`) and total `tokens` for each `block`."""
    doc_lengths = F.arrays_zip(
        *(F.col("documents")[name].alias(name) for name in ("doc_id", "length"))
    )
    return (
        blocks.select("block", F.posexplode(doc_lengths))
        .select("block", "pos", "col.*")
        .join(target.select("doc_id"), "doc_id", "left_semi")
        .groupBy("block")
        .agg(F.collect_list("pos").alias("targets"), F.sum("length").alias("tokens"))
    )


def _build_shard_requests(
    *columns: pa.Array, models: _SharedModelParams
) -> Iterator[Columns]:
    """Yield n-gram keys with their target and background counts, one row per block and shard."""
    for block_id, documents, targets, rare_ids in zip(*columns):
        block = _NgramBlock(documents.values, targets.values, rare_ids.values, models)
        codes_by_model = block.codes[:, block.in_target], block.codes
        counts = [
            np.bincount(codes.ravel(), minlength=len(block.keys))
            for codes in codes_by_model
        ]
        entries = np.column_stack([block.keys, *counts]).take(block.by_shard, axis=0)
        shards, sizes = np.unique(block.shards[block.by_shard], return_counts=True)
        packed = pack(entries.ravel(), entries.shape[1] * lengths_to_offsets(sizes))
        yield shards, pa.repeat(block_id, len(shards)), packed


def _aggregate_shard_counts(requests: pa.Table, order: int) -> pa.Table:
    """Sum one shard's target and background counts, and return them in each request's key order."""
    values, offsets = unpack(requests["entries"].combine_chunks())
    columns = values.reshape(-1, order + 2).T
    codes = _assign_ngram_ids(columns[:order])
    counts = columns[order:]
    totals = np.column_stack(
        [np.bincount(codes, weights) for weights in counts]
    ).astype(np.int64)
    responses = pack(totals.take(codes, axis=0).ravel(), offsets // len(columns) * 2)
    return requests.drop_columns("entries").append_column(
        "totals", responses.cast(pa.binary())
    )


def _compute_token_losses(
    block: _NgramBlock,
    counts: list[np.ndarray],
    size: np.ndarray,
    prior: np.ndarray,
    vocab_size: int,
) -> np.ndarray:
    """Return the loss of each token in bits.

    Each n-gram order is smoothed with `prior` pseudo-counts from the next lower order.
    """
    probability = np.full(len(size), 1 / vocab_size)
    context_counts = size
    for context_length, ngram_counts in enumerate(counts):
        smoothed = (ngram_counts + prior * probability) / (context_counts + prior)
        probability = np.where(
            block.position >= context_length - 1, smoothed, probability
        )
        context_counts = ngram_counts[block.previous]
    return -np.log2(probability)


def _score_block(
    blocks: pa.Table, responses: pa.Table, models: _SharedModelParams, per_token: bool
) -> Columns:
    documents = blocks["documents"][0].values
    block = _NgramBlock(
        documents, blocks["targets"][0].values, blocks["rare_ids"][0].values, models
    )
    totals = np.empty((2, len(block.keys)), np.int64)
    shard_totals, _ = unpack(responses.sort_by("shard")["totals"].combine_chunks())
    totals[:, block.by_shard] = shard_totals.reshape(-1, 2).T
    doc_counts = [block.own_counts(codes) for codes in block.codes]
    losses = []
    for in_model, total, n_tokens in zip((block.in_target, 1), totals, models.tokens):
        leave_one_out_counts = [
            total[codes] - in_model * counts
            for codes, counts in zip(block.codes, doc_counts)
        ]
        size = n_tokens - in_model * block.lengths[block.owner]
        prior = models.smoothing * max(n_tokens, 1) / max(models.tokens[0], 1)
        losses.append(
            _compute_token_losses(
                block, leave_one_out_counts, size, prior, models.symbols
            )
        )
    target_loss, background_loss = (
        np.add.reduceat(losses, block.bounds[:-1], axis=1) / block.lengths
    )
    token_scores = [None] * len(documents)
    if per_token:
        token_scores = np.split(
            (losses[0] - losses[1]).astype(np.float32), block.bounds[1:-1]
        )
    scores = target_loss, background_loss, target_loss - background_loss
    return documents.field("doc_id"), block.lengths, *scores, token_scores


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    smoothing: float = 1_000.0,
    per_token: bool = False,
) -> DataFrame:
    """Score each row of `docs` by cross-entropy difference. Lower means closer to the target.

    `target` lists the in-domain `doc_id`s; all documents form the background. The result has
    `doc_id`, `n_tokens`, `target_loss` and `background_loss` in bits per token, and their
    difference, `score`. With `per_token`, `token_scores` holds the difference for every token.

    Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
    Both models use the same vocabulary, `order` and `smoothing`, and background counts are scaled
    to the target's size. Scoring is leave-one-out: a document's own counts are excluded. The
    vocabulary contains every word that occurs at least twice; the rest map to one unknown token.

    Null and empty texts contain only the end token, and long texts are never truncated. Duplicate
    target ids are allowed; with no targets, the target model is uniform. Duplicate rows are counted
    and scored separately, and rows with a null id are never targets. Other columns are ignored, and
    empty input produces empty output.
    """
    if not 1 <= order <= MAX_ORDER or smoothing <= 0:
        raise ValueError(
            f"The order must be 1 to {MAX_ORDER}, and the smoothing positive."
        )
    spark = docs.sparkSession
    frequent, rare_vocab = _build_vocabulary(docs.select(utf8_bytes("text")))
    encoded = map_batches(
        docs.select(F.col("doc_id").cast("long"), utf8_bytes("text")),
        partial(_encode_block, frequent=spark.sparkContext.broadcast(frequent)),
        "documents array<struct<doc_id: long, length: long, tokens: binary>>, "
        "rare_words array<binary>, tokens long",
    )
    indexed_blocks = encoded.withColumn("block", F.monotonically_increasing_id())
    token_sum = F.sum("tokens")
    blocks, metrics = materialize_with_metrics(
        indexed_blocks, tokens=F.zeroifnull(token_sum)
    )
    target_positions = materialize_and_cleanup(_get_target_positions(blocks, target))
    token_counts = (
        target_positions.agg(F.zeroifnull(token_sum)).first()[0],
        metrics["tokens"],
    )
    n_shards = max(
        shuffle_partitions(spark), math.ceil(metrics["tokens"] / TOKENS_PER_SHARD)
    )
    first_rare = FIRST_WORD + len(frequent)
    models = _SharedModelParams(
        order,
        smoothing,
        first_rare - 1 + rare_vocab.count(),
        first_rare,
        n_shards,
        token_counts,
    )

    array_columns = (
        F.coalesce(name, F.array()).alias(name) for name in ("targets", "rare_ids")
    )
    blocks = (
        blocks.join(target_positions, "block", "left")
        .join(
            materialize_and_cleanup(_lookup_rare_word_ids(blocks, rare_vocab)),
            "block",
            "left",
        )
        .select("block", "documents", *array_columns)
    )
    requests = map_batches(
        blocks,
        partial(_build_shard_requests, models=models),
        "shard int, block long, entries binary",
    )
    schema = arrow_schema(_SCORES_SCHEMA)

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        return _aggregate_shard_counts(shard_requests, order)

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(
                _score_block(block, block_responses, models, per_token), schema
            )
        )

    responses = requests.groupBy("shard").applyInArrow(
        aggregate_shard, "shard int, block long, totals binary"
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
    return scores if per_token else scores.drop("token_scores")
