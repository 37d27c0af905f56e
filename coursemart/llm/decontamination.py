"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer et al., 2003) selects the minimum k-gram hash in every span of `stretch` words.
The selection depends only on the span, so a document and a benchmark item that share a span select
the same fingerprint. Both sides are joined on fingerprint, and each match is expanded to the full
windows around it, which are then compared exactly.

Thousands of items may share a passage, such as the instructions of a test. To avoid join fan-out,
each matching window joins to a single row that identifies the set of items containing it, and only
a document's distinct sets are expanded to item ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.llm.frames import (
    DOCUMENT_KEY_SCHEMA,
    document_key,
    join_document_results,
    materialize_and_cleanup,
    materialize_with_metrics,
)
from coursemart.llm.tasks import (
    Columns,
    as_bytes,
    map_batches,
    make_struct_udf,
    utf8_bytes,
)
from coursemart.llm.words import TokenizedTexts
from coursemart.operators.joins import salted_lookup

# Words are runs of ASCII letters, digits and non-ASCII bytes; A-Z are lowercased.
_NORMALIZE_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)
).lower()
# Maps word bytes to "x" and all other bytes to a space.
_WORD_MASK_TABLE = bytes(b if b == 32 else ord("x") for b in _NORMALIZE_TABLE)

# Benchmark fingerprints are broadcast as a fixed-size bitmap of 2^26 bits (8 MB). A denser bitmap
# passes more false positives to the join, but never changes the result.
PREFILTER_BITS = 26


def _kgram_size(stretch: int) -> int:
    return (2 * stretch + 2) // 3


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the leftmost minimum hash in each sliding window of size `width`.

    One vectorized pass per offset is faster than `argmin`, which scans each short window separately.
    """
    first_column, *other_columns = sliding_window_view(hashes, width).T
    min_hashes = first_column.copy()
    offsets = np.zeros(len(first_column), np.int32)
    for offset, column in enumerate(other_columns, 1):
        np.maximum(offsets, (column < min_hashes) * np.int32(offset), out=offsets)
        np.minimum(min_hashes, column, out=min_hashes)
    return offsets


def winnow(words: TokenizedTexts, stretch: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and hash of the leftmost minimum k-gram in each span of `stretch` words."""
    kgram_size = _kgram_size(stretch)
    span_starts = np.flatnonzero(words.remaining >= stretch)
    if not len(span_starts):
        return span_starts, np.zeros(0, np.uint64)
    hashes = words.window_hashes(slice(len(words.text) - kgram_size + 1), kgram_size)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[
        span_starts + _sliding_argmin(hashes, stretch - kgram_size + 1)[span_starts]
    ] = True
    starts = np.flatnonzero(is_selected)
    return starts, hashes[starts] + np.uint64(stretch)


def _normalize_texts(texts: pa.Array) -> Columns:
    return [
        [
            b" ".join(text.translate(_NORMALIZE_TABLE).split())
            for text in as_bytes(texts)
        ]
    ]


def _count_words(texts: pa.Array) -> Columns:
    """Count word starts directly, since `regexp_count` would allocate a string per match."""
    return [
        [
            (b" " + text).translate(_WORD_MASK_TABLE).count(b" x")
            for text in as_bytes(texts)
        ]
    ]


def _fingerprint_items(
    texts: pa.Array, stretches: pa.Array, lengths: pa.Array
) -> Iterator[Columns]:
    for stretch in stretches.unique().to_pylist():
        mask = stretches.to_numpy() == stretch
        words = TokenizedTexts.of(as_bytes(texts)[mask])
        starts, hashes = winnow(words, stretch)
        yield hashes.view(np.int64), lengths.to_numpy()[mask][words.text[starts]]


def _fingerprint_documents(
    keys: pa.Array, texts: pa.Array, sieve: Broadcast, stretches: list[int], window: int
) -> Iterator[Columns]:
    """Yield fingerprints that pass the bitmap prefilter, with context for any enclosing window."""
    normalized_texts = [text.translate(_NORMALIZE_TABLE) for text in as_bytes(texts)]
    words = TokenizedTexts.of(normalized_texts)
    for stretch in stretches:
        starts, hashes = winnow(words, stretch)
        slots = hashes >> 64 - PREFILTER_BITS
        is_candidate = sieve.value[slots >> 6] >> (slots & 63) & 1 == 1
        doc_indices, positions = (
            words.text[starts[is_candidate]],
            words.position[starts[is_candidate]],
        )
        max_window = min(window, 2 * stretch - 1)
        context_starts = np.maximum(positions + _kgram_size(stretch) - max_window, 0)
        words_by_doc = {
            doc_idx: normalized_texts[doc_idx].split() for doc_idx in set(doc_indices)
        }
        spans = zip(doc_indices, context_starts, positions + max_window)
        contexts = [
            b" ".join(words_by_doc[doc_idx][start:end]) for doc_idx, start, end in spans
        ]
        yield keys.take(doc_indices), hashes[is_candidate].view(
            np.int64
        ), context_starts, contexts


def _prepare_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Normalize benchmark items and add their window `length` and winnowing span size, `stretch`.

    Short items round the span size down to a power of two, to limit winnowing passes per document.
    """
    normalized_text = make_struct_udf(
        benchmark.sparkSession, _normalize_texts, "text binary"
    )(utf8_bytes("text"))["text"]
    length = F.least(F.size(F.split("text", " ")), F.lit(window))
    stretch = F.lit(1)
    for size in [*(2**power for power in range(1, window.bit_length())), window]:
        stretch = F.when(length >= size, size).otherwise(stretch)
    items = benchmark.select(
        "item_id", normalized_text.cast("string").alias("text")
    ).filter("text != ''")
    return items.withColumns({"length": length, "stretch": stretch})


def _sieve(fingerprints: DataFrame) -> Broadcast:
    slots = fingerprints.select(
        F.shiftrightunsigned("fingerprint", 64 - PREFILTER_BITS).alias("slot")
    )
    bitmasks = slots.groupBy(F.shiftright("slot", 6)).agg(
        F.expr("bit_or(1L << int(slot & 63))")
    )
    indices, bits = (column.to_numpy() for column in bitmasks.toArrow().columns)
    bitmap = np.zeros(1 << PREFILTER_BITS - 6, np.uint64)
    bitmap[indices] = bits.view(np.uint64)
    return fingerprints.sparkSession.sparkContext.broadcast(bitmap)


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode `text` into one row per sliding `window` of `length` words, with its `offset`."""
    words, length = F.col("words"), F.col("length")
    return (
        df.withColumn("words", F.split(F.col("text").cast("string"), " "))
        .filter(F.size(words) >= length)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.size(words) - length)))
        .withColumn(
            "window", F.concat_ws(" ", F.slice(words, F.col("offset") + 1, length))
        )
    )


def _positions_to_spans(positions: Column) -> Column:
    next_positions = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, next_positions)
    ends = F.array_except(next_positions, positions)
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))


def _build_window_index(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Map each `window` to a 128-bit hash of its item set (`holders`), and each hash to its items."""
    window_items = materialize_and_cleanup(
        _explode_windows(items).select("window", "item_id").distinct()
    )
    hash_parts = (F.bit_xor(F.xxhash64(F.lit(seed), "item_id")) for seed in (0, 1))
    windows = materialize_and_cleanup(
        window_items.groupBy("window").agg(F.struct(*hash_parts).alias("holders"))
    )
    representative_windows = windows.groupBy("holders").agg(
        F.min("window").alias("window")
    )
    return windows, salted_lookup(
        window_items, representative_windows, "window", "item_id"
    ).drop("window")


def _find_candidate_windows(
    docs: DataFrame, items: DataFrame, stretches: list[int], window: int
) -> DataFrame:
    """Return (`document`, `start`, `length`, `window`) rows around each fingerprint match."""
    item_fingerprints = map_batches(
        items.select(utf8_bytes("text"), "stretch", "length"),
        _fingerprint_items,
        "fingerprint long, length int",
    )
    fingerprints = materialize_and_cleanup(item_fingerprints.distinct())
    fingerprint_batch = partial(
        _fingerprint_documents,
        sieve=_sieve(fingerprints),
        stretches=stretches,
        window=window,
    )
    candidates = map_batches(
        docs.select(document_key(), utf8_bytes("text")),
        fingerprint_batch,
        f"{DOCUMENT_KEY_SCHEMA}, fingerprint long, first int, text binary",
    )
    matches = salted_lookup(
        materialize_and_cleanup(candidates), fingerprints, "fingerprint", "document"
    )
    start = (F.col("first") + F.col("offset")).alias("start")
    return _explode_windows(matches).select("document", start, "length", "window")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return the matched word count (`hit`), `spans` and `items` for each matching `document`."""
    items, metrics = materialize_with_metrics(
        _prepare_benchmark_items(benchmark, window), used=F.collect_set("stretch")
    )
    windows, set_members = _build_window_index(items)
    candidate_windows = _find_candidate_windows(docs, items, metrics["used"], window)
    matched_ranges = F.transform(
        F.collect_set(F.struct("start", "length")),
        lambda hit: F.sequence(hit["start"], hit["start"] + hit["length"] - 1),
    )
    positions = F.sort_array(F.array_distinct(F.flatten(matched_ranges))).alias(
        "positions"
    )
    doc_matches = materialize_and_cleanup(
        salted_lookup(candidate_windows, windows, "window", "document")
        .groupBy("document")
        .agg(positions, F.collect_set("holders").alias("sets"))
        .withColumns(
            {
                "hit": F.size("positions"),
                "spans": _positions_to_spans(F.col("positions")),
            }
        )
        .drop("positions")
    )
    item_sets = doc_matches.select("document", F.explode("sets").alias("holders"))
    items_by_doc = salted_lookup(item_sets, set_members, "holders", "document").groupBy(
        "document"
    )
    matched_items = items_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    return doc_matches.drop("sets").join(matched_items, "document")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Annotate `docs` with the passages they share with `benchmark` (`item_id`, `text`).

    A window is `window` consecutive words of an item, or the whole item if it is shorter. A document
    word is a hit if it falls within a matching window, ignoring case (A-Z) and ASCII punctuation.
    Adds `n_words`, `n_hit`, `hit_spans` (zero-based word positions, end exclusive), sorted
    `item_ids`, and `contaminated`: true if hits exist and cover at least `min_percent` of the words.

    Null and empty texts on either side have no words, and long texts are not truncated. Duplicate
    rows get the same result, even with a null id. Item ids are deduplicated, and an item with a null
    id produces hits but is not listed. An empty benchmark matches nothing, and empty input returns
    no rows. Other columns pass through unless they share a name with an output column.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    word_count = make_struct_udf(docs.sparkSession, _count_words, "words long")(
        utf8_bytes("text")
    )["words"]
    docs_with_counts = docs.withColumn("n_words", F.coalesce(word_count, F.lit(0)))
    joined, result_col = join_document_results(
        docs_with_counts,
        materialize_and_cleanup(_find_benchmark_matches(docs, benchmark, window)),
    )
    n_hit = F.coalesce(F.col(result_col)["hit"], F.lit(0)).cast("long")
    output_columns = {
        "n_hit": n_hit,
        "hit_spans": F.coalesce(F.col(result_col)["spans"], F.array()),
        "item_ids": F.coalesce(F.col(result_col)["items"], F.array()),
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words")),
    }
    return joined.withColumns(output_columns).drop(result_col)
