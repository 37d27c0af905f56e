"""Remove passages duplicated from an earlier document, using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by a common offset smaller than the period. Short anchors are hashed only at those
positions. Two copies of a window therefore contain an anchor at the same offset, so full windows
are hashed and compared only around anchors shared by multiple documents.

Each batch is pre-aggregated to avoid skew. A passage that occurs a million times, in one text or
in many, shuffles just one row per batch to its key. Its other occurrences are either packed into
that row, or are resolved within the batch and salted to spread them across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemart.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, find_true_runs
from coursemart.llm.frames import (
    join_document_results,
    materialize_and_cleanup,
    text_version_hash,
    expand_struct,
)
from coursemart.llm.tasks import (
    Columns,
    as_bytes,
    map_batches,
    make_struct_udf,
    utf8_bytes,
)
from coursemart.llm.words import TokenizedTexts

# Perfect difference sets, keyed by period. These are the smallest possible difference covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_REMOVAL_SCHEMA = "text binary, n_words long, n_removed long, removed_spans array<struct<start:int, end:int>>"


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor positions and length that guarantee an anchor in every match of `window` words."""

    window: int

    @property
    def period(self) -> int:
        return max(
            period for period in DIFFERENCE_COVERS if 2 * period <= self.window + 1
        )

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1

    def starts(self, words: TokenizedTexts) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        anchor_fits = words.remaining >= self.anchor
        return np.flatnonzero(in_cover[words.position % self.period] & anchor_fits)


def _distinct_row_indices(ids: pa.Array, texts: pa.Array) -> np.ndarray:
    index_by_row = {
        row: i for i, row in enumerate(zip(ids.to_numpy(), as_bytes(texts)))
    }
    return np.fromiter(index_by_row.values(), np.int64)


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    group_mins = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def _is_first_in_group(group_ids: np.ndarray) -> np.ndarray:
    """Flag the first element of each group. Group ids must be assigned in order of appearance."""
    return np.diff(np.maximum.accumulate(group_ids), prepend=-1) > 0


def _group_positions_by_label(
    labels: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return each label's first index and the positions of its other occurrences (null if none)."""
    group_ids, unique_labels = pd.factorize(labels)
    is_first = _is_first_in_group(group_ids)
    counts = np.bincount(group_ids[~is_first], minlength=len(unique_labels))
    other_positions = positions[~is_first][
        np.argsort(group_ids[~is_first], kind="stable")
    ]
    position_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(counts), other_positions, mask=pa.array(counts == 0)
    )
    return np.flatnonzero(is_first), position_lists


def _salt_hashes(
    hashes: np.ndarray, salt_mask: np.ndarray, ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Build shuffle keys, uniquely salting the rows in `salt_mask`, which need no co-location."""
    salts = (
        ids.view(np.uint64) * GOLDEN_RATIO_64 + positions.view(np.uint64) + 1
    ) * GOLDEN_RATIO_64
    return (hashes + salts * salt_mask).view(np.int64)


def anchor_rows(
    ids: pa.Array, texts: pa.Array, anchoring: AnchorScheme
) -> Iterator[Columns]:
    """Yield each anchor's key, document id and position, and whether it repeats in the batch."""
    row_indices = _distinct_row_indices(ids, texts)
    words = TokenizedTexts.of(as_bytes(texts)[row_indices])
    starts = anchoring.starts(words)
    hashes = words.window_hashes(starts, anchoring.anchor)
    ids = ids.to_numpy()[row_indices][words.text[starts]]
    positions = words.position[starts]
    group_ids, _ = pd.factorize(hashes)
    keys = _salt_hashes(hashes, ~_is_first_in_group(group_ids), ids, positions)
    yield keys, ids, positions, np.bincount(group_ids)[group_ids] > 1


def window_rows(
    ids: pa.Array,
    versions: pa.Array,
    texts: pa.Array,
    anchors: pa.Array,
    anchoring: AnchorScheme,
) -> Iterator[Columns]:
    """Yield a row per distinct window around `anchors`, for its earliest document in the batch.

    Windows that also occur under a smaller id in the batch are known duplicates and are packed into
    a single row per text.
    """
    row_indices = _distinct_row_indices(ids, texts)
    words = TokenizedTexts.of(as_bytes(texts)[row_indices])
    anchors = anchors.take(row_indices)
    text_indices = anchors.value_parent_indices().to_numpy()
    anchor_starts = words.bounds[text_indices] + anchors.flatten().to_numpy()
    anchor_starts = anchor_starts[anchor_starts < words.bounds[text_indices + 1]]
    is_candidate = np.zeros(len(words.text), bool)
    for shift in range(anchoring.period):
        is_candidate[anchor_starts[words.position[anchor_starts] >= shift] - shift] = (
            True
        )
    starts = np.flatnonzero(is_candidate & (words.remaining >= anchoring.window))
    high, low = (words.window_hashes(starts, anchoring.window, half) for half in (0, 1))
    ids, versions = (
        column.to_numpy()[row_indices][words.text[starts]] for column in (ids, versions)
    )
    group_ids, _ = pd.factorize(
        pd.factorize(high)[0] * len(starts) + pd.factorize(low)[0]
    )
    is_duplicate = ids > _min_per_group(group_ids, ids)
    positions = words.position[starts]
    keys = _salt_hashes(high, is_duplicate, ids, positions), low.view(np.int64)
    output_indices, other_positions = _group_positions_by_label(
        np.where(is_duplicate, -1, group_ids) * len(row_indices) + words.text[starts],
        positions,
    )
    yield *(
        column[output_indices]
        for column in (*keys, ids, versions, positions, is_duplicate)
    ), other_positions


def _find_shared_anchors(docs: DataFrame, anchoring: AnchorScheme) -> DataFrame:
    """Return, per `doc_id`, the positions of `anchors` that may also occur in another document."""
    anchors = map_batches(
        docs.select("doc_id", utf8_bytes("text")),
        partial(anchor_rows, anchoring=anchoring),
        "anchor long, doc_id long, position int, shared boolean",
    )
    by_anchor = Window.partitionBy("anchor")
    is_shared = F.col("shared") | (
        F.min("doc_id").over(by_anchor) < F.max("doc_id").over(by_anchor)
    )
    shared_anchors = anchors.withColumn("shared", is_shared).where("shared")
    return shared_anchors.groupBy("doc_id").agg(
        F.collect_set("position").alias("anchors")
    )


def find_repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Return, per `document`, the `starts` of windows that also occur under a smaller id.

    Windows are compared by 128-bit hashes. Documents without such windows are omitted.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    anchoring = AnchorScheme(window)
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    candidates = docs.join(
        materialize_and_cleanup(_find_shared_anchors(docs, anchoring)), "doc_id"
    )
    windows = map_batches(
        candidates.select("doc_id", text_version_hash(), utf8_bytes("text"), "anchors"),
        partial(window_rows, anchoring=anchoring),
        "high long, low long, doc_id long, version long, position int, later boolean, "
        "others array<int>",
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
    positions = F.concat(F.array("position"), F.coalesce("others", F.array()))
    return (
        windows.withColumn("later", F.col("later") | (F.col("doc_id") > min_doc_id))
        .where("later")
        .select("doc_id", "version", F.explode(positions).alias("position"))
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_set("position")).alias("starts"))
        .select(F.struct("doc_id", "version").alias("document"), "starts")
    )


def _remove_windows(text: bytes, starts: np.ndarray | None, window: int) -> tuple:
    word_starts, word_ends = find_true_runs(
        _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]
    )
    if starts is None:
        return text, len(word_starts), 0, []
    is_removed = np.zeros(len(word_starts), bool)
    for offset in range(window):
        is_removed[starts + offset] = True
    retained_starts, retained_ends = find_true_runs(~is_removed)
    parts, gap_start = [], 0
    for start, end in zip(word_starts[retained_starts], word_ends[retained_ends - 1]):
        parts += b"\n" if b"\n" in text[gap_start:start] else b" ", text[start:end]
        gap_start = end
    return (
        b"".join(parts[1:]),
        len(is_removed),
        is_removed.sum(),
        list(zip(*find_true_runs(is_removed))),
    )


def _remove_windows_batch(texts: pa.Array, starts: pa.Array, window: int) -> Columns:
    pairs = zip(as_bytes(texts), starts.to_numpy(zero_copy_only=False))
    return list(
        zip(
            *(
                _remove_windows(text, window_starts, window)
                for text, window_starts in pairs
            )
        )
    )


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and matched exactly against the original input. `text` keeps
    its layout, and each gap becomes a space, or a newline if it contained one. Adds `n_words`,
    `n_removed` and `removed_spans` (zero-based word positions, end exclusive).

    Null and empty texts, and texts shorter than a window, are unchanged. Long texts are not
    truncated. Duplicates within a document or between rows with the same id are preserved, since
    neither has a smaller id. Rows with a null id are excluded from matching. Other columns pass
    through unless they collide with an output column. Empty input returns no rows.
    """
    joined, result_col = join_document_results(
        docs, materialize_and_cleanup(find_repeated_windows(docs, window))
    )
    remove_windows_udf = make_struct_udf(
        docs.sparkSession,
        partial(_remove_windows_batch, window=window),
        _REMOVAL_SCHEMA,
    )
    cleaned = remove_windows_udf(utf8_bytes("text"), F.col(result_col)["starts"])
    text = F.when(F.col("text").isNotNull(), cleaned["text"].cast("string"))
    return expand_struct(joined, cleaned.withField("text", text)).drop(result_col)
