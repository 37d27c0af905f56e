"""Near-duplicate document detection with SimHash.

Only distinct fingerprints are searched, so exact duplicates add no comparisons. Fingerprints are
bucketed so that any pair within the Hamming radius shares a bucket, and each bucket is compared in
bit-sliced form. Each task emits a spanning forest rather than its full edge list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coursemart.llm.arrays import lengths_to_offsets
from coursemart.llm.bit_slices import (
    BITS,
    unpack_bits,
    find_pairs_within_radius,
    pack_bits,
)
from coursemart.llm.components import connected_components, merge_sets
from coursemart.llm.frames import document_key, materialize_and_cleanup
from coursemart.llm.tasks import (
    Columns,
    as_bytes,
    map_batches,
    make_struct_udf,
    utf8_bytes,
)
from coursemart.operators.frames import unique_column_name
from coursemart.operators.joins import salted_lookup

SEED = 42

# Larger buckets are split into slices of about this size; each pair of slices is a comparison tile.
SLICE_SIZE = 2_048


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of `text`: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count each time.
    A text shorter than a shingle is treated as one shingle; a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = unpack_bits(hashes).sum(axis=0, dtype=np.int32)
    return int(pack_bits(bit_counts > len(hashes) // 2)[0])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    fingerprints = [fingerprint(text, shingle_words) for text in as_bytes(texts)]
    return [np.array(fingerprints, np.uint64).view(np.int64)]


def bucket_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `max_distance` match on at least one.

    The bits are split into `max_distance + key_blocks` blocks, so at least `key_blocks` must match.
    """
    n_blocks = max_distance + key_blocks
    if max_distance < 0 or key_blocks < 1 or n_blocks > BITS:
        raise ValueError(
            "The distance and at least one key block must fit into 64 bits."
        )
    bit_to_block = np.arange(BITS) * n_blocks // BITS
    masks = [
        np.isin(bit_to_block, blocks)
        for blocks in combinations(range(n_blocks), key_blocks)
    ]
    return pack_bits(np.array(masks)).view(np.int64).tolist()


def _build_comparison_tiles(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Group fingerprints into tiles of `members` to compare.

    The first `split` members are compared with the rest. If `split` is zero, all pairs are compared.
    """
    value = F.col("fingerprint")
    buckets = F.array(
        *(F.xxhash64(F.lit(mask), value.bitwiseAND(mask)) for mask in masks)
    )
    bucketed = fingerprints.select(value, F.explode(buckets).alias("bucket"))
    candidate_buckets = bucketed.groupBy("bucket").count().filter("count > 1")
    slice_counts = materialize_and_cleanup(
        candidate_buckets.select(
            "bucket", F.ceil(F.col("count") / SLICE_SIZE).alias("slices")
        )
    )
    replicated = salted_lookup(bucketed, slice_counts, "bucket", value).select(
        "bucket",
        value,
        F.pmod(F.hash(value), "slices").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"),
    )
    is_left = F.col("own") < F.col("other")
    members = F.concat(
        *(F.collect_list(F.when(side, value)) for side in (is_left, ~is_left))
    )
    tiles = replicated.groupBy(
        "bucket", F.least("own", "other"), F.greatest("own", "other")
    )
    return tiles.agg(members.alias("members"), F.count_if(is_left).alias("split"))


def _find_spanning_edges(
    members: pa.Array, split: pa.Array, radius: int
) -> Iterator[Columns]:
    values = members.flatten().to_numpy()
    sizes = members.value_lengths().to_numpy()
    offsets = lengths_to_offsets(sizes)
    tile_ids = np.repeat(np.arange(len(sizes)), sizes)
    indices = np.arange(len(values))
    split = split.to_numpy()[tile_ids]
    starts = np.where(split > 0, offsets[tile_ids] + split, indices + 1)
    ends = np.where(indices < starts, offsets[tile_ids + 1], 0)
    nodes, node_indices = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in find_pairs_within_radius(
        values.view(np.uint64), starts, ends, radius
    ):
        merge_sets(roots, node_indices[left], node_indices[right])
    is_non_root = nodes[roots] != nodes
    yield nodes[is_non_root], nodes[roots[is_non_root]]


def cluster_fingerprints(
    df: DataFrame, max_distance: int = 3, key_blocks: int = 2
) -> DataFrame:
    """Add `root`, the minimum value in the connected component of each row's long `fingerprint`.

    `key_blocks` affects performance only. At distance 3, a value of 2 gives each fingerprint 10
    buckets with 25-bit keys; 3 gives 20 with 31-bit keys, which pays off from about 100 billion
    documents.
    """
    fingerprints = materialize_and_cleanup(df.select("fingerprint").distinct())
    tiles = _build_comparison_tiles(
        fingerprints, bucket_masks(max_distance, key_blocks)
    ).select("members", "split")
    edges = map_batches(
        tiles, partial(_find_spanning_edges, radius=max_distance), "a long, b long"
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    joined = salted_lookup(df, roots, "fingerprint", F.struct(*df.columns), "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, key_blocks: int
) -> DataFrame:
    fingerprint_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    result = make_struct_udf(docs.sparkSession, fingerprint_batch, "fingerprint long")(
        utf8_bytes("text")
    )
    fingerprints = materialize_and_cleanup(
        docs.select(document_key(), result["fingerprint"].alias("fingerprint"))
    )
    return materialize_and_cleanup(
        cluster_fingerprints(fingerprints, max_distance, key_blocks)
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, key_blocks: int = 2
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for each row of `docs`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the minimum id in the connected component. No edge is missed, regardless of
    group size.

    Null, empty and blank texts have fingerprint zero and are clustered like any other. Long texts
    are not truncated. Duplicate rows are preserved. A row with a null id can connect other rows,
    but `component_id` is null only if every id in the component is null. Other columns are ignored.
    Empty input returns no rows.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance, key_blocks)
    members = clustered.select("document.doc_id", "fingerprint", "root")
    component_stats = members.groupBy("root").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("size")
    )
    duplicate_groups = materialize_and_cleanup(
        component_stats.filter("size > 1").drop("size")
    )
    return salted_lookup(members, duplicate_groups, "root", "doc_id", "left").select(
        "doc_id", "fingerprint", F.coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, key_blocks: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    Selects the row with the smallest id, nulls last. Ties are broken by a hash of the row.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance, key_blocks)
    key_col = unique_column_name("document", docs)
    rank_col = unique_column_name("place", docs)
    min_key = F.min(F.struct(F.col("document.doc_id").isNull(), "document"))["document"]
    canonical_keys = (
        clustered.groupBy("root").agg(min_key.alias(key_col)).select(key_col)
    )
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    return (
        docs.withColumns(
            {
                key_col: document_key(),
                rank_col: F.xxhash64(F.struct("*").cast("string")),
            }
        )
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )
