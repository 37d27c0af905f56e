"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from coursemart.llm import simhash
from coursemart.llm.bit_slices import find_pairs_within_radius
from coursemart.llm.components import connected_components
from coursemart.operators.frames import literal_frame
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    random_text,
    with_edge_case_rows,
)
from tests.support import rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(flag << bit for bit, flag in enumerate(bits[:63])) - (bits[63] << 63)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_cluster_roots(fingerprints: set[int], radius: int = 3) -> dict[int, int]:
    roots = {}
    for root in sorted(fingerprints):
        queue = [] if root in roots else [root]
        roots.setdefault(root, root)
        for current in queue:
            neighbours = [
                x
                for x in fingerprints
                if x not in roots and distance(x, current) <= radius
            ]
            roots |= dict.fromkeys(neighbours, root)
            queue += neighbours
    return roots


def make_fingerprint_cluster(seed: int, size: int, max_flips: int) -> list[int]:
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    flipped_bits = (
        rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(size)
    )
    return [centre ^ sum(1 << bit for bit in bits) for bits in flipped_bits]


@pytest.fixture(scope="module")
def corpus():
    words = random_text(1, 900).split()
    variants = [
        " ".join([*words[:n], "EDITED", *words[n + 1 :]]) for n in range(0, 900, 40)
    ]
    texts = [
        *variants,
        variants[0].upper(),
        *(random_text(n, 40) for n in range(2, 9)),
        random_text(9, 30_000),
    ]
    return with_edge_case_rows(
        [*enumerate(texts, -3), (99, "two words"), (98, "Two\n words")]
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 64])
def test_pairs_within_radius_match_brute_force(radius):
    fingerprints = make_fingerprint_cluster(1, 150, 4) + make_fingerprint_cluster(
        2, 150, 6
    )
    rng = np.random.default_rng(radius)
    starts, ends = rng.integers(0, 301, (2, 300))
    batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), starts, ends, radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i in range(300)
        for j in range(starts[i], ends[i])
        if distance(fingerprints[i], fingerprints[j]) <= radius
    ]


@pytest.mark.parametrize("key_blocks", [1, 2, 3])
def test_fingerprints_within_radius_share_a_bucket(key_blocks):
    masks = simhash.bucket_masks(3, key_blocks)
    rng = random.Random(3)
    for _ in range(2_000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & diff_bits == 0 for mask in masks)


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(-20, 20), 14)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 400)),
        (77, 77),
        (500, 100),
    ]
    components_df = connected_components(literal_frame(spark, edges, "a long, b long"))
    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys(
        [500, *range(100, 400)], 100
    )
    assert dict(rows(components_df)) == expected


def test_tiling_skewed_buckets_preserves_clusters(spark, at_scale, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE_SIZE", 40)
    fingerprints = {
        value - 2**63
        for value in make_fingerprint_cluster(5, 500, 5)
        + make_fingerprint_cluster(6, 60, 3)
    }
    clusters_df = simhash.cluster_fingerprints(
        literal_frame(spark, zip(fingerprints), "fingerprint long")
    )
    assert dict(rows(clusters_df, "fingerprint", "root")) == reference_cluster_roots(
        fingerprints
    )


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in corpus
    ]
    roots = reference_cluster_roots({fp for _, fp in doc_fingerprints})
    group_ids = {
        roots[fp]: doc_id
        for doc_id, fp in sorted(
            (x for x in doc_fingerprints if x[0] is not None), reverse=True
        )
    }
    assert len(roots) > len(group_ids) + 3
    actual = rows(simhash.find_near_duplicate_groups(documents(spark, corpus)))
    assert Counter(actual) == Counter(
        (doc_id, fp, group_ids[roots[fp]]) for doc_id, fp in doc_fingerprints
    )


def test_deduplication_keeps_one_row_per_group(spark, at_scale):
    shared_text = random_text(1, 40)
    null_id_text = random_text(2, 40)
    duplicate_text = random_text(3, 40)
    input_rows = [
        (7, shared_text),
        (5, shared_text),
        (None, shared_text),
        (None, null_id_text),
        (None, null_id_text),
        (9, duplicate_text),
    ]
    docs_df = documents(spark, [*input_rows, (9, duplicate_text), (12, ""), (11, None)])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = Counter(
        (row["doc_id"], row["text"])
        for row in collect_and_check_passthrough(deduplicated_df)
    )
    assert actual == Counter(
        [(5, shared_text), (None, null_id_text), (9, duplicate_text), (11, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert not simhash.find_near_duplicate_groups(documents(spark, [])).collect()
