"""In-memory and distributed connected components."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemart.llm.frames import materialize_and_cleanup, materialize_with_metrics
from coursemart.operators.joins import salted_lookup


def merge_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. `roots` maps each index to its set's smallest index."""
    while len(left):
        left, right = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
        unmerged = roots[left] != roots[right]
        left, right = left[unmerged], right[unmerged]


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to `root`, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star. Neither step adds edges, and the iteration count is logarithmic in the longest path.
    Neighbours are only processed by aggregations and salted joins, so components can be any size.
    """
    node = F.col("node")
    neighbour = F.col("other")
    root = F.col("root")
    for large_star in itertools.cycle([True, False]):
        ordered = pairs.select(
            F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
        )
        edges = materialize_and_cleanup(ordered.filter("low < high").distinct())
        forward_edges = edges.select("low", "high").toDF("node", "other")
        reverse_edges = edges.select("high", "low").toDF("node", "other")
        nodes, metrics = materialize_with_metrics(
            forward_edges.union(reverse_edges)
            .groupBy(node)
            .agg(
                F.least(node, F.min(neighbour)).alias("root"),
                F.count("*").alias("degree"),
            ),
            inner_nodes=F.count_if((root < node) & (F.col("degree") > 1)),
        )
        roots = nodes.select(node, root)
        if not metrics["inner_nodes"]:
            return roots
        joined = salted_lookup(
            forward_edges if large_star else reverse_edges, roots, "node", neighbour
        )
        pairs = joined.select(
            F.when(neighbour == root, node).otherwise(neighbour), root
        ).toDF("a", "b")
