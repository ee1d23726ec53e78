"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.toolkit.joins import join_aggregate, join_lookup
from quartier.toolkit.scratch import materialize

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_CHUNK = 4_000_000


def _make_local_component_merger(
    seed: int, chunk_edges: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that runs union-find on each chunk of edges and maps its nodes to their roots.

    The functions are nested so that they are serialized by value and executors do not need this package installed.
    """

    def find_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(batches)
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        # Choose roots by a bijective hash of the node IDs. With raw IDs, a sequentially
        # numbered chain would shrink by only one node per iteration.
        hashes = (endpoints.view(np.uint64) + np.uint64(seed)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        _, first_indices, ranks = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        parent = np.arange(len(nodes))
        left, right = np.split(ranks, 2)
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            left, right = parent[left], parent[right]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            n_edges += batch.num_rows
            if n_edges >= chunk_edges:
                yield find_roots(chunk)
                chunk, n_edges = [], 0
        if n_edges:
            yield find_roots(chunk)

    return process_partition


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` with its ``component``. The edge columns ``a`` and ``b`` must be non-null bigints.

    In each iteration, every task contracts its local subgraph. A node assigned different roots by different tasks
    adds edges between those roots, forming the smaller graph for the next iteration. Each iteration removes a
    constant fraction of the nodes, so the iteration count is logarithmic in graph size, regardless of diameter.
    The edges of a high-degree node are split across tasks, and a node has at most one root per chunk.
    """
    levels = []
    for seed in count(1):
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
            "rebalance", "a"
        )
        # Sort so that a task retried after executor loss produces the same chunks.
        sorted_edges = symmetric_edges.sortWithinPartitions("a", "b")
        local_roots = sorted_edges.mapInArrow(
            _make_local_component_merger(seed, chunk_edges), "node bigint, root bigint"
        )
        roots = materialize(
            local_roots.groupBy("node").agg(F.collect_set("root").alias("roots")),
            "components",
        )
        levels.append(roots.selectExpr("node", "array_min(roots) AS component"))
        multi_root_nodes = roots.where("size(roots) > 1")
        if multi_root_nodes.isEmpty():
            break
        edges = (
            multi_root_nodes.selectExpr("array_min(roots) AS a", "explode(roots) AS b")
            .where("a != b")
            .distinct()
        )

    labels = levels.pop()
    while levels:
        merged = join_lookup(
            levels.pop(), labels.toDF("component", "merged_into"), "component"
        )
        labels = merged.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def connected_components_with_size(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node ID (``lowest``) and ``size``."""
    labels = connected_components(edges)
    components = labels.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return join_aggregate(labels, components, "component").select(
        "node", "lowest", "size"
    )
