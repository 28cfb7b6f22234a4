"""Distributed connected components by iterative graph contraction.

In each iteration, every task contracts its edges into star graphs. Each node is assigned its
lowest-ranked root across tasks, and its other roots are linked to that one for the next iteration.
Roots are ranked by hash, so even a long chain shrinks by a constant fraction per iteration. Edges
and components are never collected, hot keys are salted, and every iteration is checkpointed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.functions.sql_text import named_columns
from loanloom.llm.batches import map_batches
from loanloom.llm.corpus import checkpoint
from loanloom.operators.skew import HotKeys

STAR_SCHEMA = "node long, root long, rank long"
LINKS_IN_MEMORY = 500_000

_RANK_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def compute_component_min(
    nodes: DataFrame, edges: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return each connected node's key and its component's minimum ``value_col`` as ``smallest``.

    ``nodes`` has one row per 64-bit key in ``key_col``, and the first two columns of ``edges`` are
    node keys. Both inputs should be checkpointed. The result is checkpointed too.
    """
    labels = components(edges).withColumnRenamed("node", key_col)
    labelled = checkpoint(nodes.select(key_col, value_col).join(labels, key_col))
    component_mins = labelled.groupBy("component").agg(
        *named_columns(smallest=f"min({value_col})")
    )
    joined = HotKeys.find(labelled, "component").join(
        labelled, component_mins, spread_by=[key_col]
    )
    return checkpoint(joined.select(key_col, "smallest"))


def components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, the id of one member node."""
    edges = input_edges.select(*input_edges.columns[:2]).toDF("a", "b")
    levels = []
    while True:
        # A node has one row per edge batch it appears in, so the window partitions are small.
        assignments = checkpoint(
            map_batches(edges, _build_star_edges_from_batches, STAR_SCHEMA).selectExpr(
                "node",
                "root",
                "min_by(root, rank) OVER (PARTITION BY node) AS component",
            )
        )
        levels.append(assignments.select("node", "component").distinct())
        edges = assignments.filter("root != component").selectExpr(
            "component AS a", "root AS b"
        )
        if not (n_edges := edges.count()):
            break
        # Coalesce as the graph shrinks, so each task can still contract much of it locally.
        edges = edges.coalesce(math.ceil(n_edges / LINKS_IN_MEMORY))

    labels = levels.pop()
    for level in map(checkpoint, reversed(levels)):
        final_labels = labels.toDF("component", "final")
        joined = HotKeys.find(level, "component").join(
            level, final_labels, "left", spread_by=["node"]
        )
        labels = checkpoint(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def build_star_edges(
    edges: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Yield ``STAR_SCHEMA`` batches that preserve connectivity, each with one row per node."""
    buffer, n_buffered = [], 0
    for endpoints in edges:
        buffer.append(np.stack(endpoints))
        n_buffered += len(endpoints[0])
        if n_buffered >= LINKS_IN_MEMORY:
            yield _contract_edges(np.concatenate(buffer, axis=1))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _contract_edges(np.concatenate(buffer, axis=1))


def _build_star_edges_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return build_star_edges(
        (batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches
    )


def _contract_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    """Run vectorized union-find: attach higher-ranked roots to lower ones, then compress paths."""
    hashes = endpoints.ravel() * _RANK_HASH_MULTIPLIER
    ranks, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints.ravel()[first_indices]
    parent = np.arange(len(ranks))
    a, b = inverse.reshape(2, -1)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
    return pa.record_batch(
        {"node": nodes, "root": nodes[parent], "rank": ranks[parent]}
    )
