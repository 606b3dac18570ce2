"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation and a join, so a high-degree node's edges are never
collected in one task. The steps preserve connectivity, never increase the edge count, and converge
to one star per component in a logarithmic number of iterations. Each task first contracts its own
edges into stars, one bounded block at a time, which leaves little work for the distributed steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.llm.corpus import Materialiser, join_aggregate

EDGE_SCHEMA = "high bigint, low bigint"
BLOCK_LINKS = 1 << 20


def connected_components(edges: DataFrame, checkpoint: Materialiser) -> DataFrame:
    """Map nodes to their component's minimum, given ``(high, low)`` edges with ``high > low``.

    Every node with an edge appears once as ``high``, except the minimum node of each component.
    """
    edges = checkpoint(edges.select("high", "low"))
    num_blocks = max(math.ceil(edges.count() / BLOCK_LINKS), 1)
    edges = checkpoint(
        edges.coalesce(num_blocks).mapInArrow(_contract_blocks, EDGE_SCHEMA)
    )
    while not _has_converged(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, num_edges = [], 0
    for batch in batches:
        block.append(batch)
        num_edges += len(batch)
        if num_edges >= BLOCK_LINKS:
            yield _contract(block)
            block, num_edges = [], 0
    if block:
        yield _contract(block)


def _contract(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Contract a block of edges into stars using vectorised union-find with path compression."""
    endpoints = np.concatenate(
        [[batch["high"], batch["low"]] for batch in block], axis=1
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    node_indices = node_indices.reshape(endpoints.shape)
    while not np.array_equal(*(endpoint_roots := roots[node_indices])):
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[roots[is_non_root]]}
    )


def _find_min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(name)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_aggregate(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = join_aggregate(edges, _find_min_neighbours(edges, "high"), "high")
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_inner = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )
