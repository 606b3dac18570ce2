"""Verify candidates by aligning them in tiles, so that pairs are only generated inside a task.

The input assigns documents to buckets (the ``table`` column). Within a bucket, each *probe*
document is compared with the *reference* documents (``is_host``) of all other clusters
(``class_id``). Clusters that a tile has already merged are not compared again in that tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.llm.alignment import banded_distance
from gradelake.llm.corpus import join_aggregate
from gradelake.llm.packed_text import lengths_to_offsets, sum_runs

# A tile has about this many references and as many probes, regardless of the bucket size.
TILE_SIDE = 128


def verified_links(
    candidates: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(high, low)`` edges that connect all sufficiently similar probes and references.

    ``candidates`` has columns ``(table, doc_id, class_id, is_host)``, and ``shingles`` has
    ``(doc_id, shingles)``.
    """
    is_ref = F.col("is_host")
    grid_sizes = candidates.groupBy("table").agg(
        F.ceil(F.count_if(is_ref) / TILE_SIDE).alias("rows"),
        F.ceil(F.count_if(~is_ref) / TILE_SIDE).alias("columns"),
    )
    # Replicate each reference across one row of tiles, and each probe across one column.
    salt = F.pmod(
        F.xxhash64("doc_id"), F.when(is_ref, F.col("rows")).otherwise(F.col("columns"))
    )
    replicas = F.sequence(
        F.lit(0), F.when(is_ref, F.col("columns")).otherwise(F.col("rows")) - 1
    )
    tile_key = F.when(is_ref, F.array(salt, "other")).otherwise(F.array("other", salt))

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(tile, threshold)

    return (
        join_aggregate(
            candidates, grid_sizes.filter(F.least("rows", "columns") > 0), "table"
        )
        .withColumn("other", F.explode(replicas))
        .select("table", tile_key.alias("tile"), "doc_id", "class_id", "is_host")
        .join(shingles, "doc_id")
        .groupBy("table", "tile")
        .applyInArrow(verify_tile, "high bigint, low bigint")
    )


def _verify_candidate_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by([("is_host", "descending"), ("doc_id", "ascending")])
    doc_ids = tile["doc_id"].to_numpy()
    shingles = tile["shingles"].combine_chunks()
    lengths = shingles.value_lengths().to_numpy()
    encoded = shingles.flatten().dictionary_encode()
    symbols = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(lengths)
    sequences = np.split(symbols, offsets[1:-1])
    n_refs = np.count_nonzero(tile["is_host"])

    cluster_ids = tile["class_id"].to_numpy().copy()
    edges = []
    seen_pairs = set()
    for probe in range(n_refs, len(tile)):
        max_lengths = np.maximum(lengths[:n_refs], lengths[probe])
        max_distances = np.floor((1 - threshold) * max_lengths + 1e-9).astype(int)
        # Only shared shingles can be aligned, so the overlap prunes most references up front.
        in_probe = np.zeros(len(encoded.dictionary), np.int32)
        in_probe[sequences[probe]] = 1
        slack = (
            max_distances
            - max_lengths
            + sum_runs(in_probe[symbols[: offsets[n_refs]]], lengths[:n_refs])
        )
        for ref in np.argsort(-slack, kind="stable")[: np.count_nonzero(slack >= 0)]:
            pair = tuple(sorted((doc_ids[probe], doc_ids[ref])))
            if cluster_ids[probe] == cluster_ids[ref] or pair in seen_pairs:
                continue
            seen_pairs.add(pair)
            if (
                banded_distance(
                    sequences[probe], sequences[ref], int(max_distances[ref])
                )
                is not None
            ):
                edges.append(pair)
                cluster_ids[cluster_ids == cluster_ids[probe]] = cluster_ids[ref]
    low, high = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"high": high, "low": low})
