"""Cluster near-duplicate documents with Order MinHash and banded alignment.

Two texts share an *edge* if the edit similarity of their word shingle sequences (one minus the edit
distance divided by the longer length) meets a threshold. A *cluster* is a connected component of
this graph, identified by ``class_id``. Comparison ignores case and ASCII punctuation.

1. Sketch every text and deduplicate texts with identical word sequences.
2. Put texts with a matching sketch in the same locality-sensitive hashing (LSH) *bucket*. Only
   texts that share enough buckets are read again.
3. Align each candidate with one centre from its buckets, so that a group of near duplicates is
   connected with one alignment per member.
4. In buckets that still contain several clusters, prune texts that provably cannot match another
   cluster, then compare the remaining clusters exhaustively.

Buckets are never capped, skipped or collected into a single task.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradelake.functions.measures import sum_or_zero
from gradelake.llm import order_minhash
from gradelake.llm.components import EDGE_SCHEMA, connected_components
from gradelake.llm.corpus import (
    TEXT_KEY,
    Materialiser,
    intermediate_tables,
    join_aggregate,
    drop_ids_and_deduplicate,
)
from gradelake.llm.id_filter import IdFilter
from gradelake.llm.packed_text import (
    Words,
    lengths_to_offsets,
    make_list_array,
    map_texts,
    make_struct_array,
)
from gradelake.llm.verification import verified_links
from gradelake.llm.words import PUNCTUATION, text_version, text_or_empty
from gradelake.sources.literals import literal_frame
from gradelake.sources.scratch import materialize

# Fraction of pairs at exactly the similarity threshold that the sketches may miss.
MAX_FALSE_NEGATIVE_RATE = 0.001
# Step 3 is repeated with new centres while step 4 would exceed AFFORDABLE_PAIRS cluster pairs per
# bucket member. Both settings only affect performance; neither drops any candidates.
MAX_STAR_PASSES = 6
AFFORDABLE_PAIRS = 16
# A cluster with more bucket memberships than this is large enough to fill its own comparison tiles.
LARGE_CLASS = 1024
PRIMARY_GROUP_SCHEMA = "struct<large: boolean, size: bigint, key: bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    sketches: int = 48
    picks: int = 2

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.sketches, self.picks) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive"
            )


DEFAULT_SIMILARITY = SimilarityConfig()


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, kept)`` for every document id.

    ``class_id`` is the smallest id in the cluster, and that document is marked ``kept``. A text
    shorter than one shingle only matches texts with identical words; all texts with no words form
    one cluster. Rows with the same id are treated as one document, with one of their texts chosen
    deterministically. Rows with a null id are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_version().alias("version"),
        text_or_empty().alias("text"),
    ).dropna(subset="doc_id")

    with intermediate_tables(documents.sparkSession) as store:
        sketched = store(_sketch_documents(texts, config))
        unique_docs = store(
            sketched.groupBy("digest")
            .agg(F.min(F.struct(*TEXT_KEY, "sketches")).alias("first"))
            .select("digest", "first.*")
        )
        members = store(_assign_lsh_buckets(unique_docs, config))
        candidates = (
            IdFilter(members).possible(texts).join(members, TEXT_KEY, "left_semi")
        )
        shingles = store(_shingle_documents(candidates, config.shingle_words))
        components = _cluster_candidates(
            members.drop("version"), shingles, config.threshold, store
        )

        clusters = _with_cluster_id(
            unique_docs.select("digest", "doc_id"), components
        ).drop("doc_id")
        assignments = store(
            sketched.select("digest", "doc_id").join(clusters, "digest").drop("digest")
        )
        cluster_sizes = assignments.groupBy("class_id").agg(
            F.count("*").alias("class_size")
        )
        is_representative = (F.col("doc_id") == F.col("class_id")).alias("kept")
        with_sizes = join_aggregate(assignments, cluster_sizes, "class_id")
        return materialize(
            with_sizes.select("doc_id", "class_id", "class_size", is_representative)
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row with the smallest id from each cluster, plus all rows with a null id."""
    clusters = cluster_near_duplicates(documents, config)
    return drop_ids_and_deduplicate(documents, clusters.filter(~F.col("kept")))


def _sketch_documents(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one ``(doc_id, version, digest, sketches)`` row per id. The digest hashes the words."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, PUNCTUATION, fold_case=True)
        hashes = words.hashes()
        digests = [
            hashlib.blake2b(word_hashes, digest_size=16).digest()
            for word_hashes in np.split(hashes, lengths_to_offsets(words.counts)[1:-1])
        ]
        shingles = order_minhash.shingles(hashes, words.counts, config.shingle_words)
        matrix = order_minhash.sketches(*shingles, config.sketches, config.picks)
        sketch_lists = make_list_array(
            np.full(len(texts), config.sketches), matrix.ravel().view(np.int64)
        )
        return make_struct_array(digest=pa.array(digests), sketches=sketch_lists)

    signature = map_texts(
        sketch_batch, "digest binary, sketches array<bigint>", F.col("text")
    )
    return (
        texts.select(*TEXT_KEY, signature.alias("found"))
        .groupBy("doc_id")
        .agg(F.min(F.struct("version", "found.*")).alias("chosen"))
        .select("doc_id", "chosen.*")
    )


def _shingle_documents(texts: DataFrame, length: int) -> DataFrame:
    """Return one ``(doc_id, shingles)`` row per id."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, PUNCTUATION, fold_case=True)
        hashes, counts = order_minhash.shingles(words.hashes(), words.counts, length)
        return make_list_array(counts, hashes.view(np.int64))

    shingles = map_texts(shingle_batch, "array<bigint>", F.col("text"))
    return texts.dropDuplicates(TEXT_KEY).select("doc_id", shingles.alias("shingles"))


def _assign_lsh_buckets(unique_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(bucket, doc_id, version, centrality)`` for the buckets to search for matches.

    Near duplicates share at least ``min_matches`` buckets, so each text can drop its
    ``min_matches - 1`` largest buckets and still find every match in their smallest shared bucket.
    A text that only shares some boilerplate with others is left with no buckets.
    """
    min_matches = order_minhash.min_matching_sketches(
        config.threshold, config.sketches, config.picks, MAX_FALSE_NEGATIVE_RATE
    )
    entries = unique_docs.select(*TEXT_KEY, F.explode("sketches").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    doc_window = Window.partitionBy("doc_id")
    size_rank = F.row_number().over(doc_window.orderBy(F.desc("count"), "bucket"))
    return (
        join_aggregate(entries, shared_buckets, "bucket")
        .withColumns(
            {
                "crowding": size_rank,
                "centrality": F.sum(F.log2("count")).over(doc_window),
            }
        )
        .filter(F.col("crowding") >= min_matches)
        .select("bucket", *TEXT_KEY, "centrality")
    )


def _cluster_candidates(
    members: DataFrame, shingles: DataFrame, threshold: float, store: Materialiser
) -> DataFrame:
    """Return the ``connected_components`` of all edges between texts that share a bucket."""

    def merge_verified_edges(edges: DataFrame, assignments: DataFrame) -> DataFrame:
        return connected_components(
            edges.union(verified_links(assignments, shingles, threshold)), store
        )

    edges = literal_frame(members.sparkSession, [], EDGE_SCHEMA)
    compared = literal_frame(members.sparkSession, [], "table bigint, doc_id bigint")
    members = members.withColumn("class_id", F.col("doc_id"))
    for _ in range(MAX_STAR_PASSES):
        assignments = store(_assign_to_centres(members, compared))
        edges, compared = merge_verified_edges(edges, assignments), compared.union(
            assignments.select(compared.columns)
        )
        members = store(_filter_multi_cluster_keys(_with_cluster_id(members, edges)))
        candidates = store(_filter_by_shingle_overlap(members, shingles, threshold))
        members = members.join(candidates, "doc_id", "left_semi")
        clusters = store(members.groupBy("bucket", "class_id").count())
        num_pairs, num_members = _count_pairs_and_members(clusters)
        if num_pairs <= AFFORDABLE_PAIRS * num_members:
            break
    return (
        merge_verified_edges(
            edges, _assign_comparison_groups(clusters, candidates, store)
        )
        if num_pairs
        else edges
    )


def _with_cluster_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    roots = components.select(F.col("high").alias("doc_id"), "low")
    joined = rows.join(roots, "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("low", "doc_id")).drop("low")


def _filter_multi_cluster_keys(rows: DataFrame, key: str = "bucket") -> DataFrame:
    """Keep rows whose key occurs in more than one cluster."""
    spans_clusters = (F.min("class_id") < F.max("class_id")).alias("several")
    return join_aggregate(
        rows, rows.groupBy(key).agg(spans_clusters).filter("several"), key, "left_semi"
    )


def _assign_to_centres(members: DataFrame, compared: DataFrame) -> DataFrame:
    """Assign each text to the most frequent centre among its buckets.

    Centres in the text's own cluster, or already compared with it, are excluded.
    """
    centre = F.max(F.struct("centrality", "doc_id", "class_id")).alias("centre")
    return (
        join_aggregate(members, members.groupBy("bucket").agg(centre), "bucket")
        .filter(F.col("class_id") != F.col("centre.class_id"))
        .select("doc_id", F.col("centre.doc_id").alias("table"))
        .join(compared, ["doc_id", "table"], "left_anti")
        .groupBy("doc_id")
        .agg(F.mode("table", deterministic=True).alias("table"))
        .select("table", F.explode(F.array("doc_id", "table")).alias("doc_id"))
        .distinct()
        .withColumns(
            {"class_id": F.col("doc_id"), "is_host": F.col("doc_id") == F.col("table")}
        )
    )


def _filter_by_shingle_overlap(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(doc_id, class_id)`` for members that share enough shingles with other clusters.

    Each shingle unique to a cluster costs one edit against any text in another cluster.
    """
    occurrences = shingles.join(
        members.select("doc_id", "class_id").distinct(), "doc_id"
    ).select(
        "doc_id",
        "class_id",
        F.size("shingles").alias("length"),
        F.explode("shingles").alias("shingle"),
    )
    return (
        _filter_multi_cluster_keys(occurrences, "shingle")
        .groupBy("doc_id", "class_id", "length")
        .count()
        .filter(F.col("count") >= threshold * F.col("length") - 1e-6)
        .select("doc_id", "class_id")
    )


def _count_pairs_and_members(classes: DataFrame) -> tuple[float, int]:
    """Count the cluster pairs and members in each bucket and return both totals."""
    num_pairs = (F.count("*") * (F.count("*") - 1) / 2).alias("pairs")
    bucket_stats = classes.groupBy("bucket").agg(
        num_pairs, F.sum("count").alias("members")
    )
    return tuple(bucket_stats.agg(sum_or_zero("pairs"), sum_or_zero("members")).first())


def _assign_comparison_groups(
    classes: DataFrame, candidates: DataFrame, store: Materialiser
) -> DataFrame:
    """Assign groups covering all cluster pairs that share a bucket, without enumerating the pairs.

    Each cluster is on the reference side (``is_host``) of its primary group (``home``). A large
    cluster gets a dedicated group; a small one uses the group of its largest bucket, which pools
    neighbouring small clusters. Two clusters are compared in whichever primary group sorts higher.
    """
    bucket_sizes = (
        classes.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    dedicated = F.struct(F.lit(True), F.sum("count"), "class_id").cast(
        PRIMARY_GROUP_SCHEMA
    )
    pooled = F.struct(F.lit(False), "crowd", "bucket").cast(PRIMARY_GROUP_SCHEMA)
    primary_group = (
        F.when(F.sum("count") > LARGE_CLASS, dedicated)
        .otherwise(F.max(pooled))
        .alias("home")
    )
    primary_groups = store(
        join_aggregate(classes, bucket_sizes, "bucket")
        .groupBy("class_id")
        .agg(primary_group)
    )

    assigned_clusters = classes.join(primary_groups, "class_id")
    bucket_groups = assigned_clusters.select(
        "bucket", F.col("home").alias("table")
    ).distinct()
    is_own_pooled_group = (F.col("table") == F.col("home")) & ~F.col("home.large")
    probes = (
        join_aggregate(assigned_clusters, bucket_groups, "bucket")
        .filter((F.col("table") > F.col("home")) | is_own_pooled_group)
        .select("table", "class_id", F.lit(False).alias("is_host"))
        .distinct()
    )
    references = primary_groups.select("home", "class_id", F.lit(True))
    return store(probes.union(references).join(candidates, "class_id"))
