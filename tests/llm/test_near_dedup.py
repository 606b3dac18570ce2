"""Tests for near-duplicate clustering, checked against all-pairs edit distance."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from gradelake.llm import components, near_dedup, verification
from gradelake.llm.components import connected_components
from gradelake.llm.corpus import intermediate_tables
from gradelake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    with_clashing_columns,
    documents,
    edit_distance,
    numbered,
    random_text,
    documents_with_ids,
)
from tests.support import collect_sorted_rows


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        replacement = [f"new{rng.randrange(10**9)}"]
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [replacement, replacement, []]
        )
    return " ".join(words)


def reference_duplicate_classes(texts: list[str]) -> list[int]:
    shingles = [
        list(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingles), 2):
        if cluster_ids[i] == cluster_ids[j] or set(left).isdisjoint(right):
            continue
        if 5 * edit_distance(left, right) <= max(len(left), len(right)):
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize("star_passes", [1, 3])
def test_clusters_match_all_pairs_reference(spark, monkeypatch, star_passes):
    monkeypatch.setattr(near_dedup, "MAX_STAR_PASSES", star_passes)
    monkeypatch.setattr(near_dedup, "AFFORDABLE_PAIRS", 0)
    monkeypatch.setattr(near_dedup, "LARGE_CLASS", 60)
    monkeypatch.setattr(verification, "TILE_SIDE", 2)
    rng = random.Random(1)
    texts = [
        apply_random_edits(random_text(n % 12, 70), rng.randint(0, 5), rng)
        for n in range(120)
    ]
    # Add a transitive chain whose endpoints share no words, and all permutations of three paragraphs.
    texts += [
        " ".join(numbered("w", 160).split()[offset : offset + 64])
        for offset in range(0, 90, 5)
    ]
    texts += map(
        " ".join, itertools.permutations([numbered(letter, 20) for letter in "abc"])
    )
    # Add one pair exactly at the similarity threshold and one just below it.
    texts += [
        numbered("x", 104),
        numbered("x", 84),
        numbered("y", 104),
        numbered("y", 83),
    ]
    rng.shuffle(texts)
    cluster_ids = reference_duplicate_classes(texts)
    expected = [
        (n, cluster_id, cluster_ids.count(cluster_id), n == cluster_id)
        for n, cluster_id in enumerate(cluster_ids)
    ]
    assert (
        collect_sorted_rows(cluster_near_duplicates(documents(spark, *texts)))
        == expected
    )


def test_verification_cost_is_linear_for_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    candidate_counts = []

    def spy_verified_links(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return verification.verified_links(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "verified_links", spy_verified_links)
    rng = random.Random(1)
    passage = random_text("passage", 100)
    originals = [f"{passage} {random_text(seed, 60)}" for seed in ("first", "second")]
    texts = [
        apply_random_edits(original, 1, rng)
        for original in originals
        for _ in range(600)
    ]
    texts += [f"{passage} {random_text(seed, 60)}" for seed in range(600)]
    clusters_by_size = (
        cluster_near_duplicates(documents(spark, *texts))
        .filter("kept")
        .groupBy("class_size")
    )
    assert collect_sorted_rows(clusters_by_size.agg(F.count("*"))) == [
        (1, 600),
        (600, 2),
    ]
    assert sum(candidate_counts) < 3 * len(texts)


def test_handles_nulls_duplicate_rows_and_extreme_text_lengths(spark):
    long_text = random_text("long", 30_000)
    expected_rows = [
        (1, None),
        (4, "Two words"),
        (6, "two more"),
        (7, long_text),
        (9, "again"),
        (None, long_text),
    ]
    dropped_rows = [
        (2, ""),
        (3, "?!"),
        (5, "two, WORDS"),
        (8, f"x {long_text} y"),
        (9, "again"),
    ]
    docs_df = with_clashing_columns(
        documents_with_ids(spark, expected_rows + dropped_rows)
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        with_clashing_columns(documents_with_ids(spark, expected_rows))
    )


@pytest.mark.parametrize("block_links", [10, components.BLOCK_LINKS])
def test_connected_components_handles_long_paths(spark, monkeypatch, block_links):
    monkeypatch.setattr(components, "BLOCK_LINKS", block_links)
    nodes = random.Random(1).sample(range(100, 160), 60)
    edges = [
        sorted(pair)[::-1]
        for path in (nodes, range(40))
        for pair in itertools.pairwise(path)
    ]
    with intermediate_tables(spark) as store:
        actual = collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, ["high", "low"]), store)
        )
    assert actual == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 160)
    ]


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
