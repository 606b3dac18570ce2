"""Tests for exact text deduplication."""

from __future__ import annotations

from pyspark.sql import functions as F

from gradelake.llm import exact_dedup
from gradelake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from gradelake.llm.words import ascii_lower
from tests.llm.support import (
    with_clashing_columns,
    documents,
    random_text,
    documents_with_ids,
)
from tests.support import collect_sorted_rows


def test_keeps_smallest_id_among_byte_identical_texts(spark):
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, "a", "A", "a", "a ", None, ""))
    ) == [
        (0, 0, 2, True),
        (1, 1, 1, True),
        (2, 0, 2, False),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (5, 4, 2, False),
    ]


def test_supports_keep_largest_id_and_ascii_only_case_folding(spark):
    result_df = find_exact_duplicates(
        documents(spark, "Éa", "ÉA", "éa"), ascii_lower, keep_largest_id=True
    )
    assert collect_sorted_rows(result_df, "doc_id", "keep_id") == [
        (0, 1),
        (1, 1),
        (2, 2),
    ]


def test_hash_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "content_hash", F.length)
    result_df = find_exact_duplicates(documents(spark, "one", "two", "one", "three"))
    assert collect_sorted_rows(result_df) == [
        (0, 0, 2, True),
        (1, 1, 1, True),
        (2, 0, 2, False),
        (3, 3, 1, True),
    ]


def test_handles_null_ids_duplicate_rows_and_long_texts(spark):
    long_text = random_text(1, 200_000)
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (3, f"{long_text}."),
        (4, f"{long_text}!"),
        *[(None, "a")] * 2,
    ]
    docs_df = with_clashing_columns(documents_with_ids(spark, rows))
    assert collect_sorted_rows(find_exact_duplicates(docs_df)) == [
        *[(1, 1, 3, True)] * 2,
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        *[(None, None, 1, True)] * 2,
    ]
    assert collect_sorted_rows(drop_exact_duplicates(docs_df)) == [
        collect_sorted_rows(docs_df)[index] for index in (0, 3, 4, 5, 6)
    ]


def test_handles_skewed_duplicate_group(spark):
    docs_df = documents(
        spark, *("hot" if n % 3 == 1 else str(n) for n in range(30_000))
    )
    group_stats_df = (
        find_exact_duplicates(docs_df)
        .groupBy("group_size")
        .agg(F.count("*"), F.min("keep_id"))
    )
    assert collect_sorted_rows(group_stats_df) == [(1, 20_000, 0), (10_000, 10_000, 1)]
