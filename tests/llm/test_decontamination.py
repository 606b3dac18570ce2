"""Tests for detecting and removing contamination, using synthetic benchmark items."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gradelake.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from gradelake.session import session_settings
from gradelake.sources.literals import literal_frame
from tests.llm.support import (
    with_clashing_columns,
    documents,
    numbered,
    random_text,
    documents_with_ids,
)
from tests.support import get_executed_plan, collect_sorted_rows

QUESTION = numbered("q", 12)


def benchmark(spark, *rows):
    return literal_frame(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_bytes", [0, MAX_BROADCAST_BYTES])
def test_hits_match_brute_force_ngram_search(spark, broadcast_bytes):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(150)]
    items = ["".join(rng.choices("abc", k=size)) for size in (0, 3, 3, 4, 5, 6, 9)]
    expected = []
    for doc_id, text in enumerate(texts):
        hits = {
            (item_id, start + offset)
            for item_id, item in enumerate(items)
            for ngram in {item[i : i + 5] for i in range(max(len(item) - 4, 1))}
            for start in range(len(text))
            if text.startswith(ngram, start)
            for offset in range(len(ngram))
        }
        hit_positions = {position for _, position in hits}
        hit_item_ids = {item_id for item_id, _ in hits}
        expected.append((doc_id, len(text), len(hit_positions), sorted(hit_item_ids)))

    docs_df = documents(spark, *map(" ".join, texts))
    benchmark_rows = enumerate(map("-".join, items))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_contamination(
            docs_df, benchmark(spark, *benchmark_rows), 5, broadcast_bytes
        )
        assert (
            collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "items")
            == expected
        )
        assert ("SortMergeJoin" in get_executed_plan(result_df)) == (
            broadcast_bytes == 0
        )


def test_hash_collision_does_not_cause_false_positive(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.pmod(F.hash(*columns), F.lit(1))
    )
    result_df = find_contamination(
        documents(spark, "a c", "A, b"), benchmark(spark, (1, "a b"))
    )
    assert collect_sorted_rows(result_df, "doc_id", "spans") == [(0, []), (1, [(0, 2)])]


def test_removes_only_contaminated_spans(spark):
    expected_by_text = {
        f"  Héllo,\n{QUESTION.upper()}?  And then: {numbered('q', 10)}": "  Héllo,\nAnd then: ",
        f"{numbered('q', 9)} only!": f"{numbered('q', 9)} only!",
        QUESTION: "",
        None: None,
    }
    cleaned_df = cut_contamination(
        with_clashing_columns(documents(spark, *expected_by_text)),
        benchmark(spark, (1, QUESTION)),
    )
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(
        with_clashing_columns(documents(spark, *expected_by_text.values()))
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_text = random_text(1, 100_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (5, "clean"),
        (5, "clean"),
        (None, "clean"),
    ]
    contaminated_rows = [
        (4, f"{long_text} {QUESTION}"),
        (5, QUESTION),
        (None, QUESTION),
        (6, "without an id"),
    ]
    benchmark_df = benchmark(
        spark, (1, QUESTION), (1, QUESTION), (2, None), (3, "?"), (None, "an id")
    )
    docs_df = with_clashing_columns(
        documents_with_ids(spark, clean_rows + contaminated_rows)
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(
        with_clashing_columns(documents_with_ids(spark, clean_rows))
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark(spark))
    ) == collect_sorted_rows(docs_df)
