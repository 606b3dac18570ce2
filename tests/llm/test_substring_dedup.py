"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pytest

from gradelake.llm import id_filter
from gradelake.llm.substring_dedup import MAX_LEAVES, cut_repeats, find_repeated_spans
from tests.llm.support import (
    with_clashing_columns,
    documents,
    numbered,
    random_text,
    documents_with_ids,
)
from tests.support import collect_sorted_rows

PASSAGE = numbered("p", 50)


def repeated_words(texts: list[str], window: int) -> dict[int, set[int]]:
    first_doc_by_ngram, repeated_positions = {}, {}
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                repeated_positions.setdefault(doc_id, set()).update(
                    range(start, start + window)
                )
    return repeated_positions


@pytest.mark.parametrize(
    ("window", "max_leaves"), [(12, MAX_LEAVES), (12, 30), (12, 2), (1, 5)]
)
def test_repeated_spans_are_independent_of_tree_partitioning(spark, window, max_leaves):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(100)]
    texts += ["a " * 60] * 3
    texts += [
        f"{random_text(n, n % 9)} {numbered('p', 20)} {random_text(-n, 5)}"
        for n in range(50)
    ]
    rng.shuffle(texts)
    actual = collect_sorted_rows(
        find_repeated_spans(documents(spark, *texts), window, max_leaves),
        "doc_id",
        "spans",
    )
    positions = {
        doc_id: {pos for start, end, _ in spans for pos in range(start, end)}
        for doc_id, spans in actual
    }
    assert positions == repeated_words(texts, window)
    assert all(a.end < b.start for _, spans in actual for a, b in zip(spans, spans[1:]))


def test_span_is_maximal_and_references_earliest_document(spark):
    long_text = numbered("w", 300)
    docs_df = documents_with_ids(
        spark,
        [
            (9, f"a b {long_text} c {PASSAGE}"),
            (5, f"{long_text} d"),
            (7, f"e {PASSAGE}"),
        ],
    )
    assert collect_sorted_rows(find_repeated_spans(docs_df), "doc_id", "spans") == [
        (9, [(2, 302, 5), (303, 353, 7)])
    ]


def test_saturated_id_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    ids_df = spark.range(1000).toDF("doc_id")
    members_df = ids_df.filter("doc_id < 30")
    assert collect_sorted_rows(
        id_filter.IdFilter(members_df).possible(ids_df)
    ) == collect_sorted_rows(members_df)
    monkeypatch.setattr(id_filter, "BITMAP_WORDS", 1)
    saturated_filter = id_filter.IdFilter(members_df)
    assert set(collect_sorted_rows(saturated_filter.possible(ids_df))) > set(
        collect_sorted_rows(members_df)
    )
    assert collect_sorted_rows(
        saturated_filter.possible(ids_df).union(saturated_filter.others(ids_df))
    ) == collect_sorted_rows(ids_df)


def test_removes_only_exact_repeats_of_earlier_documents(spark):
    long_text = random_text(1, 100_000)
    doubled_passage = f"{PASSAGE} {PASSAGE}"
    unchanged = [
        (None, PASSAGE),
        (0, None),
        (1, ""),
        (2, doubled_passage),
        (2, doubled_passage),
        (3, long_text),
    ]
    unchanged += [
        (4, numbered("p", 49)),
        (5, PASSAGE.upper()),
        (6, "another text, same id"),
    ]
    changed = {
        (6, f" é\xa0x\t{PASSAGE.replace(' ', '  ')}\nend\n"): " é\xa0x\tend\n",
        (7, f"{long_text} new"): "new",
        (8, PASSAGE): "",
    }
    expected = unchanged + [(doc_id, text) for (doc_id, _), text in changed.items()]
    docs_df = with_clashing_columns(documents_with_ids(spark, [*unchanged, *changed]))
    assert collect_sorted_rows(cut_repeats(docs_df)) == collect_sorted_rows(
        with_clashing_columns(documents_with_ids(spark, expected))
    )
