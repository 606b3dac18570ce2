"""Tests for filtering and deduplicating documents by ID."""

from __future__ import annotations

from pyspark.sql import functions as F

from gradelake.llm.corpus import drop_ids_and_deduplicate
from gradelake.sources.literals import literal_frame
from tests.llm.support import with_clashing_columns, documents_with_ids
from tests.support import get_executed_plan, collect_sorted_rows


def ids(spark, *values):
    return literal_frame(spark, [(value,) for value in values], "doc_id bigint")


def test_keeps_min_text_per_id_and_all_null_id_rows(spark):
    expected_rows = [(1, "a"), (3, None), (4, "d"), (None, "e"), (None, "e")]
    dropped_rows = [(1, "b"), (1, "a"), (2, "c"), (2, "d"), (3, "")]
    deduped_df = drop_ids_and_deduplicate(
        with_clashing_columns(documents_with_ids(spark, dropped_rows + expected_rows)),
        ids(spark, 2, 2, 9, None),
    )
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        with_clashing_columns(documents_with_ids(spark, expected_rows))
    )


def test_skewed_id_is_partially_deduplicated_before_shuffle(spark):
    bucket = F.col("id") % 3
    docs_df = spark.range(30_000, numPartitions=6).select(
        F.when(bucket == 0, -1).when(bucket == 1, F.col("id")).alias("doc_id"),
        F.col("id").cast("string").alias("text"),
    )
    deduped_df = drop_ids_and_deduplicate(docs_df, ids(spark, 1))
    assert len(deduped_df.collect()) == 20_000
    assert collect_sorted_rows(deduped_df.filter(F.col("doc_id") <= 4)) == [
        (-1, "0"),
        (4, "4"),
    ]
    assert "row_number(), 1, Partial" in get_executed_plan(deduped_df)
