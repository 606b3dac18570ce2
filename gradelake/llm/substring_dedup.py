"""Substring deduplication across documents, using prefix-partitioned suffix trees.

The corpus's suffix tree does not fit on one machine, but the subtree under a prefix needs only the
suffixes that start with it (Mansour, Allam, Skiadopoulos and Kalnis, 2011):

1. Count suffixes by their first few words. A prefix unique to one document cannot produce a
   cross-document repeat, so most suffixes are pruned here without shuffling their text.
2. Iteratively replace oversized prefixes (too many suffixes to fit in memory) with longer ones, up
   to the minimum repeat length. At that length the prefix is itself a deep node, and its aggregates
   are enough to identify the repeats.
3. Pack the remaining prefixes into groups that fit in memory. A task builds a group's subtrees from
   the actual words and extracts the repeats from their deep internal nodes (``suffix_tree``).
4. Merge overlapping repeats within each document into maximal spans.

Words are delimited by ASCII whitespace and compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.llm.corpus import (
    TEXT_KEY,
    Materialiser,
    remove_document_spans,
    intermediate_tables,
    merge_spans,
)
from gradelake.llm.id_filter import IdFilter
from gradelake.llm.packed_text import Words, lengths_to_offsets, iter_chunks
from gradelake.llm.suffix_tree import (
    SuffixTree,
    extract_anchored_suffixes,
    find_earlier_repeats,
)
from gradelake.llm.words import WHITE_SPACE, text_version, text_or_empty
from gradelake.sources.scratch import materialize

MIN_WORDS = 50
# Maximum number of suffixes per prefix; a group holds about four times as many (a few megabytes).
MAX_LEAVES = 1000
SUBTREES_PER_GROUP = 4

# Identifies a segment: either a whole text or a slice of it starting at word ``offset``.
PIECE_KEY = [*TEXT_KEY, "offset"]
POSITION_COLUMNS = ["anchor", "start", "end"]
SUFFIX_SCHEMA = "doc_id bigint, version int, offset int, prefix bigint, anchor int, start int, end int"
SPAN_COLUMNS = [*TEXT_KEY, "start", "end", "source_id"]
SPAN_SCHEMA = "doc_id bigint, version int, start int, end int, source_id bigint"


def find_repeated_spans(
    documents: DataFrame, min_words: int = MIN_WORDS, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Return ``(doc_id, version, spans)`` for texts that overlap a document with a smaller id.

    A word is in a span if it lies in a window of ``min_words`` words that also occurs in such a
    document. ``spans`` are sorted and maximal. Each has zero-based word positions ``start`` and
    ``end`` (exclusive), and the earliest matching document as ``source_id``.

    Repeats within a document, or among rows that share an id, are ignored; ``version``
    distinguishes different texts with the same id. Rows with a null id are skipped.
    """
    if min_words < 1 or max_leaves < 1:
        raise ValueError("min_words and max_leaves must be positive")
    segments = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_version().alias("version"),
        F.lit(0).alias("offset"),
        text_or_empty().cast("binary").alias("text"),
    ).dropna(subset="doc_id")

    is_duplicate = F.col("doc_id") > F.col("source_id")
    span_dfs = []
    with intermediate_tables(documents.sparkSession) as store:
        for prefix_length in sorted(
            {math.ceil(min_words / divisor) for divisor in (4, 2, 1)}
        ):
            suffixes = _find_shared_suffixes(
                segments, min_words, prefix_length, max_leaves, store
            )
            if prefix_length == min_words:
                span_dfs.append(suffixes.filter(F.col("crowded") & is_duplicate))
                suffixes = suffixes.filter(~F.col("crowded"))
            leaves = store(_with_suffix_text(suffixes, segments))
            within_limit, oversized = leaves.filter(~F.col("crowded")), leaves.filter(
                "crowded"
            )
            span_dfs.append(
                store(
                    _find_subtree_repeats(
                        within_limit, min_words, prefix_length, max_leaves
                    )
                )
            )
            if oversized.isEmpty():
                break
            # Leaves with identical text are full duplicates, except those in the earliest document.
            source_ids = store(
                oversized.groupBy("text").agg(F.min("doc_id").alias("source_id"))
            )
            oversized = store(oversized.join(source_ids, "text"))
            span_dfs.append(oversized.filter(is_duplicate))
            segments = oversized.filter(~is_duplicate).select(
                *TEXT_KEY, F.col("start").alias("offset"), "text"
            )

        spans = reduce(DataFrame.union, (df.select(SPAN_COLUMNS) for df in span_dfs))
        merged_spans = merge_spans(spans, F.min("source_id").alias("source_id"))
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("start", "end", "source_id"))
        )
        return materialize(
            merged_spans.groupBy(*TEXT_KEY).agg(sorted_spans.alias("spans"))
        )


def cut_repeats(
    documents: DataFrame, min_words: int = MIN_WORDS, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Return all rows with ``find_repeated_spans`` matches removed. Other texts are unchanged."""
    return remove_document_spans(
        documents, find_repeated_spans(documents, min_words, max_leaves), WHITE_SPACE
    )


def _find_shared_suffixes(
    segments: DataFrame,
    window: int,
    prefix_length: int,
    max_leaves: int,
    store: Materialiser,
) -> DataFrame:
    """Return the suffixes whose prefix occurs in more than one document.

    ``source_id`` is the earliest such document, and ``crowded`` flags oversized prefixes.
    """

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            anchored = extract_anchored_suffixes(
                Words.of(batch["text"], WHITE_SPACE), window, prefix_length
            )
            keys = batch.select(PIECE_KEY).take(anchored["text"])
            offsets = keys["offset"].to_numpy()
            positions = [
                (anchored[name] + offsets).astype(np.int32) for name in POSITION_COLUMNS
            ]
            columns = [*keys.columns, anchored["prefix"], *positions]
            yield pa.record_batch(columns, [*PIECE_KEY, "prefix", *POSITION_COLUMNS])

    suffixes = store(segments.mapInArrow(extract_suffixes, SUFFIX_SCHEMA))
    prefix_stats = suffixes.groupBy("prefix").agg(
        F.min("doc_id").alias("source_id"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.count("*") > max_leaves).alias("crowded"),
    )
    return store(
        suffixes.join(store(prefix_stats.filter("shared").drop("shared")), "prefix")
    )


def _with_suffix_text(suffixes: DataFrame, segments: DataFrame) -> DataFrame:
    """Add a ``text`` column with each suffix's words from ``start`` to ``end``."""
    suffix_set = F.collect_set(F.struct("prefix", *POSITION_COLUMNS, "crowded")).alias(
        "suffixes"
    )
    candidate_segments = IdFilter(suffixes).possible(segments)
    joined = candidate_segments.join(
        suffixes.groupBy(*PIECE_KEY).agg(suffix_set), PIECE_KEY
    )
    return joined.mapInArrow(
        _extract_suffix_text, f"{SUFFIX_SCHEMA}, crowded boolean, text binary"
    )


def _extract_suffix_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        words = Words.of(batch["text"], WHITE_SPACE)
        segment_index = pc.list_parent_indices(batch["suffixes"]).to_numpy()
        suffixes = pa.RecordBatch.from_struct_array(batch["suffixes"].flatten())
        shift = (lengths_to_offsets(words.counts)[:-1] - batch["offset"].to_numpy())[
            segment_index
        ]
        byte_starts = words.starts[suffixes["start"].to_numpy() + shift].tolist()
        byte_ends = words.ends[suffixes["end"].to_numpy() + shift - 1].tolist()
        data = words.data.tobytes()
        texts = pa.array(
            [data[start:end] for start, end in zip(byte_starts, byte_ends, strict=True)]
        )
        columns = [
            *batch.select(PIECE_KEY).take(segment_index).columns,
            *suffixes.columns,
            texts,
        ]
        yield pa.record_batch(columns, [*PIECE_KEY, *suffixes.column_names, "text"])


def _find_subtree_repeats(
    leaves: DataFrame, window: int, prefix_length: int, max_leaves: int
) -> DataFrame:
    n_groups = max(math.ceil(leaves.count() / (max_leaves * SUBTREES_PER_GROUP)), 1)
    return (
        leaves.select(
            F.pmod("prefix", F.lit(n_groups)).alias("group"),
            *TEXT_KEY,
            *POSITION_COLUMNS,
            "text",
        )
        .groupBy("group")
        .applyInArrow(_make_repeat_finder(window, prefix_length), SPAN_SCHEMA)
    )


def _make_repeat_finder(window: int, prefix_length: int):
    def find_group_repeats(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        doc_ids, anchor, start, end = (
            group[name].to_numpy() for name in ["doc_id", *POSITION_COLUMNS]
        )
        words = Words.of(group["text"].combine_chunks(), WHITE_SPACE)
        build_tree = partial(SuffixTree, words.vocabulary()[1])
        origins = lengths_to_offsets(words.counts)[:-1] + anchor - start
        forward = build_tree(origins, end - anchor, 1)
        backward = build_tree(origins - 1, anchor - start, -1)
        n_left, n_right, source_ids = find_earlier_repeats(
            forward, backward, doc_ids, window, prefix_length
        )
        columns = [
            doc_ids,
            group["version"],
            anchor - n_left,
            anchor + n_right,
            source_ids,
        ]
        return pa.table(columns, SPAN_COLUMNS).filter(source_ids < doc_ids)

    return find_group_repeats
