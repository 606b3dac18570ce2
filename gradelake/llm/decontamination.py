"""Finding and removing benchmark text in a training corpus, with built-in functions only.

The benchmark's word n-grams are broadcast as a hash set. Every word window of every document is
looked up in it as the document is scanned, and each hit is verified against the n-gram's words.
Only hits are shuffled. Words are compared without ASCII case and punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.llm.corpus import (
    TEXT_KEY,
    remove_document_spans,
    merge_spans,
    with_spans,
)
from gradelake.llm.words import (
    PUNCTUATION,
    normalised_words,
    text_version,
    text_or_empty,
    count_words_in_spans,
)
from gradelake.sources.scratch import materialize, materialize_with_metrics

WINDOW = 10
# A benchmark whose n-grams take more than this is joined by shuffling the candidate windows.
MAX_BROADCAST_BYTES = 256 << 20
# First words are hashed into this many slots, which bounds their table whatever the benchmark.
PREFIX_FILTER_SIZE = 1 << 20


def extract_benchmark_ngrams(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct n-grams of ``(item_id, text)`` rows, each with the ids of its ``items``.

    An item of fewer than ``window`` words is one n-gram, and one without words has none.
    """
    items = benchmark.select(
        "item_id", normalised_words(text_or_empty()).alias("words")
    )
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (
        items.filter(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", "start", length).alias("words"))
        .agg(F.collect_set("item_id").alias("items"))
        .select(
            F.xxhash64("words").alias("hash"),
            _slot(F.col("words")[0]).alias("slot"),
            F.size("words").alias("length"),
            F.array_join("words", " ").alias("ngram"),
            "items",
        )
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``(doc_id, version, n_words, n_hit, spans, items)`` for every document.

    ``spans`` are the merged word ranges that benchmark n-grams cover, from 0 and without the end;
    ``n_hit`` counts their words; ``items`` are the sorted ids of the items with such an n-gram. An
    item without an id contaminates but is not listed.

    Repeated rows give one result. Different texts under one id, or under none, give one each and
    differ in ``version``.
    """
    row_bytes = (
        F.octet_length("ngram") + F.octet_length(F.col("items").cast("string")) * 8 + 64
    )
    ngrams, measured = materialize_with_metrics(
        extract_benchmark_ngrams(benchmark, window), {"bytes": F.sum(row_bytes)}
    )
    hash_set = ngrams.select("hash", "ngram", "items")
    if (measured["bytes"] or 0) <= max_broadcast_bytes:
        hash_set = F.broadcast(hash_set)

    is_hit = F.col("ngram").isNotNull() & (
        F.array_join("window", " ") == F.col("ngram")
    )
    # A document's first window is kept even if it misses, as an empty span that reports its size.
    hits = (
        _extract_candidate_windows(
            documents, ngrams.select("slot", "length").distinct()
        )
        .join(hash_set, "hash", "left")
        .filter(is_hit | (F.col("start") == 0))
        .select(
            *TEXT_KEY,
            "n_words",
            "start",
            (F.col("start") + F.when(is_hit, F.size("window")).otherwise(0)).alias(
                "end"
            ),
            F.when(is_hit, F.col("items")).alias("items"),
        )
    )
    summary = (
        F.max("n_words").alias("n_words"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "items"
        ),
    )
    span = F.when(F.col("end") > F.col("start"), F.struct("start", "end"))
    return (
        merge_spans(hits, *summary)
        .groupBy(*TEXT_KEY)
        .agg(*summary, F.sort_array(F.collect_list(span)).alias("spans"))
        .withColumn("n_hit", count_words_in_spans(F.col("spans")))
        .select(*TEXT_KEY, "n_words", "n_hit", "spans", "items")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """The rows in whose text no benchmark n-gram occurs, whatever their ids."""
    marked = with_spans(
        documents, _find_contaminated_documents(documents, benchmark, window)
    )
    return marked.filter(F.isnull("spans")).select("document.*")


def cut_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """All rows, without the words that benchmark n-grams cover. Clean texts stay as they are."""
    return remove_document_spans(
        documents,
        _find_contaminated_documents(documents, benchmark, window),
        PUNCTUATION,
    )


def _find_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Stored, so that the planner sees how few they are before it decides to shuffle any text."""
    found = find_contamination(documents, benchmark, window)
    return materialize(found.filter(F.col("n_hit") > 0).select(*TEXT_KEY, "spans"))


def _slot(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(PREFIX_FILTER_SIZE))


def _extract_candidate_windows(documents: DataFrame, openers: DataFrame) -> DataFrame:
    """Each document's first window, and those that begin like an n-gram of their length."""
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_version().alias("version"),
        normalised_words(text_or_empty()).alias("words"),
    )
    start = F.coalesce("position", F.lit(0))
    # A first window that begins like no n-gram needs no lookup, and is dealt out by its document.
    lookup = F.when(F.isnull("window"), F.xxhash64(*TEXT_KEY)).otherwise(
        F.xxhash64("window")
    )
    return (
        texts.select("*", F.posexplode_outer("words").alias("position", "word"))
        .withColumn("slot", _slot(F.col("word")))
        .join(F.broadcast(openers), "slot", "left")
        .filter(F.col("length").isNotNull() | (start == 0))
        .select(
            *TEXT_KEY,
            F.size("words").cast("bigint").alias("n_words"),
            start.alias("start"),
            F.slice("words", start + 1, "length").alias("window"),
        )
        .withColumn("hash", lookup)
    )
