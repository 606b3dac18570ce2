"""Shared corpus utilities for intermediate tables, sampling, span handling and filtering."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradelake.llm.id_filter import IdFilter
from gradelake.llm.packed_text import limit_arrow_batch_size
from gradelake.llm.words import text_version, text_or_empty, remove_word_spans
from gradelake.session import session_settings
from gradelake.sources.scratch import materialize, temporary_workspace

Materialiser = Callable[[DataFrame], DataFrame]

# Composite key that identifies a document's text even when ids are duplicated.
TEXT_KEY = ["doc_id", "version"]

STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks, even if that adds a shuffle after the join.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function that writes a DataFrame to shared scratch storage and reads it back.

    If an executor is lost, only the current step is recomputed. The tables are deleted on exit, so
    a job must write its result with ``materialize`` inside the context.
    """
    limit_arrow_batch_size(spark)
    step_ids = itertools.count()
    with session_settings(spark, STEP_SETTINGS), temporary_workspace(
        spark
    ) as workspace:
        yield lambda df: materialize(df, workspace / f"step-{next(step_ids)}")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate on ``key`` so that skew join optimisation still applies.

    Adaptive query execution only splits joins that read both sides directly from a shuffle. Passing
    the join key through ``explode`` forces a separate shuffle of the aggregated result.
    """
    return df.join(agg_df.withColumn(key, F.explode(F.array(key))), key, how)


def held_out(folds: int, fold: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def uniform_draw(seed: int) -> Column:
    """Return a uniform value in [0, 1) determined only by ``doc_id`` and the seed."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("bigint"), F.lit(seed)), 11
    )
    return bits / float(2**53)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` labelled documents as ``(text, label)`` training examples.

    The sample is deterministic and roughly class-balanced; a small class's unused quota goes to
    the others. Null ids and labels are skipped, and identical examples are deduplicated.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    class_counts = valid_labels.groupBy("label").count()
    sampled = (
        valid_labels.join(class_counts, "label")
        .orderBy(uniform_draw(seed=1) * F.col("count"), "doc_id", "label")
        .limit(max_documents)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return texts.join(F.broadcast(sampled), "doc_id").select("text", "label").distinct()


def merge_spans(spans: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Merge overlapping or adjacent ``(start, end)`` spans per text and apply ``agg_exprs``."""
    window_spec = Window.partitionBy(*TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy(*TEXT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *agg_exprs)
        .drop("run")
    )


def with_spans(documents: DataFrame, doc_spans: DataFrame) -> DataFrame:
    """Return ``(document, spans)``: each row as a struct, with its text's stored spans or null."""
    id_filter = IdFilter(doc_spans)
    document = F.struct("*").alias("document")
    key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_version().alias("version")
    )
    return (
        id_filter.possible(documents)
        .select(document, key.alias("key"))
        .join(
            doc_spans.select(F.struct(*TEXT_KEY).alias("key"), "spans"), "key", "left"
        )
        .drop("key")
        .union(id_filter.others(documents).select(document, F.lit(None)))
    )


def remove_document_spans(
    documents: DataFrame, doc_spans: DataFrame, separators: str
) -> DataFrame:
    """Remove the word spans listed in ``doc_spans`` from each document's text."""
    text = remove_word_spans(F.col("document.text"), F.col("spans"), separators)
    rewritten = F.col("document").withField("text", text).alias("document")
    return with_spans(documents, doc_spans).select(rewritten).select("document.*")


def drop_ids_and_deduplicate(documents: DataFrame, ids_to_drop: DataFrame) -> DataFrame:
    """Remove ``ids_to_drop`` and deduplicate by ``doc_id``, keeping all rows with a null id.

    For duplicate ids, the row whose text sorts first is kept. Each task shuffles at most one row
    per id and no null ids, so neither duplicates nor nulls can skew the shuffle.
    """
    docs_with_id = documents.filter(F.isnotnull("doc_id"))
    duplicate_ids = docs_with_id.groupBy("doc_id").count().filter(F.col("count") > 1)
    affected_ids = materialize(
        ids_to_drop.select("doc_id", F.lit(True).alias("dropped")).union(
            duplicate_ids.select("doc_id", F.lit(False))
        )
    )
    id_filter = IdFilter(affected_ids)
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    # The text is already the sort key, so blank it in the struct to avoid shuffling it twice.
    return (
        id_filter.possible(docs_with_id)
        .select(
            "doc_id",
            "text",
            F.struct("*").withField("text", F.lit("")).alias("document"),
        )
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .join(affected_ids.filter("dropped"), "doc_id", "left_anti")
        .select(F.col("document").withField("text", F.col("text")).alias("document"))
        .select("document.*")
        .union(id_filter.others(docs_with_id))
        .union(documents.filter(F.isnull("doc_id")))
    )
