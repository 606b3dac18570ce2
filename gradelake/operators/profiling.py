"""Profiling of categories and scores, and drift detection against historical data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.concurrency import run_concurrently
from gradelake.functions.columns import struct_array
from gradelake.functions.measures import divide_or_zero, sum_or_zero
from gradelake.functions.text import folded
from gradelake.schema import CATEGORIES, SCORES, SUBJECTS
from gradelake.sources.scratch import materialize

PERCENTILES = (10, 25, 50, 75, 90)

# Limits the rank error of an approximate percentile to 1/500 of the group size.
PERCENTILE_ACCURACY = 500

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def unpivot_categories(rows: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot the categories into ``column_name`` and ``category_value``, keeping ``id_cols``."""
    return rows.unpivot(
        list(id_cols), list(CATEGORIES), "column_name", "category_value"
    )


def value_counts(rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows per raw value, including null, for all category columns in a single pass."""
    return (
        unpivot_categories(rows, group_cols)
        .groupBy(*group_cols, "column_name", "category_value")
        .agg(F.count("*").alias("row_count"))
    )


def category_spellings(records: DataFrame) -> DataFrame:
    """Per folded category value: the raw spellings that a model would take for different values."""
    most_frequent = F.min(F.struct((-F.col("row_count")).alias("rarity"), "spelling"))
    return (
        value_counts(records)
        .withColumnRenamed("category_value", "spelling")
        .filter(F.isnotnull("spelling"))
        .groupBy("column_name", folded("spelling").alias("category_value"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("spellings"),
            most_frequent["spelling"].alias("top_spelling"),
            (F.sum("row_count") - F.max("row_count")).alias("other_spelling_rows"),
        )
    )


def unseen_categories(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return raw batch values absent from the history, flagging any that match once normalized."""
    join_keys = ["column_name", "category_value"]
    counts, known = _materialize_counts(
        value_counts(batch), value_counts(history).select(*join_keys)
    )
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("batch_rows"))
    known_normalized = known.select(
        "column_name",
        folded("category_value").alias("folded"),
        F.lit(True).alias("is_known"),
    ).distinct()
    return (
        counts.filter(F.isnotnull("category_value"))
        .join(known, join_keys, "left_anti")
        .withColumn("folded", folded("category_value"))
        .join(known_normalized, ["column_name", "folded"], "left")
        .join(totals, "column_name")
        .select(
            *join_keys,
            "row_count",
            (F.col("row_count") / F.col("batch_rows")).alias("row_share"),
            F.isnotnull("is_known").alias("known_when_folded"),
        )
    )


def category_drift(batches: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the total variation distance from the history for each batch and category.

    Raw values are compared. The share of values found only in the history is derived by
    subtraction, which avoids cross-joining batches with the full vocabulary.
    """
    group_cols = ["batch_id", "column_name"]
    null_safe_key = F.struct("category_value").alias("value")
    batch_counts, history_counts = _materialize_counts(
        value_counts(batches, ["batch_id"]).select(
            *group_cols, null_safe_key, "row_count"
        ),
        value_counts(history).select(
            "column_name", null_safe_key, F.col("row_count").alias("seen")
        ),
    )
    batch_totals = batch_counts.groupBy(*group_cols).agg(
        F.sum("row_count").alias("batch_rows")
    )
    history_totals = history_counts.groupBy("column_name").agg(
        F.sum("seen").alias("history_rows")
    )

    history_rows = F.col("history_rows")
    batch_share = F.col("row_count") / F.col("batch_rows")
    share_diff = F.abs(batch_share - divide_or_zero(F.col("seen"), history_rows))
    history_only_share = divide_or_zero(
        history_rows - sum_or_zero("seen"), history_rows
    )
    unseen_rows = sum_or_zero(F.when(F.isnull("seen"), F.col("row_count")))
    return (
        batch_counts.join(history_counts, ["column_name", "value"], "left")
        .join(batch_totals, group_cols)
        .join(history_totals, "column_name", "left")
        .groupBy(*group_cols, "batch_rows", "history_rows")
        .agg(
            ((F.sum(share_diff) + history_only_share) / 2).alias("distance"),
            (unseen_rows / F.col("batch_rows")).alias("unseen_share"),
        )
        .drop("batch_rows", "history_rows")
    )


def score_percentiles(records: DataFrame, category: str) -> DataFrame:
    """Compute approximate ``PERCENTILES`` per subject and normalized value of ``category``."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    subject_stats = struct_array(
        {
            "subject": F.lit(subject),
            "score_count": F.count(score),
            "scores": F.percentile_approx(score, fractions, PERCENTILE_ACCURACY),
        }
        for subject, score in zip(SUBJECTS, SCORES)
    )
    percentile_map = F.map_from_arrays(F.lit(list(PERCENTILES)), "scores")
    return (
        records.filter(F.isnotnull(category))
        .groupBy(folded(category))
        .agg(subject_stats.alias("subjects"))
        .select(category, F.inline("subjects"))
        .select("*", F.explode(percentile_map).alias("percentile", "score"))
        .select(category, "subject", "percentile", "score_count", "score")
    )


def distinct_profiles(records: DataFrame) -> DataFrame:
    """Estimate the number of distinct profiles and records, per batch and overall.

    A profile consists of the five raw categories; a record also includes the scores. Only
    HyperLogLog sketches are shuffled, and the overall counts come from the union of the
    per-batch sketches.
    """
    hash_cols = ("profiles", "distinct_records")
    hashed = records.withColumn("profiles", _fingerprint(*CATEGORIES))
    hashed = hashed.withColumn("distinct_records", _fingerprint("profiles", *SCORES))
    sketches = [F.hll_sketch_agg(name, SKETCH_BITS).alias(name) for name in hash_cols]
    row_count = F.count("*").alias("row_count")
    batch_sketches = materialize(hashed.groupBy("batch_id").agg(row_count, *sketches))
    overall = batch_sketches.select(
        F.lit("all").alias("scope"),
        F.lit("").alias("batch_id"),
        sum_or_zero("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in hash_cols),
    )
    return overall.unionByName(
        batch_sketches.withColumn("scope", F.lit("batch"))
    ).withColumns({name: F.hll_sketch_estimate(name) for name in hash_cols})


def _materialize_counts(*counts: DataFrame) -> list[DataFrame]:
    """Materialize counts that a query plan reuses, so that their source is scanned only once."""
    return run_concurrently(
        counts[0].sparkSession, [partial(materialize, df) for df in counts]
    )


def _fingerprint(*columns: str) -> Column:
    # xxhash64 skips nulls, so without the null flags (null, "a") would collide with ("a", null).
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))
