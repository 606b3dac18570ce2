"""Area under the ROC curve: the probability that an at-risk student outranks one not at risk.

Computed as a rank sum with ties counting half (Hanley and McNeil, 1982), without enumerating pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions.measures import clamp_probability, sum_or_zero
from gradelake.operators.ordering import (
    range_bounds,
    exclusive_running_sum,
    with_range_bucket,
)
from gradelake.sources.literals import literal_frame
from gradelake.sources.scratch import materialize

HISTOGRAM_BINS = 4096


def roc_auc(
    outcomes: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``roc_auc`` for each group.

    The AUC is null for a single-class group, and rows with a null score are ignored. Scores are
    range-partitioned and ranked in parallel, so neither a skewed group nor billions of distinct
    scores end up in one task.
    """
    return _rank_sum_auc(
        outcomes, score_col, group_cols, range_bounds(outcomes, score_col)
    )


def roc_auc_by_batch(outcomes: DataFrame, score_col: str) -> DataFrame:
    """Compute ``roc_auc`` per batch (scope ``batch``) and overall (scope ``all``)."""
    # Count each row twice: under its own batch, and under a null batch_id for the overall result.
    exploded = outcomes.withColumn(
        "batch_id", F.explode(F.array("batch_id", F.lit(None)))
    )
    # Add an unscored placeholder so the overall row appears even when there are no batches.
    placeholder = literal_frame(outcomes.sparkSession, [(None,)], "batch_id string")
    scoped = exploded.unionByName(placeholder, allowMissingColumns=True)
    scope = F.when(F.isnull("batch_id"), "all").otherwise("batch").alias("scope")
    auc_df = _rank_sum_auc(
        scoped, score_col, ["batch_id"], range_bounds(outcomes, score_col)
    )
    return auc_df.select(scope, "*").fillna("", ["batch_id"])


def estimate_roc_auc(
    outcomes: DataFrame,
    probability_col: str,
    group_cols: Sequence[str],
    tolerance: float = 0.005,
) -> DataFrame:
    """Estimate ``roc_auc`` within ``tolerance`` from a fixed-size histogram per non-null group.

    Only pairs in the same bin can be misranked, which bounds the error. A group falls back to the
    exact computation if its probabilities are so clustered that the bound exceeds the tolerance.
    """
    scored = outcomes.filter(F.isnotnull(probability_col))
    bins = (
        scored.groupBy(
            *group_cols,
            F.floor(clamp_probability(probability_col) * HISTOGRAM_BINS).alias("bin"),
        )
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            (F.min(probability_col) < F.max(probability_col)).alias("mixed"),
        )
        .withColumn("points", _pair_count())
    )
    ambiguous_pairs = sum_or_zero(F.when(F.col("mixed"), _pair_count())).alias("doubt")
    estimates = materialize(
        _merge_rank_segments(bins, group_cols, "bin", ambiguous_pairs).select(
            *group_cols,
            "positives",
            "negatives",
            _auc_from_points("points").alias("roc_auc"),
            F.coalesce(_auc_from_points("doubt") > tolerance, F.lit(False)).alias(
                "too_coarse"
            ),
        )
    )
    within_tolerance = estimates.filter(~F.col("too_coarse")).drop("too_coarse")
    fallback_groups = estimates.filter("too_coarse")
    if fallback_groups.isEmpty():
        return within_tolerance
    fallback_rows = scored.join(fallback_groups, list(group_cols), "left_semi")
    return within_tolerance.unionByName(
        roc_auc(fallback_rows, probability_col, group_cols)
    )


def _rank_sum_auc(
    outcomes: DataFrame,
    score_col: str,
    group_cols: Sequence[str],
    bounds: Sequence[float],
) -> DataFrame:
    has_score = F.isnotnull(score_col)
    counts = outcomes.groupBy(*group_cols, score_col).agg(
        sum_or_zero(F.when(has_score, F.col("positives"))).alias("positives"),
        sum_or_zero(F.when(has_score, F.col("negatives"))).alias("negatives"),
    )
    counts = with_range_bucket(counts, score_col, bounds).repartitionById(
        len(bounds) + 1, "_range"
    )
    ranges = _merge_rank_segments(
        counts.withColumn("points", _pair_count()), [*group_cols, "_range"], score_col
    )
    totals = _merge_rank_segments(ranges, group_cols, "_range")
    return totals.withColumn("roc_auc", _auc_from_points("points")).drop("points")


def _pair_count(negatives_col: str = "negatives") -> Column:
    # Cast to double: with a few billion rows per class, the pair count overflows a long.
    return F.expr(f"double(positives) * {negatives_col}")


def _auc_from_points(points_col: str) -> Column:
    return F.try_divide(points_col, _pair_count() * 2)


def _merge_rank_segments(
    segments: DataFrame, group_cols: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Merge consecutive segments of the ranking into one row per group.

    ``points`` counts two for every pair in which the positive ranks higher, and one for a tie.
    """
    return (
        segments.withColumn(
            "negatives_below", exclusive_running_sum("negatives", group_cols, order_col)
        )
        .groupBy(*group_cols)
        .agg(
            sum_or_zero("positives").alias("positives"),
            sum_or_zero("negatives").alias("negatives"),
            F.sum(F.col("points") + _pair_count("negatives_below") * 2).alias("points"),
            *extra_aggs,
        )
    )
