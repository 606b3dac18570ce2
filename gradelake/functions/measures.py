"""Arithmetic shared by reports and metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradelake.schema import SCORES


def sum_or_zero(column: Column | str) -> Column:
    """Sum the column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clamp_probability(probability: str) -> Column:
    """Clamp a non-null probability to [0, 1], as a faulty model may have stored invalid values."""
    return F.expr(f"least(greatest({probability}, 0D), 1D)")


def score_totals() -> list[Column]:
    """Build the ``score_sum`` and ``scored`` aggregates over facts that have all three scores.

    Both are integers, so they can be rolled up to any coarser grain in any order, and means
    derived from them do not depend on how the rows were partitioned.
    """
    total_expr = " + ".join(f"bigint({name})" for name in SCORES)
    return [
        F.expr(f"sum({total_expr}) AS score_sum"),
        F.expr(f"count({total_expr}) AS scored"),
    ]


def mean_overall(score_sum: Column, scored_count: Column) -> Column:
    """Return the mean across all three scores, or null if no fact has all three."""
    return F.try_divide(score_sum, scored_count * len(SCORES))


def rounded_mean_overall(score_sum: Column, scored_count: Column) -> Column:
    """Return the mean across all three scores to two decimals, rounding half away from zero.

    Rounding uses integer arithmetic because a double cannot exactly represent a tie such as 64.085.
    """
    abs_sum = F.abs(score_sum).cast("decimal(20,0)")
    num_scores = scored_count * len(SCORES)
    hundredths = F.call_function("div", abs_sum * 200 + num_scores, num_scores * 2)
    return F.when(score_sum < 0, -hundredths).otherwise(hundredths) / 100
