"""Binary classification metrics derived from confusion matrix counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelake.functions.columns import struct_array
from gradelake.functions.measures import clamp_probability, divide_or_zero, sum_or_zero
from gradelake.functions.risk import is_at_risk
from gradelake.functions.text import folded
from gradelake.ml.split import SEED
from gradelake.operators.profiling import unpivot_categories
from gradelake.sources.literals import literal_frame
from gradelake.sources.scratch import materialize

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
BOOTSTRAP_RESAMPLES = 200


def with_outcomes(df: DataFrame) -> DataFrame:
    """Add 0/1 ``positives`` and ``negatives`` columns based on each row's actual scores.

    The metric functions expect these columns, which profile counts also provide.
    """
    at_risk = is_at_risk().cast("int")
    return df.withColumns({"positives": at_risk, "negatives": 1 - at_risk})


def confusion_counts(outcomes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, ignoring rows without a 0/1 prediction."""
    prediction = F.col("predicted_risk")
    return (
        outcomes.filter(prediction.isin(0, 1))
        .groupBy(*group_cols)
        .agg(
            sum_or_zero(F.col("positives") * prediction).alias("tp"),
            sum_or_zero(F.col("negatives") * prediction).alias("fp"),
            sum_or_zero(F.col("positives") * (1 - prediction)).alias("fn"),
            sum_or_zero(F.col("negatives") * (1 - prediction)).alias("tn"),
        )
    )


def precision() -> Column:
    """Compute precision from confusion counts, or 0 if there are no predicted positives."""
    return divide_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))


def recall() -> Column:
    """Compute recall from confusion counts, or 0 if there are no actual positives."""
    return divide_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Unpivot confusion counts into four rows of ``actual``, ``predicted`` and ``row_count``."""
    cell_labels = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    cells = struct_array(
        {
            "actual": F.lit(actual),
            "predicted": F.lit(predicted),
            "row_count": F.col(cell),
        }
        for cell, (actual, predicted) in cell_labels.items()
    )
    return counts.select(F.inline(cells))


def classification_report(counts: DataFrame) -> DataFrame:
    """Compute per-class metrics, their averages and accuracy from one row of confusion counts."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    total = tp + fp + fn + tn
    negative = _class_metrics(tn, fn, fp)
    positive = _class_metrics(tp, fp, fn)
    metric_names = ("precision", "recall", "f1")
    macro = {name: (negative[name] + positive[name]) / 2 for name in metric_names}
    weighted = {
        name: divide_or_zero(
            negative[name] * negative["support"] + positive[name] * positive["support"],
            total,
        )
        for name in metric_names
    }
    undefined = F.lit(None).cast("double")
    accuracy = {
        "precision": undefined,
        "recall": undefined,
        "f1": divide_or_zero(tp + tn, total),
    }
    report_rows = {
        "Not at risk": negative,
        "At risk": positive,
        "accuracy": {**accuracy, "support": total},
        "macro avg": {**macro, "support": total},
        "weighted avg": {**weighted, "support": total},
    }
    report = struct_array(
        {"class_name": F.lit(name), **row} for name, row in report_rows.items()
    )
    return counts.select(F.inline(report))


def threshold_sweep(outcomes: DataFrame, score_col: str) -> DataFrame:
    """Compute confusion counts and rates at each whole-percent threshold from 0 to 100.

    A row is flagged if its score exceeds the threshold. Rows are bucketed by the highest threshold
    they exceed, which reduces the sweep to a running sum over at most 102 rows.
    """
    rounded = F.rint(clamp_probability(score_col) * 100).cast("int")
    bucket = F.when(F.col(score_col) > rounded / 100, rounded).otherwise(rounded - 1)
    thresholds = literal_frame(
        outcomes.sparkSession,
        [(percent, 0, 0) for percent in range(101)],
        "threshold_percent int, positives bigint, negatives bigint",
    )
    threshold_window = Window.orderBy("threshold_percent")
    flagged_window = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    unflagged_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        outcomes.filter(F.isnotnull(score_col))
        .select(bucket.alias("threshold_percent"), "positives", "negatives")
        .unionByName(thresholds)
        .groupBy("threshold_percent")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
        .select(
            "threshold_percent",
            F.sum("positives").over(flagged_window).alias("tp"),
            F.sum("negatives").over(flagged_window).alias("fp"),
            F.sum("positives").over(unflagged_window).alias("fn"),
            F.sum("negatives").over(unflagged_window).alias("tn"),
        )
        .fillna(0)
        .filter(F.col("threshold_percent") >= 0)
        .withColumns(
            {
                "precision": precision(),
                "recall": recall(),
                "false_alarm_rate": divide_or_zero(
                    F.col("fp"), F.col("fp") + F.col("tn")
                ),
            }
        )
    )


def calibration(
    outcomes: DataFrame, probability_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compare mean predicted probability with the observed rate, per group and 10% probability bin.

    A model trained on balanced classes ranks well but overestimates risk; this measures the bias.
    """
    bucket = F.least(F.floor(clamp_probability(probability_col) * 10), F.lit(9)).cast(
        "int"
    )
    row_count = F.col("positives") + F.col("negatives")
    return (
        outcomes.filter(F.isnotnull(probability_col))
        .groupBy(*group_cols, (bucket * 10).alias("band_percent"))
        .agg(
            F.sum(row_count).alias("students"),
            F.sum("positives").alias("at_risk"),
            (F.sum(row_count * F.col(probability_col)) / F.sum(row_count)).alias(
                "mean_probability"
            ),
            (F.sum("positives") / F.sum(row_count)).alias("at_risk_rate"),
        )
        .withColumn("overstatement", F.col("mean_probability") - F.col("at_risk_rate"))
    )


def subgroup_error_rates(outcomes: DataFrame) -> DataFrame:
    """Compute false negative and false positive rates for each normalised category value."""
    tp, fp, fn, tn = (F.sum(name) for name in CONFUSION_COLUMNS)
    unpivoted = unpivot_categories(
        outcomes, ["predicted_risk", "positives", "negatives"]
    )
    raw_counts = materialize(
        confusion_counts(unpivoted, ["column_name", "category_value"])
    )
    overall = raw_counts.groupBy("column_name").agg(
        F.try_divide(fn, tp + fn).alias("overall")
    )
    return (
        raw_counts.groupBy("column_name", folded("category_value"))
        .agg(
            (tp + fp + fn + tn).alias("row_count"),
            (tp + fn).alias("at_risk"),
            ((tp + fp) / (tp + fp + fn + tn)).alias("flagged_rate"),
            F.try_divide(fn, tp + fn).alias("miss_rate"),
            F.try_divide(fp, fp + tn).alias("false_alarm_rate"),
        )
        .join(overall, "column_name")
        .filter(F.isnotnull("category_value"))
        .withColumn("miss_ratio", F.try_divide("miss_rate", "overall"))
        .drop("overall")
    )


def bootstrap_intervals(
    counts: DataFrame, num_resamples: int = BOOTSTRAP_RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Compute 95% percentile intervals for precision, recall and accuracy from one row of counts.

    Sampling n rows with replacement gives multinomial confusion counts, so the resamples are drawn
    directly from that distribution and the input is read only once.
    """
    observed = np.array(counts.select(*CONFUSION_COLUMNS).first())
    total = observed.sum()
    samples = np.random.default_rng(seed).multinomial(
        total, observed / max(total, 1), num_resamples
    )
    resampled = _metric_fractions(*samples.T)
    intervals = []
    for metric, (numerator, denominator) in _metric_fractions(*observed).items():
        if not denominator:
            intervals.append((metric, 0, None, None, None))
            continue
        numerators, denominators = resampled[metric]
        is_defined = denominators > 0
        bounds = np.percentile(
            numerators[is_defined] / denominators[is_defined], [2.5, 97.5]
        )
        intervals.append((metric, denominator, numerator / denominator, *bounds))
    return literal_frame(
        counts.sparkSession,
        intervals,
        "metric string, base_rows bigint, estimate double, lower_bound double, upper_bound double",
    )


def _metric_fractions(
    tp: np.ndarray, fp: np.ndarray, fn: np.ndarray, tn: np.ndarray
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    return {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "accuracy": (tp + tn, tp + fp + fn + tn),
    }


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(tp * 2, tp * 2 + fp + fn),
        "support": tp + fn,
    }
