"""Walk-forward backtest with quarterly retraining, evaluating the forest on unseen students."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.concurrency import run_concurrently
from gradelake.functions.measures import sum_or_zero
from gradelake.functions.risk import is_flagged
from gradelake.ml.forest import ForestSettings, fit_forest
from gradelake.ml.labels import profile_counts, with_label
from gradelake.ml.roc import roc_auc
from gradelake.schema import CATEGORIES
from gradelake.sources.literals import literal_frame
from gradelake.sources.scratch import materialize

_SIZES_SCHEMA = (
    "quarter_start date, training_rows bigint, students bigint, at_risk bigint"
)
_OUTCOMES_SCHEMA = (
    "quarter_start date, positives bigint, negatives bigint, risk_probability double, "
    "predicted_risk int"
)


def run_quarterly_backtest(
    history: DataFrame,
    deliveries: DataFrame,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Evaluate each delivery quarter using a forest trained on all earlier quarters.

    Records without a delivery are excluded. ``flagged``, ``caught`` and ``roc_auc`` are null until
    the training data contains both classes. The history is read once and reused for every fit.
    """
    spark = history.sparkSession
    class_sums = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    quarter_start = F.trunc("received_at", "quarter").alias("quarter_start")
    profiles = materialize(
        profile_counts(with_label(history), "batch_id")
        .join(deliveries.select("batch_id", quarter_start), "batch_id")
        .groupBy("quarter_start", *CATEGORIES)
        .agg(*class_sums)
    )

    quarter_counts = sorted(
        profiles.groupBy("quarter_start").agg(*class_sums).collect()
    )
    sizes = []
    trainable_quarters = []
    training_rows = 0
    training_positives = 0
    for quarter, positives, negatives in quarter_counts:
        sizes.append((quarter, training_rows, positives + negatives, positives))
        if 0 < training_positives < training_rows:
            trainable_quarters.append(quarter)
        training_rows += positives + negatives
        training_positives += positives

    empty_outcomes = literal_frame(spark, [], _OUTCOMES_SCHEMA)

    def fit_and_score(quarter: date) -> DataFrame:
        model = fit_forest(profiles.filter(F.col("quarter_start") < quarter), settings)
        scored = model.score_each(profiles.filter(F.col("quarter_start") == quarter))
        return materialize(scored.select(empty_outcomes.columns))

    tasks = [
        partial(fit_and_score, quarter) for quarter in reversed(trainable_quarters)
    ]
    outcomes = reduce(DataFrame.union, run_concurrently(spark, tasks), empty_outcomes)
    flag_counts = outcomes.groupBy("quarter_start").agg(
        sum_or_zero(
            F.when(is_flagged(), F.col("positives") + F.col("negatives"))
        ).alias("flagged"),
        sum_or_zero(F.when(is_flagged(), F.col("positives"))).alias("caught"),
    )
    auc_by_quarter = roc_auc(outcomes, "risk_probability", ["quarter_start"])
    return (
        literal_frame(spark, sizes, _SIZES_SCHEMA)
        .join(flag_counts, "quarter_start", "left")
        .join(
            auc_by_quarter.select("quarter_start", "roc_auc"), "quarter_start", "left"
        )
    )
