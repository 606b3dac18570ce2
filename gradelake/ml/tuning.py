"""Tune the forest's maximum depth with stratified cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradelake.concurrency import run_concurrently
from gradelake.ml.forest import ForestSettings, ForestTrainer
from gradelake.ml.labels import LABEL, profile_counts, select_features, with_label
from gradelake.ml.roc import roc_auc
from gradelake.ml.split import with_folds
from gradelake.ml.training import RECORD_KEY
from gradelake.sources.literals import literal_frame
from gradelake.sources.scratch import materialize


def cross_validate_depth(
    history: DataFrame,
    depths: Sequence[int] = (3, 6, 9),
    folds: int = 3,
    settings: ForestSettings = ForestSettings(trees=100),
) -> DataFrame:
    """Compute the validation AUC for each depth and fold, training on the remaining folds.

    ``chosen`` marks the depth with the highest mean AUC; ties go to the smallest depth. The history
    is aggregated to counts per fold and profile once, and every fit reuses those counts.
    """
    spark = history.sparkSession
    labelled = select_features(with_label(history), RECORD_KEY, LABEL)
    profiles = materialize(
        profile_counts(with_folds(labelled, RECORD_KEY, folds), "fold")
    )
    train_dfs = [profiles.filter(F.col("fold") != fold) for fold in range(folds)]
    trainers = run_concurrently(
        spark, [partial(ForestTrainer, df, settings) for df in train_dfs]
    )

    def score_fold(depth: int, fold: int) -> DataFrame:
        scored = (
            trainers[fold].fit(depth).score_each(profiles.filter(F.col("fold") == fold))
        )
        outcomes = scored.select("fold", "positives", "negatives", "risk_probability")
        return materialize(outcomes.withColumn("max_depth", F.lit(depth)))

    trials = [
        (depth, fold) for depth in sorted(depths, reverse=True) for fold in range(folds)
    ]
    tasks = [partial(score_fold, *trial) for trial in trials]
    scored = reduce(DataFrame.union, run_concurrently(spark, tasks))
    trial_key = ["max_depth", "fold"]
    rank_window = Window.orderBy(F.desc_nulls_last("mean_auc"), "max_depth")
    return (
        literal_frame(spark, trials, "max_depth int, fold int")
        .join(roc_auc(scored, "risk_probability", trial_key), trial_key, "left")
        .fillna(0, ["positives", "negatives"])
        .select(
            *trial_key,
            (F.col("positives") + F.col("negatives")).alias("test_rows"),
            F.col("positives").alias("test_at_risk"),
            "roc_auc",
            F.avg("roc_auc").over(Window.partitionBy("max_depth")).alias("mean_auc"),
        )
        .withColumn("chosen", F.rank().over(rank_window) == 1)
    )
