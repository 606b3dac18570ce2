"""Model monitoring: performance on live batches and comparison with newer models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.functions.model_metadata import extract_json_fields, parse_json_object
from gradelake.functions.risk import is_at_risk, is_flagged
from gradelake.ml import metrics
from gradelake.ml.model import RiskModel

_SIZE_FIELDS = ("training_rows", "test_rows")
_METRICS = {
    "roc_auc": "recorded_auc",
    "at_risk_precision": "recorded_precision",
    "at_risk_recall": "recorded_recall",
}


def compare_recorded_and_live_metrics(
    model_files: DataFrame, deliveries: DataFrame, silver: DataFrame
) -> DataFrame:
    """Compare the holdout metrics in each model's metadata with those on the batches it scored."""
    metadata = parse_json_object("metadata_json", *_SIZE_FIELDS, "metrics")
    holdout_metrics = extract_json_fields(F.col("document.metrics"), *_METRICS)
    sizes = {key: F.col("document")[key].try_cast("double") for key in _SIZE_FIELDS}
    recorded_metrics = model_files.withColumn("document", metadata).select(
        "model_id",
        *(size.try_cast("bigint").alias(key) for key, size in sizes.items()),
        *(
            holdout_metrics[key].try_cast("double").alias(name)
            for key, name in _METRICS.items()
        ),
    )
    live_metrics = (
        metrics.confusion_counts(metrics.with_outcomes(silver), ["batch_id"])
        .join(deliveries, "batch_id")
        .groupBy("model_id")
        .agg(*(F.sum(name).alias(name) for name in metrics.CONFUSION_COLUMNS))
        .select(
            "model_id",
            sum(map(F.col, metrics.CONFUSION_COLUMNS)).alias("live_rows"),
            metrics.precision().alias("live_precision"),
            metrics.recall().alias("live_recall"),
        )
    )
    return recorded_metrics.join(live_metrics, "model_id", "left").fillna(
        0, ["live_rows"]
    )


def rescore(df: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``risk_probability``, ``new_flag`` and ``model_version``, keeping ``predicted_risk``."""
    return (
        model.score(df.withColumnRenamed("predicted_risk", "_stored_flag"))
        .withColumnRenamed("predicted_risk", "new_flag")
        .withColumnRenamed("_stored_flag", "predicted_risk")
    )


def compare_flags(rescored: DataFrame) -> DataFrame:
    """Compare stored and new predictions per batch: flagged rows, true positives and changes."""
    old_flag = is_flagged()
    new_flag = is_flagged("new_flag")
    at_risk = is_at_risk()
    conditions = {
        "at_risk": at_risk,
        "old_flagged": old_flag,
        "old_caught": old_flag & at_risk,
        "new_flagged": new_flag,
        "new_caught": new_flag & at_risk,
        "newly_flagged": new_flag & ~old_flag,
        "cleared": old_flag & ~new_flag,
    }
    return rescored.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
