"""Queries that evaluate the predictions stored in silver against actual student scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradelake.ml import metrics, monitoring, roc
from gradelake.sources.dataset import read_table, read_tables


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of stored predictions against actual outcomes."""
    return metrics.confusion_matrix(
        metrics.confusion_counts(_outcomes(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus averages and accuracy."""
    return metrics.classification_report(
        metrics.confusion_counts(_outcomes(spark, data_dir))
    )


def metric_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 95% bootstrap confidence intervals for precision, recall and accuracy."""
    return metrics.bootstrap_intervals(
        metrics.confusion_counts(_outcomes(spark, data_dir))
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the stored probabilities, per run and overall."""
    return roc.roc_auc_by_batch(_outcomes(spark, data_dir), "model_score")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each historical model's ROC AUC over all rows it scored, to within 0.005."""
    return roc.estimate_roc_auc(
        _outcomes_by_model(spark, data_dir), "model_score", ["model_id"]
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each historical model's probabilities with observed at-risk rates, in bins of 0.1."""
    return metrics.calibration(
        _outcomes_by_model(spark, data_dir), "model_score", ["model_id"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare true and false positives at each threshold of the stored probability."""
    return metrics.threshold_sweep(_outcomes(spark, data_dir), "model_score")


def subgroup_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false negative and false positive rates across student subgroups."""
    return metrics.subgroup_error_rates(_outcomes(spark, data_dir))


def model_recorded_vs_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's holdout metrics with its live metrics on later batches."""
    tables = read_tables(spark, data_dir, "model_files", "deliveries", "silver_scores")
    return monitoring.compare_recorded_and_live_metrics(*tables)


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_outcomes(read_table(spark, data_dir, "silver_scores"))


def _outcomes_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    batch_models = (
        read_table(spark, data_dir, "deliveries")
        .select("batch_id", "model_id")
        .dropna()
    )
    return _outcomes(spark, data_dir).join(batch_models, "batch_id")
