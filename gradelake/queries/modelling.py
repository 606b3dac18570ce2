"""Queries for training data preparation, model training and scoring."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradelake.concurrency import run_concurrently
from gradelake.functions.risk import RULES
from gradelake.ml import (
    baseline,
    clusters,
    encoding,
    explain,
    labels,
    monitoring,
    tuning,
)
from gradelake.ml.backtest import run_quarterly_backtest
from gradelake.ml.labels import LABEL
from gradelake.ml.split import with_split
from gradelake.ml.store import ModelStore
from gradelake.ml.training import RECORD_KEY, train, train_and_save
from gradelake.queries.common import (
    read_history,
    train_and_reload_model,
    create_trained_store,
)
from gradelake.schema import CATEGORIES, DATA_COLUMNS
from gradelake.sources.dataset import read_table, read_tables
from gradelake.sources.scratch import materialize, new_workspace


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each record's model features: the five raw categorical columns."""
    return labels.select_features(
        read_table(spark, data_dir, "exam_results"), RECORD_KEY
    )


def at_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's label with the math and reading scores it is derived from."""
    return _read_labelled_history(spark, data_dir).select(
        RECORD_KEY, "math_score", "reading_score", LABEL
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historical records in each class of the at-risk label."""
    return labels.class_balance(_read_labelled_history(spark, data_dir))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights from the training split only."""
    split_df = with_split(_read_labelled_history(spark, data_dir), RECORD_KEY)
    return labels.class_weights(split_df.filter("split = 'train'"))


def labelled_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set of categorical features, labels and balanced class weights."""
    weighted = labels.with_class_weights(_read_labelled_history(spark, data_dir))
    return weighted.select(RECORD_KEY, *CATEGORIES, LABEL, "class_rows", "weight")


def label_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class balance per batch with and without writing scores in the label rule."""
    return labels.label_rule_impact(read_table(spark, data_dir, "exam_results"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign records to an exact, deterministic 80/20 stratified split."""
    return with_split(_read_labelled_history(spark, data_dir), RECORD_KEY).select(
        RECORD_KEY, LABEL, "split"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged category to its one-hot index, using an encoding fitted on the history."""
    history, staged = read_tables(spark, data_dir, "exam_results", "staging_scores")
    return encoding.with_category_indices(
        labels.select_features(staged), encoding.build_category_index(history)
    )


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest and return its version, row counts and holdout metrics."""
    return (
        create_trained_store(spark, data_dir)
        .training_records()
        .select(
            "model_version",
            "training_rows",
            "test_rows",
            "at_risk_rows",
            "confusion.*",
            "metrics.at_risk_precision",
            "metrics.at_risk_recall",
            "metrics.roc_auc",
        )
    )


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest and summarize the structure of each tree."""
    return explain.summarise_trees(create_trained_store(spark, data_dir).tree_nodes())


def training_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest and return its stored metadata."""
    return (
        create_trained_store(spark, data_dir)
        .training_records()
        .selectExpr(
            "model_version",
            "trained_at_utc",
            "library_version",
            "training_rows",
            "test_rows",
            "at_risk_label_definition",
            "array_join(features, ',') AS features",
            "metrics.*",
        )
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical record's probability and prediction; ``split`` marks the holdout."""
    training = train(read_history(spark, data_dir))
    scored = training.model.score(training.rows)
    return scored.select(
        RECORD_KEY, LABEL, "split", "risk_probability", "predicted_risk"
    )


def predict_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the staged rows with a newly trained random forest, replacing their predictions."""
    model = train(read_history(spark, data_dir)).model
    scored = model.score(read_table(spark, data_dir, "staging_scores"))
    return scored.select(*DATA_COLUMNS, "predicted_risk")


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return its probability and actual outcomes per holdout profile."""
    training = train(read_history(spark, data_dir))
    scored = training.model.score_profiles(training.held_out)
    return scored.select(*CATEGORIES, "positives", "negatives", "risk_probability")


def versioned_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the staged batch with a saved and reloaded model, tagging rows with its version."""
    staged = read_table(spark, data_dir, "staging_scores").select(*DATA_COLUMNS)
    scored = train_and_reload_model(spark, data_dir).score(staged)
    return scored.withColumnRenamed("predicted_risk", "new_flag")


def rescore_silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore silver with a new model, save the result and compare old and new flags per batch."""
    store = ModelStore(new_workspace(spark, "models"))
    model = train_and_save(read_history(spark, data_dir), store)
    rescored = monitoring.rescore(read_table(spark, data_dir, "silver_scores"), model)
    return monitoring.compare_flags(
        materialize(rescored, new_workspace(spark, "rescored"))
    )


def retrain_with_writing_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save models with and without writing in the label and return holdout metrics."""
    history = read_history(spark, data_dir)
    store = ModelStore(new_workspace(spark, "models"))
    run_concurrently(
        spark,
        [partial(train_and_save, history, store, rule) for rule in RULES.values()],
    )
    return store.training_records().select(
        "label_rule", "at_risk_rows", "test_rows", "confusion.*", "metrics.roc_auc"
    )


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three tree depths on three folds and return the AUCs and the best depth."""
    return tuning.cross_validate_depth(read_table(spark, data_dir, "exam_results"))


def early_warning_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each quarter with a random forest trained only on earlier deliveries."""
    return run_quarterly_backtest(
        *read_tables(spark, data_dir, "exam_results", "deliveries")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical features and their values by importance in a newly trained random forest."""
    training = train(read_history(spark, data_dir))
    return explain.feature_importance(training.model, training.profiles)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each student profile's risk with a baseline logistic regression."""
    return baseline.fit_logistic_baseline(read_table(spark, data_dir, "exam_results"))


def score_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster on all three scores into four attainment tiers, with at-risk students per tier."""
    return clusters.cluster_by_scores(read_table(spark, data_dir, "fact_scores"))


def _read_labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.with_label(read_table(spark, data_dir, "exam_results"))
