"""Test metrics and other numerical operators against brute-force reference implementations."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gradelake.functions.measures import rounded_mean_overall
from gradelake.ml import metrics, roc
from gradelake.ml.baseline import fit_logistic_baseline
from gradelake.ml.clusters import cluster_by_scores
from gradelake.operators.lineage import model_versions
from gradelake.operators.profiling import distinct_profiles
from gradelake.schema import CATEGORIES, FACTS, SCORES
from gradelake.sources.dataset import TABLE_SCHEMAS, read_table
from gradelake.sources.literals import literal_frame
from tests.support import (
    assert_same_rows,
    make_df,
    make_exam_history_df,
    pairwise_auc,
    staged,
    collect_sorted_rows,
)

OUTCOMES_SCHEMA = "model int, score double, positives bigint, negatives bigint"
CONFUSION_MATRIX_SCHEMA = "tp bigint, fp bigint, fn bigint, tn bigint"


def make_outcomes_df(spark, labels, scores, model=0):
    rows = [(model, score, label, 1 - label) for label, score in zip(labels, scores)]
    return literal_frame(spark, rows, OUTCOMES_SCHEMA)


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    tied_df = make_outcomes_df(spark, [0, 0, 1, 1, 1], [0.1, 0.5, 0.5, 0.9, None])
    assert collect_sorted_rows(roc.roc_auc(tied_df, "score")) == [(2, 2, 0.875)]
    assert collect_sorted_rows(
        roc.roc_auc(tied_df.where("positives = 1"), "score")
    ) == [(2, 0, None)]


def test_auc_matches_pairwise_reference_at_any_score_scale(spark):
    rng = random.Random(1)
    extremes = [float("-inf"), -1e300, -0.0, 0.0, 5e-324, float("inf")]
    scores = [
        rng.choice([*extremes, rng.random(), rng.gauss(0, 1e9)]) for _ in range(800)
    ]
    labels = [int(rng.random() < (0.5 if score > 0 else 0.2)) for score in scores]
    ranks = pd.Series(scores).rank()
    actual_auc = (
        roc.roc_auc(make_outcomes_df(spark, labels, scores), "score").first().roc_auc
    )
    assert actual_auc == pytest.approx(pairwise_auc(labels, ranks), abs=1e-12)


def test_auc_handles_pair_counts_beyond_bigint_range(spark):
    trillion = 10**12
    rows = [(0, 0.1, trillion, 3 * trillion), (0, 0.9, 3 * trillion, trillion)]
    outcomes_df = literal_frame(spark, rows, OUTCOMES_SCHEMA)
    assert roc.roc_auc(outcomes_df, "score").first().roc_auc == 0.75


def test_auc_estimate_is_within_tolerance_for_narrow_score_range(spark):
    rng = random.Random(2)
    wide_scores = [rng.random() for _ in range(2000)]
    labels = [int(rng.random() < score) for score in wide_scores]
    narrow_scores = [0.5 + score * 1e-9 for score in wide_scores]
    outcomes_df = make_outcomes_df(spark, labels, wide_scores).union(
        make_outcomes_df(spark, labels, narrow_scores, model=1)
    )
    estimates = roc.estimate_roc_auc(outcomes_df, "score", ["model"]).collect()
    exact_auc = pairwise_auc(labels, wide_scores)
    assert [row.roc_auc for row in estimates] == pytest.approx(
        [exact_auc, exact_auc], abs=0.005
    )


def test_threshold_sweep_excludes_scores_equal_to_threshold(spark):
    thresholds = [percent / 100 for percent in range(101)]
    scores = [
        -3.0,
        1e30,
        *thresholds,
        *np.nextafter(thresholds, 2),
        *np.nextafter(thresholds, -2),
    ]
    sweep_df = metrics.threshold_sweep(
        make_outcomes_df(spark, [1] * len(scores), scores), "score"
    )
    expected = [
        (percent, sum(score > percent / 100 for score in scores))
        for percent in range(101)
    ]
    assert collect_sorted_rows(sweep_df, "threshold_percent", "tp") == expected


def test_classification_report_for_known_confusion_matrix(spark):
    report_df = metrics.classification_report(
        literal_frame(spark, [(20, 53, 13, 114)], CONFUSION_MATRIX_SCHEMA)
    )
    metrics_by_class = {row.class_name: row[1:] for row in report_df.collect()}
    assert metrics_by_class["At risk"] == pytest.approx(
        (20 / 73, 20 / 33, 40 / 106, 33)
    )
    assert metrics_by_class["accuracy"] == (None, None, 0.67, 200)


def test_bootstrap_intervals_are_close_to_normal_approximation(spark):
    confusion_df = literal_frame(
        spark, [(200, 530, 130, 1140)], CONFUSION_MATRIX_SCHEMA
    )
    for row in metrics.bootstrap_intervals(confusion_df).collect():
        std_error = (row.estimate * (1 - row.estimate) / row.base_rows) ** 0.5
        assert row.lower_bound == pytest.approx(
            row.estimate - 1.96 * std_error, abs=std_error
        )
        assert row.upper_bound == pytest.approx(
            row.estimate + 1.96 * std_error, abs=std_error
        )


@pytest.mark.parametrize("true_negatives", [0, 9])
def test_bootstrap_interval_is_null_for_zero_denominator(spark, true_negatives):
    confusion_df = literal_frame(
        spark, [(0, 0, 0, true_negatives)], CONFUSION_MATRIX_SCHEMA
    )
    intervals = collect_sorted_rows(metrics.bootstrap_intervals(confusion_df))
    assert intervals[1:] == [
        ("precision", 0, None, None, None),
        ("recall", 0, None, None, None),
    ]


@pytest.mark.parametrize(
    ("score_sum", "scored", "mean"),
    [
        (38451, 200, 64.09),
        (-38451, 200, -64.09),
        (None, 0, None),
        (3 * 10**18, 10**12, 1e6),
    ],
)
def test_mean_rounds_half_away_from_zero(spark, score_sum, scored, mean):
    totals_df = literal_frame(
        spark, [(score_sum, scored)], "score_sum bigint, scored bigint"
    )
    mean_expr = rounded_mean_overall(F.col("score_sum"), F.col("scored"))
    assert totals_df.select(mean_expr).first()[0] == mean


def assert_logistic_optimum(profiles_pdf: pd.DataFrame) -> None:
    """Assert L2 optimality: residuals sum to zero and each coefficient is its residual sum / penalty."""
    indicators = pd.get_dummies(profiles_pdf[list(CATEGORIES)], dummy_na=True).to_numpy(
        float
    )
    probability = profiles_pdf.risk_probability
    residuals = (
        profiles_pdf.at_risk - profiles_pdf.students * probability
    ) / profiles_pdf.students.sum()
    coefficients = indicators.T @ residuals / 0.01
    intercepts = np.log(probability / (1 - probability)) - indicators @ coefficients
    assert abs(residuals.sum()) < 1e-7 and np.ptp(intercepts) < 1e-5


def test_logistic_regression_converges(spark, data_dirs):
    history_df = read_table(spark, data_dirs["rough"], "exam_results")
    assert_logistic_optimum(fit_logistic_baseline(history_df).toPandas())


def test_logistic_regression_converges_with_rare_perfect_predictor(spark):
    df = staged(spark, *[{}] * 500, *[{"gender": None, "math_score": 1}] * 12)
    assert_logistic_optimum(fit_logistic_baseline(df).toPandas())


@pytest.mark.parametrize("values", [500, 3000])
def test_logistic_regression_converges_with_high_cardinality_feature(spark, values):
    category_expr = F.expr(f"string(record_id % {values})")
    predictions_df = fit_logistic_baseline(
        make_exam_history_df(spark, 4000).withColumn(
            "parental_education", category_expr
        )
    )
    assert_logistic_optimum(predictions_df.toPandas())


def test_logistic_regression_returns_null_probability_for_single_class(spark):
    predictions_df = fit_logistic_baseline(
        staged(spark, {"gender": "A "}, {"gender": "a"})
    )
    assert collect_sorted_rows(
        predictions_df, "gender", "students", "risk_probability"
    ) == [("a", 2, None)]


def reference_kmeans(points: np.ndarray) -> list[tuple]:
    centroids = np.repeat([[35.0], [55.0], [70.0], [85.0]], 3, axis=1)
    for _ in range(10):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    is_at_risk = (points[:, :2] < 50).any(axis=1)
    cluster_masks = [assignments == cluster for cluster in range(4)]
    return [
        (i + 1, *centroids[i], mask.sum(), is_at_risk[mask].sum())
        for i, mask in enumerate(cluster_masks)
    ]


def test_clusters_match_reference_kmeans(spark, data_dirs):
    facts_df = read_table(spark, data_dirs["rough"], FACTS.name)
    points = facts_df.select(*SCORES).toPandas().to_numpy(float)
    is_valid = ((points >= 0) & (points <= 100)).all(axis=1)
    assert_same_rows(
        cluster_by_scores(facts_df).collect(), reference_kmeans(points[is_valid])
    )


def test_kmeans_breaks_ties_by_lowest_cluster_id_and_keeps_empty_clusters(spark):
    facts_df = make_df(
        spark, FACTS.schema, [dict.fromkeys(SCORES, 45), {"math_score": 101}]
    )
    assert_same_rows(
        cluster_by_scores(facts_df).collect(),
        reference_kmeans(np.array([[45.0, 45.0, 45.0]])),
    )


def test_distinct_profiles_distinguishes_nulls_empty_strings_and_columns(spark):
    pairs = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("a", "")]
    df = staged(
        spark,
        *(
            {"gender": gender, "race_ethnicity": ethnicity}
            for gender, ethnicity in pairs
        ),
    )
    estimates_df = distinct_profiles(df.withColumn("batch_id", F.lit("b")))
    assert collect_sorted_rows(estimates_df) == [
        ("all", "", 5, 4, 4),
        ("batch", "b", 5, 4, 4),
    ]


def test_model_metadata_must_be_single_valid_json_object(spark):
    # These documents are synthetic, and most are intentionally invalid.
    source_by_metadata = {
        ' {"model_version": "v"}\n': "metadata",
        '{"model_version": "v", "k": 1, "k": 2}': "metadata",
        '{"model_version": "v", "seal": {"items": [1]}}': "metadata",
        '{"model_version": "v"},"x":1': "hash",
        '{"model_version": "v"},{"seal": ""}]} trailing': "hash",
        '{"model_version": "v", "k": tru}': "hash",
        '{"model_version": "v", "k": NaN}': "hash",
        '{"model_version": null}': "none",
        '{"nested": {"model_version": "v"}}': "none",
        '{"model_version": "v"': "hash",
        '{"model_version": "v"} trailing': "hash",
        '{"model_version": "v"}}': "hash",
        "{'model_version': 'v'}": "hash",
        '[{"model_version": "v"}]': "hash",
        "null": "hash",
        "": "hash",
    }
    rows = [(i, b"abc", metadata) for i, metadata in enumerate(source_by_metadata)]
    versions = collect_sorted_rows(
        model_versions(literal_frame(spark, rows, TABLE_SCHEMAS["model_files"]))
    )
    version_by_source = {"metadata": "v", "none": "unknown", "hash": "ba7816bf8f01"}
    assert [row[1:] for row in versions] == [
        (version_by_source[source], source) for source in source_by_metadata.values()
    ]
