"""Test queries that train the full random forest: counts are exact and predictions beat a baseline."""

from __future__ import annotations

import re

import pytest

from gradelake.queries import (
    end_to_end,
    modelling,
    provenance,
    sql_definitions,
    streams,
)
from gradelake.schema import CATEGORIES, DATA_COLUMNS
from tests.support import (
    FACT_COLUMNS_SQL,
    VALID_ROW_PREDICATE,
    assert_same_rows,
    at_risk,
    database,
    pairwise_auc,
    collect_sorted_rows,
)

HAS_SCORES_PREDICATE = "math_score + reading_score + writing_score IS NOT NULL"


@pytest.fixture(scope="module")
def data_dir(data_dirs) -> str:
    return data_dirs["sample"]


@pytest.fixture(scope="module")
def tables(data_dir):
    connection = database(data_dir)
    connection.sql(sql_definitions()["csv_ingest"]).create_view("records")
    connection.sql(sql_definitions()["csv_file_validation"]).create_view("validated")
    connection.sql(
        f"""SELECT batch_id, received_at, count(records.source_file) AS ingested,
            count(*) FILTER ({HAS_SCORES_PREDICATE}) AS kept,
            CASE WHEN NOT readable THEN 'unreadable' WHEN kept = 0 THEN 'empty'
                WHEN bool_and({VALID_ROW_PREDICATE}) FILTER ({HAS_SCORES_PREDICATE}) THEN 'loaded'
                ELSE 'load_failed' END AS outcome
        FROM validated JOIN deliveries USING (batch_id) LEFT JOIN records USING (batch_id)
        GROUP BY batch_id, received_at, readable"""
    ).create_view("runs")
    connection.sql(
        "FROM runs WHERE outcome = 'loaded' ORDER BY received_at DESC, batch_id DESC LIMIT 1"
    ).create_view("last_load")
    return connection


@pytest.fixture(scope="module")
def history(tables):
    return tables.sql("FROM exam_results ORDER BY record_id").df()


@pytest.fixture(scope="module")
def lowest_auc(history) -> float:
    """Return the minimum acceptable AUC, just below a baseline of at-risk rate by lunch type."""
    labels = at_risk(history)
    baseline_scores = labels.groupby(history.lunch_type, dropna=False).transform("mean")
    return pairwise_auc(labels, baseline_scores) - 0.02


def assert_valid_predictions(pdf, prediction_col, min_auc) -> None:
    assert (pdf[prediction_col] == (pdf.risk_probability > 0.5)).all() and 0.01 < pdf[
        prediction_col
    ].mean() < 0.60
    assert (
        pdf.groupby(list(CATEGORIES), dropna=False).risk_probability.nunique().max()
        == 1
    )
    assert pairwise_auc(at_risk(pdf), pdf.risk_probability) >= min_auc


def assert_single_model_version(df) -> None:
    [(version,)] = set(collect_sorted_rows(df, "model_version"))
    assert re.fullmatch("[0-9a-f]{12}", version)


def test_training_record_matches_holdout_predictions(
    spark, data_dir, history, lowest_auc
):
    predictions_pdf = (
        modelling.holdout_predictions(spark, data_dir)
        .toPandas()
        .merge(history, validate="1:1")
    )
    assert (
        len(predictions_pdf) == len(history)
        and (predictions_pdf.is_at_risk == at_risk(predictions_pdf)).all()
    )
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert_valid_predictions(test_pdf, "predicted_risk", lowest_auc)

    record_df = modelling.train_risk_model(spark, data_dir)
    assert_single_model_version(record_df)
    tn, fp, fn, tp = test_pdf.groupby(["is_at_risk", "predicted_risk"]).size()
    expected_counts = (
        len(predictions_pdf) - len(test_pdf),
        -(-len(predictions_pdf) // 5),
        predictions_pdf.is_at_risk.sum(),
    )
    expected_metrics = (
        tp / (tp + fp),
        tp / (tp + fn),
        pairwise_auc(test_pdf.is_at_risk, test_pdf.risk_probability),
    )
    assert_same_rows(
        record_df.drop("model_version").collect(),
        [(*expected_counts, tp, fp, fn, tn, *expected_metrics)],
    )


def test_versioned_scoring(spark, data_dir, tables, lowest_auc):
    scored_df = modelling.versioned_scoring(spark, data_dir)
    staged_rows = tables.sql(
        "SELECT * EXCLUDE (predicted_risk) FROM staging_scores"
    ).fetchall()
    assert_same_rows(collect_sorted_rows(scored_df, *DATA_COLUMNS), staged_rows)
    assert_valid_predictions(scored_df.toPandas(), "new_flag", lowest_auc)
    assert_single_model_version(scored_df)
    unsaved_model_scores_df = modelling.predict_risk(spark, data_dir)
    assert collect_sorted_rows(unsaved_model_scores_df) == collect_sorted_rows(
        scored_df, *DATA_COLUMNS, "new_flag"
    )


def test_stream_risk_scoring(spark, data_dir, history, lowest_auc):
    scored_df = streams.stream_risk_scoring(spark, data_dir)
    predictions_pdf = scored_df.toPandas().merge(history, validate="1:1")
    assert len(predictions_pdf) == len(history)
    assert_valid_predictions(predictions_pdf, "predicted_risk", lowest_auc)
    assert_single_model_version(scored_df)


def test_rescore_silver_history(spark, data_dir, tables):
    batches_df = modelling.rescore_silver_history(spark, data_dir)
    expected = tables.sql(sql_definitions()["check_predictions"])
    expected = expected.select("batch_id", "row_count", "flagged")
    assert_same_rows(
        collect_sorted_rows(batches_df, "batch_id", "row_count", "old_flagged"),
        expected.fetchall(),
    )
    totals = batches_df.toPandas().sum(numeric_only=True)
    assert (
        totals.new_flagged == totals.old_flagged + totals.newly_flagged - totals.cleared
    )
    assert (
        0.01
        < totals.new_flagged / totals.row_count
        < min(0.60, totals.new_caught / totals.at_risk)
    )


def test_retrain_with_writing_label(spark, data_dir, history, lowest_auc):
    labels_per_rule = [
        at_risk(history),
        at_risk(history) | (history.writing_score < 50),
    ]
    results = sorted(modelling.retrain_with_writing_label(spark, data_dir).collect())
    assert [result.label_rule for result in results] == ["math_reading", "with_writing"]
    for result, labels in zip(results, labels_per_rule):
        assert (
            result.at_risk_rows == labels.sum()
            and abs(result.tp + result.fn - labels.sum() / 5) <= 1
        )
        assert result.tp + result.fp + result.fn + result.tn == result.test_rows
        assert result.roc_auc >= lowest_auc


def test_forest_cross_validation(spark, data_dir, history, lowest_auc):
    trials_pdf = modelling.forest_cross_validation(spark, data_dir).toPandas()
    labels = at_risk(history)
    folds_pdf = labels.groupby(labels.groupby(labels).cumcount() % 3).agg(
        ["size", "sum"]
    )
    expected = [
        (depth, *fold) for depth in (3, 6, 9) for fold in folds_pdf.itertuples()
    ]
    assert_same_rows(trials_pdf.iloc[:, :4].itertuples(index=False), expected)
    mean_auc_by_depth = trials_pdf.groupby("max_depth").roc_auc.mean()
    assert list(trials_pdf.mean_auc) == pytest.approx(
        list(mean_auc_by_depth[trials_pdf.max_depth])
    )
    assert (
        trials_pdf.chosen == (trials_pdf.max_depth == mean_auc_by_depth.idxmax())
    ).all()
    assert mean_auc_by_depth.max() >= lowest_auc


def test_feature_importance(spark, data_dir, history):
    importance_pdf = (
        modelling.feature_importance(spark, data_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert importance_pdf.groupby("level").importance.sum().tolist() == pytest.approx(
        [1, 1]
    )
    assert sorted(
        importance_pdf[importance_pdf.level == "category"].column_name
    ) == sorted(CATEGORIES)
    top_feature = importance_pdf[importance_pdf.level == "value"].iloc[0]
    students_pdf = history[
        history[top_feature.column_name] == top_feature.category_value
    ]
    assert top_feature.students == len(students_pdf)
    assert top_feature.at_risk_rate == pytest.approx(at_risk(students_pdf).mean())
    assert abs(top_feature.at_risk_rate - at_risk(history).mean()) > 0.03


def test_train_forest(spark, data_dir):
    trees = modelling.train_forest(spark, data_dir).collect()
    assert len(trees) == 300 and all(
        tree.nodes == 2 * tree.leaves - 1 <= 127 for tree in trees
    )


def test_training_run_record(spark, data_dir, history, lowest_auc):
    [record] = modelling.training_run_record(spark, data_dir).collect()
    assert record.training_rows + record.test_rows == len(history)
    assert (record.library_version, record.features) == (
        spark.version,
        ",".join(CATEGORIES),
    )
    assert record.roc_auc >= lowest_auc


def test_predict_probability(spark, data_dir, history, lowest_auc):
    profiles_pdf = modelling.predict_probability(spark, data_dir).toPandas()
    positive_scores = profiles_pdf.risk_probability.repeat(profiles_pdf.positives)
    negative_scores = profiles_pdf.risk_probability.repeat(profiles_pdf.negatives)
    labels = [True] * len(positive_scores) + [False] * len(negative_scores)
    assert len(labels) == -(-len(history) // 5)
    assert pairwise_auc(labels, [*positive_scores, *negative_scores]) >= lowest_auc


def test_bronze_to_silver(spark, data_dir, tables):
    silver_df = end_to_end.bronze_to_silver(spark, data_dir)
    expected = tables.sql(
        f"""SELECT received_at::DATE, batch_id, {", ".join(DATA_COLUMNS)}
        FROM records JOIN deliveries USING (batch_id) WHERE {HAS_SCORES_PREDICATE}"""
    )
    assert_same_rows(silver_df.drop("predicted_risk").collect(), expected.fetchall())
    silver_pdf = silver_df.toPandas()
    false_positive_rate, true_positive_rate = silver_pdf.predicted_risk.groupby(
        at_risk(silver_pdf)
    ).mean()
    assert (
        0.01 < silver_pdf.predicted_risk.mean() < 0.60
        and true_positive_rate > false_positive_rate
    )


def test_medallion_run(spark, data_dir, tables):
    runs_df = end_to_end.medallion_run(spark, data_dir)
    expected = tables.sql(
        """SELECT batch_id, outcome, ingested, ingested - kept, kept,
        if(batch_id IN (SELECT batch_id FROM last_load), kept, 0) FROM runs"""
    ).fetchall()
    assert_same_rows(runs_df.drop("predicted_at_risk").collect(), expected)
    assert {run[1] for run in expected} == {
        "unreadable",
        "empty",
        "load_failed",
        "loaded",
    }


def test_run_with_database_staging(spark, data_dir, tables):
    lengths_sql = ", ".join(f"length({name})" for name in CATEGORIES)
    runs = tables.sql(
        f"""SELECT batch_id, outcome, kept, count(DISTINCT [{", ".join(CATEGORIES)}]),
            max(greatest({lengths_sql})), sum(math_score), sum(trunc(math_score))::BIGINT
        FROM runs LEFT JOIN (FROM records WHERE {HAS_SCORES_PREDICATE}) USING (batch_id)
        GROUP BY batch_id, outcome, kept, received_at ORDER BY received_at, batch_id"""
    )
    expected = []
    staging_stats = (0, 0, 0, 0.0)
    gold_stats = (0, 0)
    for batch_id, outcome, *batch_stats, truncated_score_sum in runs.fetchall():
        staging_stats = (
            batch_stats if outcome in ("loaded", "load_failed") else staging_stats
        )
        gold_stats = (
            (batch_stats[0], truncated_score_sum) if outcome == "loaded" else gold_stats
        )
        expected.append((batch_id, outcome, *staging_stats, *gold_stats))
    assert_same_rows(
        end_to_end.run_with_database_staging(spark, data_dir).collect(), expected
    )


def test_run_summary(spark, data_dir, tables):
    summary_df = provenance.run_summary(spark, data_dir)
    expected = tables.sql(
        f"""SELECT batch_id, count(*), count(*) FILTER (NOT ({HAS_SCORES_PREDICATE})),
        count(*) FILTER ({HAS_SCORES_PREDICATE}) FROM exam_results GROUP BY batch_id"""
    )
    assert_same_rows([row[:4] for row in summary_df.collect()], expected.fetchall())
    totals = summary_df.toPandas().sum(numeric_only=True)
    assert (
        totals.rows_dropped > 0
        and 0.01 < totals.predicted_at_risk / totals.rows_kept < 0.60
    )


def test_early_warning_backtest(spark, data_dir, tables, lowest_auc):
    quarters = sorted(modelling.early_warning_backtest(spark, data_dir).collect())
    expected = tables.sql("""SELECT date_trunc('quarter', received_at)::DATE AS quarter,
            (sum(count(*)) OVER (ORDER BY quarter) - count(*))::BIGINT, count(*),
            count(*) FILTER (math_score < 50 OR reading_score < 50)
        FROM exam_results JOIN deliveries USING (batch_id) GROUP BY quarter""")
    assert_same_rows([quarter[:4] for quarter in quarters], expected.fetchall())
    assert quarters[0][4:] == (None, None, None)
    large_quarters = [
        row for row in quarters if min(row.students, row.training_rows) >= 1000
    ]
    assert large_quarters
    for quarter in large_quarters:
        assert (
            0.01 < quarter.flagged / quarter.students < 0.60
            and quarter.roc_auc >= lowest_auc
        )
        assert quarter.caught / quarter.flagged > quarter.at_risk / quarter.students


def test_medallion_run_restart(spark, data_dir, tables):
    facts_df = end_to_end.medallion_run_restart(spark, data_dir)
    expected = tables.sql(
        f"""SELECT {FACT_COLUMNS_SQL}, batch_id, received_at, source_file
        FROM records JOIN last_load USING (batch_id) WHERE {HAS_SCORES_PREDICATE}"""
    )
    assert_same_rows(
        facts_df.drop("predicted_risk", "model_version").collect(), expected.fetchall()
    )
    assert_single_model_version(facts_df)


def test_fresh_install_to_report(spark, data_dir, tables):
    report_df = end_to_end.fresh_install_to_report(spark, data_dir)
    expected = tables.sql(
        f"""SELECT parental_education, count(*),
            (200 * sum(math_score + reading_score + writing_score)::HUGEINT + 3 * count(*))
                // (6 * count(*)) / 100,
            count(*) FILTER (math_score < 50 OR reading_score < 50)
        FROM (SELECT {FACT_COLUMNS_SQL} FROM exam_results WHERE {HAS_SCORES_PREDICATE} AND {VALID_ROW_PREDICATE}) GROUP BY 1"""
    )
    assert_same_rows(report_df.drop("predicted_at_risk").collect(), expected.fetchall())
    totals = report_df.toPandas().sum(numeric_only=True)
    assert 0.01 < totals.predicted_at_risk / totals.total_students < 0.60
