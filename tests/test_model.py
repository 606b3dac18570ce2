"""Test labelling, train/test splits, the random forest and the versioned model store."""

from __future__ import annotations

import json
import re
import shutil
from dataclasses import replace
from fractions import Fraction
from urllib.parse import urlparse

import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from gradelake.errors import InvalidSourceError
from gradelake.functions.risk import WITH_WRITING
from gradelake.ml import forest, split
from gradelake.ml.encoding import INDICATORS, build_one_hot_encoder
from gradelake.ml.forest import ForestSettings, ForestTrainer, fit_forest
from gradelake.ml.labels import (
    LABEL,
    profile_counts,
    split_by_class,
    with_class_weights,
    with_label,
)
from gradelake.ml.model import LOOKUP_BYTES
from gradelake.ml.store import ModelStore
from gradelake.ml.training import evaluate, train, train_and_save
from gradelake.schema import CATEGORIES, SCORES
from gradelake.session import session_settings
from gradelake.sources.dataset import read_table
from tests.support import (
    SMALL_FOREST_SETTINGS,
    make_exam_history_df,
    pairwise_auc,
    staged,
    collect_sorted_rows,
)


def test_default_label_uses_strict_threshold_ignores_writing_and_is_never_null(spark):
    scores = [
        (49, 90, 90),
        (50, 90, 90),
        (None, 90, 90),
        (None, 40, 90),
        (90, 49.9, 90),
        (90, 90, 10),
    ]
    df = staged(
        spark, *(dict(zip(SCORES, student_scores)) for student_scores in scores)
    )
    assert [row[LABEL] for row in with_label(df).collect()] == [1, 0, 0, 1, 1, 0]
    assert [row[LABEL] for row in with_label(df, WITH_WRITING).collect()] == [
        1,
        0,
        0,
        1,
        1,
        1,
    ]


def make_labelled_df(spark, num_rows, num_at_risk):
    return spark.range(num_rows).withColumn(
        LABEL, (F.col("id") < num_at_risk).cast("int")
    )


@pytest.mark.parametrize(
    ("rows", "at_risk", "held_out"),
    [
        (0, 0, {}),
        (1, 1, {1: 1}),
        (2, 1, {1: 1}),
        (7, 0, {0: 2}),
        (1000, 166, {0: 167, 1: 33}),
        (200_001, 33_333, {0: 33_334, 1: 6667}),
    ],
)
def test_stratified_split_has_exact_sizes(spark, rows, at_risk, held_out):
    test_df = split.with_split(make_labelled_df(spark, rows, at_risk), "id").where(
        "split = 'test'"
    )
    assert dict(collect_sorted_rows(test_df.groupBy(LABEL).count())) == held_out


def test_split_depends_only_on_seed(spark, monkeypatch):
    df = make_labelled_df(spark, 3000, 500)
    expected = collect_sorted_rows(split.with_split(df, "id"))
    assert collect_sorted_rows(split.with_split(df, "id", seed=1)) != expected
    monkeypatch.setattr(split, "BITS_PER_PASS", 3)
    assert collect_sorted_rows(split.with_split(df.repartition(5), "id")) == expected


def test_split_scans_input_once_for_large_classes(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = make_labelled_df(spark, 200_000, 50_000)
    split.with_split(df.mapInArrow(count_rows, df.schema), "id")
    assert rows_read.value == 200_000


@pytest.mark.parametrize(
    ("key", "at_risk", "share"),
    [
        ("id", 30_000, "1/5"),
        ("id", 20, "1/5"),
        ("id div 7", 30_000, "1/5"),
        ("if(id % 1000 = 0, NULL, id)", 30_000, "1/2"),
        ("if(id % 5 = 0, NULL, id)", 30_000, "1/5"),
        ("1", 30_000, "1/5"),
        ("id", 0, "1/1000"),
        ("id", 30_000, "0"),
        ("id", 30_000, "1"),
    ],
)
def test_split_holds_out_lowest_hashes_and_keeps_ties_together(
    spark, key, at_risk, share
):
    df = make_labelled_df(spark, 80_000, at_risk).withColumn("key", F.expr(key))
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(split.SEED), "key"), 1)
    split_df = split.with_split(df, "key", Fraction(share)).withColumn("draw", key_hash)
    test_sizes = split.allocate_test_sizes(80_000 - at_risk, at_risk, Fraction(share))
    for label, class_pdf in split_df.toArrow().to_pandas().groupby(LABEL):
        expected_test_mask = class_pdf.draw.rank(method="max") <= test_sizes[label]
        assert (expected_test_mask == (class_pdf.split == "test")).all()


def test_folds_are_assigned_round_robin_in_key_order_per_class(spark):
    assignments = collect_sorted_rows(
        split.with_folds(make_labelled_df(spark, 200, 100), "id", 3), "id", "fold"
    )
    assert assignments == [(row_id, row_id % 100 % 3) for row_id in range(200)]


def test_forest_learns_signal_and_handles_unseen_and_null_categories(spark, model):
    rows = [{"lunch_type": "free"}, {}, {"gender": "unseen"}, {"gender": "x" * 5000}]
    rows.append(dict.fromkeys(CATEGORIES))
    predictions = model.score_each(staged(spark, *rows)).collect()
    assert [row.predicted_risk for row in predictions[:2]] == [1, 0]
    assert predictions[2].risk_probability == predictions[3].risk_probability
    assert all(0 <= row.risk_probability <= 1 for row in predictions)
    assert "race_ethnicity" in model.terms, "null is a value of its own"


@pytest.mark.parametrize("lookup_bytes", [0, 2000, LOOKUP_BYTES])
def test_lookup_scoring_matches_per_row_scoring(spark, model, lookup_bytes):
    long_text_df = staged(spark, {"gender": "x" * 5000})
    df = make_exam_history_df(spark).unionByName(long_text_df, allowMissingColumns=True)
    assert collect_sorted_rows(model.score(df, lookup_bytes)) == collect_sorted_rows(
        model.score_each(df)
    )


@pytest.mark.parametrize(("small_group", "can_split"), [(4, False), (40, True)])
def test_min_leaf_size_counts_rows_not_profiles(spark, small_group, can_split):
    df = staged(
        spark, *[{}] * 100, *[{"gender": "male", "math_score": 1}] * small_group
    )
    fitted_model = fit_forest(profile_counts(with_label(df)), SMALL_FOREST_SETTINGS)
    assert ("gender=male" in fitted_model.terms) == can_split
    probabilities_df = fitted_model.score_each(df).select("risk_probability").distinct()
    assert (probabilities_df.count() == 2) == can_split


def test_forest_splits_on_rare_profile_in_large_dataset(spark, samples):
    rare_profile_df = staged(
        spark, *[{"gender": "a value of its own", "math_score": 1}] * 400
    )
    history_df = read_table(spark, str(samples / "sf0.1"), "exam_results")
    labelled_df = with_label(
        history_df.unionByName(rare_profile_df, allowMissingColumns=True)
    )
    fitted_model = fit_forest(profile_counts(labelled_df), ForestSettings(trees=100))
    assert (
        fitted_model.forest.featureImportances[
            fitted_model.terms.index("gender=a value of its own")
        ]
        > 0
    )
    rare_row, unseen_row = fitted_model.score_each(
        rare_profile_df.limit(1).union(staged(spark, {"gender": "?"}))
    ).collect()
    assert (
        rare_row.risk_probability > unseen_row.risk_probability + 0.02
        and rare_row.predicted_risk == 1
    )


def test_high_cardinality_column_does_not_displace_other_one_hot_features(spark):
    history_df = make_exam_history_df(spark, 25_000)
    baseline_trainer = ForestTrainer(
        profile_counts(with_label(history_df)), SMALL_FOREST_SETTINGS
    )
    high_cardinality_df = history_df.withColumn(
        "parental_education", F.expr("string(record_id div 5)")
    )
    high_cardinality_trainer = ForestTrainer(
        profile_counts(with_label(high_cardinality_df)), SMALL_FOREST_SETTINGS
    )
    assert set(baseline_trainer.terms) - set(high_cardinality_trainer.terms) == {
        "parental_education=college"
    }
    assert len(high_cardinality_trainer.terms) == len(baseline_trainer.terms) - 1 + 5000
    fitted_forest = high_cardinality_trainer.fit(max_depth=2).forest
    assert (
        fitted_forest.getMinInstancesPerNode(),
        fitted_forest.getMinWeightFractionPerNode(),
    ) == (5, 0)


def test_max_training_rows_samples_classes_and_profiles_proportionally(spark):
    profiles_df = profile_counts(with_label(make_exam_history_df(spark, 6000)))
    capped_settings = replace(SMALL_FOREST_SETTINGS, max_training_rows=600)
    class_counts_df = split_by_class(profiles_df)
    sampled_df, sample_size = forest.sample_training_counts(
        class_counts_df, capped_settings
    )
    assert sample_size == 600
    for original_row, sampled_row in zip(
        collect_sorted_rows(class_counts_df),
        collect_sorted_rows(sampled_df),
        strict=True,
    ):
        assert (
            original_row[:-1] == sampled_row[:-1]
            and abs(sampled_row[-1] - original_row[-1] / 10) < 1
        )
    assert collect_sorted_rows(
        forest.sample_training_counts(class_counts_df, SMALL_FOREST_SETTINGS)[0]
    ) == collect_sorted_rows(class_counts_df)
    scored_df = fit_forest(profiles_df, capped_settings).score_each(profiles_df)
    assert set(collect_sorted_rows(scored_df, "lunch_type", "predicted_risk")) == {
        ("free", 1),
        ("standard", 0),
    }


def test_loaded_forest_exposes_trees_without_patching_pyspark_class(model):
    assert len(model.forest.trees) == SMALL_FOREST_SETTINGS.trees
    assert not isinstance(vars(RandomForestClassificationModel)["trees"], property)


def test_training_on_aggregated_counts_matches_training_on_rows(spark, data_dirs):
    labelled_df = with_label(read_table(spark, data_dirs["sample"], "exam_results"))
    counts_model = fit_forest(profile_counts(labelled_df), ForestSettings(trees=100))
    encoder = build_one_hot_encoder(counts_model.terms)
    reference_model = RandomForestClassifier(
        featuresCol=INDICATORS,
        labelCol=LABEL,
        weightCol="weight",
        numTrees=100,
        maxDepth=6,
        minInstancesPerNode=5,
        seed=1,
    ).fit(encoder.transform(with_class_weights(labelled_df)).repartition(8))
    scored_df = reference_model.copy().transform(
        encoder.transform(counts_model.score(labelled_df))
    )
    comparison_pdf = scored_df.select(
        LABEL, "risk_probability", vector_to_array("probability")[1]
    ).toPandas()
    labels, actual_scores, reference_scores = (
        comparison_pdf[column] for column in comparison_pdf
    )
    assert (actual_scores - reference_scores).abs().mean() < 0.02
    assert pairwise_auc(labels, actual_scores) == pytest.approx(
        pairwise_auc(labels, reference_scores), abs=0.01
    )


def test_single_class_training_succeeds_with_null_auc(spark):
    history_df = make_exam_history_df(spark, 50).withColumn("math_score", F.lit(80.0))
    record = evaluate(train(history_df, settings=SMALL_FOREST_SETTINGS))
    assert record["confusion"] == {"tp": 0, "fp": 0, "fn": 0, "tn": 10}
    assert record["metrics"] == {
        "roc_auc": None,
        "at_risk_precision": 0,
        "at_risk_recall": 0,
    }


def test_training_rejects_schema_mismatch_and_empty_input(spark):
    history_df = make_exam_history_df(spark)
    for invalid_df in (
        history_df.drop("gender"),
        history_df.withColumn("age", F.lit(1)),
        history_df.limit(0),
    ):
        with pytest.raises(InvalidSourceError):
            train(invalid_df)


def test_model_version_depends_only_on_content(spark, model, folder):
    store = ModelStore(folder)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        retrained_model = train_and_save(
            make_exam_history_df(spark).repartition(5),
            store,
            settings=SMALL_FOREST_SETTINGS,
        )
    reseeded_model = train_and_save(
        make_exam_history_df(spark),
        store,
        settings=replace(SMALL_FOREST_SETTINGS, seed=1),
    )
    assert re.fullmatch("[0-9a-f]{12}", model.version)
    assert model.version == retrained_model.version != reseeded_model.version
    assert store.load().version == reseeded_model.version
    history_df = make_exam_history_df(spark)
    assert collect_sorted_rows(
        store.load(retrained_model.version).score(history_df)
    ) == collect_sorted_rows(retrained_model.score(history_df))


def test_training_record_is_consistent(model_store, model):
    record = model_store.training_records().first()
    assert record.model_version == model.version
    assert (record.training_rows, record.test_rows) == (480, 120)
    assert sum(record.confusion) == 120
    assert record.features == list(CATEGORIES) and record.trained_at_utc is not None
    assert record.at_risk_label_definition == "math_score < 50 OR reading_score < 50"
    assert record.metrics.roc_auc > 0.8


# The corrupt metadata is synthetic. A version of None means the content hash is expected.
@pytest.mark.parametrize(
    ("metadata", "version"),
    [
        (json.dumps({"model_version": "named"}), "named"),
        ("{}", "unknown"),
        ('{"model_v', None),
        (None, None),
    ],
)
def test_model_version_falls_back_to_content_hash(
    model_store, model, folder, tmp_path, metadata, version
):
    source_dir = urlparse(str(model_store.folder())).path
    copy_dir = tmp_path / "1_copy"
    shutil.copytree(f"{source_dir}/pipeline", copy_dir / "pipeline")
    if metadata is not None:
        (copy_dir / "metadata.json").write_text(metadata)
    assert ModelStore(folder).load().version == (version or model.version)


def test_metadata_truncated_in_place_falls_back_to_content_hash(
    model_store, model, folder, tmp_path
):
    copy_dir = shutil.copytree(
        urlparse(str(model_store.folder())).path, tmp_path / "1_copy"
    )
    assert (
        copy_dir / ".metadata.json.crc"
    ).exists(), "the checksum must notice the damage"
    (copy_dir / "metadata.json").write_text(
        (copy_dir / "metadata.json").read_text()[:40]
    )
    assert ModelStore(folder).load().version == model.version
