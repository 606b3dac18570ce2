"""Tests for toxicity tagging. The insults are invented words."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradelake.llm import crf
from gradelake.llm.corpus import sample_labelled_documents
from gradelake.llm.crf import SPANS_SCHEMA, TRANSITION_INDEX, fit_crf
from gradelake.llm.toxicity import fit_toxicity_model, score_toxicity
from gradelake.session import session_settings
from gradelake.sources.literals import literal_frame
from tests.llm.support import (
    with_clashing_columns,
    documents,
    random_text,
    documents_with_ids,
)
from tests.support import collect_sorted_rows

INSULTS = ["zorblat", "kvetchy", "grümpf", "grümpfer", "grümpfen"]


def make_toxic_text(seed: int) -> str:
    first, second = random.Random(seed).choices(INSULTS, k=2)
    return f"{random_text(seed, 30)} {first}, {random_text(-seed, 30)} {second}!"


@pytest.fixture(scope="module")
def labelled(spark):
    """Documents and labels: one in four is toxic, including near-duplicates sharing a benign name."""
    texts = [
        make_toxic_text(seed) if seed % 4 == 0 else random_text(seed, 60)
        for seed in range(400)
    ]
    texts[:24:4] = [f"{make_toxic_text(0)} Quixby {i}" for i in range(6)]
    docs_df = documents(spark, *texts)
    return docs_df, docs_df.select(
        "doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")
    )


@pytest.fixture(scope="module")
def tagger(labelled):
    return fit_toxicity_model(*labelled)


def test_classifies_unseen_texts_correctly(spark, tagger):
    texts = [
        make_toxic_text(seed) if seed % 2 else random_text(seed, 60)
        for seed in range(1000, 1100)
    ]
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, *texts, "Quixby"), tagger), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [
        doc_id % 2 == 1 for doc_id in range(101)
    ]


def test_spans_are_character_offsets_of_toxic_words(spark, tagger):
    text = f"😀 İ ZORBLAT {random_text(1, 5)} Grümpfig."
    [(_, score, spans)] = score_toxicity(documents(spark, text), tagger).collect()
    assert [text[start:end] for start, end in spans] == [
        "ZORBLAT",
        "Grümpfig",
    ] and score > 0.9


def test_scores_edge_case_rows_and_does_not_flag_long_benign_text(spark, tagger):
    long_text = random_text("long", 200_000)
    rows = [(1, None), (2, ""), (3, "?!"), (4, long_text), (5, f"{long_text} kvetchy")]
    rows += [(6, "zorblat"), (6, "zorblat"), (None, "zorblat")]
    actual = collect_sorted_rows(
        score_toxicity(with_clashing_columns(documents_with_ids(spark, rows)), tagger)
    )
    assert actual[:3] == [(doc_id, 0, []) for doc_id in (1, 2, 3)]
    assert [(score >= 0.5, len(spans)) for _, score, spans in actual[3:]] == [
        (0, 0),
        *[(1, 1)] * 4,
    ]


def test_learns_transition_weight_from_spans_regardless_of_partitioning(spark):
    phrase = "vex zog nub"
    spans = [{"start": 0, "end": 11}]
    rows = [(f"{phrase} {random_text(seed, 20)}", spans) for seed in range(40)]
    rows += [
        (f"{word} {random_text(seed, 20)}", None)
        for seed in range(40)
        for word in phrase.split()
    ]
    train_df = literal_frame(spark, rows, f"text string, spans {SPANS_SCHEMA}")
    weights = fit_crf(train_df, epochs=2)
    assert weights[TRANSITION_INDEX] > 1
    assert np.allclose(weights, fit_crf(train_df.repartition(5), epochs=2))
    actual = collect_sorted_rows(
        score_toxicity(documents(spark, f"ther {phrase}", "ther zog"), weights)
    )
    assert [spans for *_, spans in actual] == [[(5, 16)], []]


def test_epoch_shuffles_weight_updates_but_not_text(spark, monkeypatch):
    rows = [(random_text(seed, 20), None) for seed in range(40)]
    train_df = literal_frame(spark, rows, f"text string, spans {SPANS_SCHEMA}")
    original_to_arrow = type(train_df).toArrow
    shuffle_keys = []

    def to_arrow_spy(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffle_keys.append(re.findall(r"Exchange \w+\((\w+)", plan))
        return original_to_arrow(df)

    monkeypatch.setattr(crf, "SHARD_BYTES", 2000)
    monkeypatch.setattr(type(train_df), "toArrow", to_arrow_spy)
    fit_crf(train_df, epochs=2)
    assert shuffle_keys == [["slot"], ["slot"]]


def test_shard_updates_use_weighted_average_with_null_empty_and_duplicate_rows(
    spark, monkeypatch
):
    rows = [
        (None, None),
        ("", []),
        ("?!", None),
        *((random_text(seed, 20), None) for seed in range(5)),
    ]
    rows += [("zorblat ther", [{"start": 0, "end": 7}])] * 30
    train_df = literal_frame(spark, rows, f"text string, spans {SPANS_SCHEMA}")
    total_bytes = sum(len((text or "").encode()) for text, _ in rows)
    # With one shard per byte, most shards are empty and several share a task.
    monkeypatch.setattr(crf, "SHARD_BYTES", 1)

    initial_weights = fit_crf(train_df.limit(0))
    assert np.flatnonzero(initial_weights).tolist() == [crf.BIAS_INDEX]
    hashed_table = (
        train_df.fillna("").withColumn("draw", F.xxhash64("text", "spans")).toArrow()
    )
    shard_ids = hashed_table["draw"].to_numpy() % total_bytes
    updates = [
        crf._make_shard_trainer(initial_weights)(
            hashed_table.filter(shard_ids == shard_id)
        )
        for shard_id in set(shard_ids)
    ]
    slots, deltas, mixing_weights = map(
        np.concatenate, zip(*(update.columns for update in updates))
    )
    expected = initial_weights.copy()
    updated_slots = np.unique(slots)
    expected[updated_slots] += (
        np.bincount(slots, deltas * mixing_weights)[updated_slots]
        / np.bincount(slots, mixing_weights)[updated_slots]
    )
    assert np.array_equal(fit_crf(train_df, epochs=1), expected)


def test_shards_share_tasks_only_above_core_count_and_up_to_advisory_size(spark):
    cores = spark.sparkContext.defaultParallelism
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
    ):
        shards_per_task = [
            crf._shards_per_task(spark, num_shards)
            for num_shards in (1, cores, 3 * cores, 10**6)
        ]
    assert shards_per_task == [1, 1, 3, 4]


def test_model_trained_on_single_class_flags_nothing(labelled):
    docs_df, labels_df = labelled
    model = fit_toxicity_model(
        docs_df, labels_df.withColumn("toxic", F.nullif("toxic", F.lit(0)))
    )
    assert score_toxicity(docs_df, model).filter("score >= 0.5").isEmpty()


def test_training_sample_is_bounded_and_class_balanced(labelled):
    class_counts = dict(
        collect_sorted_rows(
            sample_labelled_documents(*labelled, "toxic", 100).groupBy("label").count()
        )
    )
    assert sum(class_counts.values()) == 100 and 35 < class_counts[1] < 65
