"""Tests for the built-in queries and the pipeline on sample, dirty and empty tables."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gradelake.llm import queries
from gradelake.llm.alignment import banded_distance
from gradelake.llm.words import PUNCTUATION
from gradelake.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    pairwise_auc,
    collect_sorted_rows,
)

TABLES = ("documents", "labels", "benchmark")


def variant(source_dir, target_dir, transform) -> str:
    """Copy each table to ``target_dir``, applying ``transform(name, rows)``, and return the path."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        transformed = pa.Table.from_pylist(
            transform(name, table.to_pylist()), table.schema
        )
        pq.write_table(transformed, target_dir / f"{name}.parquet")
    return str(target_dir)


@pytest.fixture(scope="module")
def corpora(samples, tmp_path_factory) -> dict[str, str]:
    rng = random.Random(1)

    # Synthetic dirty data: set about 5% of the non-ID values to null.
    def inject_nulls(_, rows):
        for row in rows:
            row.update({name: None for name in list(row)[1:] if rng.random() < 0.05})
        return rng.sample(rows, len(rows))

    sample_dir = samples / "sf0.01"
    return {
        "sample": str(sample_dir),
        "rough": variant(sample_dir, tmp_path_factory.mktemp("rough"), inject_nulls),
        "empty": variant(sample_dir, tmp_path_factory.mktemp("empty"), lambda *_: []),
    }


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("corpus", ["sample", "rough", "empty"])
@pytest.mark.parametrize(
    "name", ["license_scan", "exact_dedup", "decontamination", "substring_dedup"]
)
def test_query_matches_sql_definition(spark, corpora, name, corpus):
    expected = database(corpora[corpus]).sql(queries.get_sql_definition(name))
    result_df = getattr(queries, name)(spark, corpora[corpus])
    assert_same_rows(
        collect_sorted_rows(result_df, *expected.columns), expected.fetchall()
    )


@pytest.mark.parametrize(
    "query", [queries.domain_mixing, queries.toxicity_scores, corpus_pipeline.run]
)
def test_empty_tables_return_no_rows(spark, corpora, word_tokenizer, query):
    assert query(spark, corpora["empty"]).collect() == []


def test_scans_avoid_python_udfs_and_text_shuffles(spark, corpora):
    plan = get_executed_plan(queries.license_scan(spark, corpora["sample"]))
    assert not re.search("Exchange|Python|Arrow", plan)
    plan = get_executed_plan(queries.decontamination(spark, corpora["sample"]))
    assert plan.count("BroadcastHashJoin") == 2 and not re.search(
        "SortMerge|Python|Arrow", plan
    )


def test_token_output_matches_reference_tokenizer(spark, corpora, word_tokenizer):
    tokenizer = Tokenizer.from_file(str(word_tokenizer))
    expected = []
    start = 0
    texts = database(corpora["rough"]).sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    for doc_id, text in texts.fetchall():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.token_output(spark, corpora["rough"])) == expected
    )


def test_near_dedup_matches_all_pairs_comparison(spark, corpora):
    texts = (
        database(corpora["sample"])
        .sql("SELECT doc_id, lower(text) FROM documents")
        .fetchall()
    )
    shingles = {}
    for doc_id, text in texts:
        words = tuple(re.findall(f"[^{PUNCTUATION}]+", text))
        shingles[doc_id] = [
            hash(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        ]
    shingle_sets, class_ids = {n: set(hashes) for n, hashes in shingles.items()}, {
        n: n for n in shingles
    }
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        max_distance = max(len(left), len(right)) // 5
        if (
            abs(len(left) - len(right)) > max_distance
            or len(shingle_sets[left_id] - shingle_sets[right_id]) > max_distance
        ):
            continue
        if banded_distance(np.array(left), np.array(right), max_distance) is not None:
            min_id, max_id = sorted([class_ids[left_id], class_ids[right_id]])
            class_ids = {
                n: min_id if class_id == max_id else class_id
                for n, class_id in class_ids.items()
            }
    result_df = queries.near_dedup(spark, corpora["sample"])
    assert dict(collect_sorted_rows(result_df, "doc_id", "class_id")) == class_ids


def test_language_id_is_accurate_on_held_out_documents(spark, corpora):
    labels = database(corpora["sample"]).sql("SELECT doc_id, lang FROM documents").df()
    predictions = (
        queries.language_id(spark, corpora["sample"])
        .toPandas()
        .merge(labels, validate="1:1")
    )
    assert len(predictions) == len(labels) and predictions.score.between(0, 1).all()
    assert predictions.held_out.tolist() == [
        fold(doc_id, 4) == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


def test_toxicity_scores_are_accurate_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    predictions = queries.toxicity_scores(spark, data_dir).toPandas()
    assert (
        predictions.score.between(0, 1).all()
        and (predictions.predicted == (predictions.score >= 0.5)).all()
    )
    held_out = predictions[predictions.held_out].merge(
        database(data_dir).sql("FROM labels").df()
    )
    assert pairwise_auc(held_out.toxic, held_out.score) > 0.95
    # Many low-quality documents in the sample are labelled toxic but contain no toxic words.
    high_quality = held_out[held_out.quality == 1]
    assert pairwise_auc(high_quality.toxic, high_quality.score) > 0.99
    false_positive_rate, recall = high_quality.groupby("toxic").predicted.mean()
    assert false_positive_rate < 0.03 and recall > 0.95


def test_held_out_labels_do_not_affect_predictions(spark, corpora, tmp_path):
    def corrupt_held_out_labels(name, rows):
        for row in rows:
            if name == "documents" and fold(row["doc_id"], 4) == 2:
                row.update(lang="wrong", source="elsewhere")
            if name == "labels" and fold(row["doc_id"], 5) == 0:
                row["toxic"] = 1 - row["toxic"]
        return rows

    corrupted_dir = variant(corpora["sample"], tmp_path, corrupt_held_out_labels)
    for query in (queries.language_id, queries.toxicity_scores):
        expected = query(spark, corpora["sample"]).collect()
        assert_same_rows(query(spark, corrupted_dir).collect(), expected)


def test_domain_mixing_preserves_token_count_and_downsamples_low_quality(
    spark, corpora
):
    result = queries.domain_mixing(spark, corpora["rough"]).toPandas()
    assert (result.rate * result.tokens).sum() == pytest.approx(
        result.tokens.sum(), rel=0.001
    )
    assert (
        result.rate.between(0, 4).all()
        and ((result.copies - result.rate).abs() < 1).all()
    )
    rates = result.groupby("domain").rate.mean()
    assert rates.idxmin() == queries.LOW_QUALITY and rates["es"] > 1 > rates["en"]


def test_each_stage_filters_documents_without_modifying_them(
    spark, corpora, word_tokenizer
):
    data_dir = corpora["rough"]
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes and set(
            filtered_df.collect()
        ) < set(docs_df.collect()), name
        assert filtered_df.count() > docs_df.count() * (
            0.4 if name == "domain_mixing" else 0.85
        ), name
        docs_df = filtered_df
    assert docs_df.select("text").distinct().count() == docs_df.count()
    contaminated_df = queries.decontamination(spark, data_dir).where("contaminated")
    assert docs_df.join(contaminated_df, "doc_id").isEmpty()
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")
