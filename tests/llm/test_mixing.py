"""Tests for domain mixing, using synthetic sources that each have their own language."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradelake.llm import mixing
from gradelake.llm.queries import LOW_QUALITY, compute_corpus_weights, fit_corpus_mix
from gradelake.sources.literals import literal_frame
from tests.llm.support import (
    with_clashing_columns,
    documents,
    random_text,
    documents_with_ids,
)
from tests.support import collect_sorted_rows

MEMBERSHIP_SCHEMA = "doc_id bigint, tokens bigint, posterior array<double>"


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["north"] * 1400 + ["south"] * 400 + ["east"] * 200
    rows = [
        (n, random_text(n, 10 + n % 30, source), source)
        for n, source in enumerate(sources)
    ]
    return literal_frame(spark, rows, "doc_id bigint, text string, source string")


@pytest.fixture(scope="module")
def classifier(corpus):
    labels_df = corpus.withColumn(
        "domain", F.when(F.col("doc_id") % 5 == 0, F.col("source"))
    )
    return mixing.fit_domain_classifier(corpus, labels_df, max_documents=150)


def fit_rates_and_totals(
    spark, rows, weights, **options
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampling rates and expected token totals for two-domain ``(tokens, posterior)`` rows."""
    tokens, posteriors = (np.array(values) for values in zip(*rows))
    memberships_df = literal_frame(
        spark, [(n, *row) for n, row in enumerate(rows)], MEMBERSHIP_SCHEMA
    ).coalesce(1)
    memberships = mixing.Memberships(
        memberships_df, dict(zip("ab", tokens @ posteriors))
    )
    rate_col = mixing.sampling_rate(
        F.col("posterior"), mixing.fit_mix(memberships, weights, **options)
    )
    rates = np.array(
        [
            row[1]
            for row in collect_sorted_rows(memberships_df.select("doc_id", rate_col))
        ]
    )
    return rates, (rates * tokens) @ posteriors


def test_resampled_sources_match_target_weights(corpus, classifier):
    memberships = mixing.compute_memberships(corpus, classifier)
    mix = mixing.fit_mix(memberships, {"north": 2, "south": 1, "east": 1})
    resampled_df = mixing.resample(corpus, classifier, mix)
    word_counts = dict(
        collect_sorted_rows(
            resampled_df.groupBy("source").agg(F.sum(F.size(F.split("text", " "))))
        )
    )
    shares = {
        source: count / sum(memberships.tokens.values())
        for source, count in word_counts.items()
    }
    assert shares == pytest.approx(
        {"north": 0.5, "south": 0.25, "east": 0.25}, abs=0.02
    )
    assert collect_sorted_rows(
        mixing.resample(corpus.repartition(3), classifier, mix)
    ) == collect_sorted_rows(resampled_df)


def test_largest_mix_without_upsampling_keeps_all_of_smallest_source(
    corpus, classifier
):
    memberships = mixing.compute_memberships(corpus, classifier)
    weights = {"north": 2, "south": 1, "east": 1}
    size = mixing.max_mix_size(memberships, weights)
    resampled_df = mixing.resample(
        corpus, classifier, mixing.fit_mix(memberships, weights, size, 1.0)
    )
    doc_counts = dict(collect_sorted_rows(resampled_df.groupBy("source").count()))
    assert size == pytest.approx(0.4, abs=0.01) and doc_counts["east"] == 200
    assert doc_counts == pytest.approx(
        {"north": 400, "south": 200, "east": 200}, rel=0.1
    )


@pytest.mark.parametrize(
    ("tokens", "weights", "max_rate", "size"),
    [
        ({"a": 90, "b": 10}, {"a": 1, "b": 1}, 1, 0.2),
        ({"a": 90, "b": 10}, {"a": 1, "b": 1}, 3, 0.6),
        ({"a": 90, "b": 10}, {"a": 9, "b": 1}, 1, 1.0),
        ({"a": 90, "b": 10}, {"a": 1}, 1, 0.9),
        ({"a": 90, "b": 0}, {"a": 1, "b": 1}, 1, 0.0),
        ({"a": 0, "b": 0}, {"a": 1, "b": 1}, 2, 2.0),
    ],
)
def test_max_mix_size_is_bounded_by_most_underrepresented_domain(
    tokens, weights, max_rate, size
):
    memberships = mixing.Memberships(None, tokens)
    assert mixing.max_mix_size(memberships, weights, max_rate) == pytest.approx(size)


def test_low_quality_text_is_downweighted_but_never_upweighted():
    capped_weights = compute_corpus_weights({"a": 899, "b": 99, LOW_QUALITY: 999})
    assert capped_weights == pytest.approx(
        {"a": 0.97 * 0.75, "b": 0.97 * 0.25, LOW_QUALITY: 0.03}
    )
    uncapped_weights = compute_corpus_weights({"a": 989, LOW_QUALITY: 9})
    assert uncapped_weights == pytest.approx({"a": 0.99, LOW_QUALITY: 0.01})


def test_corpus_already_at_target_weights_is_unchanged(corpus):
    north_df = corpus.withColumnRenamed("source", "lang").filter(
        F.col("lang") == "north"
    )
    labels_df = north_df.select("doc_id", F.lit(1).alias("quality"))
    classifier, _, mix = fit_corpus_mix(north_df, labels_df, max_rate=1.0)
    assert collect_sorted_rows(
        mixing.resample(north_df, classifier, mix)
    ) == collect_sorted_rows(north_df)


def test_rare_language_misses_target_instead_of_shrinking_mix(corpus, caplog):
    imbalanced_df = corpus.withColumnRenamed("source", "lang").filter(
        F.col("doc_id") < 1430
    )
    labels_df = imbalanced_df.select("doc_id", F.lit(1).alias("quality"))
    classifier, _, mix = fit_corpus_mix(imbalanced_df, labels_df, max_rate=1.0)
    doc_counts = dict(
        collect_sorted_rows(
            mixing.resample(imbalanced_df, classifier, mix).groupBy("lang").count()
        )
    )
    assert doc_counts["south"] == 30 and doc_counts["north"] == pytest.approx(
        620, rel=0.1
    )
    assert "misses a domain's target" in caplog.text


def test_soft_memberships_meet_targets_within_rate_bounds(spark):
    rows = [(100, [0.9, 0.1]), (200, [0.7, 0.3]), (50, [0.4, 0.6]), (50, [0.1, 0.9])]
    rates, totals = fit_rates_and_totals(spark, rows, {"a": 0.3, "b": 0.7})
    assert totals.tolist() == pytest.approx([120, 280], abs=0.5)
    assert 0 <= rates[0] < 0.05 and np.all(np.diff(rates) > 0) and rates[-1] <= 4


def test_infeasible_target_caps_rate_and_logs_warning(spark, caplog):
    rates, _ = fit_rates_and_totals(
        spark, [(90, [1.0, 0.0]), (10, [0.0, 1.0])], {"a": 1, "b": 1}, max_rate=2
    )
    assert rates.tolist() == pytest.approx([50 / 90, 2])
    assert "misses a domain's target by 30 tokens" in caplog.text


@pytest.mark.parametrize("weights", [{"c": 1}, {"a": -1, "b": 2}, {}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        fit_rates_and_totals(spark, [(1, [0.5, 0.5])], weights)


def test_edge_case_rows_are_scored_and_resampled_with_all_columns(spark, classifier):
    text = random_text("odd", 10)
    rows = [
        (1, None),
        (2, " "),
        (3, random_text("long", 200_000)),
        (4, text),
        (4, text),
        (None, text),
    ]
    docs_df = with_clashing_columns(documents_with_ids(spark, rows))
    memberships = mixing.compute_memberships(docs_df, classifier)
    membership_rows = collect_sorted_rows(memberships.rows)
    assert [row[1] for row in membership_rows] == [0, 0, 200_000, 10, 10, 10]
    assert membership_rows[0][2] == pytest.approx([1 / 3] * 3)
    doubled_mix = mixing.fit_mix(memberships, {"north": 1}, size=2)
    assert collect_sorted_rows(
        mixing.resample(docs_df, classifier, doubled_mix)
    ) == collect_sorted_rows(docs_df.union(docs_df))


def test_falls_back_to_single_domain_without_labels(spark):
    docs_df = documents(spark, "one two", "three")
    labels_df = literal_frame(spark, [], "doc_id int, domain string")
    fallback_classifier = mixing.fit_domain_classifier(docs_df, labels_df)
    assert mixing.compute_memberships(docs_df, fallback_classifier).tokens == {
        mixing.UNLABELLED: 3
    }
