"""Tests for language identification, using synthetic languages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gradelake.errors import InvalidSourceError
from gradelake.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from gradelake.sources.literals import literal_frame
from tests.llm.support import (
    SYLLABLES,
    with_clashing_columns,
    documents,
    random_text,
    documents_with_ids,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (random_text(seed, 200, language), language)
        for language in SYLLABLES
        for seed in range(5)
    ]
    rows += [
        (None, "north"),
        ("123", "digits only"),
        (random_text(9, 5000, "east"), None),
    ]
    return fit_language_model(literal_frame(spark, rows, "text string, lang string"))


def language_shares(spark, model, text) -> dict[str, float]:
    return dict(identify_languages(documents(spark, text), model).first().languages)


def test_identifies_language_of_unseen_texts_case_insensitively(spark, languages):
    assert languages.classes == sorted(SYLLABLES)
    labels = list(SYLLABLES) * 10
    texts = [
        random_text(f"new {seed}", 5, label).upper()
        for seed, label in enumerate(labels)
    ]
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, *texts), languages)
    )
    assert [row[1] for row in predictions] == labels and min(
        row[2] for row in predictions
    ) > 0.99


def test_estimates_language_proportions_of_mixed_text(spark, languages):
    text = " ".join(
        random_text("mixed", *part)
        for part in [(20, "north"), (50, "south"), (30, "east")]
    )
    shares = language_shares(spark, languages, text)
    assert list(shares) == ["south", "east", "north"]
    assert shares == pytest.approx({"south": 0.5, "east": 0.3, "north": 0.2}, abs=0.01)


def test_single_foreign_syllable_does_not_add_second_language(spark, languages):
    assert language_shares(spark, languages, f"{random_text('stray', 300)} do") == {
        "north": 1.0
    }


def test_long_text_is_not_truncated(spark, languages):
    text = f"{random_text('long', 40_000)} {random_text('long', 120_000, 'east')}"
    assert language_shares(spark, languages, text) == pytest.approx(
        {"east": 0.75, "north": 0.25}, abs=0.01
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, languages):
    text = random_text("odd", 30)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 € …"),
        (4, "漢字"),
        (5, text),
        (5, text),
        (None, text),
    ]
    docs_df = with_clashing_columns(documents_with_ids(spark, rows))
    predictions = collect_sorted_rows(identify_languages(docs_df, languages))
    assert predictions[:3] == [(doc_id, "und", 0, []) for doc_id in (1, 2, 3)]
    assert predictions[3][1] in SYLLABLES and predictions[3][2] < 0.5
    assert (
        collect_sorted_rows(filter_by_language(docs_df, languages))
        == collect_sorted_rows(docs_df)[4:]
    )
    assert filter_by_language(docs_df, languages, languages=["south"]).isEmpty()


def test_model_fitted_without_labels_returns_undetermined(spark):
    unlabelled_df = documents(spark, "text").withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert collect_sorted_rows(
        identify_languages(unlabelled_df, fit_language_model(unlabelled_df))
    ) == [(0, "und", 0, [])]


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(InvalidSourceError, match="different values"):
        fit_language_model(documents(spark, *["text"] * 300), label="doc_id")
