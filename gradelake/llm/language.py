"""Language identification for documents that may mix several languages.

A document is modelled as a mixture: each word belongs to one language and is drawn from that
language's n-gram distribution. Expectation-maximisation (EM) estimates the proportions. A language
is selected only if it improves the likelihood by more than a penalty, so a few foreign or ambiguous
words are not reported as a second language (compare Lui, Lau and Baldwin, 2014).

Training takes one pass over the labelled texts. Prediction takes another pass, without a shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.llm.ngram_model import NgramModel, fit_ngram_model
from gradelake.llm.packed_text import (
    make_list_array,
    map_texts,
    sum_runs,
    make_struct_array,
)
from gradelake.llm.words import PUNCTUATION, text_or_empty

UNDETERMINED = "und"
RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"

EM_STEPS = 10
# Log-likelihood gain required for each additional language, in multiples of log(1 + words).
PENALTY = 2.0
MIN_SCORE = 0.5


def fit_language_model(documents: DataFrame, label: str = "lang") -> NgramModel:
    """Fit a language identifier on all documents with a non-null label. Digits are ignored."""
    return fit_ngram_model(documents, label, f"{PUNCTUATION}0-9", fold_case=True)


def predict_language(
    text: Column, model: NgramModel, penalty: float = PENALTY
) -> Column:
    """Predict a text's languages as a struct of ``lang_pred``, ``score`` and ``languages``.

    ``languages`` lists the selected languages with their share of the words, in descending order.
    ``lang_pred`` is the first of them, with ties broken by name. ``score`` is its share multiplied
    by its probability relative to the unselected languages.

    Returns ``und`` with score 0 for null texts and texts without letters, and for every text if
    the model has no classes.
    """
    return map_texts(partial(_identify_batch, model, penalty), RESULT_SCHEMA, text)


def identify_languages(
    documents: DataFrame, model: NgramModel, penalty: float = PENALTY
) -> DataFrame:
    """Return ``doc_id`` and the ``predict_language`` fields for every row, regardless of its id."""
    prediction = predict_language(text_or_empty(), model, penalty).alias("found")
    return documents.select("doc_id", prediction).select("doc_id", "found.*")


def filter_by_language(
    documents: DataFrame,
    model: NgramModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose primary language meets ``min_score`` and is in ``languages``, if given."""
    prediction = predict_language(text_or_empty(), model)
    allowed = model.classes if languages is None else languages
    return documents.filter(
        prediction["lang_pred"].isin(allowed)
        & (prediction["score"] >= F.lit(min_score))
    )


def fit_proportions(
    likelihoods: np.ndarray,
    word_counts: np.ndarray,
    proportions: np.ndarray,
    steps: int = EM_STEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each document's mixture proportions by EM and return them with the log-likelihoods.

    ``likelihoods`` has shape (languages, words) and ``proportions`` (languages, documents).
    ``word_counts`` holds document lengths, each at least 1. A proportion that starts at 0 stays 0.
    """
    proportions = (proportions / proportions.sum(axis=0)).astype(likelihoods.dtype)
    for _ in range(steps):
        responsibility = np.repeat(proportions, word_counts, axis=1) * likelihoods
        responsibility /= responsibility.sum(axis=0)
        proportions = sum_runs(responsibility, word_counts) / word_counts.astype(
            likelihoods.dtype
        )
    mixture_likelihoods = (
        np.repeat(proportions, word_counts, axis=1) * likelihoods
    ).sum(axis=0)
    return proportions, sum_runs(
        np.log(mixture_likelihoods, dtype=np.float64), word_counts
    )


def select_languages(
    log_likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each document's proportions for the language set with the best penalised likelihood.

    Languages are added in descending order of their proportion in the full mixture. That mixture's
    likelihood is an upper bound for any subset, so a document's search stops once the penalised
    bound cannot exceed its best score.
    """
    log_ratios = log_likelihoods - log_likelihoods.max(axis=0)
    likelihoods = np.exp(np.maximum(log_ratios, -30))
    uniform = np.ones((len(likelihoods), len(word_counts)))
    full_mixture, upper_bound = fit_proportions(likelihoods, word_counts, uniform)
    rank = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)

    language_penalty = penalty * np.log1p(word_counts)
    best_proportions = np.zeros_like(uniform)
    best_scores = np.full(len(word_counts), -np.inf)
    for num_languages in range(1, len(likelihoods) + 1):
        can_improve = upper_bound - num_languages * language_penalty > best_scores
        if not can_improve.any():
            break
        proportions, doc_log_likelihoods = fit_proportions(
            likelihoods.compress(np.repeat(can_improve, word_counts), axis=1),
            word_counts[can_improve],
            (full_mixture * (rank < num_languages))[:, can_improve],
            steps=EM_STEPS if num_languages > 1 else 0,
        )
        scores = doc_log_likelihoods - num_languages * language_penalty[can_improve]
        is_better = scores > best_scores[can_improve]
        improved = np.flatnonzero(can_improve)[is_better]
        best_proportions[:, improved], best_scores[improved] = (
            proportions[:, is_better],
            scores[is_better],
        )
    return best_proportions / best_proportions.sum(axis=0)


def _identify_batch(model: NgramModel, penalty: float, texts: pa.Array) -> pa.Array:
    labels = np.array([UNDETERMINED, *model.classes], object)
    shares = np.zeros((len(texts), len(labels)))
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
    valid_indices = np.flatnonzero(has_letter)
    if model.classes and len(valid_indices):
        log_likelihoods, word_counts = model.word_log_likelihoods(
            texts.filter(has_letter)
        )
        proportions = select_languages(log_likelihoods, word_counts, penalty)
        shares[valid_indices, 1:] = proportions.T
        scores[valid_indices] = _compute_confidence_scores(
            proportions, sum_runs(log_likelihoods, word_counts)
        )

    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    is_selected = sorted_shares > 0
    languages = make_struct_array(
        lang=pa.array(labels[order[is_selected]], pa.string()),
        share=sorted_shares[is_selected],
    )
    return make_struct_array(
        lang_pred=pa.array(labels[order[:, 0]], pa.string()),
        score=scores,
        languages=make_list_array(is_selected.sum(axis=1), languages),
    )


def _compute_confidence_scores(
    proportions: np.ndarray, log_likelihoods: np.ndarray
) -> np.ndarray:
    primary_log_likelihood = np.take_along_axis(
        log_likelihoods, proportions.argmax(axis=0, keepdims=True), axis=0
    )
    unselected_odds = np.exp(
        np.minimum(log_likelihoods - primary_log_likelihood, 30)
    ) * (proportions == 0)
    return proportions.max(axis=0) / (1 + unselected_odds.sum(axis=0))
