"""Resample a corpus to target domain weights using soft domain membership.

A classifier, fitted on a labelled table, gives each document a posterior over the domains. A
document sampled at rate r adds r x tokens x posterior to the domains' expected token totals. The
rates are fitted by least squares so that these totals meet the targets, with accelerated projected
gradient descent (Beck and Teboulle, 2009) keeping every rate between 0 and a maximum.

Each step updates a rate by the dot product of the document's posterior and a vector shared by all
documents. Rates are therefore never stored: each pass replays the step vectors over a narrow table
of posteriors and sums the tokens per domain. Documents are never grouped by domain or source, which
avoids skew on those keys.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.llm.corpus import (
    intermediate_tables,
    sample_labelled_documents,
    uniform_draw,
)
from gradelake.llm.ngram_model import TABLE_SIZE, NgramModel, fit_ngram_model
from gradelake.llm.packed_text import (
    make_list_array,
    map_texts,
    sum_runs,
    make_struct_array,
)
from gradelake.llm.words import WHITE_SPACE, text_or_empty
from gradelake.sources.scratch import materialize

logger = logging.getLogger(__name__)

MAX_TRAINING_DOCUMENTS = 10_000
UNLABELLED = "unlabelled"
# Words in a text are highly correlated. All are scored, but the effective word count is capped.
INDEPENDENT_WORDS = 8


@dataclass(frozen=True)
class Memberships:
    """A materialised ``(doc_id, tokens, posterior)`` row per document, and tokens per domain."""

    rows: DataFrame
    tokens: dict[str, float]


@dataclass(frozen=True)
class Mix:
    """Per-document sampling rates, stored as a shared initial rate and the gradient steps."""

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def replay(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents' rates and the momentum lookahead point for the next step."""
        rates = lookahead = np.full(len(posteriors), float(self.start))
        for iteration, step in enumerate(self.steps):
            new_rates = np.clip(
                lookahead - (posteriors * step).sum(axis=1), 0, self.max_rate
            )
            rates, lookahead = new_rates, new_rates + iteration / (iteration + 3) * (
                new_rates - rates
            )
        return rates, lookahead


def fit_domain_classifier(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> NgramModel:
    """Fit naive Bayes on at most ``max_documents`` rows of ``labels`` ``(doc_id, domain)``.

    Domains may be sources, topics, languages or anything else detectable from the text. Null
    domains are skipped. If there are no labelled words, the only domain is ``unlabelled``.
    """
    with intermediate_tables(documents.sparkSession) as store:
        examples = store(
            sample_labelled_documents(documents, labels, "domain", max_documents)
        )
        model = fit_ngram_model(examples, "label", WHITE_SPACE, fold_case=False)
    if model.classes:
        return model
    return replace(
        model, classes=[UNLABELLED], log_probabilities=np.zeros((1, TABLE_SIZE))
    )


def predict_membership(text: Column, classifier: NgramModel) -> Column:
    """Return a struct of ``tokens`` (whitespace token count) and ``posterior`` (in class order).

    A text with no words gets a uniform posterior and contributes nothing to the token totals.
    """
    return map_texts(
        partial(_classify_batch, classifier),
        "tokens bigint, posterior array<double>",
        text,
    )


def compute_memberships(documents: DataFrame, classifier: NgramModel) -> Memberships:
    """Classify every row, regardless of its id. Duplicate rows are counted separately."""
    prediction = predict_membership(text_or_empty(), classifier).alias("found")
    membership_df = materialize(
        documents.select("doc_id", prediction).select("doc_id", "found.*")
    )
    totals, _ = _expected_tokens(
        membership_df, Mix(start=1.0, max_rate=1.0), len(classifier.classes)
    )
    return Memberships(
        membership_df, dict(zip(classifier.classes, totals.tolist(), strict=True))
    )


def max_mix_size(
    memberships: Memberships, weights: Mapping[str, float], max_rate: float = 1.0
) -> float:
    """Return the ``size`` that exhausts the scarcest weighted domain at ``max_rate``.

    This is an upper bound for these weights. It may be unreachable if that domain's tokens are in
    documents that mostly belong to other domains. Returns ``max_rate`` if the corpus has no tokens.
    """
    shares = _normalise_weights(memberships, weights)
    domain_tokens = np.array(list(memberships.tokens.values()))
    if not domain_tokens.any():
        return max_rate
    has_weight = shares > 0
    return max_rate * float(
        (domain_tokens[has_weight] / shares[has_weight]).min() / domain_tokens.sum()
    )


def fit_mix(
    memberships: Memberships,
    weights: Mapping[str, float],
    size: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> Mix:
    """Fit sampling rates that yield ``size`` times the corpus's tokens, split by ``weights``.

    Weights need not sum to 1, and omitted domains default to 0. The fit converges when every total
    is within ``tolerance`` of its target, as a fraction of the summed targets. If the targets are
    infeasible under ``max_rate``, a warning is logged and the closest mix is returned, with each
    domain's squared error normalised by its size in the corpus.
    """
    if size <= 0 or max_rate <= 0:
        raise ValueError("Size and maximum rate must be positive")

    domain_tokens = np.array(list(memberships.tokens.values()))
    targets = _normalise_weights(memberships, weights) * size * domain_tokens.sum()
    abs_tolerance = tolerance * targets.sum()
    mix = Mix(start=min(size, max_rate), max_rate=max_rate)
    totals = lookahead_totals = domain_tokens * mix.start
    while np.abs(totals - targets).max() > abs_tolerance and len(mix.steps) < max_steps:
        # Scaling by domain size bounds the curvature by 1, so a unit step size is safe.
        mix = replace(
            mix,
            steps=(
                *mix.steps,
                (lookahead_totals - targets) / np.maximum(domain_tokens, 1e-9),
            ),
        )
        previous_totals = totals
        totals, lookahead_totals = _expected_tokens(
            memberships.rows, mix, len(domain_tokens)
        )
        if np.abs(totals - previous_totals).max() <= abs_tolerance / 10:
            break
    if (max_error := np.abs(totals - targets).max()) > 10 * abs_tolerance:
        logger.warning(
            "The closest mix misses a domain's target by %.0f tokens", max_error
        )
    return mix


def sampling_rate(posterior: Column, mix: Mix) -> Column:
    """Return the expected number of times a document with this posterior is sampled."""

    def compute_batch_rates(posteriors: pa.Array) -> pa.Array:
        return _compute_rates(mix, posteriors)

    return F.arrow_udf(compute_batch_rates, "double")(posterior)


def sample_copy_count(rate: Column, seed: int = 0) -> Column:
    """Apply unbiased stochastic rounding to the rate, reproducible per ``doc_id`` and seed."""
    return F.floor(rate + uniform_draw(seed)).cast("int")


def resample(
    documents: DataFrame, classifier: NgramModel, mix: Mix, seed: int = 0
) -> DataFrame:
    """Repeat each row ``sample_copy_count`` times according to its rate, without a shuffle.

    Rows with the same id share one random draw, as do all rows with a null id.
    """

    def compute_batch_rates(texts: pa.Array) -> pa.Array:
        return _compute_rates(
            mix, _classify_batch(classifier, texts).field("posterior")
        )

    rate = map_texts(compute_batch_rates, "double", text_or_empty())
    copies = F.explode(F.array_repeat(F.lit(True), sample_copy_count(rate, seed)))
    return documents.select(F.struct("*").alias("document"), copies).select(
        "document.*"
    )


def _normalise_weights(
    memberships: Memberships, weights: Mapping[str, float]
) -> np.ndarray:
    """Validate the weights and return them in domain order, normalised to sum to 1."""
    if unknown := set(weights) - set(memberships.tokens):
        raise ValueError(f"The classifier knows no such domains: {sorted(unknown)}")
    shares = np.array(
        [weights.get(domain, 0.0) for domain in memberships.tokens], float
    )
    if shares.min() < 0 or not shares.any():
        raise ValueError("Some weight must be positive, and none negative")
    return shares / shares.sum()


def _classify_batch(classifier: NgramModel, texts: pa.Array) -> pa.Array:
    log_likelihoods, counts = classifier.word_log_likelihoods(texts)
    weight = INDEPENDENT_WORDS / np.maximum(counts, INDEPENDENT_WORDS)
    logits = sum_runs(log_likelihoods, counts) * weight
    exp_logits = np.exp(logits - logits.max(axis=0))
    posteriors = (exp_logits / exp_logits.sum(axis=0)).T
    list_lengths = np.full(len(texts), len(classifier.classes))
    return make_struct_array(
        tokens=counts, posterior=make_list_array(list_lengths, posteriors.ravel())
    )


def _compute_rates(mix: Mix, posteriors: pa.Array) -> pa.Array:
    return pa.array(mix.replay(_to_matrix(posteriors))[0])


def _to_matrix(posteriors: pa.Array) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), -1)


def _expected_tokens(
    membership_df: DataFrame, mix: Mix, num_domains: int
) -> np.ndarray:
    """Return expected tokens per domain at the mix's rates (row 0) and lookahead point (row 1)."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, num_domains))
        for batch in batches:
            posteriors = _to_matrix(batch["posterior"])
            sums += (
                np.stack(mix.replay(posteriors)) * batch["tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch({"cell": np.arange(sums.size), "tokens": sums.ravel()})

    partial_sums = membership_df.select("tokens", "posterior").mapInArrow(
        sum_partition, "cell bigint, tokens double"
    )
    totals = np.zeros((2, num_domains))
    for flat_index, tokens in partial_sums.groupBy("cell").sum("tokens").collect():
        totals.flat[flat_index] = tokens
    return totals
