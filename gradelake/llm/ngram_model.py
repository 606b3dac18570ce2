"""Fit per-class byte n-gram distributions on labelled texts and compute word likelihoods."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.errors import InvalidSourceError
from gradelake.llm.packed_text import (
    GOLDEN_RATIO_64,
    Words,
    limit_arrow_batch_size,
    enumerate_runs,
    iter_chunks,
    sum_runs,
)
from gradelake.llm.words import WHITE_SPACE, text_or_empty

ORDERS = (2, 3, 4, 5)
# N-grams are hashed into a fixed-size table, so a model takes one megabyte per class.
TABLE_BITS = 18
TABLE_SIZE = 1 << TABLE_BITS
MAX_CLASSES = 256
# Interpolation weight of the background distribution (the mean over all classes).
SMOOTHING = 0.01


def hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the hash table slots of all n-grams and the n-gram count per word.

    Each word is padded with a leading and a trailing space.
    """
    padded = pc.binary_join_element_wise(b"", vocabulary.cast(pa.binary()), b" ")
    words = Words.of(padded, WHITE_SPACE)
    for order in ORDERS:
        counts = np.maximum(words.ends - words.starts + 3 - order, 0)
        word_indices, positions = enumerate_runs(counts)
        ngrams = words.leading_bytes(words.starts[word_indices] - 1 + positions, order)
        yield ((ngrams * GOLDEN_RATIO_64) >> np.uint64(64 - TABLE_BITS)).astype(
            np.intp
        ), counts


@dataclass(frozen=True)
class NgramModel:
    """Hashed n-gram log-probabilities, with one row per class and one column per table slot."""

    classes: list[str]
    log_probabilities: np.ndarray
    separators: str
    fold_case: bool

    def word_log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a ``(classes, words)`` log-likelihood matrix and the word count of each text.

        Scores are averaged over the n-gram orders because each order covers the same bytes.
        """
        words = Words.of(texts, self.separators, self.fold_case)
        vocabulary, vocab_indices = words.vocabulary()
        total = sum(
            sum_runs(self.log_probabilities.take(slots, axis=1), counts)
            for slots, counts in hash_ngrams(vocabulary)
        )
        return (total / len(ORDERS)).take(vocab_indices, axis=1), words.counts


def fit_ngram_model(
    examples: DataFrame, label_col: str, separators: str, fold_case: bool
) -> NgramModel:
    """Fit a model from the n-gram counts of all labelled texts.

    Each task accumulates one count table per class, and Spark sums these partial counts. Labels
    whose texts have no words are omitted. Raises ``InvalidSourceError`` if there are more than
    ``MAX_CLASSES`` distinct labels.
    """
    labelled = examples.select(
        F.make_valid_utf8(text_or_empty()).alias("text"),
        F.col(label_col).cast("string").alias("label"),
    ).dropna(subset="label")
    classes = sorted(
        row.label for row in labelled.select("label").distinct().take(MAX_CLASSES + 1)
    )
    if len(classes) > MAX_CLASSES:
        raise InvalidSourceError(
            f"Column {label_col} has more than {MAX_CLASSES} different values"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(classes), TABLE_SIZE))
        for batch in batches:
            for label in pc.unique(batch["label"]).to_pylist():
                class_counts = counts[classes.index(label)]
                for chunk in iter_chunks(
                    [batch.filter(pc.equal(batch["label"], label))]
                ):
                    class_counts += _count_hashed_ngrams(
                        Words.of(chunk["text"], separators, fold_case)
                    )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices.astype(np.int32), "ngrams": counts.flat[flat_indices]}
        )

    limit_arrow_batch_size(examples.sparkSession)
    totals = (
        labelled.mapInArrow(count_ngrams, "cell int, ngrams double")
        .groupBy("cell")
        .agg(F.sum("ngrams").alias("ngrams"))
        .toArrow()
    )
    counts = np.zeros((len(classes), TABLE_SIZE), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["ngrams"].to_numpy()
    nonempty = np.flatnonzero(counts.any(axis=1))
    return NgramModel(
        [classes[row] for row in nonempty],
        _smoothed_log_probabilities(counts[nonempty]),
        separators,
        fold_case,
    )


def _count_hashed_ngrams(words: Words) -> np.ndarray:
    vocabulary, vocab_indices = words.vocabulary()
    word_freqs = np.bincount(vocab_indices)
    return sum(
        np.bincount(slots, np.repeat(word_freqs, counts), TABLE_SIZE)
        for slots, counts in hash_ngrams(vocabulary)
    )


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return log-probabilities smoothed so that unseen n-grams are equally likely in all classes."""
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    background = (probabilities.sum(axis=0) + 1 / TABLE_SIZE) / (len(probabilities) + 1)
    return np.log((1 - SMOOTHING) * probabilities + SMOOTHING * background)
