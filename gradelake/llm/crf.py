"""A linear-chain conditional random field that tags each word as inside or outside a span.

With two tags, a tag sequence's score is the sum of its inside words' feature weights, plus one
transition weight per adjacent pair of inside words (Lafferty, McCallum and Pereira, 2001). Training
on Spark uses iterative parameter mixing (McDonald, Hall and Mann, 2010): each shard of the examples
takes gradient steps from the current weights, and the shards' results are averaged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.llm.packed_text import (
    BYTE_PREFIX_MASKS,
    GOLDEN_RATIO_64,
    Words,
    lengths_to_offsets,
    iter_chunks,
)
from gradelake.llm.words import PUNCTUATION, text_or_empty
from gradelake.session import session_settings
from gradelake.sources.scratch import checkpoint_rows

SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# Features are the full word and its prefixes of these byte lengths, which match inflected forms.
STEM_LENGTHS = (4, 5, 6, 7, 8)
FEATURE_HASH_BITS = 20
# The bias and transition weights are stored after the hashed feature weights.
BIAS_INDEX = 1 << FEATURE_HASH_BITS
TRANSITION_INDEX = BIAS_INDEX + 1

PRIOR_LOG_ODDS = -7.0
SHARD_BYTES = 4 << 20
STEP_BYTES = 1 << 18
STEPS_PER_SHARD = 32
LEARNING_RATE = 1.0
# Initial AdaGrad denominator, so that a single example changes a weight less than many do.
DAMPING = 4.0


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into the words to tag: lower-cased runs of letters and digits."""
    return Words.of(texts, PUNCTUATION, fold_case=True)


def extract_word_features(words: Words) -> np.ndarray:
    """Return 64-bit hashes of shape (features, words). Words shorter than a stem are used whole."""
    prefixes = words.leading_bytes(words.starts, words.ends - words.starts)
    stems = [
        ((prefixes & BYTE_PREFIX_MASKS[size]) * GOLDEN_RATIO_64 + size)
        * GOLDEN_RATIO_64
        for size in STEM_LENGTHS
    ]
    return np.stack([words.hashes(), *stems])


def compute_feature_indices(words: Words) -> np.ndarray:
    """Map the hashes from ``extract_word_features`` to indices in the weight vector."""
    return (extract_word_features(words) >> np.uint64(64 - FEATURE_HASH_BITS)).astype(
        np.intp
    )


def compute_marginals(
    log_odds: np.ndarray, transition_weight: float, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over concatenated sequences with lengths ``word_counts``.

    Returns the probability that each word is inside, and that it and the next word both are.
    """
    odds = np.exp(np.clip(log_odds, -50, 50), dtype=np.float64)
    transition_factor = math.exp(transition_weight)
    has_transition = np.ones(len(odds) + 1, bool)
    has_transition[lengths_to_offsets(word_counts)] = False
    forward = _compute_forward_odds(odds, transition_factor, has_transition)
    backward = _compute_forward_odds(
        odds[::-1], transition_factor, has_transition[::-1]
    )[::-1]
    inside_odds = forward * backward / odds
    pair_odds = forward[:-1] * backward[1:] * transition_factor
    return inside_odds / (1 + inside_odds), has_transition[1:-1] * pair_odds / (
        1 + forward[:-1] + backward[1:] + pair_odds
    )


def predict_inside_probabilities(weights: np.ndarray, words: Words) -> np.ndarray:
    """Return the marginal probability of the inside tag for every word."""
    log_odds = weights[compute_feature_indices(words)].sum(axis=0) + weights[BIAS_INDEX]
    return compute_marginals(log_odds, weights[TRANSITION_INDEX], words.counts)[0]


def fit_crf(examples: DataFrame, epochs: int = 4) -> np.ndarray:
    """Fit CRF weights on ``(text, spans)`` rows, using a single shuffle of them for all epochs.

    Spans are zero-based, end-exclusive character offsets; a word is inside if it starts in a span.
    Null spans are treated as empty. The result does not depend on the input partitioning.
    """
    rows = examples.select(
        F.make_valid_utf8(text_or_empty()).alias("text"),
        F.col("spans").cast(SPANS_SCHEMA).alias("spans"),
    )
    shards = _assign_shards(rows).groupBy("shard")

    weights = np.zeros(TRANSITION_INDEX + 1, np.float32)
    weights[BIAS_INDEX] = PRIOR_LOG_ODDS
    for _ in range(epochs):
        # Average each weight's updates, weighted by each shard's sum of squared gradients.
        updates = (
            shards.applyInArrow(
                _make_shard_trainer(weights), "slot bigint, change double, pull double"
            )
            .groupBy("slot")
            .agg(
                (F.sum(F.col("change") * F.col("pull")) / F.sum("pull")).alias("change")
            )
            .toArrow()
        )
        weights[updates["slot"].to_numpy()] += updates["change"].to_numpy()
    return weights


def _assign_shards(rows: DataFrame) -> DataFrame:
    """Add ``draw`` and ``shard`` columns and checkpoint, so grouping by shard needs no shuffle."""
    total_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(math.ceil(total_bytes / SHARD_BYTES), 1)
    num_partitions = math.ceil(shards / _shards_per_task(rows.sparkSession, shards))
    row_hash = F.xxhash64("text", "spans")
    # Spark only preserves a checkpoint's partitioning and sort order if its plan is not adaptive.
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint_rows(
            rows.withColumns(
                {"draw": row_hash, "shard": F.pmod(row_hash, F.lit(shards)).cast("int")}
            )
            .repartitionById(num_partitions, "shard")
            .sortWithinPartitions("shard")
        )


def _shards_per_task(spark: SparkSession, shards: int) -> int:
    """Return the most shards per task that use all cores and fit the advisory partition size.

    Updates from shards in the same task are partially aggregated before the shuffle.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    max_shards = (
        spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(advisory_size)
        // SHARD_BYTES
    )
    return max(min(shards // spark.sparkContext.defaultParallelism, max_shards), 1)


def _compute_forward_odds(
    odds: np.ndarray, transition_factor: float, has_transition: np.ndarray
) -> np.ndarray:
    """Compute the odds of each word being inside, given the words up to and including it.

    All messages are updated in parallel, then recomputed wherever the preceding one changed. This
    converges to the sequential recursion in a few iterations, as influence decays along a chain.
    """
    forward = odds.copy()
    stale_indices = np.flatnonzero(has_transition)
    while len(stale_indices):
        prev_odds = forward[stale_indices - 1]
        new_odds = (
            odds[stale_indices] * (1 + transition_factor * prev_odds) / (1 + prev_odds)
        )
        next_indices = (
            stale_indices[
                np.abs(new_odds - forward[stale_indices]) > 1e-10 * (1 + new_odds)
            ]
            + 1
        )
        forward[stale_indices] = new_odds
        stale_indices = next_indices[has_transition[next_indices]]
    return forward


def _spans_to_tags(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words that start inside one of their text's spans."""
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    positions = (text_indices << 32) + words.character_offsets(words.starts)
    flat_spans = spans.flatten()
    base_offsets = pc.list_parent_indices(spans).to_numpy() << 32
    bounds = (
        base_offsets + flat_spans.field(name).fill_null(0).to_numpy()
        for name in ("start", "end")
    )
    num_started, num_ended = (
        np.searchsorted(np.sort(bound), positions, "right") for bound in bounds
    )
    return num_started > num_ended


def _compute_gradient(
    weights: np.ndarray,
    feature_indices: np.ndarray,
    tags: np.ndarray,
    word_counts: np.ndarray,
) -> np.ndarray:
    """Return observed minus expected feature counts. The last two are bias and transition."""
    inside_probs, pair_probs = compute_marginals(
        weights[feature_indices].sum(axis=0) + weights[-2], weights[-1], word_counts
    )
    residuals = tags - inside_probs
    feature_grad = np.bincount(
        feature_indices.ravel(),
        np.tile(residuals, len(feature_indices)),
        len(weights) - 2,
    )
    return np.append(
        feature_grad,
        [
            residuals.sum(),
            _count_inside_transitions(tags, word_counts) - pair_probs.sum(),
        ],
    )


def _count_inside_transitions(tags: np.ndarray, word_counts: np.ndarray) -> int:
    text_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    return np.count_nonzero(
        tags[:-1] & tags[1:] & (text_indices[:-1] == text_indices[1:])
    )


def _make_shard_trainer(start: np.ndarray):
    """Build a function that runs AdaGrad on one shard and returns weight deltas from ``start``."""

    def train_shard(shard: pa.Table) -> pa.Table:
        minibatches = []
        for batch in iter_chunks(
            shard.sort_by("draw").combine_chunks().to_batches(), STEP_BYTES
        ):
            words = tokenize_words(batch["text"])
            feature_indices = compute_feature_indices(words)
            encoded = pc.dictionary_encode(feature_indices.ravel())
            active_indices = np.append(
                encoded.dictionary, [BIAS_INDEX, TRANSITION_INDEX]
            )
            local_indices = encoded.indices.to_numpy().reshape(feature_indices.shape)
            minibatches.append(
                (
                    active_indices,
                    local_indices,
                    _spans_to_tags(words, batch["spans"]),
                    words.counts,
                )
            )

        weights = start.astype(np.float64)
        grad_sq_sum = np.zeros(len(start))
        for active_indices, *minibatch in minibatches * math.ceil(
            STEPS_PER_SHARD / len(minibatches)
        ):
            gradient = _compute_gradient(weights[active_indices], *minibatch)
            grad_sq_sum[active_indices] += gradient**2
            weights[active_indices] += (
                LEARNING_RATE
                * gradient
                / np.sqrt(DAMPING**2 + grad_sq_sum[active_indices])
            )
        updated = np.flatnonzero(grad_sq_sum)
        return pa.table(
            {
                "slot": updated,
                "change": (weights - start)[updated],
                "pull": grad_sq_sum[updated],
            }
        )

    return train_shard
