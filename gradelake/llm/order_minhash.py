"""Order MinHash sketches of word shingles (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each shingle is labelled with its occurrence number within its text. A sketch consists of the first
few labelled shingles under a random permutation, listed in text order. Two sketches therefore match
only if both texts contain those shingles with the same occurrence numbers and in the same order, so
the collision probability tracks edit similarity rather than Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np

from gradelake.llm.packed_text import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    enumerate_runs,
    mix64,
    hash_windows,
)

LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def shingles(
    word_hashes: np.ndarray, counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes in text order and the shingle count of each text.

    A text with fewer than ``length`` words, including an empty one, is padded to a single shingle.
    """
    padded_counts = np.maximum(counts, length)
    padded_hashes = np.insert(
        word_hashes,
        np.repeat(lengths_to_offsets(counts)[1:], padded_counts - counts),
        0,
    )
    text_indices, positions = enumerate_runs(padded_counts - length + 1)
    return (
        hash_windows(padded_hashes, length)[
            lengths_to_offsets(padded_counts)[text_indices] + positions
        ],
        padded_counts - length + 1,
    )


def occurrence_numbers(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each shingle within its text."""
    keys = hashes + mix64(np.repeat(np.arange(len(counts), dtype=np.uint64), counts))
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))
    occurrences = np.empty(len(keys), np.uint64)
    occurrences[order] = enumerate_runs(np.diff(group_starts, append=len(keys)))[1]
    return occurrences


def sketches(
    hashes: np.ndarray, counts: np.ndarray, num_sketches: int, picks: int
) -> np.ndarray:
    """Return a ``(texts, sketches)`` matrix of 64-bit hashes of ``picks`` shingles in text order."""
    labelled_hashes = mix64(
        hashes + occurrence_numbers(hashes, counts) * GOLDEN_RATIO_64
    )
    # Pack the rank into the high 32 bits and the position into the low 32, so min also gives argmin.
    high_bits = labelled_hashes & ~LOW_32_BITS_MASK
    positions = np.arange(len(hashes), dtype=np.uint64)
    starts = lengths_to_offsets(counts)[:-1]
    ranks, columns = np.empty_like(high_bits), []
    for seed in mix64(
        np.arange(1, num_sketches + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1):
        np.multiply(high_bits, seed, out=ranks)
        ranks |= positions
        selected = []
        for _ in range(picks):
            selected.append(
                (np.minimum.reduceat(ranks, starts) & LOW_32_BITS_MASK).astype(np.intp)
            )
            ranks[selected[-1]] |= ~LOW_32_BITS_MASK
        sketch = np.full(len(counts), seed)
        for shingle_indices in np.sort(selected, axis=0):
            sketch = mix64(sketch + labelled_hashes[shingle_indices])
        columns.append(sketch)
    return np.column_stack(columns)


def min_matching_sketches(
    similarity: float, num_sketches: int, picks: int, false_negative_rate: float
) -> int:
    """Return a lower bound on the number of matching sketches for texts of this edit similarity.

    The bound may fail with probability ``false_negative_rate``. A fraction of at least
    ``similarity / (2 - similarity)`` of the shingles is shared and aligned, and a sketch matches if
    all of its selected shingles are among them.
    """
    match_prob = (similarity / (2 - similarity)) ** picks
    cdf = 0.0
    for matches in range(num_sketches + 1):
        cdf += (
            math.comb(num_sketches, matches)
            * match_prob**matches
            * (1 - match_prob) ** (num_sketches - matches)
        )
        if cdf > false_negative_rate:
            break
    return max(matches, 1)
