"""Deterministic stratified splits that preserve class proportions exactly."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gradelake.functions.columns import any_of, named
from gradelake.ml.labels import LABEL
from gradelake.operators.ordering import with_row_index
from gradelake.sources.scratch import materialize, temporary_workspace

SEED = 42
TEST_FRACTION = Fraction(1, 5)

# Each histogram pass resolves this many bits of a cutoff and collects at most about
# 2**BITS_PER_PASS counts per class.
BITS_PER_PASS = 12
HASH_BITS = 63
# Hashes are uniformly distributed, so the cutoff for a class with 25,000 or more keys almost always
# falls in a window covering 1/64 of the hash range, centred on the test fraction.
CUTOFF_WINDOW_BITS = HASH_BITS - 6

Histogram = list[tuple[int, int]]


@dataclass
class _Cutoff:
    """Cutoff search state for one class.

    Hashes less than ``below`` go to the test set; ``wanted`` is the number of rows still needed.
    """

    wanted: int
    below: int = 0

    def advance(self, histogram: Histogram, shift: int) -> None:
        """Advance the cutoff by whole buckets until one has more rows than are still needed."""
        for bucket, row_count in histogram:
            self.below = bucket << shift
            if row_count > self.wanted:
                return
            self.wanted -= row_count
        self.below = min(self.below + (1 << shift), (1 << HASH_BITS) - 1)


def allocate_test_sizes(
    negatives: int, positives: int, test_fraction: Fraction = TEST_FRACTION
) -> list[int]:
    """Return the test size per label, rounding the total up and allocating it proportionally."""
    total = negatives + positives
    test_size = math.ceil(total * test_fraction)
    test_positives = (2 * test_size * positives + total) // (2 * total) if total else 0
    return [test_size - test_positives, test_positives]


def with_split(
    labelled: DataFrame,
    key: str,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for the rows with the lowest key hashes per class, else ``train``.

    Cutoffs are found from histograms, so the rows are never sorted or shuffled, and the result is
    independent of row order and partitioning. Split sizes are exact if ``key`` is unique; rows that
    share a key go to the same split.

    Finding the cutoffs takes one scan. Only a class that is small or has many duplicate keys may
    need further passes.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - HASH_BITS)
    hashes = labelled.select(LABEL, key_hash.alias("draw"))
    negative_cutoff, positive_cutoff = _find_cutoffs(
        hashes, F.col("draw"), test_fraction
    )
    cutoff = F.when(F.col(LABEL) == 1, positive_cutoff.below).otherwise(
        negative_cutoff.below
    )
    return labelled.withColumn(
        "split", F.when(key_hash < cutoff, "test").otherwise("train")
    )


def with_folds(labelled: DataFrame, key: str, folds: int) -> DataFrame:
    """Add ``fold``, assigned round-robin within each class in ``key`` order."""
    indexed = with_row_index(labelled, [LABEL], key, "fold")
    return indexed.withColumn("fold", (F.col("fold") % folds).cast("int"))


def _find_cutoffs(
    labelled: DataFrame, draw: Column, test_fraction: Fraction
) -> list[_Cutoff]:
    """Find each label's cutoff on the key hash ``draw``.

    One scan counts all rows and materializes the hashes in a window around the test fraction.
    Only that window is searched, unless a cutoff falls outside it.
    """
    window_start = int(test_fraction * 2**HASH_BITS) - 2 ** (CUTOFF_WINDOW_BITS - 1)
    in_window = draw.between(
        window_start, min(window_start + 2**CUTOFF_WINDOW_BITS, 2**HASH_BITS) - 1
    )
    regions = {"all": F.lit(True), "lower": draw < window_start, "near": in_window}
    measures = {
        f"{region}_{label}": F.count_if((F.col(LABEL) == label) & in_region)
        for region, in_region in regions.items()
        for label in (0, 1)
    }
    observation = Observation()
    observed = labelled.observe(observation, *named(measures))
    with temporary_workspace(labelled.sparkSession) as folder:
        candidates = materialize(observed.filter(in_window), folder)
        counts = observation.get
        inside_window, outside_window = {}, {}
        for label, test_size in enumerate(
            allocate_test_sizes(counts["all_0"], counts["all_1"], test_fraction)
        ):
            if (
                0
                <= (remaining := test_size - counts[f"lower_{label}"])
                < counts[f"near_{label}"]
            ):
                inside_window[label] = _Cutoff(remaining, below=window_start)
            else:
                outside_window[label] = _Cutoff(test_size)
        _refine_cutoffs(inside_window, candidates, draw, CUTOFF_WINDOW_BITS)
    _refine_cutoffs(outside_window, labelled, draw, HASH_BITS)
    return [(inside_window | outside_window)[label] for label in (0, 1)]


def _refine_cutoffs(
    cutoffs: dict[int, _Cutoff], labelled: DataFrame, draw: Column, shift: int
) -> None:
    """Refine each label's cutoff in place, using rows whose hashes span ``shift`` bits."""
    search_filters = [
        F.col(LABEL) == label for label, cutoff in cutoffs.items() if cutoff.wanted
    ]
    while search_filters and shift:
        shift = max(shift - BITS_PER_PASS, 0)
        histograms = _histograms(labelled.filter(any_of(search_filters)), draw, shift)
        for label, cutoff in cutoffs.items():
            if cutoff.wanted:
                cutoff.advance(histograms[label], shift)
        search_filters = [
            (F.col(LABEL) == label)
            & (F.shiftright(draw, shift) == cutoff.below >> shift)
            for label, cutoff in cutoffs.items()
            if cutoff.wanted
        ]


def _histograms(labelled: DataFrame, draw: Column, shift: int) -> list[Histogram]:
    counts = labelled.groupBy(LABEL, F.shiftright(draw, shift)).count().collect()
    histograms: list[Histogram] = [[], []]
    for label, bucket, row_count in sorted(counts):
        histograms[label].append((bucket, row_count))
    return histograms
