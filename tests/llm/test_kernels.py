"""Tests that check the executor-side array kernels against their reference definitions."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradelake.llm import crf, order_minhash
from gradelake.llm.alignment import banded_distance
from gradelake.llm.language import fit_proportions
from gradelake.llm.packed_text import Words, chunk_slices, mix64
from gradelake.llm.suffix_tree import SuffixTree, extract_anchored_suffixes
from gradelake.llm.words import PUNCTUATION, WHITE_SPACE
from tests.llm.support import edit_distance

hypothesis_settings = settings(deadline=None, max_examples=300, database=None)
texts = st.lists(
    st.none() | st.text("ab \t.é\0😀", max_size=40), min_size=1, max_size=6
)
symbols = st.lists(st.integers(0, 2), max_size=30)


@hypothesis_settings
@given(texts, st.sampled_from([PUNCTUATION, WHITE_SPACE]))
def test_packed_words_match_regex_tokenization(texts, separators):
    matches = [
        match
        for text in texts
        for match in re.finditer(f"[^{separators}]+", text or "")
    ]
    words = Words.of(pa.array(["skipped", *texts])[1:], separators)
    vocabulary, word_ids = words.vocabulary()
    assert vocabulary.take(word_ids).to_pylist() == [
        match[0].encode() for match in matches
    ]
    assert words.character_offsets(words.starts).tolist() == [
        match.start() for match in matches
    ]
    assert words.character_offsets(words.ends).tolist() == [
        match.end() for match in matches
    ]
    assert (
        len(set(zip(word_ids, words.hashes())))
        == len(set(words.hashes()))
        == len(vocabulary)
    )


def test_chunk_slices_do_not_split_texts():
    assert chunk_slices(pa.array(["aaa", None, "a" * 9, "a", "a"]), 4) == [
        slice(0, 3),
        slice(3, 5),
    ]


@hypothesis_settings
@given(symbols, symbols, st.integers(0, 30))
def test_banded_distance_matches_edit_distance_within_limit(left, right, limit):
    distance = edit_distance(left, right)
    actual = banded_distance(np.array(left, int), np.array(right, int), limit)
    assert actual == (distance if distance <= limit else None)


@hypothesis_settings
@given(
    st.lists(st.lists(st.floats(-8, 8), max_size=5), min_size=1, max_size=3),
    st.floats(-6, 6),
)
def test_crf_marginals_match_brute_force_enumeration(chains, transition):
    expected_marginals, expected_pair_count = [], 0.0
    for log_odds in filter(None, chains):
        tag_sequences = np.array(list(itertools.product([0, 1], repeat=len(log_odds))))
        pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ log_odds + transition * pair_counts)
        expected_marginals.extend(weights @ tag_sequences / weights.sum())
        expected_pair_count += weights @ pair_counts / weights.sum()
    lengths = np.array([len(chain) for chain in chains])
    marginals, pairwise_marginals = crf.compute_marginals(
        np.array(sum(chains, [])), transition, lengths
    )
    assert marginals.tolist() == pytest.approx(expected_marginals, abs=1e-6)
    assert pairwise_marginals.sum() == pytest.approx(expected_pair_count, abs=1e-6)


def test_em_recovers_proportions_with_non_decreasing_likelihood():
    likelihoods = np.repeat([[1, 0.01], [0.01, 1]], [70, 30], axis=1)
    counts = np.array([100])
    fits = [
        fit_proportions(likelihoods, counts, np.ones((2, 1)), steps)
        for steps in range(6)
    ]
    assert np.diff([log_likelihood[0] for _, log_likelihood in fits]).min() > -1e-9
    assert fits[-1][0].ravel().tolist() == pytest.approx([0.7, 0.3], abs=0.01)


def sketch_similarity(left: np.ndarray, right: np.ndarray) -> float:
    hashes = mix64(np.concatenate([left, right]).astype(np.uint64) + 1)
    sketches = order_minhash.sketches(
        hashes, np.array([len(left), len(right)]), 2000, picks=2
    )
    return np.mean(sketches[0] == sketches[1])


def test_order_minhash_is_sensitive_to_order_and_repetition():
    tokens = np.arange(1000)
    assert sketch_similarity(tokens, tokens) == 1
    assert sketch_similarity(tokens, tokens[::-1]) == 0
    assert sketch_similarity(tokens, np.roll(tokens, 500)) == pytest.approx(
        1 / 2, abs=0.05
    )
    assert sketch_similarity(tokens, np.tile(tokens, 2)) == pytest.approx(
        1 / 4, abs=0.05
    )
    assert sketch_similarity(tokens, tokens + 200) == pytest.approx(
        (800 / 1200) ** 2, abs=0.05
    )


@hypothesis_settings
@given(st.lists(symbols, min_size=1, max_size=4), st.integers(1, 6))
def test_each_window_has_one_anchor_determined_by_its_content(sequences, prefix_length):
    words = Words.of(
        pa.array([" ".join(map(str, sequence)) for sequence in sequences]), WHITE_SPACE
    )
    suffixes = extract_anchored_suffixes(words, 6, prefix_length)
    covered_windows = []
    anchor_by_window = {}
    for text_index, prefix, anchor, start, end in zip(*suffixes.values()):
        for offset in range(start, end - 5):
            covered_windows.append((text_index, offset))
            window = tuple(sequences[text_index][offset : offset + 6])
            relative_anchor = (prefix, anchor - offset)
            assert (
                anchor_by_window.setdefault(window, relative_anchor) == relative_anchor
            )
            assert 0 <= anchor - offset <= 6 - prefix_length
    expected_windows = [
        (n, offset)
        for n, sequence in enumerate(sequences)
        for offset in range(len(sequence) - 5)
    ]
    assert covered_windows == expected_windows


@hypothesis_settings
@given(symbols.filter(len), st.integers(1, 5))
def test_suffixes_share_node_iff_prefixes_match(sequence, depth):
    starts = np.arange(len(sequence))
    nodes = SuffixTree(
        np.array(sequence, np.int32), starts, len(sequence) - starts, 1
    ).nodes(depth)
    for i, j in itertools.combinations(starts, 2):
        same_prefix = sequence[i : i + depth] == sequence[j : j + depth]
        assert (nodes[i] == nodes[j]) == same_prefix
