"""Word-level sparse suffix trees: suffix sampling with minimizers, and repeat detection.

Finding repeats of ``window`` words does not require checking every position. Each window's *anchor*
is the start of its minimizer, the ``prefix_length``-gram with the smallest hash (Roberts et al.,
2004). Identical windows select the same anchor and adjacent ones usually do, so a tree of only the
anchored suffixes is far smaller than the full tree and still has a node for every repeat.
"""

from __future__ import annotations

import numpy as np

from gradelake.llm.packed_text import (
    Words,
    lengths_to_offsets,
    enumerate_runs,
    hash_windows,
)

LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
END_SYMBOL = -1


def extract_anchored_suffixes(
    words: Words, window: int, prefix_length: int
) -> dict[str, np.ndarray]:
    """Return the ``text`` index, ``prefix`` hash and three word positions for each anchor.

    The suffix starts at ``anchor``. The windows that selected it span ``start`` to ``end``.
    """
    text_index, window_starts = enumerate_runs(np.maximum(words.counts - window + 1, 0))
    text_offsets = lengths_to_offsets(words.counts)[text_index]
    prefix_hashes = hash_windows(words.hashes(), prefix_length)

    # Pack the position into the low 32 bits so the sliding-window minimum also gives the argmin.
    minima = (prefix_hashes & ~LOW_32_BITS_MASK) | np.arange(
        len(prefix_hashes), dtype=np.uint64
    )
    width = 1
    ngrams_per_window = window - prefix_length + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    anchors = (minima[text_offsets + window_starts] & LOW_32_BITS_MASK).astype(np.int64)

    run_bounds = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
    first, last = run_bounds[:-1], run_bounds[1:] - 1
    return {
        "text": text_index[first],
        "prefix": prefix_hashes[anchors[first]].view(np.int64),
        "anchor": anchors[first] - text_offsets[first],
        "start": window_starts[first],
        "end": window_starts[last] + window,
    }


class SuffixTree:
    """A compacted trie, stored as sorted leaves and their longest common prefix (LCP) array.

    An internal node is a run of adjacent leaves whose branch depths are at least the node's depth
    (Abouelhoda, Kurtz and Ohlebusch, 2004).
    """

    def __init__(
        self, symbols: np.ndarray, origins: np.ndarray, lengths: np.ndarray, step: int
    ):
        """Build a leaf of ``lengths`` symbols per origin, reading backwards if ``step`` is -1."""
        depths = np.arange(lengths.max() + 1)
        paths = symbols.take(origins[:, None] + step * depths, mode="clip")
        paths[depths >= lengths[:, None]] = END_SYMBOL
        self.lengths = lengths
        self.leaves = np.argsort(paths.view(f"V{paths.strides[0]}").ravel())
        ordered = paths[self.leaves]
        self.branch_depths = np.argmax(
            (ordered[1:] != ordered[:-1]) | (ordered[1:] == END_SYMBOL), axis=1
        )

    def nodes(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor at ``depth`` or deeper, or its own id."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = lengths_to_offsets(self.branch_depths < depth)
        return node_ids


def find_earlier_repeats(
    forward: SuffixTree,
    backward: SuffixTree,
    doc_ids: np.ndarray,
    window: int,
    prefix_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the words on each side of every leaf's anchor that match an earlier document.

    ``forward`` holds the suffixes and ``backward`` the preceding words, with leaves in ``doc_ids``
    order. A deep node of ``forward`` is a right-maximal repeat. A ``backward`` node shared by some
    of its leaves extends it to the left, and it qualifies once the depths add up to ``window``.

    Returns the left counts, the right counts (including the anchor word) and the earliest matching
    document ids. A leaf without a match gets its own document id.
    """
    n_left, n_right = np.zeros((2, len(doc_ids)), np.int32)
    source_ids = doc_ids.copy()
    for depth in range(prefix_length, window + 1):
        leaves = np.flatnonzero(
            (forward.lengths >= depth) & (backward.lengths >= window - depth)
        )
        node_keys = forward.nodes(depth) * len(doc_ids) + backward.nodes(window - depth)
        _, first, inverse = np.unique(
            node_keys[leaves], return_index=True, return_inverse=True
        )
        min_doc_ids = doc_ids[leaves[first]][inverse]
        duplicates = leaves[min_doc_ids < doc_ids[leaves]]
        n_left[duplicates] = np.maximum(n_left[duplicates], window - depth)
        n_right[duplicates] = depth
        source_ids[leaves] = np.minimum(source_ids[leaves], min_doc_ids)
    return n_left, n_right, source_ids
