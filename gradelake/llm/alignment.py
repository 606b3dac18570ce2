"""Banded edit distance (Ukkonen, 1985) with a bit-parallel implementation (Hyyrö, 2003)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MAX_CELLS_PER_CHUNK = 1 << 22


def banded_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> int | None:
    """Return the edit distance between two sequences, or None if it exceeds ``max_distance``.

    Any alignment within the limit stays close to the diagonal, so only a band of at most
    ``max_distance + 1`` cells per column is computed, packed into an integer bit vector.
    """
    rows, columns = _strip_common_affixes(
        *sorted((first, second), key=len, reverse=True)
    )
    distance = len(rows) - len(columns)
    if distance > max_distance:
        return None
    margin = (max_distance - distance) // 2
    width = distance + 2 * margin + 1
    band_mask = (1 << width) - 1
    final_diag_bit = 1 << (margin + distance)

    # Standard bit-vector notation: vp/vn mark cells that are +1/-1 relative to the cell above,
    # hp/hn are the horizontal equivalents, and d0 marks cells with a diagonal delta of zero.
    vp, vn = band_mask >> margin << margin, 0
    for match_mask in _iter_match_masks(rows, columns, margin, width):
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & final_diag_bit:
            distance += 1
            if distance > max_distance:
                return None
        hp = vn | (band_mask ^ (d0 | vp))
        hn = d0 & vp
        d0_shifted = d0 >> 1
        vp = hn | (band_mask ^ (d0_shifted | hp))
        vn = d0_shifted & hp
    return distance


def _strip_common_affixes(
    longer: np.ndarray, shorter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in ("front", "back"):
        prefix_len = np.argmax(np.append(longer[: len(shorter)] != shorter, True))
        longer = longer[prefix_len:][::-1]
        shorter = shorter[prefix_len:][::-1]
    return longer, shorter


def _iter_match_masks(
    rows: np.ndarray, columns: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """Yield one bitmask per column, marking the rows in its band that match its symbol."""
    symbols, in_bounds = (
        sliding_window_view(np.pad(values, (margin, margin + 1)), width)
        for values in (rows, np.ones(len(rows), bool))
    )
    chunk_size = max(MAX_CELLS_PER_CHUNK // width, 1)
    for chunk_start in range(0, len(columns), chunk_size):
        chunk = slice(chunk_start, min(chunk_start + chunk_size, len(columns)))
        matches = (symbols[chunk] == columns[chunk, None]) & in_bounds[chunk]
        packed = np.packbits(matches, axis=1, bitorder="little")
        data = packed.tobytes()
        bytes_per_mask = packed.shape[1]
        for offset in range(0, len(data), bytes_per_mask):
            yield int.from_bytes(data[offset : offset + bytes_per_mask], "little")
