"""Vectorised tokenisation and word hashing for batches of texts within a Spark task.

Texts stay in Arrow's byte buffer and words are offsets into it, so no Python object is allocated
per word. A task's memory usage scales with ``CHUNK_BYTES`` or its longest text.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that spreads 64-bit integers uniformly."""
    values = (values ^ (values >> np.uint64(30))) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given the run lengths."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs along the last axis. Empty runs sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(lengths)), values.dtype)
    nonempty = np.flatnonzero(lengths)
    sums[..., nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[nonempty], axis=-1
    )
    return sums


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for shift in range(window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def unpack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and offsets as in ``lengths_to_offsets``."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``unpack_texts``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def make_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build a list array by splitting the values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Words:
    """Tokenised texts. Words are byte ranges in ``data``, where each text is followed by a space."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str, fold_case: bool = False) -> Words:
        """Tokenise texts on ASCII separators. Case folding preserves character offsets."""
        texts = (
            (pc.utf8_lower(texts) if fold_case else texts)
            .cast(pa.binary())
            .fill_null(b"")
        )
        data, offsets = unpack_texts(pc.binary_join_element_wise(texts, b"", b" "))
        padded = data.tobytes() + b" " * 8
        is_word_byte = bytes(
            not re.match(f"[{separators}]", chr(byte)) for byte in range(256)
        )
        word_mask = np.frombuffer(padded.translate(is_word_byte), bool)
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        counts = np.diff(np.searchsorted(starts, offsets))
        return cls(np.frombuffer(padded, np.uint8), offsets[:-1], starts, ends, counts)

    def leading_bytes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.leading_bytes(self.starts, lengths)) + lengths.astype(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        num_extra_blocks = (lengths[long_words] - 1) // 8
        run_indices, positions = enumerate_runs(num_extra_blocks)
        word_indices = long_words[run_indices]
        offsets = 8 * (positions + 1)
        blocks = self.leading_bytes(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += sum_runs(
            mix64(blocks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            num_extra_blocks,
        )
        return hashes

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pack_texts(self.data, offsets)
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def character_offsets(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to character offsets within their respective texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.text_starts[
            np.searchsorted(self.text_starts, byte_offsets, "right") - 1
        ]
        num_continuations = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return (byte_offsets - text_starts - num_continuations).astype(np.int32)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session sets its own limit.

    By default a batch of documents can take 64 MB, which a reused worker rarely releases. The
    setting is not restored because DataFrames are evaluated lazily. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about ``chunk_bytes`` bytes each, without splitting a text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // chunk_bytes)) + 1).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in itertools.pairwise(boundaries)]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of each batch, using ``chunk_slices`` on its ``text`` column."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk]
        pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_slices(texts)])

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, return_type)(F.make_valid_utf8(text))
