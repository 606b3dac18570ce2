"""Encode texts with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gradelake.llm.packed_text import Words, lengths_to_offsets, sum_runs
from gradelake.llm.words import WHITE_SPACE

# A task clears its cache of encoded words once the cache exceeds this size.
MAX_REMEMBERED_BYTES = 64 << 20
# Number of texts or words passed to the tokenizer per call.
ENCODE_BATCH_SIZE = 1024
# Used to check that encoding word by word gives the same ids as encoding the whole text.
PROBE_TEXT = "It's  two\twords,\nor 3 .5 of them "


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer and its encoding options, sent to the executors."""

    definition: str
    end_id: int
    by_word: bool
    dtype: str


def load_tokenizer(
    path: str | os.PathLike, end_id: int, by_word: bool = False
) -> TokenizerFile:
    """Load a ``tokenizer.json``; the file only needs to exist on the driver.

    ``by_word`` encodes each distinct word once per task, which is several times faster. It produces
    the same ids only if the tokenizer splits on whitespace and discards it; a tokenizer that fails
    this check on ``PROBE_TEXT`` is rejected.
    """
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = _build_tokenizer(definition)
    full_text_ids, *ids_per_word = _encode(tokenizer, [PROBE_TEXT, *PROBE_TEXT.split()])
    if by_word and full_text_ids != sum(ids_per_word, []):
        raise ValueError(
            f"{path} encodes white space, so it cannot be applied word by word"
        )
    if not 0 <= end_id < 2**32:
        raise ValueError(f"{end_id} is no unsigned 32-bit id")
    max_token_id = max(*tokenizer.get_vocab().values(), end_id)
    return TokenizerFile(
        definition, end_id, by_word, "<u2" if max_token_id < 2**16 else "<u4"
    )


class Encoder:
    """Encodes texts within a single Spark task."""

    def __init__(self, tokenizer_file: TokenizerFile):
        self.file = tokenizer_file
        self.tokenizer = _build_tokenizer(tokenizer_file.definition)
        self.id_lists = pa.list_(pa.from_numpy_dtype(np.dtype(tokenizer_file.dtype)))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with the end id after each text, and per-text counts."""
        if self.file.by_word:
            words = Words.of(texts, WHITE_SPACE)
            vocabulary, index = words.vocabulary()
            encoded = self._recall(vocabulary).take(index)
            counts = sum_runs(encoded.value_lengths().to_numpy(), words.counts)
        else:
            encoded = self._tokenize(texts)
            counts = encoded.value_lengths().to_numpy()
        ids = np.insert(
            encoded.flatten().to_numpy(),
            lengths_to_offsets(counts)[1:],
            self.file.end_id,
        )
        return ids.astype(self.file.dtype, copy=False), counts + 1

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's token ids, running the tokenizer only on cache misses."""
        if self.known_words.nbytes + self.known_ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        vocab_index = pc.index_in(self.known_words, vocabulary)
        cache_index = np.full(len(vocabulary), -1)
        cache_index[vocab_index.drop_null().to_numpy()] = np.flatnonzero(
            vocab_index.is_valid().to_numpy()
        )
        misses = np.flatnonzero(cache_index < 0)
        cache_index[misses] = len(self.known_words) + np.arange(len(misses))
        self.known_words = pa.chunked_array(
            [*self.known_words.chunks, vocabulary.take(misses)]
        )
        self.known_ids = pa.concat_arrays(
            [self.known_ids, self._tokenize(vocabulary.take(misses))]
        )
        return self.known_ids.take(cache_index)

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.large_string())
        batches = (
            strings[start : start + ENCODE_BATCH_SIZE]
            for start in range(0, len(texts), ENCODE_BATCH_SIZE)
        )
        ids = [
            pa.array(_encode(self.tokenizer, batch.to_pylist()), self.id_lists)
            for batch in batches
        ]
        return pa.chunked_array(ids, self.id_lists).combine_chunks()

    def _forget(self) -> None:
        self.known_words = pa.chunked_array([], pa.large_binary())
        self.known_ids = pa.array([], self.id_lists)


def _build_tokenizer(definition: str) -> Tokenizer:
    # Default to a single thread: each task has one core, and Spark uses the rest for other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
