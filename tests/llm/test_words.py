"""Tests for word tokenization, using synthetic malformed text and Unicode edge cases."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from gradelake.llm.words import normalised_words, text_or_empty
from tests.llm.support import documents
from tests.support import collect_sorted_rows


def tokenize_ascii_words(text: str | None) -> list[str]:
    """Tokenize as UTF-8 bytes: ``lower`` affects only ASCII, and non-ASCII bytes exceed 0x7F."""
    tokens = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return [token.decode() for token in tokens]


def test_lowercases_and_splits_on_ascii_only(spark):
    alphabet = [*map(chr, range(256)), *"İẞΣ\N{KELVIN SIGN}\N{IDEOGRAPHIC SPACE}😀"]
    rng = random.Random(1)
    texts = [None, "", " ", "?!", *(f"{char}a{char}B{char}" for char in alphabet)]
    texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(200)]
    result_df = documents(spark, *texts).select(
        "doc_id", normalised_words(text_or_empty())
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, tokenize_ascii_words(text)) for doc_id, text in enumerate(texts)
    ]


def test_invalid_utf8_byte_does_not_split_word(spark):
    malformed_text = F.lit(b"One\xfftwo, three").cast("string")
    [(words,)] = collect_sorted_rows(
        spark.range(1).select(normalised_words(malformed_text))
    )
    assert words == ["one\N{REPLACEMENT CHARACTER}two", "three"]
