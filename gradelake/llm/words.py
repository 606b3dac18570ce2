"""Text normalisation and tokenisation helpers built from native Spark column expressions."""

from __future__ import annotations

import re
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators, for use inside a regex character class. PUNCTUATION matches every
# non-alphanumeric ASCII character; WHITE_SPACE matches only ASCII whitespace.
PUNCTUATION = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty(name: str = "text") -> Column:
    """Cast the named column to string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_version() -> Column:
    """Return a hash of ``text`` to distinguish rows with the same ``doc_id``."""
    return F.hash(text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str) -> Column:
    """Split text into non-empty words on the given separator characters."""
    return F.regexp_extract_all(text, F.lit(f"[^{separators}]+"), 0)


def normalised_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters and dropping ASCII punctuation.

    A single ``translate`` lowercases the text and replaces every separator with a space. Followed
    by a plain split, this costs a third as much as extracting the words with a regex.
    """
    separators = "".join(re.findall(f"[{PUNCTUATION}]", bytes(range(128)).decode()))
    normalised = F.translate(
        text,
        string.ascii_uppercase + separators,
        string.ascii_lowercase + " " * len(separators),
    )
    return F.array_remove(F.split(normalised, " "), "")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates any expression referenced in an array function's lambda for each element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def remove_word_spans(text: Column, spans: Column, separators: str) -> Column:
    """Remove the words in ``spans`` from the text, along with their trailing separators.

    ``spans`` is a sorted array of disjoint ``(start, end)`` word positions, zero-based and
    end-exclusive. If it is null or empty, the text is returned unchanged.
    """
    starts = F.concat(F.array(F.lit(0)), spans["end"])

    def join_remaining(tokens: Column) -> Column:
        ends = F.concat(spans["start"], F.array(F.size(tokens)))
        slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return F.array_join(F.flatten(slices), "")

    prefix = F.regexp_extract(text, f"^[{separators}]*", 0)
    tokens = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    return F.when(
        F.size(spans) > 0, F.concat(prefix, evaluate_once(tokens, join_remaining))
    ).otherwise(text)


def count_words_in_spans(spans: Column) -> Column:
    """Count the words covered by the disjoint spans, returning 0 for null."""
    zero = F.lit(0).cast("bigint")
    word_count = F.aggregate(
        spans, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return F.coalesce(word_count, zero)
