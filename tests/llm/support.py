"""Helpers for building synthetic text and small document DataFrames."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.sources.literals import literal_frame

# Syllables used to generate words in three synthetic languages.
SYLLABLES = {
    "north": ["th", "er", "on", "ing", "st", "ou", "wh"],
    "south": ["ci", "ón", "ña", "que", "do", "lla", "mi"],
    "east": ["ка", "ро", "ни", "зу", "ле", "мы", "до"],
}

# Column names that the operators use internally.
CLASHING_NAMES = (
    "document key spans version found place score kept class_id hash start end col rate tokens"
).split()


def random_text(seed: object, num_words: int, language: str = "north") -> str:
    """Generate random text that is deterministic for a given seed and language."""
    rng = random.Random(f"{seed} {language}")
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def numbered(prefix: str, count: int) -> str:
    """Return a text of ``count`` distinct, sequentially numbered words."""
    return " ".join(f"{prefix}{index}" for index in range(count))


def documents_with_ids(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a document DataFrame from ``(doc_id, text)`` pairs."""
    return literal_frame(spark, rows, "doc_id bigint, text string")


def documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a document DataFrame with sequential IDs starting at 0."""
    return documents_with_ids(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns({name: F.lit(name) for name in (*CLASHING_NAMES, "a.b")})


def edit_distance(left: Sequence, right: Sequence) -> int:
    """Compute the Levenshtein distance with the standard dynamic programming algorithm."""
    previous_row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, start=1):
        current_row = [i]
        for j, right_item in enumerate(right, start=1):
            substitution_cost = previous_row[j - 1] + (left_item != right_item)
            current_row.append(
                min(previous_row[j] + 1, current_row[-1] + 1, substitution_cost)
            )
        previous_row = current_row
    return previous_row[-1]
