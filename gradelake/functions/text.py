"""String normalization for comparing category values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(column: str) -> Column:
    """Trim spaces from the column and lowercase it, keeping its name.

    Tabs, non-breaking spaces and accents are preserved.
    """
    return F.expr(f"lower(trim({column})) AS {column}")


def normalise_columns(columns: Iterable[str]) -> list[Column]:
    """Trim and lowercase each column with ``folded``."""
    return [folded(name) for name in columns]


def trim_columns(columns: Iterable[str]) -> list[Column]:
    """Trim leading and trailing spaces from each column, keeping its name."""
    return [F.expr(f"trim({name}) AS {name}") for name in columns]
