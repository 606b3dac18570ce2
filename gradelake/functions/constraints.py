"""Row-level validation rules for data cleaning and warehouse loads."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradelake.functions.columns import any_of
from gradelake.schema import CATEGORIES, DATA_COLUMNS, MAX_LENGTH, SCORES

UUID_PATTERN = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"


class ConstraintCheck(NamedTuple):
    """A load constraint on one column. ``found`` is true for violating rows and is never null."""

    reason: str
    column: str
    found: Column


def has_missing_score() -> Column:
    """Check whether any of the three scores is null."""
    return F.expr(" OR ".join(f"{score} IS NULL" for score in SCORES))


def is_too_long(column: str) -> Column:
    """Check whether the trimmed string exceeds the warehouse column's character limit."""
    max_len = MAX_LENGTH[column]
    # Check the byte length first: it needs no string scan and rules out nearly every row.
    return F.expr(
        f"if(octet_length({column}) > {max_len}, length(trim({column})) > {max_len}, false)"
    )


def overflows_int(column: str) -> Column:
    """Check whether the value, truncated toward zero, overflows a 32-bit integer."""
    return F.expr(f"{column} IS NOT NULL AND try_cast({column} AS int) IS NULL")


def is_malformed_uuid(column: str) -> Column:
    """Check whether the value is non-null and not in the 8-4-4-4-12 hex UUID format."""
    return F.isnotnull(column) & ~F.col(column).rlike(rf"\A{UUID_PATTERN}\z")


def build_constraint_checks(
    columns: Sequence[str] = DATA_COLUMNS,
) -> list[ConstraintCheck]:
    """Build the warehouse constraint checks for the given columns, in reporting order."""
    category_cols = [name for name in columns if name in CATEGORIES]
    score_cols = [name for name in columns if name in SCORES]
    return [
        *(
            ConstraintCheck("null_category", name, F.isnull(name))
            for name in category_cols
        ),
        *(
            ConstraintCheck("text_too_long", name, is_too_long(name))
            for name in category_cols
        ),
        *(
            ConstraintCheck("score_overflow", name, overflows_int(name))
            for name in score_cols
        ),
    ]


def violates_constraints(columns: Sequence[str] = DATA_COLUMNS) -> Column:
    """Check whether the row violates any constraint on the given columns."""
    return any_of(check.found for check in build_constraint_checks(columns))
