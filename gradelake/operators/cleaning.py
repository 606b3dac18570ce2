"""Clean and validate bronze records for the silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.errors import InvalidSourceError
from gradelake.functions.constraints import (
    ConstraintCheck,
    build_constraint_checks,
    violates_constraints,
    has_missing_score,
)
from gradelake.schema import DATA_COLUMNS, SCORES

# Metadata columns that describe a record's origin rather than its content.
PROVENANCE_COLUMNS = ("record_id", "batch_id", "source_file", "taken_at", "dt")


def require_data_columns(records: DataFrame) -> DataFrame:
    """Validate that ``records`` has exactly the eight data columns, ignoring provenance columns."""
    actual_cols = [name for name in records.columns if name not in PROVENANCE_COLUMNS]
    if sorted(actual_cols) != sorted(DATA_COLUMNS):
        raise InvalidSourceError(
            f"Expected the data columns {list(DATA_COLUMNS)}, found {actual_cols}"
        )
    return records


def drop_null_scores(records: DataFrame) -> DataFrame:
    """Drop records missing any of the three scores, keeping null categories and duplicates."""
    return records.filter(~has_missing_score())


def loadable_rows(rows: DataFrame) -> DataFrame:
    """Return rows that satisfy the warehouse constraints."""
    return rows.filter(~violates_constraints())


def unloadable_rows(rows: DataFrame) -> DataFrame:
    """Return rows that violate the warehouse constraints.

    ``disposition`` and ``column_name`` identify the first failed check.
    """
    return _with_first_defect(
        rows.filter(violates_constraints()), build_constraint_checks()
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Add each record's ``disposition`` and the ``column_name`` that failed validation, if any.

    The disposition is ``dropped`` for a missing score, otherwise the reason for the first failed
    constraint check, or ``loaded`` if all checks pass.
    """
    null_checks = [
        ConstraintCheck("dropped", score, F.isnull(score)) for score in SCORES
    ]
    return _with_first_defect(records, null_checks + build_constraint_checks())


def _with_first_defect(rows: DataFrame, checks: list[ConstraintCheck]) -> DataFrame:
    first_failure = F.coalesce(
        *(F.when(check.found, index) for index, check in enumerate(checks))
    )
    reason = F.get(F.lit([check.reason for check in checks]), "_first")
    column = F.get(F.lit([check.column for check in checks]), "_first")
    return (
        rows.withColumn("_first", first_failure)
        .withColumns(
            {"disposition": F.coalesce(reason, F.lit("loaded")), "column_name": column}
        )
        .drop("_first")
    )
