"""Load a staged batch into the star schema atomically.

A load scans the batch's columns twice and never shuffles its rows. The first pass validates them
and collects distinct profiles (category combinations) to find new members. The second writes facts.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.concurrency import run_concurrently
from gradelake.errors import InvalidBatchIdError, ConstraintViolationError
from gradelake.functions.columns import named
from gradelake.functions.constraints import (
    UUID_PATTERN,
    build_constraint_checks,
    is_too_long,
)
from gradelake.functions.measures import sum_or_zero
from gradelake.operators import members
from gradelake.operators.lineage import Lineage
from gradelake.schema import CATEGORIES, DATA_COLUMNS, DIMENSIONS, FACTS, Table
from gradelake.sources.scratch import materialize_with_metrics, temporary_workspace
from gradelake.sources.stored_rows import StoredRows, stored
from gradelake.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Number of fact rows written, and number of members inserted per dimension name."""

    fact_rows: int
    new_members: dict[str, int]


@dataclass(frozen=True)
class ValidatedBatch:
    """A materialized, validated batch with its row count and distinct raw ``profiles``."""

    rows: StoredRows
    size: int
    profiles: DataFrame


def load_star_schema(
    warehouse: Warehouse,
    staged: DataFrame | StoredRows,
    lineage: Lineage | None = None,
    *,
    keep_history: bool = False,
    expected_rows: int | None = None,
    before_publish: Callable[[Transaction], None] | None = None,
) -> LoadResult:
    """Insert missing dimension members and overwrite the fact table with one fact per staged row.

    With ``keep_history``, facts are appended instead. ``lineage`` defaults to a new batch ID and
    the current time. ``before_publish`` is a pre-commit hook that can inspect the new tables before
    they are visible to readers and abort the load by raising.

    Raises ``ConstraintViolationError`` if the batch ID is not a UUID, any row is invalid, or the
    row count differs from ``expected_rows``. Any error leaves the warehouse unchanged.
    """
    lineage = lineage or Lineage()
    if lineage.batch_id is not None and not re.fullmatch(
        UUID_PATTERN, lineage.batch_id
    ):
        raise InvalidBatchIdError(lineage.batch_id)
    with checked_batch(staged) as batch:
        if expected_rows is not None:
            ConstraintViolationError.raise_if_any(
                {"lost or added on the way": abs(expected_rows - batch.size)}
            )

        def apply_changes(draft: Transaction) -> LoadResult:
            result = add_batch(
                draft, batch, lineage.columns(), keep_history=keep_history
            )
            if before_publish:
                before_publish(draft)
            return result

        result = warehouse.change(f"load batch {lineage.batch_id}", apply_changes)
    logger.info(
        "Loaded %d facts; new members: %s", result.fact_rows, result.new_members
    )
    return result


def upsert_dimension(warehouse: Warehouse, dimension: Table, staged: DataFrame) -> int:
    """Insert staged members missing from the dimension and return the number inserted.

    A null or over-length value raises ``ConstraintViolationError``, and nothing is inserted.
    """
    with _validate_and_profile(staged, dimension.natural_key) as (_, profiles):
        apply_changes = partial(
            _insert_missing, dimension=dimension, spellings=profiles
        )
        return warehouse.change(f"upsert {dimension.name}", apply_changes)


@contextmanager
def checked_batch(staged: DataFrame | StoredRows) -> Iterator[ValidatedBatch]:
    """Yield a validated batch, or raise ``ConstraintViolationError`` listing all violated rules.

    A DataFrame is materialized for the duration of the context so every pass reads the same rows.
    """
    with stored(staged) as batch, _validate_and_profile(
        batch.rows, DATA_COLUMNS
    ) as summary:
        yield ValidatedBatch(batch, *summary)


def add_batch(
    draft: Transaction,
    batch: ValidatedBatch,
    lineage: Mapping[str, Column],
    *,
    keep_history: bool,
) -> LoadResult:
    """Write a batch's new dimension members, then its facts, within the transaction."""
    insert_tasks = [
        partial(_insert_missing, draft, dim, batch.profiles) for dim in DIMENSIONS
    ]
    *insert_counts, _ = run_concurrently(
        draft.root.spark, [*insert_tasks, batch.rows.files]
    )
    write_facts(draft, batch, lineage, keep_history=keep_history)
    return LoadResult(
        batch.size, {dim.name: count for dim, count in zip(DIMENSIONS, insert_counts)}
    )


def insert_members(draft: Transaction, dimension: Table, new_members: DataFrame) -> int:
    """Append members with IDs above the current maximum and verify they add no duplicates."""
    max_id = draft.highest_id(dimension)
    if insert_count := _append_members(draft, dimension, new_members, max_id):
        duplicate_keys = (
            draft.read(dimension)
            .groupBy(members.member_join_key(dimension))
            .agg(
                F.count("*").alias("members"),
                F.max(dimension.primary_key).alias("newest"),
            )
            .filter((F.col("members") > 1) & (F.col("newest") > max_id))
        )
        if not duplicate_keys.isEmpty():
            raise ConstraintViolationError(
                {f"duplicate_member in {dimension.name}": duplicate_keys.count()}
            )
    return insert_count


def write_facts(
    draft: Transaction,
    batch: ValidatedBatch,
    lineage: Mapping[str, Column],
    *,
    keep_history: bool,
) -> None:
    """Look up dimension keys and write one fact per row, checking constraints during the write."""
    first_id = draft.highest_id(FACTS) + 1 if keep_history else 1
    keyed_df = batch.rows.numbered(FACTS.primary_key, first_id)
    unique_dimensions = [
        dimension for dimension in DIMENSIONS if draft.is_declared_unique(dimension)
    ]
    resolved_df = members.with_member_ids(
        keyed_df, draft.dimensions(), "left", unique_dimensions
    )
    facts = resolved_df.withColumns(dict(lineage))

    rules = _fact_violation_conditions()
    write = draft.append if keep_history else draft.replace
    metrics = write(
        FACTS,
        facts,
        **{rule: F.count_if(is_violated) for rule, is_violated in rules.items()},
    )
    violations = {rule: metrics[rule] for rule in rules}
    violations[f"lost or repeated {FACTS.primary_key}"] = abs(
        metrics["rows"] - batch.size
    )
    ConstraintViolationError.raise_if_any(violations)


@contextmanager
def _validate_and_profile(
    rows: DataFrame, columns: Sequence[str]
) -> Iterator[tuple[int, DataFrame]]:
    """Validate ``columns`` and yield the row count and distinct category combinations."""
    category_columns = [name for name in columns if name in CATEGORIES]
    agg_exprs = {"rows": F.count("*")}
    for reason, column, is_violated in build_constraint_checks(columns):
        # Categories are validated once per distinct combination, scores once per row.
        violation_count = (
            F.when(is_violated, F.count("*"))
            if column in category_columns
            else F.count_if(is_violated)
        )
        agg_exprs[f"{reason} in {column}"] = violation_count
    with temporary_workspace(rows.sparkSession) as temp_dir:
        profiles, totals = materialize_with_metrics(
            rows.groupBy(*category_columns).agg(*named(agg_exprs)),
            {name: sum_or_zero(name) for name in agg_exprs},
            temp_dir,
        )
        row_count = totals.pop("rows")
        ConstraintViolationError.raise_if_any(totals)
        yield row_count, profiles.select(*category_columns)


def _insert_missing(draft: Transaction, dimension: Table, spellings: DataFrame) -> int:
    new_members = members.missing_members(spellings, draft.read(dimension), dimension)
    return _append_members(draft, dimension, new_members, draft.highest_id(dimension))


def _append_members(
    draft: Transaction, dimension: Table, new_members: DataFrame, max_id: int
) -> int:
    """Assign surrogate keys and append the new members, skipping the write if there are none."""
    with temporary_workspace(draft.root.spark) as temp_dir:
        keyed_df = members.assign_surrogate_keys(
            new_members, dimension, max_id, temp_dir
        )
        if keyed_df.isEmpty():
            return 0
        file_count = max(len(keyed_df.inputFiles()), 1)
        return draft.append(dimension, keyed_df.coalesce(file_count))["rows"]


def _fact_violation_conditions() -> dict[str, Column]:
    """Return predicates that detect fact table constraint violations, keyed by rule name."""
    return {
        **{
            f"no_member in {dim.name}": F.isnull(dim.primary_key)
            for dim in FACTS.references
        },
        **{
            f"null in {field.name}": F.isnull(field.name)
            for field in FACTS.fields
            if field.required
        },
        **{
            f"text_too_long in {field.name}": is_too_long(field.name)
            for field in FACTS.fields
            if field.max_length
        },
    }
