"""Migrate a legacy warehouse by adding lineage columns and deduplicating dimension members."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.errors import DuplicateMembersError, ConstraintViolationError
from gradelake.operators import members
from gradelake.operators.lineage import backfill_lineage
from gradelake.operators.quality import check_natural_key
from gradelake.schema import DIMENSIONS, FACTS, LINEAGE_COLUMNS, Table
from gradelake.sources.scratch import materialize
from gradelake.sources.warehouse import Transaction, Snapshot, Warehouse

logger = logging.getLogger(__name__)

# Maximum duplicate keys per dimension in an error; ``members.duplicate_members`` lists them all.
REPORTED_KEYS = 20


@dataclass(frozen=True)
class MigrationResult:
    """Changes made by a migration. Both fields are empty for a no-op."""

    members_removed: dict[str, int]
    columns_added: list[str]


def migrate(
    warehouse: Warehouse,
    migrated_at: datetime | None = None,
    merge: Sequence[Table] = DIMENSIONS,
) -> MigrationResult:
    """Deduplicate the dimensions in ``merge`` and add missing lineage columns.

    The fact table is rewritten once for both steps and committed atomically with the dimensions.
    Completed steps are skipped, so the migration is idempotent.

    Each dimension without duplicates is then declared unique. If a dimension outside ``merge`` has
    duplicates, ``DuplicateMembersError`` is raised, but all other changes remain committed.
    """

    def apply_changes(draft: Transaction) -> MigrationResult:
        existing_columns = draft.stored_columns(FACTS)
        facts, removed_counts = _merge_members(
            draft, draft.read(FACTS).select(*existing_columns), merge
        )
        added_columns = [
            name for name in LINEAGE_COLUMNS if name not in existing_columns
        ]
        if removed_counts or added_columns:
            draft.replace(FACTS, backfill_lineage(facts, migrated_at or datetime.now()))
        for dimension in _dimensions_not_declared_unique(draft, DIMENSIONS):
            if not _count_duplicate_members(draft.read(dimension), dimension):
                draft.declare_unique(dimension)
        return MigrationResult(removed_counts, added_columns)

    result = warehouse.change("migrate", apply_changes)
    _require_unique_keys(warehouse.snapshot())
    logger.info("Migrated %s: %s", warehouse.root, result)
    return result


def merge_duplicate_members(
    warehouse: Warehouse, merge: Sequence[Table] = DIMENSIONS
) -> dict[str, int]:
    """Deduplicate dimension members and return the number removed, keyed by dimension name.

    The fact table's schema is unchanged.
    """

    def apply_changes(draft: Transaction) -> dict[str, int]:
        existing_columns = draft.stored_columns(FACTS)
        facts, removed_counts = _merge_members(
            draft, draft.read(FACTS).select(*existing_columns), merge
        )
        if removed_counts:
            draft.replace(FACTS.narrowed_to(existing_columns), facts)
        return removed_counts

    return warehouse.change("merge duplicate members", apply_changes)


def _merge_members(
    draft: Transaction, facts: DataFrame, dimensions: Sequence[Table]
) -> tuple[DataFrame, dict[str, int]]:
    """Deduplicate dimensions; return the remapped facts (not yet written) and removal counts."""
    removed_counts = {}
    for dimension in _dimensions_not_declared_unique(draft, dimensions):
        original_df = draft.read(dimension)
        if duplicate_count := _count_duplicate_members(original_df, dimension):
            survivor_mapping = materialize(
                members.build_survivor_mapping(original_df, dimension)
            )
            facts = members.remap_foreign_keys(facts, survivor_mapping, dimension)
            draft.replace(
                dimension, members.deduplicate_members(original_df, dimension)
            )
            if remaining_count := _count_duplicate_members(
                draft.read(dimension), dimension
            ):
                raise ConstraintViolationError(
                    {f"duplicate_member in {dimension.name}": remaining_count}
                )
            removed_counts[dimension.name] = duplicate_count
        draft.declare_unique(dimension)
    return facts, removed_counts


def _dimensions_not_declared_unique(
    snapshot: Snapshot, dimensions: Sequence[Table]
) -> list[Table]:
    return [
        dimension
        for dimension in dimensions
        if not snapshot.is_declared_unique(dimension)
    ]


def _require_unique_keys(snapshot: Snapshot) -> None:
    key_counts, examples = {}, {}
    for dimension in _dimensions_not_declared_unique(snapshot, DIMENSIONS):
        rows_per_key = (
            snapshot.read(dimension).groupBy(members.member_join_key(dimension)).count()
        )
        duplicate_keys = rows_per_key.filter(F.col("count") > 1)
        top_duplicates = duplicate_keys.orderBy(F.desc("count"), "_member").take(
            REPORTED_KEYS
        )
        key_counts[dimension.name] = duplicate_keys.count()
        examples[dimension.name] = {tuple(key): count for key, count in top_duplicates}
    if key_counts:
        raise DuplicateMembersError(key_counts, examples)


def _count_duplicate_members(df: DataFrame, dimension: Table) -> int:
    return check_natural_key(df, dimension).first().surplus_rows
