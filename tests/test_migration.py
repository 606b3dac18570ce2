"""Test migration of a warehouse with duplicate dimension members and missing lineage columns."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gradelake.errors import DuplicateMembersError
from gradelake.plans.migration import MigrationResult, merge_duplicate_members, migrate
from gradelake.schema import DEMOGRAPHICS, FACTS, INTERVENTIONS, LINEAGE_COLUMNS
from gradelake.sources.dataset import TABLE_SCHEMAS
from gradelake.sources.warehouse import Warehouse
from tests.support import make_df, collect_sorted_rows

MIGRATED_AT = datetime(2026, 7, 1, 6)


def create_legacy_warehouse(spark, base_dir, **extra_fact_columns) -> Warehouse:
    gender_by_id = {7: "Male", 3: "male ", 9: "male\t"}
    fact_rows = [
        {
            "student_id": student_id,
            "demographic_id": demographic_id,
            "intervention_id": 2,
        }
        for student_id, demographic_id in enumerate([7, 3, 9, None, 404])
    ]
    demographic_rows = [
        {"demographic_id": key, "gender": gender}
        for key, gender in gender_by_id.items()
    ]
    tables = {
        DEMOGRAPHICS: make_df(spark, DEMOGRAPHICS.schema, demographic_rows),
        INTERVENTIONS: make_df(
            spark, INTERVENTIONS.schema, [{"intervention_id": key} for key in (1, 2)]
        ),
        FACTS: make_df(spark, TABLE_SCHEMAS["legacy_facts"], fact_rows).withColumns(
            extra_fact_columns
        ),
    }
    for table, df in tables.items():
        df.write.parquet(str(base_dir / table.name))
    return Warehouse.create(
        base_dir / "gold", {table: str(base_dir / table.name) for table in tables}
    )


def test_migration_deduplicates_backfills_and_is_idempotent(spark, folder):
    warehouse = create_legacy_warehouse(spark, folder)
    snapshot_before = warehouse.snapshot()
    removed_counts = {"dim_demographics": 1, "dim_interventions": 1}
    assert migrate(warehouse, MIGRATED_AT) == MigrationResult(
        removed_counts, list(LINEAGE_COLUMNS)
    )

    snapshot_after = warehouse.snapshot()
    facts = snapshot_after.read(FACTS).orderBy("student_id").collect()
    assert [fact.demographic_id for fact in facts] == [3, 3, 9, None, 404]
    assert {fact.intervention_id for fact in facts} == {1}
    assert {(fact.load_date, fact.source_file) for fact in facts} == {
        (MIGRATED_AT, None)
    }
    assert len({uuid.UUID(fact.batch_id) for fact in facts}) == 5
    deduplicated_members = collect_sorted_rows(
        snapshot_after.read(DEMOGRAPHICS), "demographic_id", "gender"
    )
    assert deduplicated_members == [(3, "male "), (9, "male\t")]
    assert snapshot_before.read(DEMOGRAPHICS).count() == 3

    assert migrate(warehouse) == MigrationResult({}, [])
    assert warehouse.snapshot().manifest == snapshot_after.manifest


def test_resuming_partial_migration_preserves_existing_columns(spark, folder):
    warehouse = create_legacy_warehouse(spark, folder, batch_id=F.lit("kept"))
    assert migrate(warehouse, MIGRATED_AT).columns_added == list(LINEAGE_COLUMNS[1:])
    facts_df = warehouse.snapshot().read(FACTS)
    assert set(collect_sorted_rows(facts_df, "batch_id", "load_date")) == {
        ("kept", MIGRATED_AT)
    }


def test_merging_duplicates_does_not_backfill_lineage(spark, folder):
    warehouse = create_legacy_warehouse(spark, folder)
    assert merge_duplicate_members(warehouse, [DEMOGRAPHICS]) == {"dim_demographics": 1}
    assert merge_duplicate_members(warehouse, [DEMOGRAPHICS]) == {}
    assert migrate(warehouse) == MigrationResult(
        {"dim_interventions": 1}, list(LINEAGE_COLUMNS)
    )


def test_migration_fails_on_unmerged_duplicates_but_keeps_backfilled_lineage(
    spark, folder
):
    warehouse = create_legacy_warehouse(spark, folder)
    with pytest.raises(DuplicateMembersError) as exc_info:
        migrate(warehouse, MIGRATED_AT, merge=[INTERVENTIONS])
    assert exc_info.value.key_counts == {"dim_demographics": 1}
    assert exc_info.value.examples == {
        "dim_demographics": {("male", "group b", "college"): 2}
    }
    snapshot_after_failure = warehouse.snapshot()
    assert snapshot_after_failure.read(DEMOGRAPHICS).count() == 3
    assert snapshot_after_failure.is_declared_unique(INTERVENTIONS)
    assert not snapshot_after_failure.is_declared_unique(DEMOGRAPHICS)
    columns = ("student_id", "batch_id", "load_date")
    lineage = collect_sorted_rows(snapshot_after_failure.read(FACTS), *columns)
    assert {load_date for *_, load_date in lineage} == {MIGRATED_AT}

    merge_duplicate_members(warehouse)
    assert migrate(warehouse, merge=()) == MigrationResult({}, [])
    assert warehouse.snapshot().is_declared_unique(DEMOGRAPHICS)
    assert collect_sorted_rows(warehouse.snapshot().read(FACTS), *columns) == lineage


def test_warehouse_is_not_created_when_source_files_are_missing(folder):
    with pytest.raises(FileNotFoundError):
        Warehouse.create(folder / "gold", {FACTS: str(folder / "absent")})
    assert Warehouse(folder / "gold").versions() == []
