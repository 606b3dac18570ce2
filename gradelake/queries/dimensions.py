"""Queries for dimension members and for migrating a legacy warehouse with duplicate members."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.errors import DuplicateMembersError, ConstraintViolationError
from gradelake.functions.columns import named, timestamp_ntz_literal
from gradelake.functions.text import folded
from gradelake.operators import members
from gradelake.operators.cleaning import loadable_rows
from gradelake.plans import migration
from gradelake.plans.star_load import checked_batch, upsert_dimension
from gradelake.queries import common
from gradelake.schema import DEMOGRAPHICS, FACTS, INTERVENTIONS, MEASURES, Table
from gradelake.sources.dataset import read_table, read_tables
from gradelake.sources.literals import literal_frame
from gradelake.sources.warehouse import Snapshot, Warehouse

logger = logging.getLogger(__name__)

MIGRATED_AT = datetime(2026, 7, 1, 6)


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed, deduplicated demographics of the loadable staged rows."""
    staged = loadable_rows(read_table(spark, data_dir, "staging_scores"))
    raw_keys = staged.select(*DEMOGRAPHICS.natural_key).distinct()
    return members.distinct_members(raw_keys, DEMOGRAPHICS)


def dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demographics that the staged batch would insert, with their surrogate keys.

    If the batch fails validation, log the reason and return an empty DataFrame.
    """
    existing = read_table(spark, data_dir, DEMOGRAPHICS.name)
    max_id = max(existing.agg(F.max(DEMOGRAPHICS.primary_key)).first()[0] or 0, 0)
    try:
        with checked_batch(
            common.stored_table(spark, data_dir, "staging_scores")
        ) as batch:
            missing = members.missing_members(batch.profiles, existing, DEMOGRAPHICS)
            return members.assign_surrogate_keys(missing, DEMOGRAPHICS, max_id)
    except ConstraintViolationError as error:
        logger.warning("A load would refuse the batch: %s", error)
        return literal_frame(spark, [], DEMOGRAPHICS.schema)


def upsert_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged demographics and return the full dimension."""
    return _upsert_twice(spark, data_dir, DEMOGRAPHICS)


def upsert_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged lunch and course pairs and return the full dimension."""
    return _upsert_twice(spark, data_dir, INTERVENTIONS)


def resolve_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace natural keys with surrogate keys, keeping staged rows that match both dimensions."""
    staged = read_table(spark, data_dir, "staging_scores")
    resolved = members.with_member_ids(staged, common.read_dimensions(spark, data_dir))
    return resolved.select("demographic_id", "intervention_id", *MEASURES)


def fact_dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the facts to the demographics dimension to add its attributes."""
    facts, demographics = read_tables(spark, data_dir, FACTS.name, DEMOGRAPHICS.name)
    joined = members.with_member_attributes(facts, {DEMOGRAPHICS: demographics})
    return joined.select("student_id", *DEMOGRAPHICS.columns, *MEASURES)


def member_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the matching member, if any, for each raw demographic key in the history."""
    records, demographics = read_tables(
        spark, data_dir, "exam_results", DEMOGRAPHICS.name
    )
    return members.look_up_raw_keys(records, demographics, DEMOGRAPHICS)


def unused_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension members from earlier loads that no current fact references."""
    facts = read_table(spark, data_dir, FACTS.name)
    demographics, interventions = (
        members.unused_members(dimension_df, facts, dimension)
        for dimension, dimension_df in common.read_dimensions(spark, data_dir).items()
    )
    return demographics.unionByName(interventions)


def duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate legacy demographics and the facts that a merge would remap."""
    demographics, facts = read_tables(
        spark, data_dir, "legacy_demographics", "legacy_facts"
    )
    return members.duplicate_members(demographics, facts, DEMOGRAPHICS)


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate legacy demographics and summarize the facts per surviving member."""
    warehouse = common.create_scratch_warehouse(
        spark, data_dir, legacy_demographics=DEMOGRAPHICS, legacy_facts=FACTS
    )
    before = warehouse.snapshot()
    migration.merge_duplicate_members(warehouse, [DEMOGRAPHICS])
    after = warehouse.snapshot()
    return members.merge_summary(
        before.read(DEMOGRAPHICS), before.read(FACTS), after.read(FACTS), DEMOGRAPHICS
    )


def migrate_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy warehouse without merging and return its facts with the outcome.

    ``outcome`` is ``stopped`` if the dimensions have ``duplicate_keys``, otherwise ``migrated``.
    The lineage columns are written in both cases.
    """
    warehouse = _create_legacy_warehouse(spark, data_dir)
    duplicate_keys = sum(_try_migrate_without_merge(warehouse, MIGRATED_AT).values())
    outcome_columns = {
        "outcome": F.lit("stopped" if duplicate_keys else "migrated"),
        "duplicate_keys": F.lit(duplicate_keys).cast("bigint"),
    }
    return warehouse.snapshot().read(FACTS).withColumns(outcome_columns)


def migrate_legacy_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full migration, rerun it a day later to show idempotency, and return the facts."""
    warehouse = _create_legacy_warehouse(spark, data_dir)
    migration.migrate(warehouse, MIGRATED_AT)
    migration.migrate(warehouse, MIGRATED_AT + timedelta(days=1))
    return warehouse.snapshot().read(FACTS)


def migration_stop_and_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate without merging, then merge and retry. Return each dimension's state per attempt."""
    warehouse = _create_legacy_warehouse(spark, data_dir)
    _try_migrate_without_merge(warehouse, MIGRATED_AT)
    first_state = _migration_state(1, warehouse.snapshot())
    migration.merge_duplicate_members(warehouse)

    reopened = Warehouse(warehouse.root)
    _try_migrate_without_merge(reopened, MIGRATED_AT + timedelta(days=1))
    return first_state.union(_migration_state(2, reopened.snapshot()))


def _create_legacy_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return common.create_scratch_warehouse(
        spark,
        data_dir,
        INTERVENTIONS,
        legacy_demographics=DEMOGRAPHICS,
        legacy_facts=FACTS,
    )


def _try_migrate_without_merge(
    warehouse: Warehouse, migrated_at: datetime
) -> dict[str, int]:
    """Try to migrate and return duplicate key counts by dimension name (empty on success)."""
    try:
        migration.migrate(warehouse, migrated_at, merge=())
    except DuplicateMembersError as error:
        logger.warning("The migration stopped: %s", error)
        return error.key_counts
    return {}


def _migration_state(attempt: int, snapshot: Snapshot) -> DataFrame:
    facts, states = snapshot.read(FACTS), []
    batch_count, last_load = facts.agg(
        F.count_distinct("batch_id"), F.max("load_date")
    ).first()
    lineage_columns = {
        "batch_ids": F.lit(batch_count).cast("bigint"),
        "last_load_date": (
            timestamp_ntz_literal(last_load)
            if last_load
            else F.lit(None).cast("timestamp_ntz")
        ),
    }
    for dimension, dimension_df in snapshot.dimensions().items():
        attempt_columns = {
            "attempt": F.lit(attempt),
            "dimension": F.lit(dimension.name.removeprefix("dim_")),
            "outcome": F.lit(
                "unique" if snapshot.is_declared_unique(dimension) else "stopped"
            ),
        }
        summary = members.duplicate_summary(dimension_df, facts, dimension)
        states.append(
            summary.select(*named(attempt_columns), "*", *named(lineage_columns))
        )
    return reduce(DataFrame.union, states)


def _upsert_twice(spark: SparkSession, data_dir: str, dimension: Table) -> DataFrame:
    """Upsert the staged batch twice to show idempotency and return the dimension."""
    warehouse = common.create_scratch_warehouse(spark, data_dir, dimension)
    staged = read_table(spark, data_dir, "staging_scores")
    key = dimension.primary_key
    natural_key = dimension.natural_key
    existing = (
        warehouse.snapshot()
        .read(dimension)
        .select(key, F.col(key).alias("existing_id"))
    )
    if common.try_load(lambda: upsert_dimension(warehouse, dimension, staged)):
        upsert_dimension(warehouse, dimension, staged)
    return (
        warehouse.snapshot()
        .read(dimension)
        .join(existing, key, "left")
        .select(
            key,
            "existing_id",
            *natural_key,
            *(folded(name).alias(f"{name}_key") for name in natural_key),
        )
    )
