"""Backfill multiple silver batches into the warehouse in a single transaction."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelake.concurrency import run_concurrently
from gradelake.functions.constraints import is_malformed_uuid
from gradelake.operators.lineage import Lineage
from gradelake.operators.members import missing_members
from gradelake.operators.quality import validate_batches
from gradelake.operators.runs import ARRIVAL_ORDER
from gradelake.plans.star_load import (
    add_batch,
    checked_batch,
    insert_members,
    write_facts,
)
from gradelake.schema import (
    CATEGORIES,
    DEMOGRAPHICS,
    FACTS,
    INTERVENTIONS,
    MEASURES,
    Table,
)
from gradelake.sources.scratch import materialize
from gradelake.sources.stored_rows import StoredRows, stored
from gradelake.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

_MEMBER_COUNTS = {DEMOGRAPHICS: "new_demographics", INTERVENTIONS: "new_interventions"}


def replay_silver(
    warehouse: Warehouse, silver: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Replay the delivered batches as if loaded in arrival order and return a per-batch report.

    Each load overwrites the fact table, so only the last valid batch's facts are written. Dimension
    members from all valid batches are found in one pass and attributed to the first run they appear
    in. If ``deliveries`` has a ``model_version`` column, it is propagated to the facts.
    """
    # This unpartitioned window only processes one row per delivery.
    arrival_window = Window.orderBy(*ARRIVAL_ORDER)
    runs = materialize(
        validate_batches(silver)
        .join(deliveries, "batch_id")
        .withColumn("run_number", F.row_number().over(arrival_window))
        .withColumn("loads", _is_loadable_batch())
    )
    first_seen = materialize(
        silver.join(runs.filter("loads").select("batch_id", "run_number"), "batch_id")
        .groupBy(*CATEGORIES)
        .agg(F.min("run_number").alias("run_number"))
    )
    last_valid_run = runs.filter("loads").orderBy(F.desc("run_number")).first()

    def apply_changes(draft: Transaction) -> DataFrame:
        initial_fact_count = draft.read(FACTS).count()
        insert_tasks = [
            partial(_insert_members_by_run, draft, dim, first_seen)
            for dim in _MEMBER_COUNTS
        ]
        report = runs
        for member_counts in run_concurrently(silver.sparkSession, insert_tasks):
            report = report.join(member_counts, "run_number", "left")
        if last_valid_run:
            batch_df = silver.filter(F.col("batch_id") == last_valid_run.batch_id)
            with (
                stored(
                    batch_df.select(*CATEGORIES, *MEASURES), last_valid_run.staged_rows
                ) as staged,
                checked_batch(staged) as batch,
            ):
                write_facts(
                    draft,
                    batch,
                    Lineage.of_run(last_valid_run).columns(),
                    keep_history=False,
                )
        last_load_size = F.last(
            F.when(F.col("loads"), F.col("staged_rows")), ignorenulls=True
        )
        return report.fillna(0, list(_MEMBER_COUNTS.values())).select(
            "batch_id",
            "run_number",
            F.when(F.col("loads"), "loaded").otherwise("rolled_back").alias("outcome"),
            "staged_rows",
            *_MEMBER_COUNTS.values(),
            F.coalesce(
                last_load_size.over(arrival_window), F.lit(initial_fact_count)
            ).alias("fact_rows_after"),
        )

    return warehouse.change("replay silver", apply_changes)


def append_missing_batches(
    warehouse: Warehouse, silver: DataFrame | StoredRows
) -> DataFrame:
    """Idempotently append the silver batches missing from the fact table, preserving history.

    Returns those batches with their ``staged_rows`` and ``unloadable_rows`` counts. A batch with
    any unloadable rows or an invalid UUID is rejected entirely and has ``accepted`` set to false.
    Lineage columns present in ``silver`` are preserved.
    """
    with stored(silver) as source:
        results = warehouse.change(
            "append missing batches",
            partial(_append_missing_batches, silver=source.rows),
        )
    for batch in results.filter(~F.col("accepted")).toLocalIterator():
        reason = (
            f"{invalid_count} bad rows"
            if (invalid_count := batch.unloadable_rows)
            else "its id is no UUID"
        )
        logger.warning("Refused batch %s: %s", batch.batch_id, reason)
    return results


def _append_missing_batches(draft: Transaction, silver: DataFrame) -> DataFrame:
    loaded_ids = draft.read(FACTS).select("batch_id").distinct()
    missing_ids = materialize(
        silver.select("batch_id").distinct().join(loaded_ids, "batch_id", "anti")
    )
    batch_stats = validate_batches(_filter_to_batches(silver, missing_ids))
    results = materialize(batch_stats.withColumn("accepted", _is_loadable_batch()))
    accepted = results.filter("accepted")
    if not accepted.isEmpty():
        defaults = Lineage().columns().items()
        lineage = {
            name: value for name, value in defaults if name not in silver.columns
        }
        with checked_batch(StoredRows(_filter_to_batches(silver, accepted))) as batch:
            add_batch(draft, batch, lineage, keep_history=True)
    return results


def _is_loadable_batch() -> Column:
    return (F.col("unloadable_rows") == 0) & ~is_malformed_uuid("batch_id")


def _filter_to_batches(silver: DataFrame, batches: DataFrame) -> DataFrame:
    return silver.filter(F.col("batch_id").isin(batches.select("batch_id")))


def _insert_members_by_run(
    draft: Transaction, dimension: Table, profiles: DataFrame
) -> DataFrame:
    """Insert missing dimension members and return the insert count per ``run_number``."""
    new_members = materialize(
        missing_members(profiles, draft.read(dimension), dimension, "run_number")
    )
    insert_members(draft, dimension, new_members)
    return new_members.groupBy("run_number").agg(
        F.count("*").alias(_MEMBER_COUNTS[dimension])
    )
