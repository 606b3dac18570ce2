"""Queries for warehouse creation, loading and read isolation during loads."""

from __future__ import annotations

import logging
import threading
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gradelake.concurrency import run_concurrently
from gradelake.errors import InvalidBatchIdError, ConstraintViolationError
from gradelake.functions.columns import any_of, named
from gradelake.functions.measures import sum_or_zero
from gradelake.functions.risk import is_at_risk, is_flagged
from gradelake.operators import cleaning
from gradelake.operators.lineage import Lineage
from gradelake.operators.members import with_member_attributes
from gradelake.operators.quality import check_natural_key
from gradelake.operators.reports import performance_by_education
from gradelake.plans import backfill, catalog, quarantine, star_load
from gradelake.plans.install import import_tables
from gradelake.queries import common
from gradelake.schema import CATEGORIES, DEMOGRAPHICS, DIMENSIONS, FACTS, GOLD_TABLES
from gradelake.sources.dataset import read_table, read_tables
from gradelake.sources.literals import literal_frame
from gradelake.sources.scratch import materialize, new_workspace
from gradelake.sources.warehouse import Transaction, Snapshot, Warehouse

logger = logging.getLogger(__name__)

CALLER_BATCH_IDS = ("resit-02", "5d0c7a1e-93b4-4f62-8a17-c2e6b940d358")


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four gold tables, import the existing rows and describe every column."""
    warehouse = Warehouse.create(new_workspace(spark, "gold"))
    import_tables(
        warehouse,
        {table: read_table(spark, data_dir, table.name) for table in GOLD_TABLES},
    )
    return catalog.describe_tables(warehouse.snapshot())


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batch with default lineage and return the new facts (empty if rejected)."""
    warehouse = common.create_scratch_warehouse(spark, data_dir, *DIMENSIONS, FACTS)
    staged = common.stored_table(spark, data_dir, "staging_scores")
    loaded = common.try_load(lambda: star_load.load_star_schema(warehouse, staged))
    return common.facts_with_categories(warehouse.snapshot()).filter(F.lit(loaded))


def load_with_caller_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batch with a non-UUID id, then a UUID, and summarize gold after each."""
    warehouse = common.create_scratch_warehouse(spark, data_dir, *DIMENSIONS, FACTS)
    staged = common.stored_table(spark, data_dir, "staging_scores")
    states = []
    for attempt, batch_id in enumerate(CALLER_BATCH_IDS, start=1):
        lineage = Lineage(
            batch_id, source_file="test.csv", model_version="test-version"
        )
        try:
            star_load.load_star_schema(warehouse, staged, lineage)
            outcome = "loaded"
        except ConstraintViolationError as error:
            logger.warning("Attempt %d was refused: %s", attempt, error)
            outcome = (
                "bad_batch_id"
                if isinstance(error, InvalidBatchIdError)
                else "unloadable"
            )
        expected_lineage = F.lit(
            [lineage.batch_id, lineage.source_file, lineage.model_version]
        )
        sizes = catalog.table_sizes(
            warehouse.snapshot(),
            stamped_facts=F.count_if(
                F.array("batch_id", "source_file", "model_version") == expected_lineage
            ),
            flagged_facts=F.count_if(is_flagged()),
            math_total=sum_or_zero("math_score"),
        )
        attempt_columns = {"attempt": F.lit(attempt), "outcome": F.lit(outcome)}
        states.append(sizes.select(*named(attempt_columns), "*"))
    return reduce(DataFrame.unionByName, states)


def fact_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact count, batch count and id range before and after trying to load staging."""
    warehouse = common.create_scratch_warehouse(spark, data_dir, *DIMENSIONS, FACTS)
    before = warehouse.snapshot()
    staged = common.stored_table(spark, data_dir, "staging_scores")
    loaded = common.try_load(lambda: star_load.load_star_schema(warehouse, staged))

    def summarize_facts(phase: str, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(FACTS).select(
            F.lit(phase).alias("moment"),
            F.count("*").alias("fact_rows"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("student_id").alias("first_id"),
            F.max("student_id").alias("last_id"),
            F.lit("loaded" if loaded else "refused").alias("outcome"),
        )

    return summarize_facts("before", before).unionByName(
        summarize_facts("after", warehouse.snapshot())
    )


def row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive student ids starting at 1 to all staged rows, including duplicates."""
    return common.stored_table(spark, data_dir, "staging_scores").numbered(
        FACTS.primary_key
    )


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to load the staged batch, then all of silver, and summarize gold after each attempt."""
    warehouse = common.create_scratch_warehouse(spark, data_dir, *DIMENSIONS, FACTS)
    states = []
    for attempt, table in enumerate(["staging_scores", "silver_scores"], start=1):
        batch = common.stored_table(spark, data_dir, table)
        loaded = common.try_load(partial(star_load.load_star_schema, warehouse, batch))
        outcome = F.lit("loaded" if loaded else "rolled_back").alias("outcome")
        sizes = _table_sizes(warehouse.snapshot())
        states.append(sizes.select(F.lit(attempt).alias("attempt"), outcome, "*"))
    return reduce(DataFrame.unionByName, states)


def read_during_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the education report as seen by a separate reader before, during and after a load."""
    warehouse = common.create_scratch_warehouse(spark, data_dir, *DIMENSIONS, FACTS)
    staged = common.stored_table(spark, data_dir, "staging_scores")
    reports = {}

    def read_report(phase: str) -> None:
        gold = Warehouse(warehouse.root).snapshot()
        report = performance_by_education(gold.read(FACTS), gold.read(DEMOGRAPHICS))
        reports[phase] = materialize(report.select(F.lit(phase).alias("moment"), "*"))

    def load() -> None:
        star_load.load_star_schema(
            warehouse, staged, before_publish=lambda _: read_report("during")
        )

    read_report("before")
    if not common.try_load(load):
        read_report("during")
    read_report("after")
    return reduce(DataFrame.unionByName, reports.values())


def read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batch and return the table sizes at each published warehouse version."""
    warehouse = common.create_scratch_warehouse(spark, data_dir, *DIMENSIONS, FACTS)
    staged = common.stored_table(spark, data_dir, "staging_scores")
    common.try_load(lambda: star_load.load_star_schema(warehouse, staged))
    states = []
    for version in warehouse.versions():
        sizes = _table_sizes(warehouse.snapshot(version))
        states.append(sizes.select(F.lit(version).alias("version"), "*"))
    return reduce(DataFrame.unionByName, states)


def concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid staging and silver rows concurrently and return one row per load.

    Both loads finish writing against the same base version before either can publish, so one hits
    a commit conflict and must retry. Each row describes the version that its load published:
    ``foreign_rows`` counts facts from other batches, ``orphaned_rows`` facts without a dimension
    member, and ``duplicate_members`` newly introduced duplicates. All three are 0 regardless of
    commit order. Invalid rows are quarantined with a reason and counted as ``set_aside_rows``.
    """
    warehouse = common.create_scratch_warehouse(spark, data_dir, *DIMENSIONS, FACTS)
    existing_duplicates = _count_duplicate_members(warehouse.snapshot())
    sources = ["staging_scores", "silver_scores"]
    write_done = {source: threading.Event() for source in sources}

    def load(source: str) -> tuple:
        writer = Warehouse(warehouse.root)
        lineage = Lineage(source_file=source)
        published = []
        writer.on_publish(published.append)
        batch = common.stored_table(spark, data_dir, source)
        valid_batch = batch.transform(cleaning.loadable_rows)
        invalid_df = cleaning.unloadable_rows(batch.rows)
        quarantined_count = materialize(
            invalid_df, new_workspace(spark, "set-aside")
        ).count()

        def wait_for_both_writes(_: Transaction) -> None:
            write_done[source].set()
            for event in write_done.values():
                event.wait()

        try:
            result = star_load.load_star_schema(
                writer, valid_batch, lineage, before_publish=wait_for_both_writes
            )
        finally:
            write_done[source].set()
        snapshot = published[-1]
        new_duplicates = _count_duplicate_members(snapshot) - existing_duplicates
        return (
            source,
            result.fact_rows,
            *_fact_integrity(snapshot, lineage),
            new_duplicates,
            quarantined_count,
        )

    return literal_frame(
        spark,
        run_concurrently(spark, [partial(load, source) for source in sources]),
        "source string, staged_rows bigint, fact_rows bigint, foreign_rows bigint, "
        "orphaned_rows bigint, duplicate_members bigint, set_aside_rows bigint",
    )


def silver_replay_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all retained silver runs in arrival order and report the changes from each load."""
    warehouse = common.create_scratch_warehouse(spark, data_dir, *DIMENSIONS, FACTS)
    silver, deliveries = read_tables(spark, data_dir, "silver_scores", "deliveries")
    return backfill.replay_silver(warehouse, silver, deliveries)


def incremental_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing silver batches twice to show idempotency and summarize the facts per batch."""
    warehouse = common.create_scratch_warehouse(spark, data_dir, *DIMENSIONS, FACTS)
    previous_max_id = warehouse.snapshot().highest_id(FACTS)
    silver = common.stored_table(spark, data_dir, "silver_scores")
    backfill.append_missing_batches(warehouse, silver)
    backfill.append_missing_batches(warehouse, silver)
    facts = warehouse.snapshot().read(FACTS)
    return facts.groupBy("batch_id").agg(
        (F.min("student_id") > previous_max_id).alias("added"),
        F.count("*").alias("fact_rows"),
        F.count_if(is_at_risk()).alias("at_risk_facts"),
        F.sum("math_score").alias("math_total"),
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw history as one batch, quarantine invalid rows and return record dispositions."""
    warehouse = common.create_scratch_warehouse(spark, data_dir, *DIMENSIONS)
    records = common.stored_table(spark, data_dir, "exam_results")
    quarantine.load_with_quarantine(
        warehouse, records, new_workspace(spark, "quarantine")
    )
    dispositions = cleaning.classify_records(records.rows)
    return dispositions.select("record_id", "batch_id", "disposition", "column_name")


def _table_sizes(snapshot: Snapshot) -> DataFrame:
    return catalog.table_sizes(snapshot, at_risk_facts=F.count_if(is_at_risk()))


def _fact_integrity(snapshot: Snapshot, lineage: Lineage) -> Row:
    """Count a snapshot's total facts, facts from other batches and orphaned facts."""
    facts = with_member_attributes(snapshot.read(FACTS), snapshot.dimensions(), "left")
    is_other_batch = F.col("batch_id") != lineage.batch_id
    is_orphaned = any_of(F.isnull(name) for name in CATEGORIES)
    return facts.agg(
        F.count("*"), F.count_if(is_other_batch), F.count_if(is_orphaned)
    ).first()


def _count_duplicate_members(snapshot: Snapshot) -> int:
    checks = [
        check_natural_key(snapshot.read(dimension), dimension)
        for dimension in DIMENSIONS
    ]
    return sum(
        check.surplus_rows for check in reduce(DataFrame.union, checks).collect()
    )
