"""End-to-end pipeline runs that span multiple lake zones."""

from __future__ import annotations

import logging
import os
import re
import uuid
from functools import cache, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gradelake.concurrency import run_concurrently
from gradelake.errors import InvalidSourceError
from gradelake.functions.measures import sum_or_zero
from gradelake.lake import Lake
from gradelake.ml.training import train_and_save
from gradelake.operators.lineage import Lineage, with_model_version
from gradelake.operators.quality import validate_batches
from gradelake.operators.reports import support_by_education
from gradelake.operators.runs import get_latest_run
from gradelake.plans import catalog, medallion
from gradelake.plans.install import install
from gradelake.queries import common
from gradelake.schema import (
    AT_RISK_LOG,
    CATEGORIES,
    DEMOGRAPHICS,
    DIMENSIONS,
    FACTS,
    MEASURES,
)
from gradelake.sources.csv_files import Delivery
from gradelake.sources.dataset import read_table, read_tables
from gradelake.sources.journal import Outcome, RunReport
from gradelake.sources.literals import literal_frame
from gradelake.sources.scratch import new_workspace
from gradelake.sources.staging import (
    SQLITE_PREFIX,
    URL_ENV_VAR,
    Staging,
    StagingTable,
    staging_from_url,
)
from gradelake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

IN_MEMORY_DATABASE = "jdbc:derby:memory:gradelake;create=true"


class _SimulatedJobFailure(Exception):
    """Raised mid-job to simulate a node failure."""


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending CSV files into a new warehouse and return one outcome row per file."""
    lake, deliveries = _lake_and_deliveries(spark, data_dir)
    medallion.run_medallion(lake, deliveries)
    facts = lake.warehouse.snapshot().read(FACTS)
    return (
        lake.journal.read()
        .drop("received_at", "source_file", "model_version", "reason")
        .join(
            facts.groupBy("batch_id").agg(F.count("*").alias("fact_rows")),
            "batch_id",
            "left",
        )
        .fillna(0, ["fact_rows"])
    )


def run_with_database_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending files via a SQL staging table and return staging and fact statistics per run.

    Uses the database at ``GRADELAKE_STAGING_URL``, or an embedded database by default.
    """
    url = os.environ.get(URL_ENV_VAR) or _create_embedded_database_url(spark)
    staging = staging_from_url(spark, url, f"staging_{uuid.uuid4().hex[:12]}")
    lake, deliveries = _lake_and_deliveries(spark, data_dir, staging)
    states = []

    # Safe to cache: warehouse versions are immutable, and a failed load does not publish one.
    @cache
    def get_fact_stats(version: int) -> Row:
        facts = lake.warehouse.snapshot(version).read(FACTS)
        return facts.agg(F.count("*"), sum_or_zero("math_score")).first()

    def record_state(run: RunReport) -> None:
        stats = states[-1][2:] if states else (0, 0, 0, 0.0, 0, 0)
        if run.outcome in (Outcome.LOADED, Outcome.LOAD_FAILED):
            version = lake.warehouse.snapshot().manifest.version
            tasks = [
                _summarize_staging(staging.read()).first,
                partial(get_fact_stats, version),
            ]
            staging_stats, fact_stats = run_concurrently(spark, tasks)
            stats = (*staging_stats, *fact_stats)
        states.append((run.batch_id, run.outcome, *stats))

    medallion.run_medallion(lake, deliveries, after_run=record_state)
    return literal_frame(
        spark,
        states,
        "batch_id string, outcome string, staged_rows bigint, staged_profiles bigint, "
        "longest_text int, staged_math_total double, fact_rows bigint, fact_math_total bigint",
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive, clean and score all pending CSV files and return the silver rows."""
    lake, deliveries = _lake_and_deliveries(spark, data_dir)
    medallion.bronze_to_silver(lake, deliveries)
    return lake.silver.read().select("dt", "batch_id", *CATEGORIES, *MEASURES)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest silver run with full lineage and return the new facts (empty if rejected)."""
    silver, deliveries = read_tables(spark, data_dir, "silver_scores", "deliveries")
    models = read_table(spark, data_dir, "model_files")
    warehouse = common.create_scratch_warehouse(spark, data_dir, *DIMENSIONS, FACTS)
    run = get_latest_run(with_model_version(deliveries, models), silver)
    staging = StagingTable.serving(warehouse.root)
    loaded = run is not None and common.try_load(
        lambda: medallion.silver_to_gold(
            warehouse, staging, silver, Lineage.of_run(run)
        )
    )
    facts = common.facts_with_categories(warehouse.snapshot())
    return facts.filter(F.lit(loaded)).drop("demographic_id", "intervention_id")


def medallion_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a job failure, restart the pipeline and return the facts.

    The failure occurs between the silver write and the gold load of the last valid file.
    """
    lake, deliveries = _lake_and_deliveries(spark, data_dir)
    medallion.bronze_to_silver(lake, deliveries)
    valid_batches = validate_batches(lake.silver.read()).filter(
        F.col("unloadable_rows") == 0
    )
    last_valid_run = get_latest_run(
        read_table(spark, data_dir, "deliveries"), valid_batches
    )

    def fail_on_last_valid_run(run: RunReport) -> None:
        if last_valid_run and run.batch_id == last_valid_run.batch_id:
            raise _SimulatedJobFailure

    try:
        medallion.run_medallion(lake, deliveries, before_load=fail_on_last_valid_run)
    except _SimulatedJobFailure:
        logger.info(
            "Job stopped; gold shows '%s'",
            lake.warehouse.snapshot().manifest.description,
        )

    reopened = Lake(spark, str(lake.root))
    medallion.run_medallion(reopened, deliveries)
    facts = common.facts_with_categories(reopened.warehouse.snapshot())
    return facts.drop("student_id", "demographic_id", "intervention_id")


def fresh_install_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a lake from the history alone and return the education report.

    The report includes logged and flagged students.
    """
    lake = Lake(spark, new_workspace(spark, "lake"))
    install(
        lake, common.read_history(spark, data_dir), source_file="exam_results.parquet"
    )
    gold = lake.warehouse.snapshot()
    support = support_by_education(*map(gold.read, (FACTS, AT_RISK_LOG, DEMOGRAPHICS)))
    return spark.table(catalog.EDUCATION_VIEW).join(support, "parental_education")


def _create_embedded_database_url(spark: SparkSession) -> str:
    """Return the URL of a new SQLite file in the scratch space shared by all executors.

    SQLite cannot open files on storage such as HDFS. The fallback is an in-memory database, which
    only works in local mode.
    """
    workspace = new_workspace(spark, "database")
    scheme, _, path = str(workspace).partition(":")
    if scheme == "file":
        workspace.make_folder()
        return f"{SQLITE_PREFIX}{path}/staging.db"
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return IN_MEMORY_DATABASE
    raise InvalidSourceError(
        f"Set {URL_ENV_VAR} to a database that all executors can reach"
    )


def _summarize_staging(staged: DataFrame) -> DataFrame:
    max_length = F.max(F.greatest(*map(F.length, CATEGORIES)))
    profile_count = F.count_distinct(F.struct(*CATEGORIES))
    return staged.agg(
        F.count("*"),
        profile_count,
        F.coalesce(max_length, F.lit(0)),
        sum_or_zero("math_score"),
    )


def _lake_and_deliveries(
    spark: SparkSession, data_dir: str, staging: Staging | None = None
) -> tuple[Lake, list[Delivery]]:
    """Return a new lake with an empty warehouse and a trained model, plus pending deliveries."""
    lake = Lake(spark, new_workspace(spark, "lake"), staging)
    Warehouse.create(lake.warehouse.root)
    tasks = [
        partial(common.waiting_deliveries, spark, data_dir),
        partial(train_and_save, common.read_history(spark, data_dir), lake.models),
    ]
    deliveries, _ = run_concurrently(spark, tasks)
    return lake, deliveries
