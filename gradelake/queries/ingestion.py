"""Ingestion queries for raw deliveries, the bronze archive, silver and staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.operators import cleaning, landing, runs
from gradelake.queries.common import waiting_deliveries
from gradelake.sources.archive import BronzeArchive
from gradelake.sources.csv_files import ingest
from gradelake.sources.dataset import read_table, read_tables
from gradelake.sources.scratch import new_workspace
from gradelake.sources.silver import SilverZone
from gradelake.sources.staging import StagingTable


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV deliveries into typed records, logging and skipping unreadable files."""
    return ingest(spark, waiting_deliveries(spark, data_dir)).records.drop("dt")


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pending files for invalid headers and malformed lines before loading."""
    return landing.validate_files(
        *read_tables(spark, data_dir, "deliveries", "bronze_lines")
    )


def width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending file's header and record field counts, and whether it is rejected."""
    return landing.check_field_counts(
        *read_tables(spark, data_dir, "deliveries", "bronze_lines")
    )


def positional_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pending records into string columns by position, with field counts and extra fields."""
    return landing.parse_raw_records(read_table(spark, data_dir, "bronze_lines"))


def bronze_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pending files twice to show idempotency and return the archived lines."""
    deliveries = waiting_deliveries(spark, data_dir)
    archive = BronzeArchive(new_workspace(spark, "archive"))
    archive.store(deliveries)
    archive.store(deliveries)
    return archive.read()


def archive_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each file against the previous one of the same name to tell resends from corrections."""
    return landing.diff_with_previous(
        *read_tables(spark, data_dir, "deliveries", "bronze_lines")
    )


def drop_null_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical records where all three scores are non-null."""
    return cleaning.drop_null_scores(read_table(spark, data_dir, "exam_results"))


def clean_history_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned history to silver, overwrite the latest run and reconcile each run.

    Silver is partitioned by date and batch.
    """
    records, deliveries = read_tables(spark, data_dir, "exam_results", "deliveries")
    silver = SilverZone(
        new_workspace(spark, "silver"), records.drop("batch_id").schema.toDDL()
    )
    cleaned = runs.with_run_date(cleaning.drop_null_scores(records), deliveries)
    silver.write(cleaned)
    if latest_run := runs.get_latest_run(deliveries, records):
        silver.write(cleaned.filter(F.col("batch_id") == latest_run.batch_id))
    return runs.reconcile_silver(records, deliveries, silver.read())


def silver_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all scored runs partitioned by date and batch and return row counts per partition.

    Runs without a matching delivery are written to the null date partition.
    """
    silver_df = _create_populated_silver_zone(spark, data_dir).read()
    return silver_df.groupBy("dt", "batch_id").agg(F.count("*").alias("silver_rows"))


def silver_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest run from a silver zone populated with all runs."""
    silver = _create_populated_silver_zone(spark, data_dir)
    latest_run = runs.get_latest_run(
        *read_tables(spark, data_dir, "deliveries", "silver_scores")
    )
    if latest_run is None:
        return silver.read_days([])
    return silver.read_run(latest_run.received_at.date(), latest_run.batch_id)


def staging_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all silver rows, replace them with the current batch, and read the table by name."""
    staging = StagingTable(spark, "gradelake_staging")
    for batch in read_tables(spark, data_dir, "silver_scores", "staging_scores"):
        staging.replace(batch)
    return staging.read()


def _create_populated_silver_zone(spark: SparkSession, data_dir: str) -> SilverZone:
    silver = SilverZone(new_workspace(spark, "silver"))
    scored, deliveries = read_tables(spark, data_dir, "silver_scores", "deliveries")
    silver.write(runs.with_run_date(scored, deliveries, "left"))
    return silver
