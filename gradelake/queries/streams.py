"""Streaming queries that each replay a table in micro-batches, with restarts in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.queries import common
from gradelake.schema import (
    CATEGORIES,
    DATA_COLUMNS,
    DIMENSIONS,
    LINEAGE_COLUMNS,
    MEASURES,
    SCORES,
)
from gradelake.sources.dataset import read_table, read_tables
from gradelake.sources.scratch import new_workspace
from gradelake.streaming import monitors
from gradelake.streaming.alerts import LARGE_STATE_SETTINGS, AlertFeed, AtRiskLogger
from gradelake.streaming.ingest import LineCleaner, RiskScorer, StarLoader
from gradelake.streaming.replay import replay


def stream_csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean streamed CSV lines and return each non-blank line's status and, if kept, its values."""
    lines, deliveries = read_tables(spark, data_dir, "bronze_lines", "deliveries")
    job = LineCleaner(new_workspace(spark, "cleaned"), deliveries)
    replay(lines, job.writer)
    return (
        job.silver.read()
        .withColumn("status", F.lit("kept"))
        .unionByName(job.set_aside.read(), allowMissingColumns=True)
        .select("line_id", "batch_id", "status", *DATA_COLUMNS)
    )


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed records with the saved model and return all stored predictions."""
    job = RiskScorer(
        new_workspace(spark, "predictions"),
        common.train_and_reload_model(spark, data_dir),
    )
    replay(
        read_table(spark, data_dir, "exam_results").select("record_id", *CATEGORIES),
        job.writer,
    )
    return job.predictions.read()


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged rows into the star schema and return all facts with dimension attributes."""
    warehouse = common.create_scratch_warehouse(spark, data_dir, *DIMENSIONS)
    job = StarLoader(
        new_workspace(spark, "set-aside"), warehouse, "staging_scores.parquet"
    )
    replay(read_table(spark, data_dir, "staging_scores"), job.writer)
    return common.facts_with_categories(warehouse.snapshot()).drop(*LINEAGE_COLUMNS)


def stream_at_risk_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log at-risk students from streamed facts and return the full log."""
    job = AtRiskLogger(new_workspace(spark, "log"))
    input_columns = [
        "student_id",
        "load_date",
        "batch_id",
        "math_score",
        "reading_score",
    ]
    replay(
        read_table(spark, data_dir, "fact_scores").select(*input_columns), job.writer
    )
    return job.entries.read()


def stream_log_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the streamed log by day, student and scores, and return the resulting alerts."""
    job = AlertFeed(new_workspace(spark, "alerts"))
    log = read_table(spark, data_dir, "at_risk_log")
    replay(log.drop("log_id", "intervention_needed"), job.writer, LARGE_STATE_SETTINGS)
    return job.alerts.read()


def stream_performance_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the education report from streamed facts and return its final state."""
    facts, demographics = read_tables(
        spark, data_dir, "fact_scores", "dim_demographics"
    )
    job = monitors.EducationMonitor(new_workspace(spark, "education"), demographics)
    replay(
        facts.select("demographic_id", *MEASURES),
        job.writer,
        monitors.SMALL_STATE_SETTINGS,
    )
    return job.report.read()


def stream_daily_risk_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the at-risk rate by exam day from out-of-order results and return the final report."""
    job = monitors.DailyRiskMonitor(new_workspace(spark, "daily-risk"))
    records = read_table(spark, data_dir, "exam_results")
    replay(
        records.select("taken_at", *SCORES), job.writer, monitors.SMALL_STATE_SETTINGS
    )
    return job.report.read()


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor batches for dropped, unloadable and late rows, and return their final statuses."""
    records, deliveries = read_tables(spark, data_dir, "exam_results", "deliveries")
    job = monitors.DeliveryMonitor(new_workspace(spark, "delivery-status"), deliveries)
    replay(records.drop("record_id"), job.writer, monitors.SMALL_STATE_SETTINGS)
    return job.report.read()
