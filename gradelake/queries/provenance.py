"""Lineage queries that trace rows to their runs, source files and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradelake.ml.training import train
from gradelake.operators import lineage, runs
from gradelake.operators.cleaning import drop_null_scores
from gradelake.queries.common import read_dimensions, read_history
from gradelake.sources.dataset import read_table, read_tables


def lineage_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the same new batch id, load timestamp and source file name to every staged row."""
    batch_lineage = lineage.Lineage(source_file="staging_scores.parquet")
    return read_table(spark, data_dir, "staging_scores").withColumns(
        batch_lineage.columns()
    )


def batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest batch's facts with their dimension attributes and lineage."""
    facts = read_table(spark, data_dir, "fact_scores")
    latest_batch_id = lineage.get_latest_batch_id(facts)
    return lineage.get_batch_facts(
        facts, read_dimensions(spark, data_dir), latest_batch_id
    )


def fact_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace facts to their loads, source files and model versions, and count untraceable rows."""
    return lineage.audit_lineage(
        *read_tables(spark, data_dir, "fact_scores", "deliveries")
    )


def model_version_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version of the model that scored each silver batch."""
    tables = read_tables(spark, data_dir, "silver_scores", "deliveries", "model_files")
    return lineage.batch_model_versions(*tables)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and score bronze history and count rows read, dropped, kept and flagged per batch."""
    bronze = read_history(spark, data_dir)
    return runs.run_summary(bronze, train(bronze).model.score(drop_null_scores(bronze)))


def silver_run_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each retained silver run with the previous run of the same source file."""
    silver, deliveries = read_tables(spark, data_dir, "silver_scores", "deliveries")
    return runs.compare_with_previous_run(silver, deliveries)
