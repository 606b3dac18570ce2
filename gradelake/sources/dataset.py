"""Schemas and readers for a deployment's state, stored as one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradelake.schema import DEMOGRAPHICS, GOLD_TABLES, RECORD_SCHEMA, SCORED_SCHEMA

TABLE_SCHEMAS = {
    # One row per file received; header_line is set while its lines are pending in bronze_lines.
    "deliveries": (
        "batch_id string, received_at timestamp_ntz, source_file string, header_line string, "
        "model_id bigint"
    ),
    "bronze_lines": "line_id bigint, batch_id string, line_text string",
    # Typed but uncleaned historical records, used for model training.
    "exam_results": f"record_id bigint, batch_id string, taken_at timestamp_ntz, {RECORD_SCHEMA}",
    # Rows scored by earlier runs, with their original prediction and probability.
    "silver_scores": f"batch_id string, {SCORED_SCHEMA}, model_score double",
    "staging_scores": SCORED_SCHEMA,
    **{table.name: table.schema for table in GOLD_TABLES},
    # Legacy warehouse tables that predate lineage columns and unique dimension members.
    "legacy_demographics": DEMOGRAPHICS.schema,
    "legacy_facts": (
        "student_id bigint, demographic_id bigint, intervention_id bigint, math_score int, "
        "reading_score int, writing_score int, predicted_risk int"
    ),
    "model_files": "model_id bigint, model_bytes binary, metadata_json string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's Parquet path under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
