"""Data quality checks and profiling queries."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gradelake.operators import profiling, quality
from gradelake.schema import DEMOGRAPHICS, FACTS, GOLD_TABLES, INTERVENTIONS
from gradelake.sources.dataset import read_table, read_tables

LEGACY_DEMOGRAPHICS = replace(DEMOGRAPHICS, name="legacy_demographics")
LEGACY_FACTS = replace(
    FACTS, name="legacy_facts", references=(LEGACY_DEMOGRAPHICS, INTERVENTIONS)
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exam history nulls per batch and column, and report those that would fail a load."""
    return quality.check_not_null(read_table(spark, data_dir, "exam_results"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check primary and natural key uniqueness in the current and legacy warehouses."""
    checks = (
        quality.check_unique(read_table(spark, data_dir, table.name), table)
        for table in (*GOLD_TABLES, LEGACY_DEMOGRAPHICS, LEGACY_FACTS)
    )
    return reduce(DataFrame.unionByName, checks)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of the current and legacy fact tables."""
    checks = []
    for table in (FACTS, LEGACY_FACTS):
        for dimension in table.references:
            facts, members = read_tables(spark, data_dir, table.name, dimension.name)
            checks.append(quality.check_foreign_key(facts, table, members, dimension))
    return reduce(DataFrame.unionByName, checks)


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check silver against the warehouse's string length, integer and UUID batch ID constraints."""
    return quality.check_column_types(read_table(spark, data_dir, "silver_scores"))


def check_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the scores in each exam history batch are non-null and between 0 and 100."""
    return quality.check_score_range(read_table(spark, data_dir, "exam_results"))


def check_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag silver batches whose predictions suggest a faulty model."""
    return quality.check_predictions(read_table(spark, data_dir, "silver_scores"))


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each category value in the exam history with its spelling variants."""
    return profiling.category_spellings(read_table(spark, data_dir, "exam_results"))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged category values absent from the exam history; the model silently ignores them."""
    staged, history = read_tables(spark, data_dir, "staging_scores", "exam_results")
    return profiling.unseen_categories(staged, history)


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each silver batch's category drift from the exam history, as a retraining signal."""
    return profiling.category_drift(
        *read_tables(spark, data_dir, "silver_scores", "exam_results")
    )


def score_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate exam history score percentiles by subject and parental education level."""
    records = read_table(spark, data_dir, "exam_results")
    return profiling.score_percentiles(records, "parental_education")


def distinct_profiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct profiles and records per batch to detect padded or duplicate deliveries."""
    return profiling.distinct_profiles(read_table(spark, data_dir, "exam_results"))
