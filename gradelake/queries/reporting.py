"""Reporting queries on the star schema and the at-risk log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gradelake.operators import reports, support_log
from gradelake.plans import catalog
from gradelake.plans.at_risk_job import log_at_risk_students
from gradelake.queries.common import read_dimensions, create_scratch_warehouse
from gradelake.schema import AT_RISK_LOG, DEMOGRAPHICS, FACTS
from gradelake.sources.dataset import read_table, read_tables

LOG_RUN_TIMES = (datetime(2026, 7, 1, 6), datetime(2026, 7, 2, 6))


def performance_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the catalog view of student count and mean overall score by parental education."""
    catalog.serve_views(create_scratch_warehouse(spark, data_dir, DEMOGRAPHICS, FACTS))
    return spark.table(catalog.EDUCATION_VIEW)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's score and risk metrics, overall and per category value."""
    facts = read_table(spark, data_dir, FACTS.name)
    return reports.dashboard_measures(facts, read_dimensions(spark, data_dir))


def risk_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate student count, risk and mean score for every combination of category filters."""
    facts = read_table(spark, data_dir, FACTS.name)
    return reports.risk_segment_cube(facts, read_dimensions(spark, data_dir))


def preparation_course_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores for each preparation course against similar students who did not take it."""
    facts = read_table(spark, data_dir, FACTS.name)
    return reports.preparation_course_effect(facts, read_dimensions(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's score distribution in ten-point buckets, with flagged counts."""
    return reports.score_distribution(read_table(spark, data_dir, FACTS.name))


def support_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest-scoring at-risk students in each demographic."""
    return reports.support_priority_list(read_table(spark, data_dir, FACTS.name))


def at_risk_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students whose actual math or reading score is failing."""
    students = support_log.at_risk_students(read_table(spark, data_dir, FACTS.name))
    return students.select("student_id", "math_score", "reading_score")


def at_risk_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the at-risk job for two consecutive days and return the full log."""
    warehouse = create_scratch_warehouse(spark, data_dir, FACTS, AT_RISK_LOG)
    for run_time in LOG_RUN_TIMES:
        log_at_risk_students(warehouse, run_time)
    return warehouse.snapshot().read(AT_RISK_LOG)


def at_risk_log_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log entries repeated by same-day reruns."""
    return support_log.deduplicate_log(read_table(spark, data_dir, AT_RISK_LOG.name))


def at_risk_log_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend in at-risk student counts across logged days."""
    return support_log.daily_trend(read_table(spark, data_dir, AT_RISK_LOG.name))


def at_risk_log_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which log entries still match the fact table, whose ids change on every reload."""
    return support_log.check_entry_staleness(
        *read_tables(spark, data_dir, AT_RISK_LOG.name, FACTS.name)
    )
