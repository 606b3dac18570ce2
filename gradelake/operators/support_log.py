"""Operators that build, deduplicate and summarize the log of students who need support."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelake.functions.risk import is_at_risk, is_failing
from gradelake.operators.skew import salted_left_join

# The recommended intervention written to every log entry.
INTERVENTION_NEEDED = "Math/Reading Support Required"


def at_risk_students(facts: DataFrame) -> DataFrame:
    """Filter facts to students at risk based on their actual scores, ignoring the prediction."""
    return facts.filter(is_at_risk())


def build_log_entries(
    facts: DataFrame, log_date: Column, *passthrough_cols: str
) -> DataFrame:
    """Build one log entry per at-risk fact, keeping ``passthrough_cols``. No id is assigned yet."""
    return at_risk_students(facts).select(
        "student_id",
        log_date.alias("log_date"),
        *passthrough_cols,
        "math_score",
        "reading_score",
        F.lit(INTERVENTION_NEEDED).alias("intervention_needed"),
    )


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Keep the earliest entry per day, student and scores, with the group size in ``copies``.

    Entries with a null date or student id cannot be identified as duplicates and are always kept.
    """
    fallback_key = F.when(
        F.isnull("log_date") | F.isnull("student_id"), F.col("log_id")
    )
    first_entry = F.min(F.struct("log_date", "log_id", "intervention_needed"))
    day = F.to_date("log_date")
    return (
        log.groupBy("student_id", day, "math_score", "reading_score", fallback_key)
        .agg(first_entry.alias("first"), F.count("*").alias("copies"))
        .select("*", "first.*")
        .select(*log.columns, "copies")
    )


def daily_trend(log: DataFrame) -> DataFrame:
    """Count runs, entries and distinct students for each day in the log.

    ``students_change`` is the difference from the previous logged day.
    """
    dated_log = log.filter(F.isnotnull("log_date")).withColumn(
        "log_day", F.to_date("log_date")
    )
    run_counts = dated_log.groupBy("log_day").agg(
        F.count_distinct("log_date").alias("runs"), F.count("*").alias("entries")
    )
    student_counts = (
        dated_log.groupBy("log_day", "student_id")
        .agg(
            F.bool_or(is_failing("math_score")).alias("math"),
            F.bool_or(is_failing("reading_score")).alias("reading"),
        )
        .groupBy("log_day")
        .agg(
            F.count("student_id").alias("students"),
            F.count(F.when(F.col("math"), F.col("student_id"))).alias("math_students"),
            F.count(F.when(F.col("reading"), F.col("student_id"))).alias(
                "reading_students"
            ),
        )
    )
    # An unpartitioned window is safe here: it has one row per day, regardless of log size.
    change = F.col("students") - F.lag("students").over(Window.orderBy("log_day"))
    return run_counts.join(student_counts, "log_day").withColumn(
        "students_change", change
    )


def check_entry_staleness(log: DataFrame, facts: DataFrame) -> DataFrame:
    """Check whether each entry's student id still references a fact with the logged scores."""
    current_facts = facts.select(
        "student_id",
        F.col("math_score").alias("math_now"),
        F.col("reading_score").alias("reading_now"),
        F.col("batch_id").alias("current_batch_id"),
        is_at_risk().alias("at_risk_now"),
    )
    scores_match = F.expr("math_score <=> math_now AND reading_score <=> reading_now")
    status = (
        F.when(F.isnull("student_id"), "no_id")
        .when(F.isnull("at_risk_now"), "missing")
        .when(scores_match, "same")
        .otherwise("changed")
    )
    return salted_left_join(
        log, current_facts, "student_id", spread_by="log_id"
    ).select(
        "log_id",
        "student_id",
        status.alias("status"),
        "current_batch_id",
        "at_risk_now",
    )
