"""Reports on the star schema.

Facts are pre-aggregated to one row per member id, with additive integer measures, before being
joined to the dimensions. This avoids join skew even when most facts reference a single member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelake.functions.columns import named, struct_array
from gradelake.functions.measures import (
    mean_overall,
    rounded_mean_overall,
    score_totals,
    sum_or_zero,
)
from gradelake.functions.risk import is_at_risk, is_flagged
from gradelake.operators.members import (
    Dimensions,
    normalize_dimensions,
    with_member_attributes,
)
from gradelake.operators.quality import HIGHEST_SCORE, LOWEST_SCORE
from gradelake.schema import CATEGORIES, DEMOGRAPHICS, SCORES, SUBJECTS
from gradelake.sources.literals import literal_frame

# Uppercase so that these labels cannot collide with normalized (lowercase) category values.
ALL_VALUES = "ALL"
UNKNOWN_MEMBER = "UNKNOWN"

BAND_WIDTH = 10


def member_totals(
    facts: DataFrame, dimensions: Dimensions, *measures: Column
) -> DataFrame:
    """Aggregate student counts and score totals by dimension keys and add normalized attributes."""
    totals = facts.groupBy(*(dimension.primary_key for dimension in dimensions)).agg(
        F.count("*").alias("students"), *score_totals(), *measures
    )
    return with_member_attributes(totals, normalize_dimensions(dimensions))


def performance_by_education(facts: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return the student count and mean overall score per parental education level.

    A fact with a missing score is included in the count but excluded from the mean.
    """
    average = rounded_mean_overall(F.sum("score_sum"), F.sum("scored"))
    return (
        member_totals(facts, {DEMOGRAPHICS: demographics})
        .groupBy("parental_education")
        .agg(
            F.sum("students").alias("total_students"),
            average.alias("average_overall_score"),
        )
    )


def support_by_education(
    facts: DataFrame, log: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Count support log entries and flagged students per parental education level."""
    entry_counts = log.groupBy("student_id").agg(F.count("*").alias("entries"))
    counts = {
        "logged_students": sum_or_zero("entries"),
        "predicted_at_risk": F.count_if(is_flagged()),
    }
    enriched_facts = facts.join(entry_counts, "student_id", "left")
    return (
        member_totals(enriched_facts, {DEMOGRAPHICS: demographics}, *named(counts))
        .groupBy("parental_education")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def risk_segment_cube(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build a cube of student counts, risk counts and mean score over the five categories."""
    conditions = {
        "at_risk": is_at_risk(),
        "predicted_at_risk": is_flagged(),
        "missed": is_at_risk() & (F.col("predicted_risk") == 0),
    }
    measures = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return (
        member_totals(facts, dimensions, *measures)
        .cube(*CATEGORIES)
        .agg(
            *(F.sum(name).alias(name) for name in ("students", *conditions)),
            mean_overall(F.sum("score_sum"), F.sum("scored")).alias("mean_overall"),
        )
        .fillna(ALL_VALUES, CATEGORIES)
    )


def dashboard_measures(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute dashboard measures: one ``overall`` row, plus one row per value of each category.

    Unmatched facts are grouped under ``UNKNOWN``, so every breakdown adds up to the total.
    """
    additive_measures = {
        "students": F.count("*"),
        "at_risk": F.count_if(is_at_risk()),
        "predicted_at_risk": F.count_if(is_flagged()),
        "caught": F.count_if(is_at_risk() & is_flagged()),
        **{f"{score}_sum": F.sum(score) for score in SCORES},
        **{f"{score}_count": F.count(score) for score in SCORES},
    }
    totals = facts.groupBy(*(dimension.primary_key for dimension in dimensions)).agg(
        *(aggregate.alias(name) for name, aggregate in additive_measures.items()),
        *score_totals(),
        F.max("load_date").alias("last_loaded"),
    )
    segments = {"overall": F.lit(ALL_VALUES)}
    segments.update(
        {name: F.coalesce(name, F.lit(UNKNOWN_MEMBER)) for name in CATEGORIES}
    )
    breakdowns = struct_array(
        {"breakdown": F.lit(name), "segment": value} for name, value in segments.items()
    )
    subject_means = [
        F.try_divide(F.sum(f"{score}_sum"), F.sum(f"{score}_count")).alias(
            f"{subject}_mean"
        )
        for subject, score in zip(SUBJECTS, SCORES)
    ]
    return (
        with_member_attributes(totals, normalize_dimensions(dimensions), "left")
        .select("*", F.inline(breakdowns))
        .groupBy("breakdown", "segment")
        .agg(
            F.sum("students").alias("students"),
            *subject_means,
            mean_overall(F.sum("score_sum"), F.sum("scored")).alias("mean_overall"),
            F.sum("at_risk").alias("at_risk"),
            (F.sum("at_risk") / F.sum("students")).alias("at_risk_rate"),
            F.sum("predicted_at_risk").alias("predicted_at_risk"),
            (F.sum("predicted_at_risk") / F.sum("students")).alias("predicted_rate"),
            F.try_divide(F.sum("caught"), F.sum("at_risk")).alias("caught_rate"),
            F.max("last_loaded").alias("last_loaded"),
        )
    )


def preparation_course_effect(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compare each course's mean score with that of its students' peers in other courses.

    Peers share the same demographic member and lunch type. Peer totals are the stratum totals
    minus the course's own, which avoids a student-level self-join.
    """
    score_sum = F.col("score_sum")
    scored_count = F.col("scored")
    stratum = Window.partitionBy("demographic_id", "lunch_type")
    peer_mean = mean_overall(
        F.sum(score_sum).over(stratum) - score_sum,
        F.sum(scored_count).over(stratum) - scored_count,
    )
    has_peers = F.isnotnull("peer_mean")
    compared_count = sum_or_zero(F.when(has_peers, scored_count))
    return (
        member_totals(facts.dropna(subset=SCORES), dimensions)
        .groupBy("demographic_id", "lunch_type", "test_preparation_course")
        .agg(F.sum(score_sum).alias("score_sum"), F.sum(scored_count).alias("scored"))
        .withColumn("peer_mean", peer_mean)
        .groupBy("test_preparation_course")
        .agg(
            F.sum(scored_count).alias("students"),
            mean_overall(F.sum(score_sum), F.sum(scored_count)).alias("mean_overall"),
            compared_count.alias("compared_students"),
            mean_overall(F.sum(F.when(has_peers, score_sum)), compared_count).alias(
                "compared_mean"
            ),
            F.try_divide(
                F.sum(F.col("peer_mean") * scored_count), compared_count
            ).alias("peer_mean"),
        )
    )


def score_distribution(facts: DataFrame) -> DataFrame:
    """Return student counts, flagged counts and cumulative share per subject and score band.

    Bands are ten points wide, and empty bands are included.
    """
    top_band_start = HIGHEST_SCORE - BAND_WIDTH
    band_starts = range(LOWEST_SCORE, HIGHEST_SCORE, BAND_WIDTH)
    empty_bands = literal_frame(
        facts.sparkSession,
        [(subject, start, 0, 0) for subject in SUBJECTS for start in band_starts],
        "subject string, band_start int, students int, predicted_at_risk int",
    )
    score = F.col("score")
    banded_scores = (
        facts.withColumnsRenamed(dict(zip(SCORES, SUBJECTS)))
        .unpivot("predicted_risk", list(SUBJECTS), "subject", "score")
        .filter(score.between(LOWEST_SCORE, HIGHEST_SCORE))
        .select(
            "subject",
            F.least(score - score % BAND_WIDTH, F.lit(top_band_start)).alias(
                "band_start"
            ),
            F.lit(1).alias("students"),
            is_flagged().cast("int").alias("predicted_at_risk"),
        )
    )
    window = Window.partitionBy("subject")
    running_total = F.sum("students").over(window.orderBy("band_start"))
    return (
        banded_scores.unionByName(empty_bands)
        .groupBy("subject", "band_start")
        .agg(*(F.sum(name).alias(name) for name in ("students", "predicted_at_risk")))
        .withColumn(
            "cumulative_share",
            F.try_divide(running_total, F.sum("students").over(window)),
        )
    )


def support_priority_list(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return up to ``top_n`` of the lowest-scoring at-risk students in each demographic.

    Spark applies the rank limit in every input partition before the shuffle, so no task receives
    a whole demographic.
    """
    at_risk = facts.filter(is_at_risk() & F.isnotnull("demographic_id"))
    group_sizes = at_risk.groupBy("demographic_id").agg(
        F.count("*").alias("group_at_risk")
    )
    rank_window = Window.partitionBy("demographic_id").orderBy(
        "weakest_score", "student_id"
    )
    return (
        at_risk.withColumn("weakest_score", F.least("math_score", "reading_score"))
        .withColumn("priority", F.row_number().over(rank_window))
        .filter(F.col("priority") <= top_n)
        .select(
            "demographic_id",
            "priority",
            "student_id",
            "weakest_score",
            "predicted_risk",
        )
        .join(group_sizes, "demographic_id")
    )
