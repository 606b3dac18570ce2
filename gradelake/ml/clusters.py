"""Attainment tiers from k-means clustering on the three scores, with fixed initial centres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.functions.risk import is_at_risk
from gradelake.operators.quality import HIGHEST_SCORE, LOWEST_SCORE
from gradelake.schema import SCORES, SUBJECTS
from gradelake.sources.literals import literal_frame
from gradelake.sources.scratch import materialize

Centre = tuple[float, float, float]

STARTING_CENTRES = tuple((level, level, level) for level in (35.0, 55.0, 70.0, 85.0))
ITERATIONS = 10

_CENTRE_COLUMNS = [f"{subject}_centre" for subject in SUBJECTS]


def cluster_by_scores(
    facts: DataFrame,
    initial_centres: Sequence[Centre] = STARTING_CENTRES,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Run k-means and return each cluster's final centre, student count and at-risk count.

    Only facts with three valid scores are used, giving at most 101^3 distinct points. The facts
    are read once and aggregated to a count per point, which every iteration reuses.
    """
    for score in SCORES:
        facts = facts.filter(F.col(score).between(LOWEST_SCORE, HIGHEST_SCORE))
    points = materialize(facts.groupBy(*SCORES).agg(F.count("*").alias("students")))

    centres = dict(enumerate(initial_centres, start=1))
    for _ in range(iterations - 1):
        updates = (
            _run_kmeans_step(points, centres)
            .select("cluster_id", *_CENTRE_COLUMNS)
            .collect()
        )
        centres.update({cluster_id: tuple(centre) for cluster_id, *centre in updates})

    # An empty cluster keeps its previous centre.
    previous_centres = literal_frame(
        facts.sparkSession, centres.items(), "cluster_id int, unmoved array<double>"
    )
    final_centre = {
        name: F.coalesce(name, F.col("unmoved")[axis])
        for axis, name in enumerate(_CENTRE_COLUMNS)
    }
    return (
        previous_centres.join(_run_kmeans_step(points, centres), "cluster_id", "left")
        .withColumns(final_centre)
        .fillna(0, ["students", "at_risk"])
        .drop("unmoved")
    )


def _run_kmeans_step(points: DataFrame, centres: dict[int, Centre]) -> DataFrame:
    """Assign points to the nearest centre and recompute the means. Ties go to the lowest ID."""
    distances = ", ".join(map(_squared_distance, centres.values()))
    means = [
        F.expr(f"sum({score} * students) / sum(students) AS {name}")
        for score, name in zip(SCORES, _CENTRE_COLUMNS)
    ]
    return (
        points.withColumn("distances", F.expr(f"array({distances})"))
        .groupBy(
            F.expr("int(array_position(distances, array_min(distances))) AS cluster_id")
        )
        .agg(
            *means,
            F.sum("students").alias("students"),
            F.sum(F.when(is_at_risk(), F.col("students"))).alias("at_risk"),
        )
    )


def _squared_distance(centre: Centre) -> str:
    diffs = [
        f"({score} - {coordinate!r}D)" for score, coordinate in zip(SCORES, centre)
    ]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)
