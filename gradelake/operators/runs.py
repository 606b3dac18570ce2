"""Summaries of pipeline runs. Each run processes one delivery, identified by its batch id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gradelake.functions.constraints import has_missing_score
from gradelake.functions.measures import divide_or_zero
from gradelake.functions.risk import is_at_risk, is_flagged
from gradelake.schema import SCORES, SUBJECTS

ARRIVAL_ORDER = ("received_at", "batch_id")


def with_run_date(
    rows: DataFrame, deliveries: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``dt``, the date on which the row's batch was received.

    Rows with no matching delivery are dropped, or get a null date if ``how`` is "left".
    """
    run_dates = deliveries.select("batch_id", F.to_date("received_at").alias("dt"))
    return rows.join(run_dates, "batch_id", how)


def get_latest_run(deliveries: DataFrame, rows: DataFrame) -> Row | None:
    """Return the latest delivery that has rows, or ``None`` if there is none."""
    non_empty_deliveries = deliveries.join(
        rows.select("batch_id").distinct(), "batch_id"
    )
    return non_empty_deliveries.orderBy(*ARRIVAL_ORDER, ascending=False).first()


def ingestion_counts() -> list[Column]:
    """Return aggregates for ``rows_ingested`` and ``rows_dropped`` (rows removed by cleaning)."""
    return [
        F.count("*").alias("rows_ingested"),
        F.count_if(has_missing_score()).alias("rows_dropped"),
    ]


def run_summary(bronze: DataFrame, scored: DataFrame) -> DataFrame:
    """Count rows per batch: ingested and dropped in ``bronze``, kept and flagged in ``scored``."""
    scored_counts = scored.groupBy("batch_id").agg(
        F.count("*").alias("rows_kept"),
        F.count_if(is_flagged()).alias("predicted_at_risk"),
    )
    percent = divide_or_zero(F.col("predicted_at_risk") * 100, F.col("rows_kept"))
    bronze_counts = bronze.groupBy("batch_id").agg(*ingestion_counts())
    return (
        bronze_counts.join(scored_counts, "batch_id", "full")
        .fillna(0)
        .withColumn("predicted_percent", percent)
    )


def reconcile_silver(
    records: DataFrame, deliveries: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return each delivery's ingestion counts with its row count and mean scores in silver."""
    source_counts = with_run_date(
        records.groupBy("batch_id").agg(*ingestion_counts()), deliveries
    )
    silver_stats = silver.groupBy("batch_id", "dt").agg(
        F.count("*").alias("silver_rows"),
        *(
            F.avg(score).alias(f"{subject}_mean")
            for subject, score in zip(SUBJECTS, SCORES)
        ),
    )
    return source_counts.join(silver_stats, ["batch_id", "dt"], "left").fillna(
        0, ["silver_rows"]
    )


def compare_with_previous_run(silver: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each run's row count and risk percentages with the previous run of the same file."""
    measures = {
        "row_count": F.count("*"),
        "predicted_percent": F.count_if(is_flagged()) * 100 / F.count("*"),
        "at_risk_percent": F.count_if(is_at_risk()) * 100 / F.count("*"),
    }
    file_window = Window.partitionBy("source_file").orderBy(*ARRIVAL_ORDER)
    lag_cols = [
        F.lag(name).over(file_window).alias(f"previous_{name}")
        for name in ("batch_id", *measures)
    ]
    return (
        silver.groupBy("batch_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(deliveries, "batch_id")
        .select("batch_id", "source_file", "received_at", *measures, *lag_cols)
    )
