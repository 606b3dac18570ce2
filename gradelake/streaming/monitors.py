"""Monitoring reports maintained as streaming aggregations.

No watermark is set, because late rows must always be counted. State stays small: one row of
integers per dimension member, calendar day or batch, regardless of input size. Rows are partially
aggregated map-side, and only those partial aggregates are shuffled to the state store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gradelake.functions.constraints import violates_constraints, has_missing_score
from gradelake.functions.measures import rounded_mean_overall, score_totals
from gradelake.functions.risk import is_at_risk, is_flagged
from gradelake.operators.cleaning import drop_null_scores
from gradelake.operators.members import normalize_dimensions, with_member_attributes
from gradelake.operators.runs import ingestion_counts
from gradelake.schema import DEMOGRAPHICS, SCORES
from gradelake.sources.literals import MAX_BROADCAST_ROWS
from gradelake.sources.paths import SharedPath
from gradelake.streaming.replay import SHUFFLE_PARTITIONS_SETTING
from gradelake.streaming.sinks import ReportTable

# Small state performs best with few state store partitions; see ``watch_folder``.
SMALL_STATE_SETTINGS = {SHUFFLE_PARTITIONS_SETTING: "2"}

# Salt buckets per batch, to reduce join skew when the deliveries table is too large to broadcast.
NUM_SALTS = 32

LATENESS_THRESHOLD = timedelta(days=7)


class EducationMonitor:
    """Tracks student count, mean overall score and predicted risk by parental education level."""

    def __init__(self, root: SharedPath, demographics_df: DataFrame):
        self.dimensions = normalize_dimensions({DEMOGRAPHICS: demographics_df})
        self.report = ReportTable(
            root,
            "parental_education string, total_students bigint, average_overall_score double, "
            "predicted_at_risk bigint",
        )

    def writer(self, facts_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of facts."""
        member_totals_df = facts_df.groupBy(DEMOGRAPHICS.primary_key).agg(
            F.count("*").alias("total_students"),
            *score_totals(),
            F.count_if(is_flagged()).alias("predicted_at_risk"),
        )
        return self.report.writer(member_totals_df, self._publish)

    def _publish(self, member_totals_df: DataFrame, epoch_id: int) -> None:
        avg_score = rounded_mean_overall(F.sum("score_sum"), F.sum("scored"))
        grouped = with_member_attributes(member_totals_df, self.dimensions).groupBy(
            "parental_education"
        )
        sums = [
            F.sum(name).alias(name) for name in ("total_students", "predicted_at_risk")
        ]
        # Materialize first: the join may skip partitions, and state is committed only for those read.
        member_totals_df.persist().count()
        try:
            self.report.append(
                grouped.agg(*sums, avg_score.alias("average_overall_score")), epoch_id
            )
        finally:
            member_totals_df.unpersist()


class DailyRiskMonitor:
    """Tracks the daily at-risk rate by event time, so late results update their exam day."""

    def __init__(self, root: SharedPath):
        self.report = ReportTable(
            root, "exam_day date, students bigint, at_risk bigint, at_risk_rate double"
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Build the writer for a record stream, dropping rows with a null ``taken_at`` or score."""
        return self.report.writer(
            drop_null_scores(records)
            .filter(F.isnotnull("taken_at"))
            .groupBy(F.to_date("taken_at").alias("exam_day"))
            .agg(
                F.count("*").alias("students"),
                F.count_if(is_at_risk()).alias("at_risk"),
            )
            .withColumn("at_risk_rate", F.col("at_risk") / F.col("students"))
        )


class DeliveryMonitor:
    """Tracks dropped, unloadable and late rows per batch, and whether its load would succeed."""

    def __init__(
        self,
        root: SharedPath,
        deliveries: DataFrame,
        late_after: timedelta = LATENESS_THRESHOLD,
    ):
        self.arrivals = deliveries.select("batch_id", "received_at")
        self.late_after = late_after
        self.report = ReportTable(
            root,
            "batch_id string, registered boolean, rows_ingested bigint, rows_dropped bigint, "
            "unloadable_rows bigint, late_rows bigint, will_load boolean",
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of records with ``batch_id`` and ``taken_at``."""
        is_late = F.col("taken_at") < F.col("received_at") - F.lit(self.late_after)
        has_remaining_rows = F.col("rows_ingested") > F.col("rows_dropped")
        return self.report.writer(
            self._with_arrival(records)
            .groupBy("batch_id")
            .agg(
                F.bool_or(F.isnotnull("received_at")).alias("registered"),
                *ingestion_counts(),
                F.count_if(~has_missing_score() & violates_constraints()).alias(
                    "unloadable_rows"
                ),
                F.count_if(is_late).alias("late_rows"),
            )
            .withColumn(
                "will_load", has_remaining_rows & (F.col("unloadable_rows") == 0)
            )
        )

    def _with_arrival(self, records: DataFrame) -> DataFrame:
        """Add ``received_at`` using a broadcast or salted join.

        Both avoid shuffling the records into the few partitions configured for the state store.
        """
        if self.arrivals.count() <= MAX_BROADCAST_ROWS:
            return records.join(F.broadcast(self.arrivals), "batch_id", "left")
        join_keys = ["batch_id", "_salt"]
        num_partitions = int(
            self.arrivals.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)
        )
        salted_df = records.withColumn(
            "_salt", F.pmod(F.hash("taken_at", *SCORES), F.lit(NUM_SALTS))
        )
        replicated_df = self.arrivals.withColumn(
            "_salt", F.explode(F.lit(list(range(NUM_SALTS))))
        )
        left_df, right_df = (
            df.repartition(num_partitions, *join_keys)
            for df in (salted_df, replicated_df)
        )
        return left_df.join(right_df, join_keys, "left")
