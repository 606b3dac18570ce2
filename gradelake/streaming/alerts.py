"""Streaming versions of the support log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gradelake.operators.support_log import build_log_entries
from gradelake.sources.paths import SharedPath
from gradelake.streaming.sinks import EpochTable

# Session settings for state that grows with the input: RocksDB keeps it on disk, and changelog
# checkpointing uploads only each micro-batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class AtRiskLogger:
    """Logs each at-risk student once, as soon as the fact row arrives."""

    def __init__(self, root: SharedPath):
        self.entries = EpochTable(
            root,
            "student_id bigint, log_date timestamp_ntz, batch_id string, math_score int, "
            "reading_score int, intervention_needed string",
        )

    def writer(self, facts_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of facts, using ``load_date`` as the log date."""
        return self.entries.writer(
            build_log_entries(facts_df, F.col("load_date"), "batch_id")
        )


class AlertFeed:
    """Deduplicates the log into one alert per combination of day, student and scores.

    Duplicates can arrive arbitrarily late, so a watermark cannot safely evict state. Run the job
    with ``LARGE_STATE_SETTINGS`` so micro-batch cost scales with batch size, not total state size.
    """

    def __init__(self, root: SharedPath):
        self.alerts = EpochTable(
            root,
            "log_day date, student_id bigint, math_score int, reading_score int",
            partition_by=("log_day",),
        )

    def writer(self, log_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a log stream, dropping entries with a null date or student ID."""
        candidates_df = log_df.dropna(subset=["log_date", "student_id"]).select(
            F.to_date("log_date").alias("log_day"),
            "student_id",
            "math_score",
            "reading_score",
        )
        return self.alerts.writer(candidates_df.dropDuplicates())
