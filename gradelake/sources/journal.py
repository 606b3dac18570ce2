"""Run journal that records each delivery's outcome so an interrupted job can resume."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.sources.literals import literal_frame
from gradelake.sources.paths import SharedPath


class Outcome(StrEnum):
    """The status of a run. All states except ``IN_SILVER`` are terminal."""

    UNREADABLE = "unreadable"
    EMPTY = "empty"
    IN_SILVER = "in_silver"
    LOAD_FAILED = "load_failed"
    LOADED = "loaded"


@dataclass(frozen=True)
class RunReport:
    """The outcome and row counts of one delivery; ``reason`` explains a failure."""

    batch_id: str
    received_at: datetime
    source_file: str
    outcome: str
    rows_ingested: int = 0
    rows_dropped: int = 0
    silver_rows: int = 0
    predicted_at_risk: int = 0
    model_version: str | None = None
    reason: str | None = None

    def __str__(self) -> str:
        summary = (
            f"Batch {self.batch_id} ({self.source_file}) {self.outcome}: {self.rows_ingested} rows "
            f"read, {self.rows_dropped} dropped, {self.predicted_at_risk} predicted at risk"
        )
        return f"{summary}; {self.reason}" if self.reason else summary


_SCHEMA = (
    "batch_id string, received_at timestamp_ntz, source_file string, outcome string, "
    "rows_ingested bigint, rows_dropped bigint, silver_rows bigint, predicted_at_risk bigint, "
    "model_version string, reason string"
)


class RunJournal:
    """An append-only JSON table of run reports, partitioned by entry number."""

    def __init__(self, root: SharedPath):
        self.root = root

    def record(self, reports: Sequence[RunReport]) -> None:
        """Append the reports as a single journal entry."""
        text = "\n".join(
            json.dumps(asdict(run), default=datetime.isoformat) for run in reports
        )
        entry_id = len(self.root.names())
        while not (self.root / f"entry={entry_id}/runs.json").publish_text(text):
            entry_id += 1

    def read(self) -> DataFrame:
        """Return the latest report for each batch."""
        spark = self.root.spark
        if not self.root.names():
            return literal_frame(spark, [], _SCHEMA)
        entries = spark.read.schema(f"{_SCHEMA}, entry bigint").json(self.root.pattern)
        latest = entries.groupBy("batch_id").agg(
            F.max_by(F.struct("*"), "entry").alias("report")
        )
        return latest.select("report.*").drop("entry")

    def reports(self, batch_ids: Sequence[str]) -> dict[str, RunReport]:
        """Return the latest reports by batch id for ``batch_ids`` and all ``IN_SILVER`` batches."""
        include = F.col("batch_id").isin(list(batch_ids)) | (
            F.col("outcome") == Outcome.IN_SILVER
        )
        return {
            row.batch_id: RunReport(*row)
            for row in self.read().filter(include).collect()
        }
