"""Streaming jobs for an installation, each reading Parquet files from an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gradelake.errors import InvalidSourceError
from gradelake.lake import Lake
from gradelake.schema import DEMOGRAPHICS
from gradelake.sources.dataset import TABLE_SCHEMAS
from gradelake.sources.paths import SharedPath
from gradelake.streaming import alerts, ingest, monitors
from gradelake.streaming.replay import watch_folder

# Maps each job name to the table that defines its input schema.
INPUT_TABLES = {
    "clean": "bronze_lines",
    "score": "exam_results",
    "load": "staging_scores",
    "log-at-risk": "fact_scores",
    "alerts": "at_risk_log",
    "education-report": "fact_scores",
    "daily-risk-report": "exam_results",
    "delivery-report": "exam_results",
}
STATE_SETTINGS = {
    "alerts": alerts.LARGE_STATE_SETTINGS,
    "education-report": monitors.SMALL_STATE_SETTINGS,
    "daily-risk-report": monitors.SMALL_STATE_SETTINGS,
    "delivery-report": monitors.SMALL_STATE_SETTINGS,
}


def stream_writer(
    lake: Lake, name: str, input_dir: SharedPath, deliveries: DataFrame | None = None
) -> DataStreamWriter:
    """Build the named job's unstarted writer. Tables and checkpoint go in ``streams/<name>``."""
    root = lake.streams / name
    match name:
        case "clean" | "delivery-report" if deliveries is None:
            raise InvalidSourceError(f"The job '{name}' needs the table of deliveries")
        case "clean":
            job = ingest.LineCleaner(root, deliveries)
        case "score":
            job = ingest.RiskScorer(root, lake.models.load())
        case "load":
            job = ingest.StarLoader(root, lake.warehouse, source_file=input_dir.name)
        case "log-at-risk":
            job = alerts.AtRiskLogger(root)
        case "alerts":
            job = alerts.AlertFeed(root)
        case "education-report":
            job = monitors.EducationMonitor(
                root, lake.warehouse.snapshot().read(DEMOGRAPHICS)
            )
        case "daily-risk-report":
            job = monitors.DailyRiskMonitor(root)
        case "delivery-report":
            job = monitors.DeliveryMonitor(root, deliveries)
        case _:
            raise ValueError(
                f"No streaming job '{name}'; choose from {list(INPUT_TABLES)}"
            )
    schema = TABLE_SCHEMAS[INPUT_TABLES[name]]
    return job.writer(watch_folder(input_dir, schema, STATE_SETTINGS.get(name)))
