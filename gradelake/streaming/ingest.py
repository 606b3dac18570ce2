"""Streaming jobs for cleaning, scoring and loading."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gradelake.concurrency import run_concurrently
from gradelake.ml.model import RiskModel
from gradelake.operators.cleaning import loadable_rows, unloadable_rows
from gradelake.operators.landing import classify_lines, get_valid_records
from gradelake.operators.lineage import Lineage
from gradelake.plans.star_load import load_star_schema
from gradelake.schema import CATEGORIES, RECORD_SCHEMA, SCORED_SCHEMA
from gradelake.sources.paths import SharedPath
from gradelake.sources.scratch import temporary_workspace
from gradelake.sources.warehouse import Warehouse
from gradelake.streaming.sinks import EpochTable


class LineCleaner:
    """Routes incoming CSV lines to silver or to a quarantine table that retains the raw text."""

    def __init__(self, root: SharedPath, deliveries: DataFrame):
        self.deliveries = deliveries
        self.silver = EpochTable(
            root / "silver",
            f"line_id bigint, {RECORD_SCHEMA}, dt date, batch_id string",
            partition_by=("dt", "batch_id"),
        )
        self.set_aside = EpochTable(
            root / "set_aside",
            "line_id bigint, batch_id string, status string, line_text string",
        )

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of ``line_id``, ``batch_id`` and ``line_text``."""
        return self.silver.writer(
            classify_lines(lines_df, self.deliveries), self._store
        )

    def _store(self, classified_df: DataFrame, epoch_id: int) -> None:
        writes = [
            partial(self.silver.append, get_valid_records(classified_df), epoch_id),
            partial(
                self.set_aside.append,
                classified_df.filter(F.col("status") != "kept"),
                epoch_id,
            ),
        ]
        run_concurrently(classified_df.sparkSession, writes)


class RiskScorer:
    """Predicts risk for incoming student records from categorical features, without exam scores."""

    def __init__(self, root: SharedPath, model: RiskModel):
        self.model = model
        categories_ddl = ", ".join(f"{name} string" for name in CATEGORIES)
        self.predictions = EpochTable(
            root,
            f"record_id bigint, {categories_ddl}, risk_probability double, predicted_risk int, "
            "model_version string",
        )

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of ``record_id`` and the five categorical columns."""
        return self.predictions.writer(
            records_df.select("record_id", *CATEGORIES), self._score
        )

    def _score(self, batch_df: DataFrame, epoch_id: int) -> None:
        with temporary_workspace(batch_df.sparkSession) as lookup_dir:
            self.predictions.append(
                self.model.score(batch_df, folder=lookup_dir), epoch_id
            )


class StarLoader:
    """Appends scored rows to the star schema and quarantines invalid rows with a reason.

    Each micro-batch is one load. Its epoch ID is committed atomically with its dimension and fact
    rows, so a micro-batch that Spark retries is detected and not loaded twice.
    """

    def __init__(
        self,
        root: SharedPath,
        warehouse: Warehouse,
        source_file: str | None = None,
        model_version: str | None = None,
    ):
        self.warehouse = warehouse
        self.source_file = source_file
        self.model_version = model_version
        self.set_aside = EpochTable(
            root, f"{SCORED_SCHEMA}, disposition string, column_name string"
        )

    def writer(self, scored_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of the eight data columns and ``predicted_risk``."""
        return self.set_aside.writer(scored_df, self._load)

    def _load(self, batch_df: DataFrame, epoch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it is stable across restarts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if self.warehouse.snapshot().manifest.progress.get(query_id, -1) >= epoch_id:
            return
        self.set_aside.append(unloadable_rows(batch_df), epoch_id)
        load_star_schema(
            self.warehouse,
            loadable_rows(batch_df),
            Lineage(source_file=self.source_file, model_version=self.model_version),
            keep_history=True,
            before_publish=lambda txn: txn.progress.update({query_id: epoch_id}),
        )
