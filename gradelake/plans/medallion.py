"""Main pipeline: load CSV deliveries through bronze and scored silver into the star schema."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gradelake.concurrency import run_concurrently
from gradelake.errors import ConstraintViolationError
from gradelake.functions.risk import is_flagged
from gradelake.lake import Lake
from gradelake.ml.store import load_model
from gradelake.operators.cleaning import drop_null_scores
from gradelake.operators.lineage import Lineage
from gradelake.plans.star_load import LoadResult, load_star_schema
from gradelake.schema import CATEGORIES, MEASURES
from gradelake.sources.csv_files import Delivery, IngestResult, ingest
from gradelake.sources.journal import Outcome, RunReport
from gradelake.sources.scratch import temporary_workspace
from gradelake.sources.staging import Staging
from gradelake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_medallion(
    lake: Lake,
    deliveries: Sequence[Delivery] = (),
    before_load: Callable[[RunReport], None] | None = None,
    after_run: Callable[[RunReport], None] | None = None,
) -> list[RunReport]:
    """Load the deliveries into gold in arrival order and return a report for each.

    Every load overwrites the fact table. An unreadable, empty or rejected delivery leaves gold
    unchanged and does not block later ones. A missing warehouse, model or file raises
    ``FileNotFoundError`` before any rows are written.

    Progress is recorded in the journal. Completed runs are skipped, and runs left in silver by an
    interrupted job are resumed, even if no deliveries are given. ``before_load`` is called before
    each run in silver is loaded, and ``after_run`` after every run, before the next one starts.
    """
    if not lake.warehouse.versions():
        raise FileNotFoundError(
            f"No warehouse at {lake.warehouse.root}; create one first"
        )
    reports = []
    for report in bronze_to_silver(lake, deliveries):
        if report.outcome == Outcome.IN_SILVER:
            if before_load:
                before_load(report)
            report = _load_run(lake, report)
            lake.journal.record([report])
        logger.log(logging.WARNING if report.reason else logging.INFO, "%s", report)
        if after_run:
            after_run(report)
        reports.append(report)
    return reports


def bronze_to_silver(lake: Lake, deliveries: Sequence[Delivery]) -> list[RunReport]:
    """Archive, clean and score the deliveries not yet recorded in the journal.

    They share each scan and a single write, so many small files cost no more than one large file.
    Returns reports, in arrival order, for every delivery and any other run pending in silver.
    """
    existing_reports = lake.journal.reports(
        [delivery.batch_id for delivery in deliveries]
    )
    reports = list(existing_reports.values())
    if pending := [
        delivery for delivery in deliveries if delivery.batch_id not in existing_reports
    ]:
        new_reports = _process_deliveries(lake, pending)
        lake.journal.record(new_reports)
        reports += new_reports
    return sorted(reports, key=lambda report: (report.received_at, report.batch_id))


def silver_to_gold(
    warehouse: Warehouse,
    staging: Staging,
    silver: DataFrame,
    lineage: Lineage,
    expected_rows: int | None = None,
) -> LoadResult:
    """Stage and load only the silver rows that match ``lineage.batch_id``.

    If the staged row count differs from ``expected_rows``, the load is rejected to avoid
    overwriting the fact table with incomplete data.
    """
    batch_df = silver.filter(F.col("batch_id") == lineage.batch_id)
    with staging.holding(
        batch_df.select(*CATEGORIES, *MEASURES), expected_rows
    ) as staged:
        return load_star_schema(warehouse, staged, lineage, expected_rows=expected_rows)


def _process_deliveries(lake: Lake, deliveries: Sequence[Delivery]) -> list[RunReport]:
    """Write deliveries to silver. Raw files are read twice in parallel, to archive and to parse."""
    with temporary_workspace(lake.spark) as temp_dir:
        tasks = [
            partial(load_model, lake.models.folder()),
            partial(ingest, lake.spark, deliveries, temp_dir / "records"),
            partial(lake.archive.store, deliveries),
        ]
        model, ingested, _ = run_concurrently(lake.spark, tasks)
        # Score raw category values to match training; they are only trimmed in gold.
        cleaned = drop_null_scores(ingested.records)
        lake.silver.write(model.score(cleaned, folder=temp_dir / "profiles"))
    batch_stats = (
        lake.silver.read_days(delivery.run_date for delivery in deliveries)
        .filter(F.col("batch_id").isin(list(ingested.record_counts)))
        .groupBy("batch_id")
        .agg(F.count("*").alias("rows"), F.count_if(is_flagged()).alias("flagged"))
        .collect()
    )
    stats_by_batch = {row.batch_id: row for row in batch_stats}
    return [
        _silver_report(
            delivery, ingested, stats_by_batch.get(delivery.batch_id), model.version
        )
        for delivery in deliveries
    ]


def _silver_report(
    delivery: Delivery,
    ingested: IngestResult,
    silver_stats: Row | None,
    model_version: str,
) -> RunReport:
    batch_id = delivery.batch_id
    make_report = partial(
        RunReport, batch_id, delivery.received_at, delivery.source_file
    )
    if batch_id in ingested.refused:
        return make_report(Outcome.UNREADABLE, reason=ingested.refused[batch_id])
    row_count = ingested.record_counts[batch_id]
    if silver_stats is None:
        reason = f"{delivery.source_file} has no record with all three scores"
        return make_report(
            Outcome.EMPTY,
            rows_ingested=row_count,
            rows_dropped=row_count,
            reason=reason,
        )
    return make_report(
        Outcome.IN_SILVER,
        rows_ingested=row_count,
        rows_dropped=row_count - silver_stats.rows,
        silver_rows=silver_stats.rows,
        predicted_at_risk=silver_stats.flagged,
        model_version=model_version,
    )


def _load_run(lake: Lake, run: RunReport) -> RunReport:
    lineage = Lineage(run.batch_id, run.received_at, run.source_file, run.model_version)
    silver = lake.silver.read_run(run.received_at.date(), run.batch_id)
    try:
        silver_to_gold(lake.warehouse, lake.staging, silver, lineage, run.silver_rows)
    except ConstraintViolationError as exc:
        return replace(run, outcome=Outcome.LOAD_FAILED, reason=str(exc))
    return replace(run, outcome=Outcome.LOADED)
