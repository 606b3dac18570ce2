"""Bootstrap an installation from existing tables or from the exam history alone."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.concurrency import run_concurrently
from gradelake.lake import Lake
from gradelake.ml.training import train_and_save
from gradelake.operators.cleaning import drop_null_scores
from gradelake.operators.lineage import Lineage
from gradelake.plans.at_risk_job import log_at_risk_students
from gradelake.plans.catalog import serve_views
from gradelake.plans.quarantine import load_with_quarantine
from gradelake.schema import Table
from gradelake.sources.stored_rows import StoredRows
from gradelake.sources.warehouse import Transaction, Warehouse


def import_tables(warehouse: Warehouse, tables: Mapping[Table, DataFrame]) -> None:
    """Overwrite warehouse tables with the given rows, unmodified, in a single transaction."""

    def apply_changes(draft: Transaction) -> None:
        copy_tasks = [partial(draft.replace, table, df) for table, df in tables.items()]
        run_concurrently(warehouse.root.spark, copy_tasks)

    warehouse.change("import tables", apply_changes)


def install(lake: Lake, history: DataFrame, source_file: str | None = None) -> Lineage:
    """Bootstrap a lake in an empty directory and return the lineage of the initial load.

    Trains and saves the model, creates the warehouse and its views, loads the full history through
    silver into gold as one batch, quarantines invalid rows, and initializes the at-risk log. If
    training fails, no warehouse is created, so the call can be retried.
    """
    if lake.warehouse.versions():
        raise FileExistsError(f"There is an installation at {lake.root} already")
    model = train_and_save(history, lake.models)
    Warehouse.create(lake.warehouse.root)
    serve_views(lake.warehouse)

    lineage = Lineage(source_file=source_file, model_version=model.version)
    run_date = lineage.load_date.date()
    scored = model.score(drop_null_scores(history))
    lake.silver.write(
        scored.withColumns({"dt": F.lit(run_date), "batch_id": F.lit(lineage.batch_id)})
    )

    silver = StoredRows(lake.silver.read_run(run_date, lineage.batch_id))
    load_with_quarantine(lake.warehouse, silver, lake.quarantine, lineage)
    log_at_risk_students(lake.warehouse)
    return lineage
