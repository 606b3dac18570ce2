"""Helpers shared by the query modules."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gradelake.errors import ConstraintViolationError
from gradelake.ml.model import RiskModel
from gradelake.ml.store import ModelStore
from gradelake.ml.training import train_and_save
from gradelake.operators.members import normalize_dimensions, with_member_attributes
from gradelake.schema import (
    CATEGORIES,
    DIMENSIONS,
    FACTS,
    LINEAGE_COLUMNS,
    MEASURES,
    Table,
)
from gradelake.sources.csv_export import export_deliveries
from gradelake.sources.csv_files import Delivery
from gradelake.sources.dataset import TABLE_SCHEMAS, read_table, read_tables, table_path
from gradelake.sources.paths import SharedPath
from gradelake.sources.scratch import new_workspace
from gradelake.sources.stored_rows import StoredRows
from gradelake.sources.warehouse import Snapshot, Warehouse

logger = logging.getLogger(__name__)


def read_dimensions(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    """Read both current dimension tables."""
    return {
        dimension: read_table(spark, data_dir, dimension.name)
        for dimension in DIMENSIONS
    }


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exam history with its on-disk schema so training can reject a schema mismatch."""
    return spark.read.parquet(table_path(data_dir, "exam_results"))


def stored_table(spark: SparkSession, data_dir: str, name: str) -> StoredRows:
    """Wrap a table as a batch that can be loaded without being copied first."""
    return StoredRows.at(
        SharedPath(spark, table_path(data_dir, name)), TABLE_SCHEMAS[name]
    )


def waiting_deliveries(spark: SparkSession, data_dir: str) -> list[Delivery]:
    """Export the landing zone deliveries as CSV files and return them in arrival order."""
    deliveries, lines = read_tables(spark, data_dir, "deliveries", "bronze_lines")
    return export_deliveries(deliveries, lines, new_workspace(spark, "deliveries"))


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table, **source_overrides: Table
) -> Warehouse:
    """Create a warehouse seeded with ``tables`` in ``data_dir``, without copying or modifying them.

    Each keyword argument maps a table name in ``data_dir`` to the warehouse table it seeds.
    """
    sources = {table.name: table for table in tables} | source_overrides
    source_paths = {
        table: table_path(data_dir, name) for name, table in sources.items()
    }
    return Warehouse.create(new_workspace(spark, "gold"), source_paths)


def create_trained_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Create a model store containing one model trained on the exam history."""
    store = ModelStore(new_workspace(spark, "models"))
    train_and_save(read_history(spark, data_dir), store)
    return store


def train_and_reload_model(spark: SparkSession, data_dir: str) -> RiskModel:
    """Train and save a model, then reload it from its store."""
    return create_trained_store(spark, data_dir).load()


def facts_with_categories(snapshot: Snapshot) -> DataFrame:
    """Return the facts joined with their normalized dimension attributes."""
    dimensions = normalize_dimensions(snapshot.dimensions())
    return with_member_attributes(snapshot.read(FACTS), dimensions).select(
        "student_id",
        "demographic_id",
        "intervention_id",
        *CATEGORIES,
        *MEASURES,
        *LINEAGE_COLUMNS,
    )


def try_load(load: Callable[[], object]) -> bool:
    """Run the load; on a constraint violation, log the reason and return ``False``."""
    try:
        load()
    except ConstraintViolationError as exc:
        logger.warning("The warehouse refused the batch and is unchanged: %s", exc)
        return False
    return True
