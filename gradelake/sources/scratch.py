"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gradelake.functions.columns import named
from gradelake.sources.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

MIN_FILE_ROWS = 50_000
MAX_FILE_ROWS = 50_000_000


def scratch_root(spark: SparkSession) -> SharedPath:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session that has none is given a temporary folder instead.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not configured_dir and not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    if not context.getCheckpointDir():
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="gradelake-")
        )
    return SharedPath(spark, configured_dir or context.getCheckpointDir())


def new_workspace(spark: SparkSession, label: str) -> SharedPath:
    """Return a unique scratch path for data that must stay available to a returned DataFrame."""
    return scratch_root(spark) / f"{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[SharedPath]:
    """Yield a unique scratch path and delete its contents on exit."""
    with scratch_root(spark).temporary_folder() as temp_dir:
        yield temp_dir / "work"


def rows_per_file(spark: SparkSession, row_count: int | None) -> int:
    """Return a ``maxRecordsPerFile`` that targets one file per core when the row count is known.

    Rows take only a few bytes each, so a single task would otherwise read millions of them.
    """
    if row_count is None:
        return MAX_FILE_ROWS
    rows_per_core = math.ceil(row_count / spark.sparkContext.defaultParallelism)
    return min(max(rows_per_core, MIN_FILE_ROWS), MAX_FILE_ROWS)


def materialize(
    rows: DataFrame, folder: SharedPath | None = None, row_count: int | None = None
) -> DataFrame:
    """Write the rows to a new Parquet directory and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss, and gives the planner the actual data size.
    """
    spark = rows.sparkSession
    folder = folder or new_workspace(spark, "rows")
    rows.write.option("maxRecordsPerFile", rows_per_file(spark, row_count)).parquet(
        str(folder)
    )
    return spark.read.schema(rows.schema).parquet(folder.pattern)


def materialize_with_metrics(
    rows: DataFrame, metrics: Mapping[str, Column], folder: SharedPath | None = None
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, *named(metrics)), folder)
    return materialized, observation.get


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows. Unlike ``materialize``, this preserves partitioning and row order."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()
