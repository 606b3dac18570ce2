"""Data lineage: trace rows back to the run, source file and model that produced them."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gradelake.functions.columns import timestamp_ntz_literal
from gradelake.functions.measures import sum_or_zero
from gradelake.functions.model_metadata import (
    UNKNOWN_VERSION,
    content_version,
    parse_json_object,
)
from gradelake.functions.risk import is_flagged
from gradelake.operators.members import Dimensions, with_member_attributes
from gradelake.schema import CATEGORIES, LINEAGE_COLUMNS, MEASURES


@dataclass(frozen=True)
class Lineage:
    """Lineage metadata for one load. All its rows share the same batch ID and load timestamp."""

    batch_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    load_date: datetime = field(default_factory=datetime.now)
    source_file: str | None = None
    model_version: str | None = None

    @classmethod
    def of_run(cls, delivery: Row) -> Lineage:
        """Build lineage from a row of the deliveries table; ``model_version`` is optional."""
        version = delivery.asDict().get("model_version")
        return cls(
            delivery.batch_id, delivery.received_at, delivery.source_file, version
        )

    def columns(self) -> dict[str, Column]:
        """Return the fact table's four lineage columns as literals."""
        return {
            "batch_id": F.lit(self.batch_id),
            "load_date": timestamp_ntz_literal(self.load_date),
            "source_file": F.lit(self.source_file).cast("string"),
            "model_version": F.lit(self.model_version).cast("string"),
        }


def backfill_lineage(facts: DataFrame, migrated_at: datetime) -> DataFrame:
    """Backfill missing lineage columns on legacy facts, leaving existing columns unchanged.

    There is no record of which legacy rows were loaded together, so each gets its own batch ID.
    """
    defaults = {**Lineage(load_date=migrated_at).columns(), "batch_id": F.uuid()}
    return facts.withColumns(
        {name: value for name, value in defaults.items() if name not in facts.columns}
    )


def model_versions(model_files: DataFrame) -> DataFrame:
    """Resolve each model's ``model_version`` and ``version_source``.

    Parseable metadata takes precedence, even if it contains no version. Without it, the version is
    a hash of the model's bytes.
    """
    has_metadata = F.isnotnull("document")
    metadata_version = F.col("document.model_version")
    version = F.when(has_metadata, metadata_version).otherwise(
        content_version("model_bytes")
    )
    source = (
        F.when(version.isNull(), "none")
        .when(has_metadata, "metadata")
        .otherwise("hash")
    )
    metadata = parse_json_object("metadata_json", "model_version")
    return model_files.withColumn("document", metadata).select(
        "model_id",
        F.coalesce(version, F.lit(UNKNOWN_VERSION)).alias("model_version"),
        source.alias("version_source"),
    )


def with_model_version(runs: DataFrame, model_files: DataFrame) -> DataFrame:
    """Add ``model_version`` and ``version_source`` by joining on ``model_id``."""
    return runs.join(model_versions(model_files), "model_id", "left").fillna(
        {"model_version": UNKNOWN_VERSION, "version_source": "none"}
    )


def batch_model_versions(
    silver: DataFrame, deliveries: DataFrame, model_files: DataFrame
) -> DataFrame:
    """Return the scoring model's version, row count and flagged count for each silver batch."""
    batches = (
        silver.groupBy("batch_id")
        .agg(F.count("*").alias("row_count"), F.count_if(is_flagged()).alias("flagged"))
        .join(deliveries.select("batch_id", "model_id"), "batch_id", "left")
    )
    return with_model_version(batches, model_files).select(
        "batch_id", "model_version", "version_source", "row_count", "flagged"
    )


def get_latest_batch_id(facts: DataFrame) -> str | None:
    """Return the most recently loaded batch ID, or ``None`` if ``facts`` is empty."""
    return facts.agg(F.max(F.struct("load_date", "batch_id"))["batch_id"]).first()[0]


def get_batch_facts(
    facts: DataFrame, dimensions: Dimensions, batch_id: str | None
) -> DataFrame:
    """Return one batch's facts with their dimension attributes.

    The batch filter is pushed down to the Parquet scan.
    """
    batch = facts.filter(F.col("batch_id") == batch_id)
    return with_member_attributes(batch, dimensions, "left").select(
        "student_id", *CATEGORIES, *MEASURES, *LINEAGE_COLUMNS
    )


def audit_lineage(facts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count facts, and those traceable to a delivery, by load time, file and model version."""
    delivered = deliveries.select(
        "batch_id", F.col("source_file").alias("delivered_file")
    )
    is_traceable = (F.col("delivered_file") == F.col("source_file")) & (
        F.col("model_version") != UNKNOWN_VERSION
    )
    row_count = F.col("rows")
    return (
        facts.groupBy(*LINEAGE_COLUMNS)
        .agg(F.count("*").alias("rows"), F.count_if(is_flagged()).alias("flagged"))
        .join(delivered, "batch_id", "left")
        .groupBy("load_date", "source_file", "model_version")
        .agg(
            F.sum(row_count).alias("fact_rows"),
            F.count("*").alias("batches"),
            F.sum("flagged").alias("flagged"),
            sum_or_zero(F.when(F.isnull("delivered_file"), row_count)).alias(
                "undelivered_rows"
            ),
            sum_or_zero(F.when(is_traceable, row_count)).alias("traceable_rows"),
        )
    )
