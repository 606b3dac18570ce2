"""Validate and read any number of CSV deliveries with headers in a single scan."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gradelake.errors import InvalidSourceError
from gradelake.functions import csv_format
from gradelake.functions.csv_format import FIELD_COUNT
from gradelake.operators.landing import LINE_COUNTS, flag_lines, is_readable
from gradelake.schema import DATA_COLUMNS
from gradelake.sources.literals import literal_frame, lookup_frame
from gradelake.sources.paths import SharedPath
from gradelake.sources.scratch import materialize, new_workspace

logger = logging.getLogger(__name__)

DELIVERY_COLUMNS = ("dt", "batch_id", "source_file")

_FILE_KEY = "xxhash64(_metadata.file_path) AS _file"


@dataclass(frozen=True)
class Delivery:
    """An input batch: a CSV file, or a flat directory of CSV part files that each have a header."""

    path: SharedPath
    batch_id: str
    received_at: datetime
    source_file: str

    @classmethod
    def received_now(cls, path: SharedPath) -> Delivery:
        """Create a delivery for ``path`` with a new batch id and the current timestamp."""
        return cls(path, str(uuid.uuid4()), datetime.now(), path.name)

    @property
    def run_date(self) -> date:
        return self.received_at.date()


@dataclass(frozen=True)
class IngestResult:
    """Typed records from valid deliveries, with record counts and rejection reasons by batch id."""

    records: DataFrame
    record_counts: dict[str, int]
    refused: dict[str, str]


def ingest(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    folder: SharedPath | None = None,
) -> IngestResult:
    """Parse deliveries into typed records, rejecting any invalid delivery in full.

    A delivery is invalid if a header does not have exactly eight fields, a line has more, or a
    score is neither missing nor numeric. Raises ``FileNotFoundError`` if a file does not exist.

    The text is scanned once and materialized as Parquet under ``folder`` (scratch space by
    default), so validation and downstream queries read only the columns they need.
    """
    folder = folder or new_workspace(spark, "records")
    lines = flag_lines(_scan_lines(spark, deliveries))
    fields = csv_format.parse_raw_fields(
        F.when(F.col("wide_lines") == 0, F.col("line_text"))
    )
    check_cols = lines.drop("line_text", "part_bytes").columns
    typed = lines.select(*check_cols, fields).select(
        *check_cols, *csv_format.cast_raw_fields()
    )
    parsed = materialize(typed, folder / "lines")
    parts = materialize(_check_parts(parsed), folder / "parts")

    checks = {
        row.batch_id: row for row in _check_deliveries(parts, deliveries).collect()
    }
    rejected = {
        batch: _format_rejection_reason(check)
        for batch, check in checks.items()
        if not check.readable
    }
    for batch_id, reason in rejected.items():
        logger.warning("Refused batch %s: %s", batch_id, reason)

    valid_deliveries = [
        delivery for delivery in deliveries if delivery.batch_id not in rejected
    ]
    is_record = (F.col("records") == 1) & (
        F.col("position") != F.col("header_position")
    )
    records = parsed.join(parts.select("_file", "header_position"), "_file").filter(
        is_record
    )
    return IngestResult(
        _with_delivery(records, valid_deliveries).select(
            *DELIVERY_COLUMNS, *DATA_COLUMNS
        ),
        {
            delivery.batch_id: checks[delivery.batch_id].records
            for delivery in valid_deliveries
        },
        rejected,
    )


def inspect(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    """Return each delivery's header field count, malformed line counts and ``readable`` flag."""
    return _check_deliveries(
        _check_parts(flag_lines(_scan_lines(spark, deliveries))), deliveries
    )


def read_lines(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    line_separator: str | None = None,
) -> DataFrame:
    """Read every line of the deliveries, including headers, with its position in the source file.

    Sorting by ``part``, ``block_start`` and ``position`` restores file order. Positions are
    consecutive within a block. These values are only stable within a single Spark action.
    """
    return _with_delivery(_scan_lines(spark, deliveries, line_separator), deliveries)


def _scan_lines(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    line_separator: str | None = None,
) -> DataFrame:
    return spark.read.text(
        _existing_paths(deliveries), lineSep=line_separator
    ).selectExpr(
        _FILE_KEY,
        "_metadata.file_size AS part_bytes",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )


def _check_parts(flagged_lines: DataFrame) -> DataFrame:
    # A header is only identifiable as its part's first line, so sum all lines and then subtract it.
    first_block_pos = F.when(F.col("block_start") == 0, F.col("position"))
    return flagged_lines.groupBy("_file").agg(
        F.min(first_block_pos).alias("header_position"),
        F.min_by("fields", first_block_pos).alias("header_fields"),
        *(
            (F.sum(name) - F.min_by(name, first_block_pos)).alias(name)
            for name in LINE_COUNTS
        ),
    )


def _check_deliveries(parts: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
    worst_header = F.max_by(
        "header_fields", F.abs(F.col("header_fields") - FIELD_COUNT)
    )
    keys = [(delivery.batch_id, delivery.source_file) for delivery in deliveries]
    # Placeholder rows ensure that zero-byte deliveries still appear in the result.
    placeholders = literal_frame(
        parts.sparkSession, keys, "batch_id string, source_file string"
    )
    sums = [F.sum(name).alias(name) for name in LINE_COUNTS]
    return (
        _with_delivery(parts, deliveries)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("batch_id", "source_file")
        .agg(worst_header.alias("header_fields"), *sums)
        .fillna(0)
        .withColumn("readable", is_readable())
    )


def _existing_paths(deliveries: Sequence[Delivery]) -> list[str]:
    if len({delivery.batch_id for delivery in deliveries}) < len(deliveries):
        raise InvalidSourceError("Every delivery needs a batch id of its own")
    for delivery in deliveries:
        if not delivery.path.exists():
            raise FileNotFoundError(
                f"Batch {delivery.batch_id} has no file at {delivery.path}"
            )
    return sorted({delivery.path.pattern for delivery in deliveries})


def _delivery_files(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    """Build a lookup with one row per delivery and file, numbering ``part`` in filename order."""
    rows = [
        (file.uri, part, delivery.run_date, delivery.batch_id, delivery.source_file)
        for delivery in deliveries
        for part, file in enumerate(delivery.path.files())
    ]
    schema = "_file string, part int, dt date, batch_id string, source_file string"
    return lookup_frame(spark, rows, schema).withColumn("_file", F.xxhash64("_file"))


def _with_delivery(df: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
    """Join on ``_file`` to add the delivery columns and ``part``, then drop the join key."""
    return df.join(_delivery_files(df.sparkSession, deliveries), "_file").drop("_file")


def _format_rejection_reason(check: Row) -> str:
    problems = []
    if check.header_fields != FIELD_COUNT:
        problems.append(
            f"a header with {check.header_fields} fields instead of {FIELD_COUNT}"
        )
    if check.wide_lines:
        problems.append(f"{check.wide_lines} lines with more than {FIELD_COUNT} fields")
    if check.bad_score_lines:
        problems.append(f"{check.bad_score_lines} lines with a non-numeric score")
    return f"{check.source_file} has {' and '.join(problems)}"
