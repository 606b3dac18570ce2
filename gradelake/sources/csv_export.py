"""Export raw lines from the landing zone or the archive as CSV deliveries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.operators.landing import get_pending_deliveries
from gradelake.operators.ordering import range_bounds, with_range_bucket
from gradelake.sources.csv_files import Delivery
from gradelake.sources.literals import literal_frame
from gradelake.sources.paths import SharedPath


def export_deliveries(
    deliveries: DataFrame, lines: DataFrame, folder: SharedPath
) -> list[Delivery]:
    """Write the pending deliveries under ``folder`` and return them in arrival order."""
    pending = get_pending_deliveries(deliveries).collect()
    pending.sort(key=lambda row: (row.received_at, row.batch_id))
    paths = write_csv_parts(
        lines, {row.batch_id: row.header_line for row in pending}, folder
    )
    return [
        Delivery(paths[row.batch_id], row.batch_id, row.received_at, row.source_file)
        for row in pending
    ]


def write_csv_parts(
    lines: DataFrame, headers: Mapping[str, str], folder: SharedPath
) -> dict[str, SharedPath]:
    """Write the lines of each batch in ``headers`` and return the output paths by batch id.

    Each batch becomes a directory of part files with a header each, so large batches are written in
    parallel. Reading the parts in filename order yields the original lines in ``line_id`` order.
    """
    deliveries = literal_frame(
        lines.sparkSession,
        [(index, *batch_header) for index, batch_header in enumerate(headers.items())],
        "delivery int, batch_id string, header_line string",
    )
    bounds = range_bounds(lines, "line_id")
    bucketed = with_range_bucket(lines, "line_id", bounds)
    body = bucketed.join(deliveries, "batch_id").select(
        "delivery", "_range", "line_id", "line_text"
    )
    header_lines = (
        deliveries.join(
            bucketed.select("batch_id", "_range").distinct(), "batch_id", "left"
        )
        .fillna(0, ["_range"])
        .select("delivery", "_range", F.col("header_line").alias("line_text"))
    )
    (
        body.unionByName(header_lines, allowMissingColumns=True)
        .repartitionById(len(bounds) + 1, "_range")
        .sortWithinPartitions("delivery", F.asc_nulls_first("line_id"))
        .select("delivery", "line_text")
        .write.partitionBy("delivery")
        .option("maxRecordsPerFile", 0)
        .text(str(folder))
    )
    return {
        batch_id: folder / f"delivery={index}" for index, batch_id in enumerate(headers)
    }
