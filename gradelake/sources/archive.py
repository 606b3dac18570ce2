"""The bronze archive: an immutable copy of every delivery, including malformed ones."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradelake.functions.csv_format import BYTE_ORDER_MARK
from gradelake.operators.ordering import exclusive_running_sum
from gradelake.sources.csv_export import write_csv_parts
from gradelake.sources.csv_files import Delivery, read_lines
from gradelake.sources.paths import SharedPath
from gradelake.sources.scratch import materialize

logger = logging.getLogger(__name__)

_SCHEMA = (
    "source_file string, part int, part_bytes bigint, block_start bigint, position bigint, "
    "line_text string, dt date, batch_id string"
)
_BATCH_KEY = ["dt", "batch_id"]
_BLOCK_KEY = [*_BATCH_KEY, "part", "block_start"]


class BronzeArchive:
    """Raw lines stored as Parquet, partitioned by run date and batch.

    Carriage returns and invalid UTF-8 bytes are preserved. Each line is stored with its position
    in the source file, so archiving needs no shuffle regardless of delivery size.
    """

    def __init__(self, root: SharedPath):
        self.root = root

    def store(self, deliveries: Sequence[Delivery]) -> list[Delivery]:
        """Archive and return the deliveries that are not already archived.

        Each batch is committed atomically and never modified afterwards.
        """
        self.root.make_folder()
        pending = [delivery for delivery in deliveries if not self.holds(delivery)]
        if not pending:
            return []
        lines = read_lines(self.root.spark, pending, line_separator="\n")
        with self.root.temporary_folder() as temp_dir:
            lines.write.mode("append").partitionBy(*_BATCH_KEY).parquet(str(temp_dir))
            for day in temp_dir.names():
                for batch in (temp_dir / day).names():
                    (temp_dir / f"{day}/{batch}").move_if_absent(
                        self.root / f"{day}/{batch}"
                    )
        logger.info("Archived %d deliveries in %s", len(pending), self.root)
        return pending

    def holds(self, delivery: Delivery) -> bool:
        """Return whether the delivery has been archived."""
        batch_dirs = (self.root / f"dt={delivery.run_date}").names()
        return f"batch_id={delivery.batch_id}" in map(unquote, batch_dirs)

    def restore(self, batch_id: str, folder: SharedPath) -> SharedPath:
        """Restore an archived delivery as CSV under a new directory and return its path."""
        lines = self.read(batch_id)
        header = lines.filter(F.col("line_number") == 1).first()
        if header is None:
            raise FileNotFoundError(f"No batch {batch_id} in {self.root}")
        body = lines.filter(F.col("line_number") > 1).withColumnRenamed(
            "line_number", "line_id"
        )
        return write_csv_parts(body, {batch_id: header.line_text}, folder)[batch_id]

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read the numbered lines of all archived deliveries, or only those of ``batch_id``.

        Line 1 is the header. A later part's first line is dropped only if it duplicates the header.
        """
        raw_lines = self.root.spark.read.schema(_SCHEMA).parquet(self.root.pattern)
        if batch_id is not None:
            raw_lines = raw_lines.filter(F.col("batch_id") == batch_id)
        index = F.col("position") - F.col("first_position")
        bom = F.when(F.col("has_mark") & (index == 0), BYTE_ORDER_MARK).otherwise("")
        return (
            raw_lines.join(materialize(_block_offsets(raw_lines)), _BLOCK_KEY)
            .filter(index >= 0)
            .select(
                "batch_id",
                (F.col("lines_before") + index + 1).alias("line_number"),
                "dt",
                "archive_name",
                F.concat(bom, "line_text").alias("line_text"),
            )
        )


def _block_offsets(raw_lines: DataFrame) -> DataFrame:
    """Compute each block's line offset within its delivery, with one row per input split."""
    blocks = raw_lines.groupBy(*_BLOCK_KEY, "part_bytes", "source_file").agg(
        F.min("position").alias("first_position"),
        F.min_by(F.xxhash64("line_text"), "position").alias("first_line"),
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line_text") + 1).alias("line_bytes"),
    )
    is_first_block = F.col("block_start") == 0
    batch_window = Window.partitionBy(*_BATCH_KEY).orderBy("part", "block_start")
    is_first_part = F.col("part") == F.first("part").over(batch_window)
    is_header = F.col("first_line") == F.first("first_line").over(batch_window)
    repeated_header = (is_first_block & ~is_first_part & is_header).cast("int")
    # Spark's line reader strips the byte order mark (BOM). Detect it from the gap between file size
    # and total line bytes: three bytes, or two if the file has no trailing newline.
    part_window = Window.partitionBy(*_BATCH_KEY, "part")
    extra_bytes = F.col("part_bytes") - F.sum("line_bytes").over(part_window)
    return blocks.select(
        *_BLOCK_KEY,
        F.concat_ws("_", "dt", F.substring("batch_id", 1, 8), "source_file").alias(
            "archive_name"
        ),
        (F.col("first_position") + repeated_header).alias("first_position"),
        (F.col("lines") - repeated_header).alias("lines"),
        (is_first_block & is_first_part & extra_bytes.isin(2, 3)).alias("has_mark"),
    ).withColumn(
        "lines_before",
        exclusive_running_sum("lines", _BATCH_KEY, "part", "block_start"),
    )
