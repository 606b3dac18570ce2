"""Exactly-once streaming sinks that batch jobs can read concurrently."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gradelake.sources.literals import literal_frame
from gradelake.sources.paths import SharedPath


class EpochTable:
    """An append-only Parquet table with one directory per micro-batch.

    Each directory is committed by an atomic rename, and a retried micro-batch skips the write if
    its directory exists. The checkpoint is stored under the table root, because epoch IDs are only
    meaningful relative to that checkpoint.
    """

    output_mode = "append"

    def __init__(self, root: SharedPath, schema: str, partition_by: Sequence[str] = ()):
        self.root = root
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = partition_by

    def append(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Write one micro-batch, unless it has already been committed."""
        epoch_dir = self.root / f"epoch={epoch_id}"
        batch_df = batch_df.selectExpr(*self.columns)
        if epoch_dir.exists():
            # A stateful query commits its state only if the whole micro-batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.root.temporary_folder() as temp_dir:
            batch_df.write.mode("append").partitionBy(*self.partition_by).parquet(
                str(temp_dir)
            )
            temp_dir.move_if_absent(epoch_dir)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._scan(self.root if self.root.names() else None)

    def writer(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None] | None = None,
    ) -> DataStreamWriter:
        """Build a ``foreachBatch`` writer that calls ``process_batch``, by default ``append``."""
        return (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.root / "_checkpoint"))
            .foreachBatch(process_batch or self.append)
        )

    def _scan(self, path: SharedPath | None) -> DataFrame:
        if path is None:
            return literal_frame(self.root.spark, [], self.schema)
        df = self.root.spark.read.schema(self.schema).parquet(path.pattern)
        return df.selectExpr(*self.columns)


class ReportTable(EpochTable):
    """A complete-mode sink for a small aggregate; each micro-batch writes a full snapshot."""

    output_mode = "complete"

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        epoch_ids = [int(name.removeprefix("epoch=")) for name in self.root.names()]
        return self._scan(self.root / f"epoch={max(epoch_ids)}" if epoch_ids else None)
