"""Replay stored data through a streaming job, for backfills or to test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gradelake.sources.paths import SharedPath
from gradelake.sources.scratch import rows_per_file, temporary_workspace

NUM_ARRIVALS = 3
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def watch_folder(
    input_dir: SharedPath,
    schema: StructType | str,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return a stream of the Parquet files moved into ``input_dir`` or its subdirectories.

    Any ``settings``, such as state store configuration, are applied to a separate Spark session.
    """
    spark = input_dir.spark
    if settings:
        spark = spark.newSession()
        inherited = {
            SHUFFLE_PARTITIONS_SETTING: input_dir.spark.conf.get(
                SHUFFLE_PARTITIONS_SETTING
            )
        }
        for key, value in {**inherited, **settings}.items():
            spark.conf.set(key, value)
    input_dir.make_folder()
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(input_dir.pattern)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a query from its checkpoint, process all available data and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    df: DataFrame,
    job: StreamingJob,
    settings: Mapping[str, str] | None = None,
    num_batches: int = NUM_ARRIVALS,
) -> None:
    """Replay ``df`` through a new streaming job in batches, blocking until it finishes.

    Files are assigned to batches round-robin in reverse order to simulate out-of-order data.
    The job stops after each batch and restarts from its checkpoint alone.
    """
    with temporary_workspace(df.sparkSession) as temp_dir:
        pending_dir = temp_dir / "waiting"
        input_dir = temp_dir / "inbox"
        rows_per_batch = max(df.count() // num_batches, 1)
        max_rows_per_file = min(
            rows_per_batch, rows_per_file(df.sparkSession, rows_per_batch)
        )
        df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(
            str(pending_dir)
        )
        files = pending_dir.names()[::-1]
        for batch_index in range(min(num_batches, len(files))):
            for name in files[batch_index::num_batches]:
                (pending_dir / name).move_if_absent(input_dir / name)
            run_available_now(job(watch_folder(input_dir, df.schema, settings)))
