"""Shuffle-free surrogate ID generation for rows without a key."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gradelake.sources.literals import lookup_frame
from gradelake.sources.paths import SharedPath
from gradelake.sources.scratch import materialize, temporary_workspace


class StoredRows:
    """A Parquet scan that may be filtered or projected, but must not duplicate source rows.

    Each row is identified by its file path and row index. This is stable across partitioning
    changes and task retries, and distinguishes rows with identical values.
    """

    def __init__(self, rows: DataFrame, id_source: StoredRows | None = None):
        self.rows = rows
        self._numbered_as = id_source or self
        self._files: list[Row] | None = None

    @classmethod
    def at(cls, path: SharedPath, schema: str) -> StoredRows:
        """Read the existing Parquet files at ``path``."""
        return cls(path.spark.read.schema(schema).parquet(path.pattern))

    @classmethod
    def write(cls, rows: DataFrame) -> StoredRows:
        """Materialize the rows in a new scratch directory."""
        return cls(materialize(rows))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> StoredRows:
        """Apply a filter or projection. IDs are preserved, so computing them skips the filter."""
        return StoredRows(func(self.rows), self._numbered_as)

    def files(self) -> list[Row]:
        """Return cached row index ranges, with one entry per file like Spark's own file index."""
        source = self._numbered_as
        if source._files is None:
            source._files = _collect_file_stats(source.rows)
        return source._files

    def numbered(self, id_column: str, first_id: int = 1) -> DataFrame:
        """Prepend a column of unique IDs that increase in write order.

        The IDs are consecutive, except for gaps left by filtered rows.
        """
        file_stats = self.files()
        start_ids = accumulate(
            (file.last - file.first + 1 for file in file_stats), initial=first_id
        )
        offsets_df = lookup_frame(
            self.rows.sparkSession,
            [
                (file.key, start_id - file.first)
                for file, start_id in zip(file_stats, start_ids)
            ],
            "_file bigint, _offset bigint",
        )
        indexed_df = self.rows.selectExpr(
            "*",
            "xxhash64(_metadata.file_path) AS _file",
            "_metadata.row_index AS _index",
        )
        return indexed_df.join(offsets_df, "_file", "left").select(
            F.expr("_offset + _index").alias(id_column), *self.rows.columns
        )


@contextmanager
def stored(
    rows: DataFrame | StoredRows, row_count: int | None = None
) -> Iterator[StoredRows]:
    """Yield ``rows`` as ``StoredRows``, materializing a DataFrame until the context exits."""
    if isinstance(rows, StoredRows):
        yield rows
        return
    with temporary_workspace(rows.sparkSession) as temp_dir:
        yield StoredRows(materialize(rows, temp_dir, row_count))


def _collect_file_stats(rows: DataFrame) -> list[Row]:
    stats_df = (
        rows.selectExpr("_metadata.file_path AS path", "_metadata.row_index")
        .groupBy("path")
        .agg(F.min("row_index").alias("first"), F.max("row_index").alias("last"))
        .withColumn("key", F.xxhash64("path"))
    )
    # Sort by path length first, because part numbers can exceed their zero-padded width.
    return sorted(stats_df.collect(), key=lambda file: (len(file.path), file.path))
