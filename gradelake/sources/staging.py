"""Staging tables that hold the current scored batch for the warehouse load."""

from __future__ import annotations

import os
import threading
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gradelake.schema import SCORED_SCHEMA
from gradelake.sources.paths import OwnedFolder, SharedPath
from gradelake.sources.scratch import rows_per_file, scratch_root
from gradelake.sources.sqlite_table import read_sqlite_table, replace_sqlite_table
from gradelake.sources.stored_rows import StoredRows, stored

# Set the staging database URL in the environment to keep credentials off the command line.
URL_ENV_VAR = "GRADELAKE_STAGING_URL"
SQLITE_PREFIX = "sqlite:"
MAX_CONNECTIONS = 8


class StagingTable:
    """A session catalog table whose data and schema are overwritten by each batch.

    Each batch is written to a new scratch directory, which becomes the table location. Directories
    written by this instance are deleted once they are superseded and no load is reading them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._current: OwnedFolder | None = None
        self._in_use: set[OwnedFolder] = set()
        self._lock = threading.Lock()

    @classmethod
    def serving(cls, root: SharedPath) -> StagingTable:
        """Return the table for ``root``, named by path hash so deployments can share a catalog."""
        return cls(
            root.spark, f"gradelake_staging_{zlib.crc32(str(root).encode()):08x}"
        )

    @contextmanager
    def holding(
        self, df: DataFrame, row_count: int | None = None
    ) -> Iterator[StoredRows]:
        """Overwrite the table with ``df`` and yield a snapshot isolated from later overwrites."""
        batch_dir = OwnedFolder(scratch_root(self.spark), "staging")
        writer = df.write.option(
            "maxRecordsPerFile", rows_per_file(self.spark, row_count)
        )
        try:
            with self._lock:
                writer.saveAsTable(
                    self.name, "parquet", "overwrite", path=str(batch_dir.path)
                )
                previous_dir, self._current = self._current, batch_dir
                self._in_use.add(batch_dir)
                if previous_dir and previous_dir not in self._in_use:
                    previous_dir.remove()
            yield StoredRows.at(batch_dir.path, df.schema.toDDL())
        finally:
            with self._lock:
                self._in_use.discard(batch_dir)
                if batch_dir is not self._current:
                    batch_dir.remove()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if it does not exist."""
        with self.holding(df):
            pass

    def read(self) -> DataFrame:
        """Read the currently staged batch."""
        return self.spark.table(self.name)


class DatabaseStaging:
    """A staging table of scored rows in an external SQL database, accessed over JDBC.

    Every executor must be able to connect, so embedded Derby only works in local mode.
    ``options``, such as credentials or column types, are passed to Spark's JDBC data source.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.table = table
        self.options = dict(options or {})

    @contextmanager
    def holding(
        self, df: DataFrame, row_count: int | None = None
    ) -> Iterator[StoredRows]:
        """Overwrite the table with ``df``, read it back once and yield the materialized rows."""
        replace_database_table(df, self.url, self.table, self.options)
        with stored(self.read(), row_count) as batch:
            yield batch

    def read(self) -> DataFrame:
        """Read the currently staged batch in parallel, range-partitioned by ``math_score``."""
        properties = {"fetchsize": "10000", **self.options}
        return self.spark.read.jdbc(
            self.url,
            self.table,
            "math_score",
            0,
            100,
            MAX_CONNECTIONS,
            properties=properties,
        )


class SqliteStaging:
    """A staging table of scored rows in a SQLite file mounted on all executors."""

    def __init__(self, spark: SparkSession, db_path: str, table: str):
        self.spark = spark
        self.file = os.path.abspath(db_path)
        self.table = table

    @contextmanager
    def holding(
        self, df: DataFrame, row_count: int | None = None
    ) -> Iterator[StoredRows]:
        """Overwrite the table with ``df``, read it back once and yield the materialized rows."""
        replace_sqlite_table(df, self.file, self.table)
        with stored(self.read(), row_count) as batch:
            yield batch

    def read(self) -> DataFrame:
        """Read the currently staged batch."""
        return read_sqlite_table(self.spark, self.file, self.table, SCORED_SCHEMA)


Staging = StagingTable | DatabaseStaging | SqliteStaging


def staging_from_url(spark: SparkSession, url: str, table: str) -> Staging:
    """Return the staging backend for a JDBC URL or ``sqlite:/path/to/file``."""
    if url.startswith(SQLITE_PREFIX):
        return SqliteStaging(spark, url.removeprefix(SQLITE_PREFIX), table)
    return DatabaseStaging(spark, url, table)


def replace_database_table(
    df: DataFrame,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    connections: int = MAX_CONNECTIONS,
) -> None:
    """Overwrite an external database table over JDBC, with at most ``connections`` writers.

    ``options``, such as credentials or column types, are passed to Spark's JDBC writer.
    """
    properties = {
        "numPartitions": str(connections),
        "batchsize": "10000",
        **(options or {}),
    }
    df.write.jdbc(url, table, mode="overwrite", properties=properties)
