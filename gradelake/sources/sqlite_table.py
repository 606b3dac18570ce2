"""Distributed reads and writes of SQLite tables from Spark tasks.

SQLite is serverless, and multiple processes can share one database file. The file must be mounted
at the same path on every node, on a file system with reliable locking.
"""

from __future__ import annotations

import math
import sqlite3
import sys
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import partial

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradelake.sources.scratch import rows_per_file

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMN_TYPES = {
    "string": "TEXT",
    "double": "REAL",
    "int": "INTEGER",
    "bigint": "INTEGER",
}
FETCH_ROWS = 10_000
LOCK_TIMEOUT_SECONDS = 3600


def replace_sqlite_table(rows: DataFrame, file: str, table: str) -> None:
    """Atomically overwrite the table with ``rows``, leaving it unchanged on failure.

    Tasks write to an intermediate table that is renamed on completion. SQLite stores NaN as null.
    """
    draft = f"draft_{uuid.uuid4().hex}"
    column_defs = ", ".join(
        f"{_quote_identifier(name)} {COLUMN_TYPES[dtype]}"
        for name, dtype in rows.dtypes
    )
    utf8_columns = {
        name: F.make_valid_utf8(name)
        for name, dtype in rows.dtypes
        if dtype == "string"
    }
    _execute(
        file,
        f"CREATE TABLE {draft} ({column_defs})",
        f"CREATE TABLE {draft}_parts (part UNIQUE)",
    )
    try:
        write_df = rows.withColumns(utf8_columns).mapInArrow(
            partial(_add_part, file, draft), "part int"
        )
        write_df.write.format("noop").mode("append").save()
        name = _quote_identifier(table)
        _execute(
            file,
            f"DROP TABLE IF EXISTS {name}",
            f"ALTER TABLE {draft} RENAME TO {name}",
        )
    finally:
        _execute(file, f"DROP TABLE IF EXISTS {draft}", f"DROP TABLE {draft}_parts")


def read_sqlite_table(
    spark: SparkSession, file: str, table: str, schema: str
) -> DataFrame:
    """Read the columns in ``schema`` from the table in parallel, partitioned by rowid range."""
    with _connect(file) as database:
        row_count = _last_row_id(database, table)
    num_partitions = max(math.ceil(row_count / rows_per_file(spark, row_count)), 1)
    fetch = partial(
        _fetch_parts,
        file,
        table,
        to_arrow_schema(StructType.fromDDL(schema)),
        num_partitions,
    )
    return spark.range(num_partitions, numPartitions=num_partitions).mapInArrow(
        fetch, schema
    )


def _add_part(
    file: str, draft: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Insert one partition into the ``draft`` table. Idempotent across task retries.

    SQLite allows one writer at a time, so rows are buffered in a task-local temporary table and
    the write lock is held only for the final copy.
    """
    with _connect(file) as database:
        database.execute(f"CREATE TEMP TABLE gathered AS SELECT * FROM {draft} LIMIT 0")
        for batch in batches:
            placeholders = ", ".join("?" * batch.num_columns)
            rows = zip(*(column.to_pylist() for column in batch.columns))
            database.executemany(f"INSERT INTO gathered VALUES ({placeholders})", rows)
        database.commit()

        database.execute("BEGIN IMMEDIATE")
        partition_id = TaskContext.get().partitionId()
        if database.execute(
            f"INSERT OR IGNORE INTO {draft}_parts VALUES (?)", [partition_id]
        ).rowcount:
            database.execute(f"INSERT INTO {draft} SELECT * FROM gathered")
        database.commit()
    return iter(())


def _fetch_parts(
    file: str,
    table: str,
    schema: pa.Schema,
    parts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    columns = ", ".join(f"stored.{_quote_identifier(name)}" for name in schema.names)
    range_query = f"SELECT {columns} FROM {_quote_identifier(table)} AS stored WHERE rowid > ? AND rowid <= ?"
    with _connect(file) as database:
        max_rowid = _last_row_id(database, table)
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            cursor = database.execute(
                range_query,
                [max_rowid * index // parts, max_rowid * (index + 1) // parts],
            )
            while rows := cursor.fetchmany(FETCH_ROWS):
                yield pa.record_batch(list(zip(*rows)), schema=schema)


def _last_row_id(database: sqlite3.Connection, table: str) -> int:
    return (
        database.execute(
            f"SELECT max(rowid) FROM {_quote_identifier(table)}"
        ).fetchone()[0]
        or 0
    )


def _execute(file: str, *statements: str) -> None:
    """Execute the statements in a single transaction."""
    with _connect(file) as database:
        for statement in ("BEGIN IMMEDIATE", *statements):
            database.execute(statement)
        database.commit()


def _connect(file: str) -> closing[sqlite3.Connection]:
    return closing(sqlite3.connect(file, timeout=LOCK_TIMEOUT_SECONDS))


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
