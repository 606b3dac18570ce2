"""Build small DataFrames from job parameters and metadata."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Metadata rows hold only a few ids and names, so this caps a broadcast at a few hundred megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from the given tuples.

    Unlike ``createDataFrame`` on a list, converting through Arrow produces a relation that has
    size statistics for the planner and needs no Python workers.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def lookup_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a lookup DataFrame, with a broadcast hint unless it exceeds ``MAX_BROADCAST_ROWS``."""
    df = literal_frame(spark, rows, schema)
    return F.broadcast(df) if len(rows) <= MAX_BROADCAST_ROWS else df
