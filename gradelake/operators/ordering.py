"""Order-dependent operations that stay parallel regardless of group size.

Rows are range-partitioned on the ordering column into buckets of roughly equal size. Each range is
processed independently, and only one summary row per range is combined sequentially.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelake.sources.scratch import materialize

# Target one range per core, subject to these size limits.
MIN_RANGE_ROWS = 20_000
MAX_RANGE_ROWS = 4_000_000
MAX_RANGES = 100_000
VALUES_PER_RANGE = 100


def range_bounds(rows: DataFrame, column: str) -> list[float]:
    """Return boundaries that split a numeric column into ranges with similar row counts.

    As in Spark's own sort, the boundaries come from a sample of bounded size. Sampling affects
    only the partitioning, never the query result.
    """
    row_count = rows.count()
    num_ranges = min(
        rows.sparkSession.sparkContext.defaultParallelism, row_count // MIN_RANGE_ROWS
    )
    num_ranges = min(max(num_ranges, math.ceil(row_count / MAX_RANGE_ROWS)), MAX_RANGES)
    if num_ranges < 2:
        return []
    fraction = min(num_ranges * VALUES_PER_RANGE / row_count, 1.0)
    sampled = rows.select(F.col(column).cast("double")).sample(fraction, seed=0)
    values = sampled.toArrow().column(0).to_numpy()
    buckets = np.array_split(np.sort(values[np.isfinite(values)]), num_ranges)
    return sorted({float(bucket[0]) for bucket in buckets[1:] if bucket.size})


def with_range_bucket(
    rows: DataFrame, column: str, bounds: Sequence[float]
) -> DataFrame:
    """Add ``_range``, a zero-based bucket index that is non-decreasing in ``column``."""
    if not bounds:
        return rows.withColumn("_range", F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf],
        inputCol=column,
        outputCol="_range",
        handleInvalid="keep",
    )
    return bucketizer.transform(rows).withColumn("_range", F.col("_range").cast("int"))


def exclusive_running_sum(
    value_col: str, group_cols: Sequence[str], *order_cols: str
) -> Column:
    """Return a window sum over the group's preceding rows. Use only for groups of bounded size."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def with_row_index(
    rows: DataFrame, group_cols: Sequence[str], order_col: str, name: str
) -> DataFrame:
    """Add a zero-based row index within each group, ordered by ``order_col``.

    ``order_col`` must be numeric and unique. The group and order columns must not be null.
    """
    keys = [*group_cols, "_range"]
    bounds = range_bounds(rows, order_col)
    bucketed = with_range_bucket(rows, order_col, bounds)
    offsets = materialize(
        bucketed.groupBy(*keys)
        .count()
        .select(
            *keys, exclusive_running_sum("count", group_cols, "_range").alias("_offset")
        )
    )
    range_row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_col))
    return (
        bucketed.repartitionById(len(bounds) + 1, "_range")
        .withColumn("_within", range_row_number)
        .join(offsets, keys)
        .select(*rows.columns, (F.col("_offset") + F.col("_within") - 1).alias(name))
    )
