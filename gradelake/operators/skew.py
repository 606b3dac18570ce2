"""Salted joins between large tables with skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A hot key accounts for at least this fraction of the rows, so there are at most 1,000 of them.
HOT_KEY_FRACTION = 0.001
MIN_HOT_ROWS = 10_000
SAMPLES_PER_HOT_KEY = 100

SALTS_PER_PARTITION = 8
MAX_SALTS = 4096


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the values of ``key`` that are frequent enough to overload a task.

    Frequencies are estimated by sampling, which affects only partitioning, never the join result.
    """
    row_count = rows.count()
    threshold = max(row_count * HOT_KEY_FRACTION, MIN_HOT_ROWS)
    if row_count < threshold:
        return []
    fraction = min(SAMPLES_PER_HOT_KEY / threshold, 1.0)
    key_counts = rows.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    return [
        row[key]
        for row in key_counts.filter(F.col("count") >= threshold * fraction).collect()
    ]


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``lookup``, salting hot keys to distribute them across tasks.

    ``key`` must be unique in ``lookup``. Rows with a hot or null key are salted by a hash of their
    ``spread_by`` column. Only the lookup rows for hot keys are replicated, once per salt value.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = min(num_partitions * SALTS_PER_PARTITION, MAX_SALTS)
    is_hot = F.col(key).isin(find_hot_keys(rows, key))
    salt = F.when(
        is_hot | F.isnull(key), F.pmod(F.hash(spread_by), F.lit(num_salts))
    ).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    salted_lookup = lookup.withColumn("_salt", F.explode(all_salts))
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [key, "_salt"], "left")
        .drop("_salt")
    )
