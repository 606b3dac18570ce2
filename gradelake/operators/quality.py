"""Data quality checks. Parquet enforces no constraints, so each is checked by a pass/fail query."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions import constraints
from gradelake.functions.columns import struct_array
from gradelake.functions.measures import sum_or_zero
from gradelake.functions.risk import is_flagged
from gradelake.functions.text import normalise_columns
from gradelake.schema import CATEGORIES, DATA_COLUMNS, SCORES, Table

LOWEST_SCORE, HIGHEST_SCORE = 0, 100

# A model that flags almost no students, or most of them, is assumed to be broken.
LOWEST_FLAG_RATE, HIGHEST_FLAG_RATE = 0.01, 0.60


def validate_batches(rows: DataFrame) -> DataFrame:
    """Count each batch's ``staged_rows`` and the ``unloadable_rows`` that would fail its load."""
    return rows.groupBy("batch_id").agg(
        F.count("*").alias("staged_rows"),
        F.count_if(constraints.violates_constraints()).alias("unloadable_rows"),
    )


def check_not_null(records: DataFrame) -> DataFrame:
    """Count nulls per batch and data column, and those left after cleaning, which fail the load."""
    has_all_scores = ~constraints.has_missing_score()
    measures = {
        name: {
            "null_rows": F.count_if(F.isnull(name)),
            "violations": F.count_if(F.isnull(name) & has_all_scores),
        }
        for name in DATA_COLUMNS
    }
    return _aggregate_by_batch_and_column(records, measures).withColumn(
        "passed", F.col("violations") == 0
    )


def check_column_types(rows: DataFrame) -> DataFrame:
    """Count values that do not fit the warehouse column type, per batch and column."""
    violation_counts = {
        "batch_id": F.when(
            constraints.is_malformed_uuid("batch_id"), F.count("*")
        ).otherwise(0),
        **{name: F.count_if(constraints.is_too_long(name)) for name in CATEGORIES},
        **{name: F.count_if(constraints.overflows_int(name)) for name in SCORES},
    }
    measures = {name: {"violations": count} for name, count in violation_counts.items()}
    return _aggregate_by_batch_and_column(rows, measures).withColumn(
        "passed", F.col("violations") == 0
    )


def check_score_range(records: DataFrame) -> DataFrame:
    """Report nulls, values outside 0 to 100, and the min and max per batch and score column."""
    measures = {
        name: {
            "row_count": F.count("*"),
            "null_rows": F.count_if(F.isnull(name)),
            "below_rows": F.count_if(F.col(name) < LOWEST_SCORE),
            "above_rows": F.count_if(F.col(name) > HIGHEST_SCORE),
            "lowest": F.min(name),
            "highest": F.max(name),
        }
        for name in SCORES
    }
    invalid_count = F.col("null_rows") + F.col("below_rows") + F.col("above_rows")
    return _aggregate_by_batch_and_column(records, measures).withColumn(
        "passed", invalid_count == 0
    )


def check_predictions(scored: DataFrame) -> DataFrame:
    """Check that each batch has a 0/1 prediction on every row and a plausible flag rate."""
    flag = F.col("predicted_risk")
    rate = F.col("flagged_rate")
    all_valid = (F.col("missing_flags") == 0) & (F.col("invalid_flags") == 0)
    return (
        scored.groupBy("batch_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(flag.isNull()).alias("missing_flags"),
            F.count_if(~flag.isin(0, 1)).alias("invalid_flags"),
            F.count_if(is_flagged()).alias("flagged"),
        )
        .withColumn("flagged_rate", F.col("flagged") / F.col("row_count"))
        .withColumn(
            "passed", all_valid & (rate > LOWEST_FLAG_RATE) & (rate < HIGHEST_FLAG_RATE)
        )
    )


def check_primary_key(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row reporting whether the table's surrogate key is unique."""
    return _check_key(rows, table, "primary", [F.col(table.primary_key)])


def check_natural_key(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row reporting whether the dimension's normalized natural key is unique."""
    return _check_key(rows, table, "natural", normalise_columns(table.natural_key))


def check_unique(rows: DataFrame, table: Table) -> DataFrame:
    """Check the uniqueness of each key the table declares, returning one row per key."""
    pk_check = check_primary_key(rows, table)
    return (
        pk_check.unionByName(check_natural_key(rows, table))
        if table.natural_key
        else pk_check
    )


def check_foreign_key(
    facts: DataFrame, table: Table, members: DataFrame, dimension: Table
) -> DataFrame:
    """Return one row reporting whether every non-null foreign key exists in the dimension."""
    key = dimension.primary_key
    dimension_keys = members.select(key, F.lit(True).alias("known")).distinct()
    is_orphan = F.isnotnull(key) & F.isnull("known")
    return (
        facts.groupBy(key)
        .count()
        .join(dimension_keys, key, "left")
        .select(
            F.lit(table.name).alias("table_name"),
            F.lit(key).alias("column_name"),
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(F.when(F.isnull(key), F.col("count"))).alias("null_ids"),
            sum_or_zero(F.when(is_orphan, F.col("count"))).alias("violations"),
            F.count_if(is_orphan).alias("missing_members"),
        )
        .withColumn("passed", F.col("violations") == 0)
    )


def _check_key(
    rows: DataFrame, table: Table, kind: str, key_cols: Sequence[Column]
) -> DataFrame:
    return (
        rows.groupBy(*key_cols)
        .count()
        .select(
            F.lit(table.name).alias("table_name"),
            F.lit(kind).alias("key_kind"),
            sum_or_zero("count").alias("row_count"),
            F.count_if(F.col("count") > 1).alias("duplicate_keys"),
            sum_or_zero(F.col("count") - 1).alias("surplus_rows"),
        )
        .withColumn("passed", F.col("duplicate_keys") == 0)
    )


def _aggregate_by_batch_and_column(
    rows: DataFrame, measures: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate all columns in a single pass, then unpivot to one row per batch and column."""
    column_stats = struct_array(
        {"column_name": F.lit(name), **aggregates}
        for name, aggregates in measures.items()
    )
    batch_stats = rows.groupBy("batch_id").agg(column_stats.alias("columns"))
    return batch_stats.select("batch_id", F.inline("columns"))
