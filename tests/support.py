"""Helpers for building small synthetic datasets and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradelake.ml.forest import ForestSettings
from gradelake.schema import (
    CATEGORIES,
    MAX_LENGTH,
    RECORD_SCHEMA,
    SCORED_SCHEMA,
    SCORES,
)
from gradelake.sources.csv_files import Delivery
from gradelake.sources.dataset import TABLE_SCHEMAS, table_path
from gradelake.sources.literals import literal_frame
from gradelake.sources.paths import SharedPath

CSV_HEADER = "sex,group,schooling,lunch,course,maths,reading,writing"
SAMPLE_CSV_LINE = "female,group B,college,standard,none,80,80,80"
DEFAULT_STUDENT = {
    "gender": "female",
    "race_ethnicity": "group B",
    "parental_education": "college",
    "lunch_type": "standard",
    "test_preparation_course": "none",
    "math_score": 80,
    "reading_score": 80,
    "writing_score": 80,
    "predicted_risk": 0,
}
SMALL_FOREST_SETTINGS = ForestSettings(trees=20)

# DuckDB expressions for the gold-layer validity check and the normalised fact table columns.
VALID_ROW_PREDICATE = " AND ".join(
    [
        f"coalesce(length(trim({name}, ' ')) <= {MAX_LENGTH[name]}, false)"
        for name in CATEGORIES
    ]
    + [
        f"coalesce(trunc({name}), 0) BETWEEN -2147483648 AND 2147483647"
        for name in SCORES
    ]
)
FACT_COLUMNS_SQL = ", ".join(
    [f"lower(trim({name}, ' ')) AS {name}" for name in CATEGORIES]
    + [f"trunc({name}) AS {name}" for name in SCORES]
)


def make_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame, filling omitted fields from ``DEFAULT_STUDENT`` or else with null."""
    columns = StructType.fromDDL(schema).names
    values = [
        [{**DEFAULT_STUDENT, **row}.get(name) for name in columns] for row in rows
    ]
    return literal_frame(spark, values, schema)


def staged(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a scored batch from the given rows."""
    return make_df(spark, SCORED_SCHEMA, rows)


def make_exam_history_df(spark: SparkSession, num_rows: int = 600) -> DataFrame:
    """Build an exam history in which most students on free lunch fail math, and few others do."""
    records = []
    for record_id in range(num_rows):
        free_lunch = record_id % 3 == 0
        flip_outcome = record_id % 11 == 0
        records.append(
            {
                "record_id": record_id,
                "gender": ["female", "male"][record_id % 2],
                "race_ethnicity": None if record_id % 7 == 0 else "group B",
                "lunch_type": "free" if free_lunch else "standard",
                "math_score": 30 if free_lunch != flip_outcome else 80,
            }
        )
    return make_df(spark, f"record_id bigint, {RECORD_SCHEMA}", records)


def batch_uuid(name: str) -> str:
    """Convert a short name to a valid batch ID, preserving sort order."""
    return str(uuid.UUID(bytes=name.encode().ljust(16, b"\0")))


def delivery(
    spark: SparkSession, path: Path, content: str | bytes | list[str], day: int = 1
) -> Delivery:
    """Write a CSV delivery with the file stem as batch ID; a list gets ``CSV_HEADER`` prepended."""
    if isinstance(content, list):
        content = "".join(f"{line}\n" for line in [CSV_HEADER, *content])
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return Delivery(
        SharedPath(spark, path), path.stem, datetime(2026, 6, day, 23, 30), path.name
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all tables to ``folder`` with the defaults of ``make_df``; omitted tables are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        rows = [{**DEFAULT_STUDENT, **row} for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def pairwise_auc(labels: Sequence, scores: Sequence) -> float | None:
    """Compute the AUC from its definition by comparing every positive with every negative."""
    labels, scores = np.asarray(labels, bool), np.asarray(scores, float)
    negatives = scores[~labels]
    if labels.all() or not labels.any():
        return None
    return float(
        np.mean(
            [np.mean(np.sign(score - negatives) + 1) / 2 for score in scores[labels]]
        )
    )


def at_risk(df: pd.DataFrame) -> pd.Series:
    """Evaluate the at-risk rule in pandas."""
    return (df.math_score < 50) | (df.reading_score < 50)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None:
            return 1, 0
        return 0, round(value, 6) if isinstance(value, float) else value

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
