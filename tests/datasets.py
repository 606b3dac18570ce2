"""Edge-case variants of the sample tables. All data quality issues added here are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gradelake.schema import CATEGORIES, DIMENSIONS
from gradelake.sources.dataset import TABLE_SCHEMAS

NON_NULL_COLUMNS = {
    "deliveries": {"batch_id", "received_at", "source_file"},
    "bronze_lines": {"line_id", "batch_id", "line_text"},
    "exam_results": {"record_id", "batch_id"},
    "silver_scores": {"batch_id"},
    "staging_scores": set(),
    "dim_demographics": {"demographic_id", *CATEGORIES},
    "dim_interventions": {"intervention_id", *CATEGORIES},
    "fact_scores": {"student_id", "batch_id", "load_date"},
    "at_risk_log": {"log_id"},
    "legacy_demographics": {"demographic_id", *CATEGORIES},
    "legacy_facts": {"student_id"},
    "model_files": {"model_id"},
}
KEYLESS_TABLES = ("silver_scores", "staging_scores")
SPARSE_ID_COLUMNS = {
    "bronze_lines": "line_id",
    "exam_results": "record_id",
    "at_risk_log": "log_id",
}
NUM_PART_FILES = 3


def write_empty_dataset(source: Path, target: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for name in TABLE_SCHEMAS:
        schema = pq.read_schema(source / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target / f"{name}.parquet")
    return str(target)


def write_dirty_dataset(source: Path, target: Path) -> str:
    """Write shuffled part files with nulls, ID gaps, and duplicate rows and dimension members."""
    for name in TABLE_SCHEMAS:
        rng = random.Random(name)
        table = pq.read_table(source / f"{name}.parquet")
        rows = _perturb_rows(name, table.to_pylist(), rng)
        rng.shuffle(rows)
        table_dir = target / f"{name}.parquet"
        table_dir.mkdir()
        for part_index in range(NUM_PART_FILES):
            part = pa.Table.from_pylist(rows[part_index::NUM_PART_FILES], table.schema)
            pq.write_table(part, table_dir / f"{part_index}.parquet")
    return str(target)


def _perturb_rows(table_name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    for row_index, row in enumerate(rows):
        for column in sorted(row.keys() - NON_NULL_COLUMNS[table_name]):
            # Keep null categories rare so that some batches can still be loaded.
            if rng.random() < (0.002 if column in CATEGORIES else 0.05):
                row[column] = None
        if key_column := SPARSE_ID_COLUMNS.get(table_name):
            row[key_column] = (row_index - 300) ** 5
    if table_name in KEYLESS_TABLES:
        rows += rng.sample(rows, 50) + [rows[0]] * 100
    for dimension in DIMENSIONS:
        if table_name == dimension.name:
            key_column = dimension.primary_key
            text_column = dimension.natural_key[-1]
            for row in rows[::3]:
                rows.append(
                    {
                        **row,
                        key_column: row[key_column] + 10_000,
                        text_column: f" {row[text_column].upper()}",
                    }
                )
    return rows
