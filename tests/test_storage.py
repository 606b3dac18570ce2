"""Tests for paths, scratch space, row numbering, the silver zone and staging tables."""

from __future__ import annotations

import sqlite3
from contextlib import closing
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gradelake.concurrency import run_concurrently
from gradelake.operators.ordering import with_row_index
from gradelake.session import session_settings
from gradelake.sources import sqlite_table
from gradelake.sources.literals import literal_frame
from gradelake.sources.scratch import scratch_root
from gradelake.sources.silver import SilverZone
from gradelake.sources.sqlite_table import read_sqlite_table, replace_sqlite_table
from gradelake.sources.staging import (
    StagingTable,
    replace_database_table,
    staging_from_url,
)
from gradelake.sources.stored_rows import StoredRows
from tests.support import staged, collect_sorted_rows

TEST_DATE = date(2026, 6, 1)


def test_exactly_one_concurrent_publish_succeeds(spark, folder, tmp_path):
    for name in map(str, range(10)):
        path = folder / f"{name}/x"
        succeeded = run_concurrently(
            spark, [partial(path.publish_text, str(n)) for n in range(8)]
        )
        assert succeeded.count(True) == 1
        assert path.read_text() == str(succeeded.index(True))
    assert not list(tmp_path.rglob("_temporary*"))


def test_temporary_folder_cleanup_preserves_sibling_files(folder, tmp_path):
    (tmp_path / "precious").write_text("")
    with pytest.raises(KeyError), folder.temporary_folder() as temp_dir:
        (temp_dir / "file").write_text("")
        raise KeyError
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_scratch_root_contains_session_checkpoint_dir(spark):
    root = scratch_root(spark)
    assert Path(spark.sparkContext.getCheckpointDir()).is_relative_to(str(root))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    stored = StoredRows.write(
        spark.range(0, 5000, numPartitions=7).selectExpr("id % 3 AS x")
    )
    numbered = collect_sorted_rows(stored.numbered("n", 10))
    assert [row_number for row_number, _ in numbered] == list(range(10, 5010))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert collect_sorted_rows(stored.numbered("n", 10)) == numbered


def test_filtered_rows_are_numbered_by_file_position(spark):
    stored = StoredRows.write(spark.range(0, 100, numPartitions=2))
    filtered = stored.transform(lambda df: df.filter("id IN (10, 11, 14, 70)"))
    assert collect_sorted_rows(filtered.numbered("n")) == [
        (11, 10),
        (12, 11),
        (15, 14),
        (71, 70),
    ]
    assert collect_sorted_rows(StoredRows(filtered.rows).numbered("n")) == [
        (1, 10),
        (2, 11),
        (5, 14),
        (6, 70),
    ]


def test_row_index_follows_sort_order_for_skewed_keys(spark):
    keys = [
        -(2**63),
        -5,
        *range(300),
        *(2**62 + offset for offset in range(50)),
        2**63 - 1,
    ]
    df = literal_frame(
        spark, [(key % 2, key) for key in reversed(keys)], "side int, key bigint"
    )
    expected = [
        (side, key, position)
        for side in (0, 1)
        for position, key in enumerate(key for key in keys if key % 2 == side)
    ]
    assert (
        collect_sorted_rows(with_row_index(df, ["side"], "key", "position")) == expected
    )


def test_overwriting_silver_run_preserves_other_runs_on_same_date(spark, folder):
    silver = SilverZone(folder / "silver")
    assert silver.read().count() == 0
    for batch_id, score in [("007", 1), ("7", 2), ("007", 3)]:
        partition_columns = {"dt": F.lit(TEST_DATE), "batch_id": F.lit(batch_id)}
        silver.write(
            staged(spark, {"math_score": score}).withColumns(partition_columns)
        )
    assert collect_sorted_rows(silver.read(), "batch_id", "math_score") == [
        ("007", 3),
        ("7", 2),
    ]
    assert collect_sorted_rows(silver.read_run(TEST_DATE, "7"), "dt", "math_score") == [
        (TEST_DATE, 2)
    ]
    assert silver.read_run(date(2026, 6, 2), "7").count() == 0


def test_staging_replace_overwrites_schema_and_preserves_in_use_batch(spark):
    staging = StagingTable(spark, "staging_under_test")
    second_batch = staged(spark, {"gender": ""}, {"gender": None})
    with staging.holding(spark.range(3)) as first_batch:
        staging.replace(second_batch)
        assert collect_sorted_rows(
            spark.table("staging_under_test")
        ) == collect_sorted_rows(second_batch)
        assert first_batch.rows.count() == 3


def test_only_current_staging_batch_remains_on_disk(spark):
    existing_names = set(scratch_root(spark).names())
    staging = StagingTable(spark, "staging_under_test")
    staging.replace(spark.range(1))
    with staging.holding(spark.range(2)):
        staging.replace(spark.range(3))
    assert len(set(scratch_root(spark).names()) - existing_names) == 1
    assert staging.read().count() == 3


def test_jdbc_staging_replaces_existing_table(spark):
    url = "jdbc:derby:memory:staging;create=true"
    rows = [{"gender": " Male\t", "math_score": 49.9}, {"gender": ""}, {"gender": None}]
    batch = staged(spark, *rows)
    replace_database_table(spark.range(3), url, "staged")
    replace_database_table(batch, url, "staged", connections=2)
    assert collect_sorted_rows(spark.read.jdbc(url, "staged")) == collect_sorted_rows(
        batch
    )


def test_sqlite_staging_preserves_duplicates_raw_strings_nulls_and_floats(
    spark, tmp_path
):
    staging = staging_from_url(
        spark, f"sqlite:{tmp_path}/staging.db", 'the "staged" rows'
    )
    # Synthetic strings that a database might trim, truncate or coerce to numbers.
    values = [" Male\t", " Male\t", "", None, "007", "a\0b", "é😀" * 40_000]
    rows = [{"gender": value, "math_score": 0.1 + 0.2} for value in values]
    edge_case_row = {
        "math_score": -1e300,
        "writing_score": None,
        "predicted_risk": None,
    }
    for batch in (staged(spark, *rows), staged(spark, edge_case_row), staged(spark)):
        with staging.holding(batch) as staged_batch:
            assert (
                collect_sorted_rows(staged_batch.rows)
                == collect_sorted_rows(staging.read())
                == collect_sorted_rows(batch)
            )


def test_parallel_sqlite_writes_are_idempotent_on_task_retry(
    spark, tmp_path, monkeypatch
):
    db_path = str(tmp_path / "staging.db")
    original_add_part = sqlite_table._add_part

    def fail_on_first_attempt(*args):
        result = original_add_part(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost after writing")
        return result

    monkeypatch.setattr(sqlite_table, "_add_part", fail_on_first_attempt)
    monkeypatch.setattr(sqlite_table, "rows_per_file", lambda spark, row_count: 150)
    replace_sqlite_table(spark.range(1000, numPartitions=8), db_path, "numbers")
    numbers_df = read_sqlite_table(spark, db_path, "numbers", "id bigint")
    assert numbers_df.select(F.spark_partition_id()).distinct().count() == 7
    assert collect_sorted_rows(numbers_df) == [(n,) for n in range(1000)]


def test_failed_write_leaves_sqlite_table_unchanged(spark, tmp_path):
    db_path = str(tmp_path / "staging.db")
    replace_sqlite_table(spark.range(1), db_path, "numbers")
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('unreadable')) AS id"
    )
    with pytest.raises(Exception, match="unreadable"):
        replace_sqlite_table(failing_df, db_path, "numbers")
    with closing(sqlite3.connect(db_path)) as connection:
        assert connection.execute("SELECT name FROM sqlite_master").fetchall() == [
            ("numbers",)
        ]
        assert connection.execute("SELECT * FROM numbers").fetchall() == [(0,)]
