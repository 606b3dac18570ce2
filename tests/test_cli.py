"""Tests for the CLI, using small synthetic files."""

from __future__ import annotations

import logging
import shutil
from urllib.parse import urlparse

import pytest

from gradelake import cli
from gradelake.lake import Lake
from gradelake.plans.continuous import INPUT_TABLES
from gradelake.queries import all_queries
from gradelake.schema import AT_RISK_LOG, FACTS
from gradelake.sources.dataset import table_path
from gradelake.sources.staging import URL_ENV_VAR, staging_from_url
from tests.support import (
    SAMPLE_CSV_LINE,
    batch_uuid,
    delivery,
    staged,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, monkeypatch):
    """Yield a function that runs a CLI command in the test session and returns its exit code."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    logger = logging.getLogger("gradelake")
    monkeypatch.setattr(logger, "handlers", [])
    yield lambda *args: cli.main([str(arg) for arg in args])
    for handler in logger.handlers:
        handler.close()


@pytest.fixture
def good(spark, tmp_path):
    lines = [SAMPLE_CSV_LINE] * 30 + ["male,group B,college,free,none,20,20,20"] * 10
    return delivery(spark, tmp_path / "good.csv", lines).path


@pytest.fixture
def bad(spark, tmp_path):
    return delivery(spark, tmp_path / "bad.csv", "too,few,columns\n").path


def test_end_to_end_from_init_to_report(spark, run, good, bad, tmp_path, capsys):
    root = tmp_path / "lake"
    assert run("init", root) == 0
    assert run("run", root, good) == 1
    assert run("train", root, bad) == 1
    assert run("train", root, good, "--trees", 5) == 0
    assert run("run", root, good) == 0
    assert run("run", root, bad) == 1
    for command in ("log-at-risk", "migrate", "verify", "replay", "sql"):
        assert run(command, root) == 0
    assert "|college|40|65.0|" in capsys.readouterr().out.replace(" ", "")
    assert Lake(spark, root).warehouse.snapshot().read(AT_RISK_LOG).count() == 10

    lineage_sql = (
        "SELECT outcome, test_rows FROM runs JOIN models USING (model_version)"
    )
    assert run("sql", root, lineage_sql) == 0
    assert "|loaded|8|" in capsys.readouterr().out.replace(" ", "")
    assert run("batch", root, "--output", tmp_path / "batch") == 0
    facts_df = spark.read.parquet(str(tmp_path / "batch"))
    assert collect_sorted_rows(facts_df, "source_file") == [("good.csv",)] * 40

    assert run("restore", root, facts_df.first().batch_id, tmp_path / "restored") == 0
    assert run("inspect", capsys.readouterr().out.strip()) == 0
    assert "records=40" in capsys.readouterr().out


def test_install_runs_full_setup_only_once(spark, run, good, tmp_path):
    root = tmp_path / "lake"
    jdbc_url = "jdbc:derby:memory:reports;create=true"
    assert run("install", root, delivery(spark, tmp_path / "no rows.csv", []).path) == 1
    assert [run("install", root, good) for _ in range(2)] == [0, 1]
    assert Lake(spark, root).warehouse.snapshot().read(FACTS).count() == 40
    assert run("sql", root, "--jdbc", jdbc_url, "education") == 0
    assert collect_sorted_rows(spark.read.jdbc(jdbc_url, "education")) == [
        ("college", 40, 65.0)
    ]


def test_inspect_reports_malformed_file_and_writes_log(
    run, good, bad, tmp_path, capsys
):
    assert run("inspect", good) == 0
    assert run("--log-file", tmp_path / "run.log", "inspect", good, bad) == 1
    assert "source_file=bad.csv, header_fields=3" in capsys.readouterr().out
    assert "Failed after" in (tmp_path / "run.log").read_text()


def test_spark_error_fails_command_and_is_logged(run, tmp_path, caplog):
    assert run("query", "class_balance", tmp_path / "no tables") == 1
    assert "exam_results.parquet" in caplog.text


def test_legacy_warehouse_fails_verification_until_migrated(run, data_dirs, tmp_path):
    root = tmp_path / "lake"
    dimension_path = table_path(data_dirs["sample"], "legacy_demographics")
    assert run("init", root, "--dim-demographics", dimension_path) == 0
    assert [run(command, root) for command in ("verify", "migrate", "verify")] == [
        1,
        0,
        0,
    ]


def test_migrate_no_merge_fails_until_duplicates_are_merged(
    run, data_dirs, tmp_path, caplog
):
    root = tmp_path / "lake"
    dimension_path = table_path(data_dirs["sample"], "legacy_demographics")
    assert run("init", root, "--dim-demographics", dimension_path) == 0
    assert run("migrate", root, "--no-merge") == 1
    assert "keys with several members" in caplog.text
    assert [run("merge", root), run("migrate", root, "--no-merge")] == [0, 0]


def test_loads_scored_batch_with_caller_supplied_lineage(spark, run, tmp_path, caplog):
    root = tmp_path / "lake"
    scored_path = tmp_path / "scored"
    batch_id = batch_uuid("j").upper()
    staged(spark, {}, {}).write.parquet(str(scored_path))
    assert run("init", root) == 0
    assert run("load", root, scored_path, "--batch-id", "resit-02") == 1
    assert "'resit-02' is no UUID" in caplog.text
    assert run("load", root, scored_path) == 0
    lineage_args = [
        "--batch-id",
        batch_id,
        "--source-file",
        "test.csv",
        "--model-version",
        "v1",
    ]
    assert run("load", root, scored_path, *lineage_args) == 0
    facts_df = Lake(spark, root).warehouse.snapshot().read(FACTS)
    lineage_rows = collect_sorted_rows(
        facts_df, "batch_id", "source_file", "model_version"
    )
    assert lineage_rows == [(batch_id, "test.csv", "v1")] * 2


def test_run_uses_staging_url_from_environment(
    spark, run, good, model_store, tmp_path, monkeypatch
):
    root = tmp_path / "lake"
    staging_url = "jdbc:derby:memory:environment;create=true"
    monkeypatch.setenv(URL_ENV_VAR, staging_url)
    shutil.copytree(urlparse(str(model_store.root)).path, root / "models")
    assert [
        run("init", root),
        run("run", root, good, "--staging-table", "arrivals"),
    ] == [0, 0]
    assert spark.read.jdbc(staging_url, "arrivals").count() == 40


def test_run_uses_sqlite_staging_url_from_option(
    spark, run, good, model_store, tmp_path
):
    root = tmp_path / "lake"
    staging_url = f"sqlite:{tmp_path}/staging.db"
    shutil.copytree(urlparse(str(model_store.root)).path, root / "models")
    assert [
        run("init", root),
        run("run", root, good, "--staging-url", staging_url),
    ] == [0, 0]
    assert staging_from_url(spark, staging_url, "staging_scores").read().count() == 40


@pytest.mark.parametrize(("job", "table"), INPUT_TABLES.items())
def test_stream_processes_each_file_once(
    spark, run, model_store, data_dirs, tmp_path, job, table
):
    root = tmp_path / "lake"
    data_dir = data_dirs["rough"]
    shutil.copytree(urlparse(str(model_store.root)).path, root / "models")
    assert (
        run(
            "init", root, "--dim-demographics", table_path(data_dir, "dim_demographics")
        )
        == 0
    )
    command = ["stream", root, job, table_path(data_dir, table)]
    for _ in range(2):
        assert run(*command, "--deliveries", table_path(data_dir, "deliveries")) == 0
    epoch_dirs = list((root / "streams" / job).rglob("epoch=*"))
    assert {epoch_dir.name for epoch_dir in epoch_dirs} == {"epoch=0"}
    assert all(spark.read.parquet(str(epoch_dir)).count() for epoch_dir in epoch_dirs)


def test_stream_reports_missing_deliveries_table(run, tmp_path, caplog):
    assert run("stream", tmp_path / "lake", "clean", tmp_path / "inbox") == 1
    assert "needs the table of deliveries" in caplog.text


def test_query_command_lists_and_runs_builtin_queries(run, data_dirs, capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert set(all_queries()) <= set(capsys.readouterr().out.split())
    assert run("query", "confusion_matrix", data_dirs["sample"]) == 0
    assert "row_count" in capsys.readouterr().out
