"""Test the CSV-to-gold medallion pipeline on small synthetic files."""

from __future__ import annotations

from dataclasses import replace
from operator import attrgetter

import pytest
from pyspark.sql import functions as F

from gradelake.lake import Lake
from gradelake.ml.store import ModelStore
from gradelake.plans.medallion import bronze_to_silver, run_medallion
from gradelake.queries import end_to_end
from gradelake.schema import DEMOGRAPHICS, FACTS, LINEAGE_COLUMNS
from gradelake.sources.csv_files import Delivery
from gradelake.sources.scratch import scratch_root
from gradelake.sources.staging import DatabaseStaging
from gradelake.sources.warehouse import Snapshot
from tests import support
from tests.support import SAMPLE_CSV_LINE, batch_uuid, staged, collect_sorted_rows


def delivery(spark, path, lines, day=1):
    return replace(
        support.delivery(spark, path, lines, day), batch_id=batch_uuid(path.stem)
    )


def facts(lake, *columns):
    return collect_sorted_rows(lake.warehouse.snapshot().read(FACTS), *columns)


def test_reports_every_delivery_and_isolates_failures(spark, lake, model, tmp_path):
    lines_by_name = {
        "first": ["earlier,b,c,standard,e,80,80,80"],
        "unreadable": ["a,b,c,d,e,absent,1,1"],
        "last_good": [
            SAMPLE_CSV_LINE,
            "male,group B,college,free,none,30,80,80",
            "a,b,c,d,e,NA,1,1",
        ],
        "empty": ["a,b,c,d,e,1,1"],
        "refused": [SAMPLE_CSV_LINE, "NA,b,c,standard,e,1,1,1"],
    }
    deliveries = [
        delivery(spark, tmp_path / f"{name}.csv", lines, day)
        for day, (name, lines) in enumerate(lines_by_name.items(), start=1)
    ]
    scratch_before = set(scratch_root(spark).names())
    reports = run_medallion(lake, deliveries[::-1])
    [new_scratch_dir] = set(scratch_root(spark).names()) - scratch_before
    assert new_scratch_dir.startswith("staging-")
    get_summary = attrgetter("outcome", "rows_ingested", "rows_dropped", "silver_rows")
    assert [get_summary(run) for run in reports] == [
        ("loaded", 1, 0, 1),
        ("unreadable", 0, 0, 0),
        ("loaded", 3, 1, 2),
        ("empty", 1, 1, 0),
        ("load_failed", 2, 0, 2),
    ]
    assert reports[2].predicted_at_risk == 1
    assert reports[4].reason == "null_category in gender: 1 rows"

    expected_lineage = (
        batch_uuid("last_good"),
        deliveries[2].received_at,
        "last_good.csv",
        model.version,
    )
    assert facts(lake, *LINEAGE_COLUMNS) == [expected_lineage] * 2
    assert lake.warehouse.snapshot().read(DEMOGRAPHICS).count() == 3
    assert lake.silver.read().count() == 5
    assert all(lake.archive.holds(csv_delivery) for csv_delivery in deliveries)


def test_padded_text_is_scored_raw_and_trimmed_on_load(spark, lake, tmp_path):
    lines = [
        f"male,group B,college,{lunch},none,30,80,80"
        for lunch in ("free", "free ", "other")
    ]
    run_medallion(lake, [delivery(spark, tmp_path / "a.csv", lines)])
    scored_df = lake.models.load().score(lake.silver.read())
    probability_by_lunch = dict(
        collect_sorted_rows(scored_df, "lunch_type", "risk_probability")
    )
    assert (
        probability_by_lunch["free "]
        == probability_by_lunch["other"]
        != probability_by_lunch["free"]
    )
    assert facts(lake, "intervention_id") == [(1,), (1,), (2,)]


@pytest.mark.parametrize("given_again", [True, False])
def test_interrupted_job_resumes_from_persisted_state(
    spark, lake, tmp_path, given_again
):
    deliveries = [
        delivery(spark, tmp_path / f"{day}.csv", [SAMPLE_CSV_LINE] * day, day)
        for day in (1, 2)
    ]

    def exit_on_second_batch(run):
        if run.batch_id == batch_uuid("2"):
            raise SystemExit

    with pytest.raises(SystemExit):
        run_medallion(lake, deliveries, before_load=exit_on_second_batch)
    assert facts(lake, "batch_id") == [(batch_uuid("1"),)]

    reopened_lake = Lake(spark, str(lake.root))
    assert (
        run_medallion(reopened_lake, deliveries if given_again else [])[-1].outcome
        == "loaded"
    )
    expected_lineage = (batch_uuid("2"), deliveries[1].received_at)
    assert facts(reopened_lake, "batch_id", "load_date") == [expected_lineage] * 2
    assert reopened_lake.warehouse.versions() == [0, 1, 2]
    assert (
        reopened_lake.archive.read().count(),
        reopened_lake.silver.read().count(),
    ) == (5, 3)


def test_load_fails_when_silver_partition_was_modified(spark, lake, tmp_path):
    csv_delivery = delivery(spark, tmp_path / "a.csv", [SAMPLE_CSV_LINE] * 3)
    bronze_to_silver(lake, [csv_delivery])
    partition_columns = {
        "dt": F.lit(csv_delivery.run_date),
        "batch_id": F.lit(csv_delivery.batch_id),
    }
    lake.silver.write(staged(spark, {}).withColumns(partition_columns))
    assert [run.outcome for run in run_medallion(lake)] == ["load_failed"]


def test_missing_file_model_or_warehouse_raises(spark, lake, folder, tmp_path):
    existing_delivery = delivery(spark, tmp_path / "a.csv", [SAMPLE_CSV_LINE])
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        run_medallion(
            lake, [existing_delivery, Delivery.received_now(folder / "absent.csv")]
        )
    lake.models = ModelStore(folder / "no models")
    with pytest.raises(FileNotFoundError, match="train one first"):
        run_medallion(lake, [existing_delivery])
    with pytest.raises(FileNotFoundError, match="No warehouse"):
        run_medallion(Lake(spark, tmp_path / "bare"), [existing_delivery])
    assert not list(tmp_path.rglob("*.parquet"))


def test_failed_load_preserves_gold_but_overwrites_database_staging(
    spark, lake, tmp_path
):
    lake.staging = DatabaseStaging(
        spark, "jdbc:derby:memory:runs;create=true", "staged"
    )
    valid_delivery = delivery(
        spark, tmp_path / "a.csv", [" Male ,b,c,d,e,49.9,1,1"] * 2
    )
    invalid_delivery = delivery(
        spark, tmp_path / "b.csv", ["NA,b,c,d,e,-5,1,1", "x,b,c,d,e,500,1,1"], day=2
    )
    staging_states = []

    def record_staging_state(run):
        staging_states.append(
            (
                run.outcome,
                collect_sorted_rows(lake.staging.read(), "gender", "math_score"),
            )
        )

    run_medallion(
        lake, [valid_delivery, invalid_delivery], after_run=record_staging_state
    )
    assert staging_states == [
        ("loaded", [(" Male ", 49.9)] * 2),
        ("load_failed", [("x", 500), (None, -5)]),
    ]
    assert facts(lake, "math_score", "batch_id") == [(49, valid_delivery.batch_id)] * 2


def test_fact_table_is_not_reread_after_failed_load(spark, lake, tmp_path, monkeypatch):
    null_gender_line = "NA,b,c,d,e,-5.5,1,1"
    file_contents = [
        [null_gender_line],
        [SAMPLE_CSV_LINE] * 2,
        [null_gender_line] * 2,
        [],
        [SAMPLE_CSV_LINE],
    ]
    deliveries = [
        delivery(spark, tmp_path / f"{day}.csv", lines, day)
        for day, lines in enumerate(file_contents, start=1)
    ]
    original_read, versions_read = Snapshot.read, []

    def stub_lake_and_deliveries(_spark, _data_dir, staging):
        lake.staging = staging
        return lake, deliveries

    def spy_read(snapshot, table):
        if table is FACTS:
            versions_read.append(snapshot.manifest.version)
        return original_read(snapshot, table)

    monkeypatch.setattr(end_to_end, "_lake_and_deliveries", stub_lake_and_deliveries)
    monkeypatch.setattr(Snapshot, "read", spy_read)
    states = collect_sorted_rows(
        end_to_end.run_with_database_staging(spark, str(tmp_path))
    )
    assert [state[1:] for state in states] == [
        ("load_failed", 1, 1, 1, -5.5, 0, 0),
        ("loaded", 2, 1, 8, 160, 2, 160),
        ("load_failed", 2, 1, 1, -11, 2, 160),
        ("empty", 2, 1, 1, -11, 2, 160),
        ("loaded", 1, 1, 8, 80, 1, 80),
    ]
    assert versions_read == [0, 1, 2]
