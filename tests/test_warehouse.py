"""Tests for star schema loads: dimensions, keys, lineage, constraints, isolation, concurrency."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial

import pytest

from gradelake.concurrency import run_concurrently
from gradelake.errors import (
    InvalidBatchIdError,
    ConstraintViolationError,
    WriteConflictError,
)
from gradelake.operators import members
from gradelake.operators.lineage import Lineage
from gradelake.operators.members import find_member
from gradelake.plans import catalog
from gradelake.plans.at_risk_job import log_at_risk_students
from gradelake.plans.backfill import append_missing_batches, replay_silver
from gradelake.plans.quarantine import load_with_quarantine
from gradelake.plans.star_load import (
    checked_batch,
    insert_members,
    load_star_schema,
    upsert_dimension,
    write_facts,
)
from gradelake.queries.common import facts_with_categories
from gradelake.schema import (
    AT_RISK_LOG,
    DEMOGRAPHICS,
    FACTS,
    GOLD_TABLES,
    INTERVENTIONS,
    LINEAGE_COLUMNS,
    MEASURES,
    RECORD_SCHEMA,
)
from gradelake.sources.dataset import TABLE_SCHEMAS
from gradelake.sources.paths import SharedPath
from gradelake.sources.warehouse import Warehouse
from tests.support import batch_uuid, make_df, staged, collect_sorted_rows

BASE_TIMESTAMP = datetime(2026, 7, 1, 6)


def stored(warehouse, table, *columns):
    return collect_sorted_rows(warehouse.snapshot().read(table), *columns)


def test_new_warehouse_has_empty_readable_gold_tables(warehouse, folder):
    for table in GOLD_TABLES:
        df = warehouse.snapshot().read(table)
        assert df.columns == table.columns and df.count() == 0
    with pytest.raises(FileExistsError):
        Warehouse.create(warehouse.root)
    with pytest.raises(FileNotFoundError):
        Warehouse(folder / "elsewhere").snapshot()


def test_identical_rows_get_distinct_student_ids_and_same_lineage(spark, warehouse):
    lineage = Lineage(str(uuid.uuid4()), BASE_TIMESTAMP, "test.csv", "test-version")
    result = load_star_schema(warehouse, staged(spark, *[{}] * 5), lineage)
    assert result.fact_rows == 5
    assert result.new_members == {"dim_demographics": 1, "dim_interventions": 1}
    assert stored(warehouse, FACTS, "student_id", *LINEAGE_COLUMNS) == [
        (student_id, lineage.batch_id, BASE_TIMESTAMP, "test.csv", "test-version")
        for student_id in range(1, 6)
    ]


def test_members_are_deduplicated_by_normalized_key_with_stable_ids(spark, warehouse):
    load_star_schema(warehouse, staged(spark, {"gender": "male "}, {"gender": " Male"}))
    second_batch = staged(
        spark, {"gender": "MALE  "}, {"gender": "male\t"}, {"gender": " "}
    )
    load_star_schema(warehouse, second_batch)
    member_rows = stored(warehouse, DEMOGRAPHICS, "demographic_id", "gender")
    assert member_rows == [(1, "Male"), (2, ""), (3, "male\t")]
    assert stored(warehouse, FACTS, "student_id") == [(1,), (2,), (3,)]
    assert stored(warehouse, FACTS, "demographic_id") == [(1,), (2,), (3,)]


def test_find_member_ignores_case_and_surrounding_spaces(spark, warehouse):
    load_star_schema(warehouse, staged(spark, {}, {"gender": "Male"}))
    load_star_schema(
        warehouse, staged(spark, {"gender": "male  ", "race_ethnicity": " group B"})
    )
    dimension_df = warehouse.snapshot().read(DEMOGRAPHICS)
    matched_df = find_member(dimension_df, gender=" MALE", race_ethnicity="group b")
    assert collect_sorted_rows(matched_df) == [(2, "Male", "group B", "college")]


def test_scores_are_truncated_toward_zero_and_limits_are_inclusive(spark, warehouse):
    rows = [
        {
            "math_score": 49.9,
            "reading_score": -0.9,
            "writing_score": None,
            "predicted_risk": None,
        },
        {
            "math_score": 2**31 - 0.5,
            "reading_score": -(2**31) - 0.5,
            "gender": f" {'x' * 50} ",
        },
    ]
    load_star_schema(warehouse, staged(spark, *rows))
    facts = stored(warehouse, FACTS, *MEASURES)
    assert facts == [(49, 0, None, None), (2**31 - 1, -(2**31), 80, 0)]


def test_empty_staging_clears_facts_and_preserves_dimensions(spark, warehouse):
    load_star_schema(warehouse, staged(spark, {}))
    load_star_schema(warehouse, staged(spark))
    assert stored(warehouse, FACTS) == [] and len(stored(warehouse, DEMOGRAPHICS)) == 1


@pytest.mark.parametrize(
    ("row", "lineage", "rule"),
    [
        ({"gender": None}, {}, "null_category in gender"),
        ({"lunch_type": "x" * 51}, {}, "text_too_long in lunch_type"),
        ({"math_score": 2.0**31}, {}, "score_overflow in math_score"),
        ({"math_score": float("nan")}, {}, "score_overflow in math_score"),
        ({}, {"model_version": "v" * 65}, "text_too_long in model_version"),
    ],
)
def test_rejected_load_reports_violation_and_leaves_warehouse_unchanged(
    spark, warehouse, tmp_path, row, lineage, rule
):
    with pytest.raises(ConstraintViolationError) as exc_info:
        load_star_schema(
            warehouse, staged(spark, {"gender": "new"}, row), Lineage(**lineage)
        )
    assert list(exc_info.value.violations) == [rule]
    assert warehouse.versions() == [0] and not list(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize("batch_id", ["resit-02", "", f"{batch_uuid('a')}\n", "0" * 32])
def test_non_uuid_batch_id_is_rejected_before_row_validation(
    spark, warehouse, batch_id
):
    with pytest.raises(InvalidBatchIdError, match="is no UUID"):
        load_star_schema(warehouse, staged(spark, {"gender": None}), Lineage(batch_id))
    assert warehouse.versions() == [0]


@pytest.mark.parametrize("few_members", [3, members.FEW_MEMBERS])
def test_surrogate_keys_follow_natural_key_order_across_partitions(
    spark, monkeypatch, few_members
):
    monkeypatch.setattr(members, "FEW_MEMBERS", few_members)
    genders = [f"{'Gg'[i % 2]}{i:02}" for i in range(40)]
    new_members_df = staged(
        spark, *({"gender": gender} for gender in reversed(genders))
    ).repartition(8)
    keyed_df = members.assign_surrogate_keys(new_members_df, DEMOGRAPHICS, highest_id=7)
    assert collect_sorted_rows(keyed_df, "demographic_id", "gender") == list(
        enumerate(genders, start=8)
    )


def test_key_constraints_are_enforced_on_insert(spark, warehouse):
    df = staged(spark, {}, {"gender": "FEMALE"})
    with checked_batch(df) as batch:
        write_orphan_facts = partial(
            write_facts, batch=batch, lineage=Lineage().columns(), keep_history=False
        )
        with pytest.raises(
            ConstraintViolationError, match="no_member in dim_demographics: 2 rows"
        ):
            warehouse.change("facts without their members", write_orphan_facts)
    with pytest.raises(ConstraintViolationError, match="duplicate_member"):
        warehouse.change(
            "a member twice", lambda txn: insert_members(txn, DEMOGRAPHICS, df)
        )


def test_load_is_atomic_with_snapshot_isolation(spark, warehouse):
    load_star_schema(warehouse, staged(spark, {"gender": "old"}))
    old_snapshot = warehouse.snapshot()

    def fail_before_publish(txn):
        assert collect_sorted_rows(facts_with_categories(txn), "gender") == [("new",)]
        assert stored(warehouse, DEMOGRAPHICS, "gender") == [("old",)]
        raise OSError("lost the cluster")

    with pytest.raises(OSError):
        load_star_schema(
            warehouse,
            staged(spark, {"gender": "new"}),
            before_publish=fail_before_publish,
        )
    assert warehouse.snapshot().manifest == old_snapshot.manifest

    load_star_schema(warehouse, staged(spark, {"gender": "new"}))
    assert collect_sorted_rows(
        facts_with_categories(warehouse.snapshot()), "gender"
    ) == [("new",)]
    assert collect_sorted_rows(facts_with_categories(old_snapshot), "gender") == [
        ("old",)
    ]


def test_concurrent_loads_do_not_duplicate_members_or_lose_rows(spark, warehouse):
    batches = [
        staged(spark, {"gender": "shared"}, {"gender": gender}) for gender in "abc"
    ]
    append_batch = partial(load_star_schema, warehouse, keep_history=True)
    run_concurrently(spark, [partial(append_batch, batch) for batch in batches])
    assert stored(warehouse, DEMOGRAPHICS, "gender") == [
        ("a",),
        ("b",),
        ("c",),
        ("shared",),
    ]
    assert stored(warehouse, FACTS, "student_id") == [
        (student_id,) for student_id in range(1, 7)
    ]
    assert all(
        check.passed for check in catalog.verify_keys(warehouse.snapshot()).collect()
    )


def test_concurrent_write_to_other_table_does_not_trigger_retry(spark, warehouse):
    load_star_schema(warehouse, staged(spark, {"math_score": 1}))
    logged_counts = []
    load_star_schema(
        warehouse,
        staged(spark, {}),
        before_publish=lambda _: logged_counts.append(log_at_risk_students(warehouse)),
    )
    assert logged_counts == [1] and len(stored(warehouse, AT_RISK_LOG)) == 1
    assert stored(warehouse, FACTS, "math_score") == [(80,)]


def test_write_conflict_is_raised_when_retries_are_exhausted(spark, warehouse):
    def add_entry(txn):
        entry = {"log_id": txn.highest_id(AT_RISK_LOG) + 1}
        txn.append(AT_RISK_LOG, make_df(spark, AT_RISK_LOG.schema, [entry]))

    def add_entry_with_conflict(txn):
        add_entry(txn)
        warehouse.change("winner", add_entry)

    with pytest.raises(WriteConflictError):
        warehouse.change("loser", add_entry_with_conflict)
    assert warehouse.snapshot().manifest.description == "winner"


def test_upsert_validates_only_target_dimension_and_is_idempotent(spark, warehouse):
    batch = staged(spark, {"gender": None})
    assert upsert_dimension(warehouse, INTERVENTIONS, batch) == 1
    assert upsert_dimension(warehouse, INTERVENTIONS, batch) == 0
    with pytest.raises(ConstraintViolationError):
        upsert_dimension(warehouse, DEMOGRAPHICS, batch)
    assert warehouse.versions() == [0, 1]


def test_view_refreshes_after_load(spark, warehouse):
    catalog.serve_views(warehouse)
    assert spark.table(catalog.EDUCATION_VIEW).count() == 0
    rows = [
        {},
        {"math_score": 70, "reading_score": 70, "writing_score": 71},
        {"math_score": None},
    ]
    load_star_schema(warehouse, staged(spark, *rows))
    assert collect_sorted_rows(
        spark.sql(f"SELECT * FROM {catalog.EDUCATION_VIEW}")
    ) == [("college", 3, 75.17)]


def test_view_refreshes_only_for_warehouse_instances_with_same_root(
    spark, warehouse, folder
):
    catalog.serve_views(warehouse)
    load_star_schema(Warehouse(warehouse.root), staged(spark, {}, {}))
    load_star_schema(Warehouse.create(folder / "other"), staged(spark, {}))
    assert collect_sorted_rows(spark.table(catalog.EDUCATION_VIEW)) == [
        ("college", 2, 80.0)
    ]
    assert spark.table("gold_fact_scores").count() == 2


def test_query_current_returns_latest_report_in_another_session(spark, warehouse):
    reader_session = spark.newSession()
    catalog.serve_views(Warehouse(SharedPath(reader_session, warehouse.root)))
    load_star_schema(warehouse, staged(spark, {}))
    assert collect_sorted_rows(catalog.query_current(reader_session)) == [
        ("college", 1, 80.0)
    ]


def test_at_risk_log_uses_actual_scores_and_appends_each_run_with_unique_ids(
    spark, warehouse
):
    rows = [
        {"math_score": 49},
        {"math_score": None, "reading_score": 40},
        {"math_score": 50, "writing_score": 10, "predicted_risk": 1},
    ]
    load_star_schema(warehouse, staged(spark, *rows))
    first_run = BASE_TIMESTAMP
    second_run = BASE_TIMESTAMP.replace(hour=23)
    assert [
        log_at_risk_students(warehouse, run_time)
        for run_time in (first_run, second_run)
    ] == [2, 2]
    log = stored(
        warehouse,
        AT_RISK_LOG,
        "log_id",
        "log_date",
        "math_score",
        "intervention_needed",
    )
    assert len({entry[0] for entry in log}) == 4
    assert [entry[1:] for entry in log] == [
        (run_time, score, "Math/Reading Support Required")
        for run_time in (first_run, second_run)
        for score in (49, None)
    ]


def test_quarantined_rows_are_stored_unchanged_and_add_no_members(
    spark, warehouse, folder
):
    rows = [
        {},
        {"gender": " x ", "math_score": 3e9},
        {"gender": None, "math_score": None},
    ]
    load_with_quarantine(
        warehouse, make_df(spark, RECORD_SCHEMA, rows), folder / "aside"
    )
    quarantine_df = spark.read.parquet(str(folder / "aside"))
    reasons = collect_sorted_rows(quarantine_df, "gender", "disposition", "column_name")
    assert reasons == [(" x ", "score_overflow", "math_score")]
    assert stored(warehouse, DEMOGRAPHICS, "gender") == [("female",)]
    assert stored(warehouse, FACTS, "predicted_risk") == [(None,)]


A, B, C = map(batch_uuid, "abc")


@pytest.fixture
def silver(spark):
    rows = [
        (A, "one"),
        (A, "ONE"),
        (B, "two"),
        (B, "one"),
        (C, "three"),
        (C, None),
        ("d", "four"),
    ]
    records = [{"batch_id": batch_id, "gender": gender} for batch_id, gender in rows]
    return make_df(spark, TABLE_SCHEMAS["silver_scores"], records)


def test_replay_matches_sequential_batch_loads(spark, warehouse, silver):
    deliveries = [
        {
            "batch_id": batch_uuid(name),
            "received_at": BASE_TIMESTAMP,
            "source_file": f"{name}.csv",
        }
        for name in "abc"
    ]
    report = replay_silver(
        warehouse, silver, make_df(spark, TABLE_SCHEMAS["deliveries"], deliveries)
    )
    assert collect_sorted_rows(report) == [
        (A, 1, "loaded", 2, 1, 1, 2),
        (B, 2, "loaded", 2, 1, 0, 2),
        (C, 3, "rolled_back", 2, 0, 0, 2),
    ]
    assert stored(warehouse, DEMOGRAPHICS, "gender") == [("ONE",), ("two",)]
    assert (
        stored(warehouse, FACTS, *LINEAGE_COLUMNS)
        == [(B, BASE_TIMESTAMP, "b.csv", None)] * 2
    )


def test_append_skips_loaded_batches_and_reports_rejected_batches(
    spark, warehouse, silver
):
    load_star_schema(warehouse, staged(spark, {}), Lineage(A))
    rejected_batches = [(C, 2, 1, False), ("d", 1, 0, False)]
    assert collect_sorted_rows(append_missing_batches(warehouse, silver)) == [
        (B, 2, 0, True),
        *rejected_batches,
    ]
    versions = warehouse.versions()
    assert (
        collect_sorted_rows(append_missing_batches(warehouse, silver))
        == rejected_batches
    )
    assert warehouse.versions() == versions
    assert stored(warehouse, FACTS, "student_id", "batch_id") == [
        (1, A),
        (2, B),
        (3, B),
    ]
