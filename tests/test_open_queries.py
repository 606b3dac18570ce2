"""Queries with generated ids or estimates: deterministic values match SQL, others stay in bounds."""

from __future__ import annotations

import math
import uuid

import numpy as np
import pytest

from gradelake.queries import (
    checks,
    dimensions,
    end_to_end,
    evaluation,
    loading,
    provenance,
    reporting,
    sql_definitions,
    streams,
)
from gradelake.schema import (
    CATEGORIES,
    DATA_COLUMNS,
    DEMOGRAPHICS,
    INTERVENTIONS,
    MEASURES,
)
from tests.support import (
    FACT_COLUMNS_SQL,
    VALID_ROW_PREDICATE,
    assert_same_rows,
    at_risk,
    database,
    pairwise_auc,
    collect_sorted_rows,
)


@pytest.fixture(params=["sample", "rough", "empty"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


@pytest.fixture
def sql(data_dir):
    connection = database(data_dir)
    return lambda statement: connection.sql(statement).fetchall()


def assert_sequential_ids(df) -> None:
    ids = collect_sorted_rows(df, "student_id")
    assert ids == [(i + 1,) for i in range(len(ids))]


def test_load_star_schema(spark, data_dir, sql):
    facts = loading.load_star_schema(spark, data_dir)
    expected = sql(f"""SELECT {FACT_COLUMNS_SQL}, predicted_risk FROM staging_scores
        QUALIFY bool_and({VALID_ROW_PREDICATE}) OVER ()""")
    assert_same_rows(collect_sorted_rows(facts, *CATEGORIES, *MEASURES), expected)
    assert_sequential_ids(facts)
    lineages = set(
        collect_sorted_rows(
            facts, "batch_id", "load_date", "source_file", "model_version"
        )
    )
    assert len(lineages) == bool(expected)
    for batch_id, load_date, *optional_fields in lineages:
        assert uuid.UUID(batch_id) and load_date and optional_fields == [None, None]


def test_stream_star_load(spark, data_dir, sql):
    facts = streams.stream_star_load(spark, data_dir)
    expected = sql(
        f"SELECT {FACT_COLUMNS_SQL}, predicted_risk FROM staging_scores WHERE {VALID_ROW_PREDICATE}"
    )
    assert_same_rows(collect_sorted_rows(facts, *CATEGORIES, *MEASURES), expected)
    assert_sequential_ids(facts)
    members = set(collect_sorted_rows(facts, *DEMOGRAPHICS.columns))
    ids = {member[0] for member in members}
    natural_keys = {member[1:] for member in members}
    assert len(members) == len(ids) == len(natural_keys)
    resolved_keys = {
        row[:2] for row in sql(sql_definitions()["resolve_dimension_keys"])
    }
    assert resolved_keys <= set(
        collect_sorted_rows(facts, "demographic_id", "intervention_id")
    )


def test_silver_to_gold(spark, data_dir, sql):
    facts = end_to_end.silver_to_gold(spark, data_dir)
    expected = sql(
        f"""SELECT {FACT_COLUMNS_SQL}, predicted_risk, batch_id, received_at, source_file, model_version
        FROM ({sql_definitions()["silver_read"]}) JOIN deliveries USING (batch_id)
        JOIN ({sql_definitions()["model_version_lineage"]}) USING (batch_id)
        QUALIFY bool_and({VALID_ROW_PREDICATE}) OVER ()"""
    )
    assert_same_rows(facts.drop("student_id").collect(), expected)
    assert_sequential_ids(facts)


def test_row_keys_and_lineage_stamp(spark, data_dir, sql):
    keyed_df = loading.row_keys(spark, data_dir)
    lineage_df = provenance.lineage_stamp(spark, data_dir)
    for df in (keyed_df, lineage_df):
        assert_same_rows(
            collect_sorted_rows(df, *CATEGORIES, *MEASURES), sql("FROM staging_scores")
        )
    assert_sequential_ids(keyed_df)
    assert (
        len(
            set(collect_sorted_rows(lineage_df, "batch_id", "load_date", "source_file"))
        )
        <= 1
    )


def test_read_published(spark, data_dir, sql):
    first_version, *later_versions = collect_sorted_rows(
        loading.read_published(spark, data_dir)
    )
    _, outcome, *state = min(sql(sql_definitions()["load_rollback"]))
    assert [first_version[3:4]] == sql("SELECT count(*) FROM fact_scores")
    assert [list(version[1:]) for version in later_versions] == (
        [state] if outcome == "loaded" else []
    )


@pytest.mark.parametrize(
    ("query", "dimension"),
    [
        (dimensions.upsert_demographics, DEMOGRAPHICS),
        (dimensions.upsert_interventions, INTERVENTIONS),
    ],
)
def test_dimension_upserts(spark, data_dir, sql, query, dimension):
    def normalize_key(key):
        return tuple(value.strip(" ").lower() for value in key)

    members = query(spark, data_dir)
    existing_members = sql(f"FROM {dimension.name}")
    assert_same_rows(
        collect_sorted_rows(
            members.filter("existing_id IS NOT NULL"), *dimension.columns
        ),
        existing_members,
    )
    staged_keys = sql(
        f"SELECT DISTINCT {', '.join(dimension.natural_key)} FROM staging_scores"
    )
    has_null_key = any(None in key for key in staged_keys)
    missing_keys = (
        set()
        if has_null_key
        else set(map(normalize_key, staged_keys))
        - {normalize_key(member[1:]) for member in existing_members}
    )
    new_members = collect_sorted_rows(
        members.filter("existing_id IS NULL"), *dimension.columns
    )
    assert sorted(normalize_key(member[1:]) for member in new_members) == sorted(
        missing_keys
    )
    assert len(
        {member[0] for member in new_members if member[0] > max(existing_members)[0]}
    ) == len(new_members)


def test_dimension_keys(spark, data_dir, sql):
    ids = [
        row[0]
        for row in collect_sorted_rows(dimensions.dimension_keys(spark, data_dir))
    ]
    [(max_id,)] = sql("SELECT coalesce(max(demographic_id), 0) FROM dim_demographics")
    rollback_sql = sql_definitions()["load_rollback"]
    [(count_after_load,)] = sql(
        f"SELECT demographic_members FROM ({rollback_sql}) WHERE attempt = 1"
    )
    inserted_count = count_after_load - len(sql("FROM dim_demographics"))
    assert ids == list(range(max_id + 1, max_id + 1 + inserted_count))


def test_at_risk_log_append(spark, data_dir, sql):
    log = collect_sorted_rows(reporting.at_risk_log_append(spark, data_dir))
    existing_entries = sql("FROM at_risk_log")
    assert len({entry[0] for entry in log}) == len(log)
    assert_same_rows(log[: len(existing_entries)], existing_entries)
    new_entries = log[len(existing_entries) :]
    students = sql(sql_definitions()["at_risk_filter"])
    expected = [
        (run_time, *student)
        for run_time in reporting.LOG_RUN_TIMES
        for student in students
    ]
    assert_same_rows([entry[1:5] for entry in new_entries], expected)
    assert [entry[1] for entry in new_entries] == [entry[0] for entry in expected]


def test_migrations(spark, data_dir, sql):
    def build_canonical_id_sql(table, dimension):
        key = dimension.primary_key
        natural_key_sql = ", ".join(
            f"lower(trim({name}, ' '))" for name in dimension.natural_key
        )
        min_id_sql = f"SELECT {key} AS id, min({key}) OVER (PARTITION BY {natural_key_sql}) AS kept FROM {table}"
        return f"coalesce((SELECT kept FROM ({min_id_sql}) WHERE id = {key}), {key}) AS {key}"

    sources = {"legacy_demographics": DEMOGRAPHICS, INTERVENTIONS.name: INTERVENTIONS}
    remapped_ids_sql = ", ".join(
        build_canonical_id_sql(*source) for source in sources.items()
    )
    expected_sql_by_query = {
        dimensions.migrate_legacy_warehouse: f"SELECT * REPLACE ({remapped_ids_sql}) FROM legacy_facts",
        dimensions.migrate_lineage: "FROM legacy_facts",
    }
    for query, statement in expected_sql_by_query.items():
        facts = query(spark, data_dir)
        expected = [
            (*row, dimensions.MIGRATED_AT, None, None) for row in sql(statement)
        ]
        assert_same_rows(
            facts.drop("batch_id", "outcome", "duplicate_keys").collect(), expected
        )
        batch_ids = {
            uuid.UUID(batch_id)
            for (batch_id,) in collect_sorted_rows(facts, "batch_id")
        }
        assert len(batch_ids) == len(expected)


def test_score_percentiles_approx(spark, data_dir, sql):
    groups = sql(
        """SELECT lower(trim(parental_education, ' ')), replace(subject, '_score', ''), list(score)
        FROM (UNPIVOT exam_results ON COLUMNS('_score$') INTO NAME subject VALUE score)
        WHERE parental_education IS NOT NULL GROUP BY ALL"""
    )
    scores = {(level, subject): np.array(values) for level, subject, values in groups}
    estimates = checks.score_percentiles_approx(spark, data_dir).collect()
    assert len(estimates) == 5 * len(scores)
    for level, subject, percentile, count, score in estimates:
        values = scores[level, subject]
        assert count == len(values) and score in values
        assert (values < score).sum() <= math.ceil((percentile / 100 + 0.005) * count)
        assert (values <= score).sum() >= math.floor((percentile / 100 - 0.005) * count)


def test_distinct_profiles_approx(spark, data_dir, sql):
    exact_counts = sql(
        f"""SELECT coalesce(batch_id, ''), count(*), count(DISTINCT ({", ".join(CATEGORIES)})),
        count(DISTINCT ({", ".join(DATA_COLUMNS)})) FROM exam_results GROUP BY ROLLUP (batch_id)"""
    )
    estimates = collect_sorted_rows(
        checks.distinct_profiles_approx(spark, data_dir).drop("scope")
    )
    for estimate, expected in zip(estimates, sorted(exact_counts), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_roc_auc_approx(spark, data_dir):
    scored_sql = "FROM silver_scores JOIN deliveries USING (batch_id) WHERE model_score IS NOT NULL"
    rows_by_model = database(data_dir).sql(scored_sql).df().groupby("model_id")
    estimates = collect_sorted_rows(evaluation.roc_auc_approx(spark, data_dir))
    for estimate, (model_id, rows) in zip(estimates, rows_by_model, strict=True):
        labels = at_risk(rows)
        assert estimate[:3] == (model_id, labels.sum(), (~labels).sum())
        assert estimate[3] == pytest.approx(
            pairwise_auc(labels, rows.model_score), abs=0.005
        )


def test_metric_bootstrap_intervals(spark, data_dir, sql):
    tn, fp, fn, tp = (
        cell[2] for cell in sorted(sql(sql_definitions()["confusion_matrix"]))
    )
    metric_counts = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "accuracy": (tp + tn, tp + fp + fn + tn),
    }
    expected = [
        (metric, total, correct / total if total else None)
        for metric, (correct, total) in metric_counts.items()
    ]
    intervals = evaluation.metric_bootstrap_intervals(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(intervals, "metric", "base_rows", "estimate"), expected
    )
