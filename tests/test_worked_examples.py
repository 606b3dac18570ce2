"""Test queries against hand-computed results on small inputs: nulls, ties and boundary values."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from gradelake.operators.cleaning import drop_null_scores
from gradelake.operators.runs import run_summary
from gradelake.queries import all_queries
from gradelake.schema import SCORES
from gradelake.sources.dataset import TABLE_SCHEMAS
from gradelake.sources.staging import URL_ENV_VAR
from tests.support import (
    CSV_HEADER,
    SAMPLE_CSV_LINE,
    assert_same_rows,
    batch_uuid,
    make_df,
    collect_sorted_rows,
    write_tables,
)

DIMENSION_ROWS = {
    "dim_demographics": [
        {"demographic_id": 1},
        {"demographic_id": 2, "gender": " MALE"},
    ],
    "dim_interventions": [
        {"intervention_id": 1},
        {"intervention_id": 2, "test_preparation_course": "Completed "},
    ],
}


@pytest.fixture
def query(spark, tmp_path):
    """Run the named query on the given tables; all others are empty."""
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def june(day: int, hour: int = 12, minute: int = 0) -> datetime:
    return datetime(2026, 6, day, hour, minute)


def table(columns: str, *rows: tuple, **common_fields) -> list[dict]:
    return [
        {**common_fields, **dict(zip(columns.split(), row, strict=True))}
        for row in rows
    ]


def column(name: str, *values, **common_fields) -> list[dict]:
    return [{**common_fields, name: value} for value in values]


def make_fact_row(
    demographic_id: int | None,
    intervention_id: int | None,
    score: int | None,
    **overrides,
) -> dict:
    foreign_keys = {
        "demographic_id": demographic_id,
        "intervention_id": intervention_id,
    }
    return {**foreign_keys, **dict.fromkeys(SCORES, score), **overrides}


def test_check_not_null(query):
    rows = table(
        "gender math_score", (None, 1), (None, None), ("", 1), ("NA", 1), batch_id="a"
    )
    result = query("check_not_null", exam_results=rows)
    assert result.count() == 8
    assert collect_sorted_rows(result.filter("null_rows > 0 OR NOT passed")) == [
        ("a", "gender", 2, 1, False),
        ("a", "math_score", 1, 0, True),
    ]


def test_check_column_types(query):
    valid_rows = table(
        "gender parental_education math_score",
        (f" {'é' * 50} ", "x" * 100, 2147483647.9),
        (None, None, -2147483648.9),
        batch_id=batch_uuid("j").upper(),
    )
    invalid_rows = column(
        "math_score", 2147483648, -2147483649, None, batch_id="x", gender="g" * 51
    )
    result = query("check_column_types", silver_scores=valid_rows + invalid_rows)
    assert result.count() == 18
    assert collect_sorted_rows(result.filter("violations > 0 OR NOT passed")) == [
        ("x", "batch_id", 3, False),
        ("x", "gender", 3, False),
        ("x", "math_score", 2, False),
    ]


def test_check_score_range(query):
    scores = [(0, -0.5, None), (100, 100.5, None), (100, 50, None)]
    result = query(
        "check_score_range", exam_results=table(" ".join(SCORES), *scores, batch_id="a")
    )
    assert collect_sorted_rows(result) == [
        ("a", "math_score", 3, 0, 0, 0, 0, 100, True),
        ("a", "reading_score", 3, 0, 1, 1, -0.5, 100.5, False),
        ("a", "writing_score", 3, 3, 0, 0, None, None, False),
    ]


def test_category_spellings(query):
    rows = column(
        "gender", "male", "male", "Male", "Male", " male", "male\t", "  ", None
    )
    result = query("category_spellings", exam_results=rows)
    assert collect_sorted_rows(result.filter("column_name = 'gender'")) == [
        ("gender", "", 1, 1, "  ", 0),
        ("gender", "male", 5, 3, "Male", 3),
        ("gender", "male\t", 1, 1, "male\t", 0),
    ]


def test_category_drift(query):
    batches = {"same": ["f", None], "other": ["F"], "mixed": ["f", "f", "f", "x"]}
    silver_rows = [
        {"batch_id": name, "gender": value}
        for name in batches
        for value in batches[name]
    ]
    result = query(
        "category_drift",
        exam_results=column("gender", "f", None),
        silver_scores=silver_rows,
    )
    assert_same_rows(
        result.filter("column_name = 'gender'").drop("column_name").collect(),
        [
            ("same", 0.0, 0.0),
            ("other", 1.0, 1.0),
            ("mixed", (0.25 + 0.5 + 0.25) / 2, 0.25),
        ],
    )


def test_unseen_categories(query):
    staging_rows = column("gender", "Female ", "Female ", "standard", None, "female")
    assert collect_sorted_rows(
        query("unseen_categories", exam_results=[{}], staging_scores=staging_rows)
    ) == [
        ("gender", "Female ", 2, 0.4, True),
        ("gender", "standard", 1, 0.2, False),
    ]


def test_risk_segment_cube(query):
    facts = [
        make_fact_row(1, 1, 49),
        make_fact_row(1, 1, 50, predicted_risk=1),
        make_fact_row(2, 1, 10, writing_score=None, predicted_risk=None),
        make_fact_row(None, 1, 0),
        make_fact_row(1, 404, 0),
    ]
    cube = query("risk_segment_cube", fact_scores=facts, **DIMENSION_ROWS)
    assert cube.count() == 16 * 3
    measures = ("students", "at_risk", "predicted_at_risk", "missed", "mean_overall")
    assert set(collect_sorted_rows(cube, "gender", *measures)) == {
        ("ALL", 3, 2, 1, 1, 49.5),
        ("female", 2, 1, 1, 1, 49.5),
        ("male", 1, 1, 0, 0, None),
    }


def test_preparation_course_effect(query):
    facts = [
        make_fact_row(1, 1, 40),
        make_fact_row(1, 1, 60),
        make_fact_row(1, 2, 70),
        make_fact_row(2, 2, 90),
        make_fact_row(2, 1, None),
    ]
    assert_same_rows(
        query(
            "preparation_course_effect", fact_scores=facts, **DIMENSION_ROWS
        ).collect(),
        [("completed", 2, 80.0, 1, 70.0, 50.0), ("none", 2, 50.0, 2, 50.0, 70.0)],
    )


def test_score_distribution(query):
    rows = [(-1, 1), (0, 1), (9, None), (10, 0), (100, 1), (101, 1), (None, 1)]
    facts = table("math_score predicted_risk", *rows, writing_score=None)
    result = query("score_distribution", fact_scores=facts)
    assert result.count() == 30
    assert collect_sorted_rows(
        result.filter("subject = 'math' AND band_start IN (0, 10, 20, 90)")
    ) == [
        ("math", 0, 2, 1, 0.5),
        ("math", 10, 1, 0, 0.75),
        ("math", 20, 0, 0, 0.75),
        ("math", 90, 1, 1, 1.0),
    ]
    writing_rows = collect_sorted_rows(
        result.filter("subject = 'writing'"), "students", "cumulative_share"
    )
    assert writing_rows == [(0, None)] * 10


def test_at_risk_log_dedupe(query):
    log_rows = table(
        "log_id log_date student_id math_score",
        (1, june(1, 23, 59), 7, None),
        (3, june(1, 0), 7, None),
        (2, june(1, 0), 7, None),
        (4, june(2, 0), 7, None),
        (5, june(1), 7, 30),
        (6, None, 7, 30),
        (7, None, 7, 30),
        (8, june(1), None, 30),
        (9, june(1), None, 30),
    )
    deduplicated_rows = collect_sorted_rows(
        query("at_risk_log_dedupe", at_risk_log=log_rows), "log_id", "copies"
    )
    assert deduplicated_rows == [(2, 3), *((log_id, 1) for log_id in range(4, 10))]


def test_at_risk_log_trend(query):
    log_rows = table(
        "log_date student_id math_score reading_score",
        (june(1, 6), 1, 49, 50),
        (june(1, 7), 1, None, 49),
        (june(1, 7), 2, 50, None),
        (june(1, 7), None, 1, 1),
        (june(20), None, 1, 1),
        (None, 3, 1, 1),
    )
    assert collect_sorted_rows(query("at_risk_log_trend", at_risk_log=log_rows)) == [
        (date(2026, 6, 1), 2, 4, 2, 1, 1, None),
        (date(2026, 6, 20), 1, 1, 0, 0, 0, -2),
    ]


def test_fact_lineage_audit(query):
    facts = table(
        "batch_id source_file model_version predicted_risk",
        ("a", "a.csv", "v", 1),
        ("lost", "a.csv", "v", None),
        ("a", "a.csv", "unknown", 0),
        ("a", "A.csv", "v", 0),
        ("a", None, None, 0),
        load_date=june(1),
    )
    deliveries = [{"batch_id": "a", "source_file": "a.csv"}]
    result = query("fact_lineage_audit", fact_scores=facts, deliveries=deliveries)
    assert collect_sorted_rows(result.drop("load_date")) == [
        ("A.csv", "v", 1, 1, 0, 0, 0),
        ("a.csv", "unknown", 1, 1, 0, 0, 0),
        ("a.csv", "v", 2, 2, 1, 1, 1),
        (None, None, 1, 1, 0, 0, 0),
    ]


def test_silver_run_compare(query):
    files = [("a", "x.csv"), ("b", "x.csv"), ("c", "x.csv"), ("d", "X.csv")]
    rows = [
        ("a", 49, 1),
        ("a", None, 2),
        ("c", 50, 1),
        ("d", 50, 0),
        ("undelivered", 1, 1),
    ]
    result = query(
        "silver_run_compare",
        deliveries=table("batch_id source_file", *files, received_at=june(1)),
        silver_scores=table("batch_id math_score predicted_risk", *rows),
    )
    assert collect_sorted_rows(result.drop("source_file", "received_at")) == [
        ("a", 2, 50, 50, None, None, None, None),
        ("c", 1, 100, 0, "a", 2, 50, 50),
        ("d", 1, 0, 0, None, None, None, None),
    ]


def test_subgroup_error_rates(query):
    rows = [
        ("f", 49, 0),
        (" F", 49, 1),
        ("f", 50, 1),
        ("f", 1, 2),
        ("m", None, 0),
        (None, 1, 1),
    ]
    silver_rows = table("gender math_score predicted_risk", *rows)
    result = query("subgroup_error_rates", silver_scores=silver_rows)
    assert_same_rows(
        result.filter("column_name = 'gender'").collect(),
        [
            ("gender", "f", 3, 2, 2 / 3, 0.5, 1.0, 1.5),
            ("gender", "m", 1, 0, 0.0, None, 0.0, None),
        ],
    )


def test_model_recorded_vs_live(query):
    metadata = json.dumps(
        {"training_rows": 8, "metrics": {"roc_auc": 0.7, "at_risk_recall": None}}
    )
    rows = [
        ("a", 49, 1),
        ("a", 50, 1),
        ("a", 1, 0),
        ("a", 1, 0),
        ("a", 1, -1),
        ("b", None, 0),
    ]
    result = query(
        "model_recorded_vs_live",
        model_files=table(
            "model_id metadata_json", (1, metadata), (2, f'{metadata},"x":1'), (3, None)
        ),
        deliveries=table("batch_id model_id", ("a", 1), ("b", 2)),
        silver_scores=table("batch_id math_score predicted_risk", *rows),
    )
    assert collect_sorted_rows(result) == [
        (1, 8, None, 0.7, None, None, 4, 0.5, 1 / 3),
        (2, None, None, None, None, None, 1, 0.0, 0.0),
        (3, None, None, None, None, None, 0, None, None),
    ]


def test_label_rule_impact(query):
    scores = [(49.9, 80, 1), (50, 50, 49.9), (None, None, None), (80, 80, 50)]
    result = query(
        "label_rule_impact", exam_results=table(" ".join(SCORES), *scores, batch_id="a")
    )
    assert collect_sorted_rows(result) == [("a", 1, 3, 0.25, 1, 0.5)]


def test_probability_calibration(query):
    rows = [
        ("a", 0.09, 50),
        ("a", 0.1, 49),
        ("a", 0.9, None),
        ("a", 1.0, 1),
        ("a", None, 1),
    ]
    result = query(
        "probability_calibration",
        deliveries=table("batch_id model_id", ("a", 1), ("no model", None)),
        silver_scores=table(
            "batch_id model_score math_score", *rows, ("no model", 0.5, 1)
        ),
    )
    assert_same_rows(
        result.collect(),
        [
            (1, 0, 1, 0, 0.09, 0.0, 0.09),
            (1, 10, 1, 1, 0.1, 1.0, -0.9),
            (1, 90, 2, 1, 0.95, 0.5, 0.45),
        ],
    )


def test_unused_members(query):
    facts = [make_fact_row(1, None, 80), make_fact_row(404, 2, 80)]
    assert collect_sorted_rows(
        query("unused_members", fact_scores=facts, **DIMENSION_ROWS)
    ) == [
        ("dim_demographics", 2, " MALE | group B | college"),
        ("dim_interventions", 1, "standard | none"),
    ]


def test_silver_write_includes_batches_without_delivery(query):
    result = query(
        "silver_write",
        deliveries=[{"batch_id": "a", "received_at": june(1)}],
        silver_scores=column("batch_id", "a", "patched", "patched"),
    )
    assert collect_sorted_rows(result) == [
        (date(2026, 6, 1), "a", 1),
        (None, "patched", 2),
    ]


def test_positional_rename_preserves_extra_fields(query):
    lines = [
        SAMPLE_CSV_LINE,
        f'{SAMPLE_CSV_LINE},"x,y"',
        f"{SAMPLE_CSV_LINE},",
        "a,b",
        " ",
    ]
    result = query(
        "positional_rename", bronze_lines=table("line_id line_text", *enumerate(lines))
    )
    assert collect_sorted_rows(
        result, "line_id", "writing_score", "fields", "surplus_text"
    ) == [
        (0, "80", 8, None),
        (1, "80", 9, '"x,y"'),
        (2, "80", 9, ""),
        (3, None, 2, None),
    ]


def test_width_check_rejects_files_with_invalid_header_or_extra_fields(query):
    headers = [
        ("bare", CSV_HEADER),
        ("good", CSV_HEADER),
        ("narrow", "a,b,c,d,e,f,g"),
        ("wide", CSV_HEADER),
    ]
    lines = [
        ("good", SAMPLE_CSV_LINE),
        ("good", "a,b"),
        ("narrow", SAMPLE_CSV_LINE),
        ("wide", SAMPLE_CSV_LINE),
        ("wide", f"{SAMPLE_CSV_LINE},"),
    ]
    result = query(
        "width_check",
        deliveries=table("batch_id header_line", *headers),
        bronze_lines=table("batch_id line_text", *lines, ("headless", SAMPLE_CSV_LINE)),
    )
    assert collect_sorted_rows(result) == [
        ("bare", 8, None, 0, True, False),
        ("good", 8, 2, 1, False, False),
        ("good", 8, 8, 1, True, False),
        ("headless", None, 8, 1, False, True),
        ("narrow", 7, 8, 1, False, True),
        ("wide", 8, 8, 1, True, True),
        ("wide", 8, 9, 1, False, True),
    ]


def test_null_category_preserves_existing_facts_and_adds_no_dimension_members(query):
    tables = {
        "fact_scores": [{"student_id": 5, "batch_id": "old"}],
        "staging_scores": column("gender", "new", None),
        **DIMENSION_ROWS,
    }
    assert collect_sorted_rows(query("fact_reload", **tables)) == [
        (snapshot, 1, 1, 5, 5, "refused") for snapshot in ("after", "before")
    ]
    assert collect_sorted_rows(query("dimension_keys", **tables)) == []


def test_migration_without_merge_reports_duplicate_keys(query):
    demographics = table(
        "demographic_id gender", (1, "a"), (2, " A"), (3, "a"), (4, "b")
    )
    result = query(
        "migrate_lineage",
        legacy_demographics=demographics,
        legacy_facts=[make_fact_row(2, None, 1)],
    )
    assert collect_sorted_rows(
        result, "demographic_id", "outcome", "duplicate_keys"
    ) == [(2, "stopped", 1)]


def test_run_summary_counts_dropped_bronze_rows(spark):
    rows = [("a", 1, 1), ("a", 1, 0), ("a", None, 1), ("all dropped", None, 1)]
    bronze_df = make_df(
        spark,
        TABLE_SCHEMAS["silver_scores"],
        table("batch_id math_score predicted_risk", *rows),
    )
    assert collect_sorted_rows(run_summary(bronze_df, drop_null_scores(bronze_df))) == [
        ("a", 3, 1, 2, 1, 50.0),
        ("all dropped", 1, 1, 0, 0, 0.0),
    ]


def test_backtest_metrics_are_null_until_training_data_has_both_classes(query):
    deliveries = [("a", datetime(2026, 3, 31, 23, 59)), ("b", datetime(2026, 4, 1))]
    result = query(
        "early_warning_backtest",
        deliveries=table("batch_id received_at", *deliveries),
        exam_results=table(
            "batch_id math_score", ("a", 80), ("a", None), ("b", 1), ("lost", 1)
        ),
    )
    assert collect_sorted_rows(result) == [
        (date(2026, 1, 1), 0, 2, 0, None, None, None),
        (date(2026, 4, 1), 2, 1, 1, None, None, None),
    ]


def test_run_with_database_staging_needs_no_server_on_a_cluster(
    spark, query, monkeypatch
):
    monkeypatch.delenv(URL_ENV_VAR, raising=False)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    files = {
        "loaded": [" Male ,b,c,d,e,49.75,1,1"] * 2 + ["male,b,c,d,e,1,1,1"],
        "load_failed": ["NA,b,c,d,e,-5.5,1,1"],
        "empty": ["a,b,c,d,e,NA,1,1"],
    }
    deliveries = [
        (batch_uuid(name), june(day), name) for day, name in enumerate(files, start=1)
    ]
    lines = [(batch_uuid(name), line) for name in files for line in files[name]]
    result = query(
        "run_with_database_staging",
        deliveries=table(
            "batch_id received_at source_file", *deliveries, header_line=CSV_HEADER
        ),
        bronze_lines=table(
            "line_id batch_id line_text", *((n, *x) for n, x in enumerate(lines))
        ),
        exam_results=table(
            "record_id math_score", *((n, 5 * n) for n in range(20)), batch_id="a"
        ),
    )
    assert collect_sorted_rows(result.drop("batch_id")) == [
        ("empty", 1, 1, 1, -5.5, 3, 99),
        ("load_failed", 1, 1, 1, -5.5, 3, 99),
        ("loaded", 3, 2, 6, 100.5, 3, 99),
    ]
