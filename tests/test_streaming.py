"""Tests for exactly-once processing in streaming jobs across crashes and restarts."""

from __future__ import annotations

import re
import uuid
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from gradelake.schema import AT_RISK_LOG, DEMOGRAPHICS, FACTS
from gradelake.sources.dataset import TABLE_SCHEMAS
from gradelake.sources.literals import literal_frame
from gradelake.streaming import monitors
from gradelake.streaming.alerts import LARGE_STATE_SETTINGS, AlertFeed, AtRiskLogger
from gradelake.streaming.ingest import LineCleaner, RiskScorer, StarLoader
from gradelake.streaming.monitors import (
    DailyRiskMonitor,
    DeliveryMonitor,
    EducationMonitor,
)
from gradelake.streaming.replay import watch_folder
from tests.support import (
    CSV_HEADER,
    SAMPLE_CSV_LINE,
    make_df,
    make_exam_history_df,
    staged,
    collect_sorted_rows,
)

BASE_TIMESTAMP = datetime(2026, 6, 10, 12)


@pytest.fixture
def arrive(folder, monkeypatch):
    """Return a helper that feeds rows to a job, crashes it after the write and restarts it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, process_batch):
        def process_and_crash(batch_df, epoch_id):
            process_batch(batch_df, epoch_id)
            raise OSError("crashed before the commit")

        return original_foreach_batch(writer, process_and_crash)

    def run_with_restart(job, df, settings=None):
        df.write.parquet(str(folder / f"inbox/{uuid.uuid4().hex}"))
        stream = watch_folder(folder / "inbox", df.schema, settings)
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
            with pytest.raises(
                StreamingQueryException, match="crashed before the commit"
            ):
                job.writer(stream).trigger(availableNow=True).start().awaitTermination()
        query = job.writer(stream).trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    return run_with_restart


@pytest.fixture
def deliveries(spark):
    delivery = {
        "batch_id": "a",
        "received_at": BASE_TIMESTAMP,
        "header_line": CSV_HEADER,
    }
    return make_df(spark, TABLE_SCHEMAS["deliveries"], [delivery])


def test_lines_are_routed_to_silver_or_quarantine(spark, folder, arrive, deliveries):
    job = LineCleaner(folder / "out", deliveries)
    # The malformed lines are synthetic test data.
    first_batch = [(1, "a", " "), (2, "a", "x,y"), (3, "b", SAMPLE_CSV_LINE)]
    second_batch = [(4, "a", SAMPLE_CSV_LINE), (5, "a", f"{SAMPLE_CSV_LINE},")]
    for lines in (first_batch, second_batch):
        arrive(job, literal_frame(spark, lines, TABLE_SCHEMAS["bronze_lines"]))
    valid_rows = collect_sorted_rows(
        job.silver.read(), "line_id", "dt", "batch_id", "math_score"
    )
    assert valid_rows == [(4, BASE_TIMESTAMP.date(), "a", 80)]
    assert collect_sorted_rows(
        job.set_aside.read(), "line_id", "status", "line_text"
    ) == [
        (2, "dropped", "x,y"),
        (3, "rejected", SAMPLE_CSV_LINE),
        (5, "rejected", f"{SAMPLE_CSV_LINE},"),
    ]


def test_streaming_scores_match_batch_scores(spark, folder, arrive, model):
    job = RiskScorer(folder / "out", model)
    records = make_exam_history_df(spark, 40)
    arrive(job, records.filter("record_id < 15"))
    arrive(job, records.filter("record_id >= 15"))
    predictions = job.predictions.read()
    assert collect_sorted_rows(predictions) == collect_sorted_rows(
        model.score_each(records), *predictions.columns
    )


def test_star_loader_writes_facts_and_members_exactly_once(
    spark, folder, arrive, warehouse
):
    job = StarLoader(folder / "out", warehouse, "feed")
    arrive(job, staged(spark, {}, {}, {"gender": None}))
    arrive(job, staged(spark, {"gender": "FEMALE "}, {"gender": "a"}))
    snapshot = warehouse.snapshot()
    assert collect_sorted_rows(
        snapshot.read(DEMOGRAPHICS), "demographic_id", "gender"
    ) == [(1, "female"), (2, "a")]
    facts = collect_sorted_rows(snapshot.read(FACTS), "student_id", "source_file")
    assert facts == [(student_id, "feed") for student_id in range(1, 5)]
    assert collect_sorted_rows(job.set_aside.read(), "disposition") == [
        ("null_category",)
    ]


def test_streams_sharing_a_warehouse_track_progress_independently(
    spark, folder, arrive, warehouse
):
    arrive(StarLoader(folder / "first", warehouse), staged(spark, {}))
    arrive(StarLoader(folder / "second", warehouse), staged(spark, {}))
    assert (
        warehouse.snapshot().read(FACTS).count() == 3
    ), "the second stream reads both files"
    assert list(warehouse.snapshot().manifest.progress.values()) == [0, 0]


def test_each_at_risk_fact_is_logged_once(spark, folder, arrive):
    job = AtRiskLogger(folder / "out")
    facts = [
        {"student_id": 1, "math_score": 49, "load_date": BASE_TIMESTAMP},
        {"student_id": 2},
    ]
    arrive(job, make_df(spark, FACTS.schema, facts))
    assert collect_sorted_rows(job.entries.read(), "student_id", "log_date") == [
        (1, BASE_TIMESTAMP)
    ]


def test_alerts_are_deduplicated_regardless_of_lateness(spark, folder, arrive):
    job = AlertFeed(folder / "out")
    entry = {"log_date": BASE_TIMESTAMP, "student_id": 1, "math_score": None}
    next_year_entry = {**entry, "log_date": BASE_TIMESTAMP.replace(year=2027)}
    for entries in (
        [entry, entry, {**entry, "student_id": None}],
        [next_year_entry],
        [entry],
    ):
        arrive(job, make_df(spark, AT_RISK_LOG.schema, entries), LARGE_STATE_SETTINGS)
    assert collect_sorted_rows(job.alerts.read()) == [
        (date(year, 6, 10), 1, None, 80) for year in (2026, 2027)
    ]


def test_alert_micro_batch_does_not_read_previous_output(
    spark, folder, tmp_path, arrive
):
    job = AlertFeed(folder / "out")
    entry = {"log_date": BASE_TIMESTAMP, "student_id": 1}
    arrive(job, make_df(spark, AT_RISK_LOG.schema, [entry]), LARGE_STATE_SETTINGS)
    for path in (tmp_path / "out/epoch=0").rglob("*.parquet"):
        path.write_text("damaged on purpose, so that any read fails")
    arrive(
        job,
        make_df(spark, AT_RISK_LOG.schema, [entry, {**entry, "student_id": 2}]),
        LARGE_STATE_SETTINGS,
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(folder / "out/epoch=1")), "student_id"
    ) == [(2,)]


SMALL_STATE_NO_BROADCAST_CONF = {
    **monitors.SMALL_STATE_SETTINGS,
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def assert_aggregated_before_state_shuffle(query) -> str:
    """Assert that a partial aggregation feeds the two-partition exchange, and return the plan."""
    plan = query._jsq.explainInternal(False)
    [exchange_child] = re.findall(
        r"Exchange hashpartitioning\([^\n]*, 2\)[^\n]*\n([^\n]*)", plan
    )
    assert "partial_" in exchange_child
    return plan


def test_facts_are_aggregated_before_dimension_join(spark, folder, arrive):
    members = [
        {"demographic_id": 1},
        {"demographic_id": 2, "parental_education": " COLLEGE"},
    ]
    job = EducationMonitor(folder / "out", make_df(spark, DEMOGRAPHICS.schema, members))
    for ids in ([1, 404], [2, None]):
        facts = make_df(spark, FACTS.schema, [{"demographic_id": key} for key in ids])
        assert_aggregated_before_state_shuffle(
            arrive(job, facts, SMALL_STATE_NO_BROADCAST_CONF)
        )
    assert collect_sorted_rows(job.report.read()) == [("college", 2, 80.0, 0)]


@pytest.mark.parametrize(
    ("broadcast_rows", "join"), [(1, "BroadcastHash"), (0, "SortMerge")]
)
def test_delivery_join_parallelism_is_not_limited_by_state_partitions(
    spark, folder, arrive, deliveries, monkeypatch, broadcast_rows, join
):
    monkeypatch.setattr(monitors, "MAX_BROADCAST_ROWS", broadcast_rows)
    job = DeliveryMonitor(folder / "out", deliveries)
    rows = [
        {"batch_id": batch_id, "taken_at": BASE_TIMESTAMP - timedelta(days=8)}
        for batch_id in "ab"
    ]
    query = arrive(
        job,
        make_df(spark, TABLE_SCHEMAS["exam_results"], rows),
        SMALL_STATE_NO_BROADCAST_CONF,
    )
    assert join in assert_aggregated_before_state_shuffle(query)
    assert collect_sorted_rows(job.report.read()) == [
        ("a", True, 1, 0, 0, 1, True),
        ("b", False, 1, 0, 0, 0, True),
    ]


def test_late_results_update_aggregate_for_their_event_date(spark, folder, arrive):
    job = DailyRiskMonitor(folder / "out")
    schema = TABLE_SCHEMAS["exam_results"]
    later_time = BASE_TIMESTAMP + timedelta(days=400)
    arrive(
        job,
        make_df(
            spark,
            schema,
            [
                {"taken_at": BASE_TIMESTAMP},
                {"taken_at": later_time},
                {"taken_at": None},
            ],
        ),
    )
    assert collect_sorted_rows(job.report.read()) == [
        (BASE_TIMESTAMP.date(), 1, 0, 0),
        (later_time.date(), 1, 0, 0),
    ]
    arrive(
        job, make_df(spark, schema, [{"taken_at": BASE_TIMESTAMP, "math_score": 10}])
    )
    assert collect_sorted_rows(job.report.read()) == [
        (BASE_TIMESTAMP.date(), 2, 1, 0.5),
        (later_time.date(), 1, 0, 0),
    ]


def test_single_invalid_row_marks_batch_unloadable(spark, folder, arrive, deliveries):
    job = DeliveryMonitor(folder / "out", deliveries)
    schema = TABLE_SCHEMAS["exam_results"]
    lateness_cutoff = BASE_TIMESTAMP - timedelta(hours=168)
    arrive(
        job, make_df(spark, schema, [{"batch_id": "a", "taken_at": lateness_cutoff}])
    )
    assert collect_sorted_rows(job.report.read()) == [("a", True, 1, 0, 0, 0, True)]
    late_row = {
        "batch_id": "a",
        "taken_at": lateness_cutoff - timedelta(microseconds=1),
        "gender": None,
    }
    arrive(job, make_df(spark, schema, [late_row]))
    assert collect_sorted_rows(job.report.read()) == [("a", True, 2, 0, 1, 1, False)]
