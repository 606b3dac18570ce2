"""Scalability tests for query plans: scan pruning, shuffle avoidance and skew handling."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gradelake.operators import members, skew
from gradelake.operators.ordering import range_bounds, with_range_bucket
from gradelake.operators.support_log import check_entry_staleness
from gradelake.plans.star_load import load_star_schema
from gradelake.queries import all_queries
from gradelake.schema import DEMOGRAPHICS, FACTS
from gradelake.session import session_settings
from gradelake.sources.dataset import read_tables
from gradelake.sources.silver import SilverZone
from gradelake.sources.stored_rows import StoredRows
from tests.support import (
    DEFAULT_STUDENT,
    get_executed_plan,
    make_exam_history_df,
    staged,
    collect_sorted_rows,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SHUFFLE_PATTERN = re.compile(
    r"\bExchange (hashpartitioning|rangepartitioning|SinglePartition)"
)


@pytest.fixture
def plan_of(spark, data_dirs):
    return lambda name: get_executed_plan(
        all_queries()[name](spark, data_dirs["sample"])
    )


def students(spark, row_count: int):
    """Return default student rows with ``math_score`` set to the row index."""
    columns = {name: F.lit(value) for name, value in DEFAULT_STUDENT.items()}
    return spark.range(0, row_count, numPartitions=8).withColumns(
        columns | {"math_score": F.col("id")}
    )


def largest_partition_fraction(df, partition_column) -> float:
    sizes = [size for _, size in df.groupBy(partition_column).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "name",
    [
        "at_risk_filter",
        "batch_lookup",
        "bronze_archive",
        "csv_ingest",
        "one_hot_encode",
        "row_keys",
        "stratified_split",
    ],
)
def test_plan_has_no_shuffle_python_udf_or_cross_join(plan_of, name):
    plan = plan_of(name)
    assert not SHUFFLE_PATTERN.search(plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, plan_of):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        at_risk_plan = plan_of("at_risk_filter")
        lookup_plan = plan_of("batch_lookup")
    assert (
        "LessThan(math_score,50)" in at_risk_plan
        and "LessThan(reading_score,50)" in at_risk_plan
    )
    assert (
        "ReadSchema: struct<student_id:bigint,math_score:int,reading_score:int>"
        in at_risk_plan
    )
    assert "EqualTo(batch_id," in lookup_plan


@pytest.mark.parametrize("name", ["performance_by_education", "dashboard_refresh"])
def test_facts_are_aggregated_before_dimension_join(plan_of, name):
    plan_above_fact_scan = plan_of(name).split("FileScan parquet")[0]
    assert "partial_count" in plan_above_fact_scan.rpartition("Join")[2]


def test_priority_list_applies_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of("support_priority_list")
    )


def test_silver_read_run_uses_partition_pruning(spark, folder):
    silver = SilverZone(folder / "silver")
    run_date = date(2026, 6, 1)
    silver.write(
        staged(spark, {}).withColumns({"dt": F.lit(run_date), "batch_id": F.lit("a")})
    )
    assert re.search(
        r"PartitionFilters: \[.*batch_id",
        get_executed_plan(silver.read_run(run_date, "a")),
    )


def test_scoring_uses_broadcast_join_without_shuffle_or_udf(spark, model):
    plan = get_executed_plan(
        model.score(StoredRows.write(make_exam_history_df(spark)).rows)
    )
    assert (
        "BroadcastHashJoin" in plan
        and "UDF" not in plan
        and not SHUFFLE_PATTERN.search(plan)
    )


def test_range_buckets_are_balanced_for_skewed_values(spark):
    df = spark.range(16_000).select(F.pow("id", 8).alias("value"))
    assert (
        largest_partition_fraction(
            with_range_bucket(df, "value", range_bounds(df, "value")), "_range"
        )
        < 0.2
    )


def test_salted_join_distributes_hot_and_null_keys_and_matches_left_join(spark):
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END")
    skewed_df = spark.range(90_000).withColumn("key", join_key)
    lookup_df = spark.range(50_000).selectExpr("id AS key", "id * 2 AS value")
    assert skew.find_hot_keys(skewed_df, "key") == [7]
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = skew.salted_left_join(skewed_df, lookup_df, "key", spread_by="id")
        assert largest_partition_fraction(joined_df, F.spark_partition_id()) < 0.2
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", "left")
        )


def test_staleness_check_is_unaffected_by_hot_key_salting(
    spark, data_dirs, monkeypatch
):
    log, facts = read_tables(spark, data_dirs["rough"], "at_risk_log", "fact_scores")
    expected = collect_sorted_rows(check_entry_staleness(log, facts))
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    assert skew.find_hot_keys(log, "student_id")
    assert collect_sorted_rows(check_entry_staleness(log, facts)) == expected


def test_dimension_lookup_uses_skew_join_when_broadcast_is_disabled(spark, warehouse):
    skewed_df = students(spark, 30_000).withColumn(
        "gender", F.expr("string(if(id % 2 = 0, 0, id))")
    )
    load_star_schema(warehouse, skewed_df)
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        dimension_dfs = {DEMOGRAPHICS: warehouse.snapshot().read(DEMOGRAPHICS)}
        assert "skew=true" in get_executed_plan(
            members.with_member_ids(skewed_df, dimension_dfs)
        )


def test_load_succeeds_after_task_retries(spark, warehouse):
    @F.udf("int")
    def fail_on_first_attempt(score):
        if score % 50 == 25 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return score

    source_df = StoredRows.write(students(spark, 400)).rows
    flaky_df = source_df.withColumn("math_score", fail_on_first_attempt("math_score"))
    load_star_schema(warehouse, StoredRows(flaky_df))
    facts = warehouse.snapshot().read(FACTS)
    assert collect_sorted_rows(facts, "student_id", "math_score") == [
        (n + 1, n) for n in range(400)
    ]
