"""SQL views, column metadata and key constraint checks for the warehouse."""

from __future__ import annotations

import threading
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.functions.columns import named, struct_array
from gradelake.operators import quality
from gradelake.operators.reports import performance_by_education
from gradelake.schema import DEMOGRAPHICS, FACTS, GOLD_TABLES, INTERVENTIONS, Table
from gradelake.sources.paths import SharedPath
from gradelake.sources.warehouse import Snapshot, Warehouse

EDUCATION_VIEW = "gold_performance_by_education"
SERVED_ROOT_SETTING = "gradelake.views.root"

_refresh_lock = threading.Lock()


def register_views(snapshot: Snapshot) -> None:
    """Register the ``gold_<table>`` and education report temp views for a snapshot."""
    tables = {table: snapshot.read(table) for table in GOLD_TABLES}
    for table, df in tables.items():
        df.createOrReplaceTempView(f"gold_{table.name}")
    report = performance_by_education(tables[FACTS], tables[DEMOGRAPHICS])
    report.createOrReplaceTempView(EDUCATION_VIEW)


def serve_views(warehouse: Warehouse) -> None:
    """Bind the session's views to this warehouse, replacing any previous binding.

    The views refresh whenever this session commits under the warehouse root, from any ``Warehouse``
    instance. Call ``refresh_views`` to pick up commits from other processes.
    """
    warehouse.root.spark.conf.set(SERVED_ROOT_SETTING, str(warehouse.root))
    Warehouse.on_any_publish(_refresh_on_publish)
    refresh_views(warehouse.root.spark)


def refresh_views(spark: SparkSession) -> None:
    """Refresh the views to the latest snapshot of the warehouse they are bound to."""
    with _refresh_lock:
        register_views(
            Warehouse(SharedPath(spark, spark.conf.get(SERVED_ROOT_SETTING))).snapshot()
        )


def query_current(
    spark: SparkSession, statement: str = f"TABLE {EDUCATION_VIEW}"
) -> DataFrame:
    """Refresh the views to include commits from any process, then run the SQL statement."""
    refresh_views(spark)
    return spark.sql(statement)


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return one row per column with its schema definition, table row count and non-null count."""
    descriptions = (_describe(snapshot.read(table), table) for table in GOLD_TABLES)
    return reduce(DataFrame.unionByName, descriptions)


def table_sizes(snapshot: Snapshot, **fact_aggregates: Column) -> DataFrame:
    """Return a single row with the dimension and fact row counts, plus any ``fact_aggregates``."""
    row_count = F.count("*")
    sizes = [
        snapshot.read(DEMOGRAPHICS).agg(row_count.alias("demographic_members")),
        snapshot.read(INTERVENTIONS).agg(row_count.alias("intervention_members")),
        snapshot.read(FACTS).agg(row_count.alias("fact_rows"), *named(fact_aggregates)),
    ]
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sizes)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def verify_keys(snapshot: Snapshot) -> DataFrame:
    """Return one row per declared primary, natural and foreign key with its violation count."""
    checks = []
    for table in GOLD_TABLES:
        df = snapshot.read(table)
        unique_check = quality.check_unique(df, table)
        checks.append(
            unique_check.select("table_name", "key_kind", "surplus_rows", "passed")
        )
        for dimension in table.references:
            fk_check = quality.check_foreign_key(
                df, table, snapshot.read(dimension), dimension
            )
            checks.append(
                fk_check.select("table_name", "column_name", "violations", "passed")
            )
    return reduce(DataFrame.union, checks).toDF(
        "table_name", "key_name", "violations", "passed"
    )


def _refresh_on_publish(published: Snapshot) -> None:
    spark = published.root.spark
    if spark.conf.get(SERVED_ROOT_SETTING, None) == str(published.root):
        refresh_views(spark)


def _describe(df: DataFrame, table: Table) -> DataFrame:
    columns = struct_array(
        {
            "table_name": F.lit(table.name),
            "column_name": F.lit(field.name),
            "ordinal": F.lit(ordinal),
            "data_type": F.lit(field.data_type),
            "required": F.lit(field.required),
            "max_length": F.lit(field.max_length).cast("int"),
            "row_count": F.count("*"),
            "filled_count": F.count(field.name),
        }
        for ordinal, field in enumerate(table.fields, start=1)
    )
    return df.agg(columns.alias("columns")).select(F.inline("columns"))
