"""Command-line interface. Every command exits with 1 on failure so schedulers can detect it."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import time
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gradelake.errors import GradelakeError, InvalidSourceError
from gradelake.functions.risk import MATH_OR_READING, RULES
from gradelake.lake import Lake
from gradelake.ml.forest import ForestSettings
from gradelake.ml.training import train_and_save
from gradelake.operators import lineage
from gradelake.plans import catalog, continuous
from gradelake.plans.at_risk_job import log_at_risk_students
from gradelake.plans.backfill import replay_silver
from gradelake.plans.install import install
from gradelake.plans.medallion import run_medallion
from gradelake.plans.migration import merge_duplicate_members, migrate
from gradelake.plans.star_load import load_star_schema
from gradelake.queries import all_queries
from gradelake.schema import CATEGORIES, DIMENSIONS, FACTS, GOLD_TABLES, MEASURES
from gradelake.session import build_session
from gradelake.sources import csv_files
from gradelake.sources.csv_files import Delivery
from gradelake.sources.journal import Outcome
from gradelake.sources.paths import SharedPath
from gradelake.sources.staging import (
    URL_ENV_VAR,
    replace_database_table,
    staging_from_url,
)
from gradelake.sources.stored_rows import StoredRows
from gradelake.sources.warehouse import Warehouse
from gradelake.streaming.replay import run_available_now

logger = logging.getLogger(__name__)

# A command returns False if it ran to completion but found a problem.
Command = Callable[[SparkSession, Namespace], bool | None]

LOG_FORMAT = "%(asctime)s %(levelname)s %(message)s"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    _configure_logging(options.log_file)
    start_time, failed = time.monotonic(), True
    try:
        failed = options.command(build_session(options.master), options) is False
    except (GradelakeError, OSError) as error:
        logger.error("%s", error)
    except Exception:
        logger.exception("Unexpected failure")
    logger.info(
        "%s after %.1f s", "Failed" if failed else "Done", time.monotonic() - start_time
    )
    return int(failed)


def _init(spark: SparkSession, options: Namespace) -> None:
    """Create the warehouse, empty or on top of existing Parquet tables."""
    table_paths = {
        table: path for table in GOLD_TABLES if (path := getattr(options, table.name))
    }
    Warehouse.create(Lake(spark, options.lake).warehouse.root, table_paths)


def _install(spark: SparkSession, options: Namespace) -> None:
    """Create the warehouse, train on CSV files, load them and initialize the support log."""
    install(Lake(spark, options.lake), _read_history(spark, options.files))


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train, evaluate and save the at-risk model from CSV files."""
    settings = ForestSettings(
        options.trees, options.max_depth, max_training_rows=options.max_training_rows
    )
    history_df = _read_history(spark, options.files)
    train_and_save(
        history_df, Lake(spark, options.lake).models, RULES[options.rule], settings
    )


def _inspect(spark: SparkSession, options: Namespace) -> bool:
    """Check CSV files for wrong column counts and malformed lines without loading them."""
    checks = (
        csv_files.inspect(spark, _build_deliveries(spark, options.files))
        .drop("batch_id")
        .collect()
    )
    for check in checks:
        print(", ".join(f"{name}={value}" for name, value in check.asDict().items()))
    return all(check.readable for check in checks)


def _run(spark: SparkSession, options: Namespace) -> bool:
    """Load each CSV file into the warehouse as a batch; with no files, resume a stopped run."""
    url = options.staging_url or os.environ.get(URL_ENV_VAR)
    staging = staging_from_url(spark, url, options.staging_table) if url else None
    reports = run_medallion(
        Lake(spark, options.lake, staging), _build_deliveries(spark, options.files)
    )
    return all(report.outcome == Outcome.LOADED for report in reports)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load an already scored Parquet batch with the given lineage metadata."""
    scored_df = spark.read.parquet(SharedPath(spark, options.scored).pattern)
    if missing := [
        name for name in (*CATEGORIES, *MEASURES) if name not in scored_df.columns
    ]:
        raise InvalidSourceError(f"{options.scored} lacks the columns {missing}")
    fields = {
        name: getattr(options, name)
        for name in ("batch_id", "source_file", "model_version")
    }
    metadata = lineage.Lineage(
        **{name: value for name, value in fields.items() if value is not None}
    )
    batch = StoredRows(scored_df.select(*CATEGORIES, *MEASURES))
    load_star_schema(Lake(spark, options.lake).warehouse, batch, metadata)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a directory."""
    deliveries_df = (
        spark.read.parquet(options.deliveries) if options.deliveries else None
    )
    input_dir = SharedPath(spark, options.inbox)
    writer = continuous.stream_writer(
        Lake(spark, options.lake), options.job, input_dir, deliveries_df
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Restore a batch's source file from the archive and print its path for reprocessing."""
    archive = Lake(spark, options.lake).archive
    print(archive.restore(options.batch_id, SharedPath(spark, options.to)))


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Replay all runs retained in the silver layer, in their original order."""
    lake = Lake(spark, options.lake)
    runs_df = lake.journal.read().select(
        "batch_id", "received_at", "source_file", "model_version"
    )
    _write_result(replay_silver(lake.warehouse, lake.silver.read(), runs_df), options)


def _log_at_risk(spark: SparkSession, options: Namespace) -> None:
    """Append students with failing scores to the support log."""
    log_at_risk_students(Lake(spark, options.lake).warehouse)


def _migrate(spark: SparkSession, options: Namespace) -> None:
    """Merge duplicate dimension members and add missing lineage columns."""
    migrate(
        Lake(spark, options.lake).warehouse,
        merge=() if options.no_merge else DIMENSIONS,
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate dimension members, keeping the lowest id, and remap fact foreign keys."""
    merge_duplicate_members(Lake(spark, options.lake).warehouse)


def _verify(spark: SparkSession, options: Namespace) -> bool:
    """Check all primary, natural and foreign keys of the warehouse."""
    checks = catalog.verify_keys(
        Lake(spark, options.lake).warehouse.snapshot()
    ).collect()
    for check in checks:
        print(f"{check.table_name} ({check.key_name}): {check.violations} violations")
    return all(check.passed for check in checks)


def _batch(spark: SparkSession, options: Namespace) -> None:
    """Show a batch's facts with their dimensions and lineage; defaults to the latest batch."""
    gold = Lake(spark, options.lake).warehouse.snapshot(options.version)
    batch_id = options.batch_id or lineage.get_latest_batch_id(gold.read(FACTS))
    _write_result(
        lineage.get_batch_facts(gold.read(FACTS), gold.dimensions(), batch_id), options
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Query the gold_*, silver, runs and models views; defaults to the education report."""
    lake = Lake(spark, options.lake)
    catalog.register_views(lake.warehouse.snapshot(options.version))
    lake.silver.read().createOrReplaceTempView("silver")
    lake.journal.read().createOrReplaceTempView("runs")
    lake.models.training_records().createOrReplaceTempView("models")
    _write_result(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    _write_result(options.query(spark, options.data_dir), options)


def _build_deliveries(spark: SparkSession, files: Sequence[str]) -> list[Delivery]:
    return [Delivery.received_now(SharedPath(spark, file)) for file in files]


def _read_history(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    history = csv_files.ingest(spark, _build_deliveries(spark, files))
    if history.refused:
        raise InvalidSourceError("; ".join(history.refused.values()))
    return history.records


def _write_result(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    elif options.jdbc:
        replace_database_table(df, *options.jdbc)
    else:
        df.show(options.rows, truncate=False)


def _configure_logging(log_file: str | None) -> None:
    logging.basicConfig(format=LOG_FORMAT)
    package_logger = logging.getLogger("gradelake")
    package_logger.setLevel(logging.INFO)
    if log_file:
        handler = logging.FileHandler(log_file, encoding="utf-8")
        handler.setFormatter(logging.Formatter(LOG_FORMAT))
        package_logger.addHandler(handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gradelake", description="Exam results on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit provides one"
    )
    parser.add_argument(
        "--log-file", metavar="PATH", help="append the log to this file too"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    lake, files, version, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake.add_argument("lake", help="root folder of the installation")
    files.add_argument("files", nargs="+", help="CSV files or folders of CSV parts")
    version.add_argument(
        "--version", type=int, help="an earlier version of the warehouse"
    )
    target = output.add_mutually_exclusive_group()
    target.add_argument("--rows", type=int, default=50, help="show this many rows")
    target.add_argument(
        "--output", metavar="PATH", help="write the whole result here as Parquet"
    )
    target.add_argument(
        "--jdbc", nargs=2, metavar=("URL", "TABLE"), help="replace this table"
    )

    def add_command(
        name: str, func: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(command=func)
        return subparser

    add_command("install", _install, lake, files)
    init = add_command("init", _init, lake)
    for table in GOLD_TABLES:
        init.add_argument(f"--{table.name.replace('_', '-')}", metavar="PATH")

    train = add_command("train", _train, lake, files)
    train.add_argument("--rule", choices=RULES, default=MATH_OR_READING.name)
    train.add_argument("--trees", type=int, default=ForestSettings.trees)
    train.add_argument("--max-depth", type=int, default=ForestSettings.max_depth)
    train.add_argument(
        "--max-training-rows", type=int, default=ForestSettings.max_training_rows
    )

    add_command("inspect", _inspect, files)
    run = add_command("run", _run, lake)
    run.add_argument("files", nargs="*", help="CSV files or folders of parts")
    run.add_argument(
        "--staging-url", help=f"a JDBC URL or sqlite:FILE; or set {URL_ENV_VAR}"
    )
    run.add_argument(
        "--staging-table", default="staging_scores", help="the table to replace there"
    )

    load = add_command("load", _load, lake)
    load.add_argument(
        "scored", help="Parquet with the eight data columns and predicted_risk"
    )
    load.add_argument("--batch-id", help="a UUID; by default a new one")
    load.add_argument("--source-file")
    load.add_argument("--model-version")

    stream = add_command("stream", _stream, lake)
    stream.add_argument("job", choices=continuous.INPUT_TABLES)
    stream.add_argument("inbox")
    stream.add_argument(
        "--deliveries", metavar="PATH", help="Parquet table of the deliveries"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '5 minutes'"
    )

    restore = add_command("restore", _restore, lake)
    restore.add_argument("batch_id")
    restore.add_argument("to", help="a folder that does not exist yet")
    add_command("replay", _replay, lake, output)
    add_command("log-at-risk", _log_at_risk, lake)
    migration = add_command("migrate", _migrate, lake)
    migration.add_argument(
        "--no-merge", action="store_true", help="fail on duplicate members"
    )
    add_command("merge", _merge, lake)
    add_command("verify", _verify, lake)
    add_command("batch", _batch, lake, version, output).add_argument(
        "batch_id", nargs="?"
    )
    sql = add_command("sql", _sql, lake, version, output)
    sql.add_argument("statement", nargs="?", default=f"TABLE {catalog.EDUCATION_VIEW}")

    query_subparsers = add_command("query", _query).add_subparsers(
        required=True, metavar="name"
    )
    for name, query in all_queries().items():
        help_text = inspect.getdoc(query).splitlines()[0].replace("%", "%%")
        query_parser = query_subparsers.add_parser(
            name, parents=[output], help=help_text
        )
        query_parser.add_argument("data_dir", help="folder of Parquet tables")
        query_parser.set_defaults(query=query)
    return parser
