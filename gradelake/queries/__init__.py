"""Predefined queries for every job and report, each a function of ``(spark, data_dir)``.

``data_dir`` is a directory of Parquet tables as described in ``gradelake.sources.dataset``. It is
treated as read-only: queries that write data use a new directory under ``spark.checkpoint.dir``.

For queries that can be expressed in plain SQL, ``sql/<query>.sql`` holds an independent reference
implementation in DuckDB's dialect that the tests compare results against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "end_to_end",
    "ingestion",
    "loading",
    "dimensions",
    "checks",
    "reporting",
    "provenance",
    "modelling",
    "evaluation",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules, keyed by name."""
    return {
        name: function
        for module in (import_module(f"{__name__}.{topic}") for topic in TOPICS)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the available reference SQL statements, keyed by query name."""
    files = (resources.files(__name__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(files, key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
