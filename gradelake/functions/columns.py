"""General-purpose column builders."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR. Requires at least one condition."""
    return reduce(operator.or_, conditions)


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def struct_array(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build an array with one struct per mapping, which ``F.inline`` can explode into rows."""
    return F.array(*[F.struct(*named(row)) for row in rows])


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal independent of the system and session time zones."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
