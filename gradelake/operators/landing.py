"""Validate raw CSV lines pending in the landing zone.

``deliveries`` has one row per file received, and ``lines`` (``line_id``, ``batch_id``,
``line_text``) holds the data lines of those deliveries that have a ``header_line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelake.functions import csv_format
from gradelake.functions.columns import any_of, struct_array
from gradelake.functions.csv_format import FIELD_COUNT, field_count, header_field_count
from gradelake.schema import SCORES

LINE_COUNTS = ("blank_lines", "records", "short_lines", "wide_lines", "bad_score_lines")


def get_pending_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries whose lines are in the landing zone."""
    return deliveries.filter(F.isnotnull("header_line"))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add each line's first eight fields as string columns, mapped to names by position."""
    return lines.select("*", csv_format.parse_raw_fields("line_text"))


def with_line_checks(lines: DataFrame) -> DataFrame:
    """Add each line's field count (``fields``) and the ``bad_score`` and ``no_score`` flags."""
    is_simple = F.col("_ordinary")
    fallback_fields = csv_format.parse_raw_fields(
        F.when(~is_simple, csv_format.truncate_extra_fields("line_text"))
    )
    return (
        lines.withColumn("_ordinary", csv_format.is_simple_record("line_text"))
        .select("*", fallback_fields)
        .select(
            *lines.columns,
            F.when(is_simple, FIELD_COUNT)
            .otherwise(field_count("line_text"))
            .alias("fields"),
            csv_format.has_bad_score().alias("bad_score"),
            (~is_simple & any_of(map(csv_format.is_missing, SCORES))).alias("no_score"),
        )
    )


def flag_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and a 0/1 flag per name in ``LINE_COUNTS``; a line may have several flags."""
    is_blank = csv_format.is_blank("line_text")
    flags = {
        "blank_lines": is_blank,
        "records": ~is_blank,
        "short_lines": ~is_blank & (F.col("fields") < FIELD_COUNT),
        "wide_lines": F.col("fields") > FIELD_COUNT,
        "bad_score_lines": F.col("bad_score"),
    }
    return with_line_checks(lines).select(
        *lines.columns,
        "fields",
        *(flags[name].cast("int").alias(name) for name in LINE_COUNTS),
    )


def is_readable() -> Column:
    """Return whether a file can be ingested, based on its line counts and ``header_fields``."""
    return (
        (F.col("header_fields") == FIELD_COUNT)
        & (F.col("wide_lines") == 0)
        & (F.col("bad_score_lines") == 0)
    )


def validate_files(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each pending file's header field count, ``LINE_COUNTS`` and ``readable`` flag."""
    sums = [F.sum(name).alias(name) for name in LINE_COUNTS]
    counts = flag_lines(lines).groupBy("batch_id").agg(*sums)
    header_fields = header_field_count("header_line").alias("header_fields")
    return (
        get_pending_deliveries(deliveries)
        .select("batch_id", "source_file", header_fields)
        .join(counts, "batch_id", "left")
        .fillna(0, LINE_COUNTS)
        .withColumn("readable", is_readable())
    )


def check_field_counts(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Count records by file and field count (``fields``), alongside the header's field count.

    ``passed`` is true if both field counts are eight. A file is ``rejected`` if its header is
    missing or has the wrong field count, or if any record has extra fields. A file without records
    produces one row.
    """
    headers = get_pending_deliveries(deliveries).select(
        "batch_id", header_field_count("header_line").alias("header_fields")
    )
    record_counts = (
        with_line_checks(lines.filter(~csv_format.is_blank("line_text")))
        .groupBy("batch_id", "fields")
        .agg(F.count("*").alias("records"))
    )
    has_valid_header = F.col("header_fields").eqNullSafe(FIELD_COUNT)
    num_fields = F.coalesce("fields", F.lit(FIELD_COUNT))
    max_fields = F.max(num_fields).over(Window.partitionBy("batch_id"))
    return (
        headers.join(record_counts, "batch_id", "full")
        .fillna(0, ["records"])
        .withColumn("passed", has_valid_header & (num_fields == FIELD_COUNT))
        .withColumn("rejected", ~has_valid_header | (max_fields > FIELD_COUNT))
    )


def parse_raw_records(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into eight string columns and a field count (``fields``).

    For lines with extra fields, ``surplus_text`` holds the text after the eighth comma; otherwise
    it is null.
    """
    records = lines.filter(~csv_format.is_blank("line_text")).withColumns(
        {
            "fields": field_count("line_text"),
            "_named": csv_format.truncate_extra_fields("line_text"),
        }
    )
    surplus = F.when(
        F.col("fields") > FIELD_COUNT, F.substr("line_text", F.length("_named") + 2)
    )
    return records.select(
        "line_id",
        "batch_id",
        csv_format.parse_raw_fields("_named"),
        "fields",
        surplus.alias("surplus_text"),
    )


def classify_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Assign each non-blank line a run date and ``status``, independently of other data lines.

    A line is ``rejected`` if it is malformed or its delivery lacks an eight-field header,
    ``dropped`` if a score is missing, and ``kept`` otherwise.
    """
    files = deliveries.select(
        "batch_id",
        F.to_date("received_at").alias("dt"),
        header_field_count("header_line").alias("header_fields"),
    )
    is_malformed = (
        ~F.col("header_fields").eqNullSafe(FIELD_COUNT)
        | (F.col("fields") > FIELD_COUNT)
        | F.col("bad_score")
    )
    status = (
        F.when(is_malformed, "rejected")
        .when(F.col("no_score"), "dropped")
        .otherwise("kept")
    )
    return (
        with_line_checks(lines.filter(~csv_format.is_blank("line_text")))
        .join(files, "batch_id", "left")
        .select("line_id", "batch_id", "dt", status.alias("status"), "line_text")
    )


def get_valid_records(classified_lines: DataFrame) -> DataFrame:
    """Parse the lines that ``classify_lines`` marked ``kept`` into typed records."""
    valid_lines = split_fields(classified_lines.filter(F.col("status") == "kept"))
    return valid_lines.select(
        "line_id", "batch_id", "dt", *csv_format.cast_raw_fields()
    )


def diff_with_previous(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Diff each pending file, as a multiset of lines, against the previous one of the same name."""
    file_window = Window.partitionBy("source_file").orderBy("received_at", "batch_id")
    files = get_pending_deliveries(deliveries).select(
        "batch_id",
        "source_file",
        F.lag("batch_id").over(file_window).alias("previous_batch_id"),
        F.lag("header_line")
        .over(file_window)
        .eqNullSafe(F.col("header_line"))
        .alias("same_header"),
    )
    changes = _count_line_changes(files, lines)
    is_unchanged = (F.col("lines_added") == 0) & (F.col("lines_removed") == 0)
    return (
        files.join(changes, "batch_id", "left")
        .fillna(0, ["lines_kept", "lines_added", "lines_removed"])
        .withColumn("is_resend", F.col("same_header") & is_unchanged)
        .drop("same_header")
    )


def _count_line_changes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count lines kept, added and removed per file, in one shuffle keyed by comparison and text."""
    sides = struct_array(
        [
            {"batch_id": F.col("batch_id"), "is_newer": F.lit(True)},
            {"batch_id": F.col("previous_batch_id"), "is_newer": F.lit(False)},
        ]
    )
    comparisons = files.select(
        F.col("batch_id").alias("comparison"),
        F.isnotnull("previous_batch_id").alias("has_previous"),
        F.inline(sides),
    )
    # Every line in a file's first delivery counts as added, so avoid shuffling its text.
    text = F.when(F.col("has_previous"), F.col("line_text"))
    current_count = F.col("now")
    previous_count = F.col("before")
    return (
        lines.join(comparisons, "batch_id")
        .groupBy("comparison", text)
        .agg(
            F.count_if("is_newer").alias("now"),
            F.count_if(~F.col("is_newer")).alias("before"),
        )
        .groupBy(F.col("comparison").alias("batch_id"))
        .agg(
            F.sum(F.least(current_count, previous_count)).alias("lines_kept"),
            F.sum(F.greatest(current_count - previous_count, F.lit(0))).alias(
                "lines_added"
            ),
            F.sum(F.greatest(previous_count - current_count, F.lit(0))).alias(
                "lines_removed"
            ),
        )
    )
