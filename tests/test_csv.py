"""Tests for reading, validating and archiving CSV deliveries. The malformed input is synthetic."""

from __future__ import annotations

import csv
import gzip
import io
from dataclasses import replace
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gradelake.errors import InvalidSourceError
from gradelake.functions.csv_format import MISSING_MARKERS
from gradelake.operators import landing
from gradelake.schema import CATEGORIES, DATA_COLUMNS, SCORES
from gradelake.session import session_settings
from gradelake.sources.archive import BronzeArchive
from gradelake.sources.csv_export import export_deliveries
from gradelake.sources.csv_files import DELIVERY_COLUMNS, Delivery, ingest
from gradelake.sources.dataset import TABLE_SCHEMAS
from gradelake.sources.literals import literal_frame
from tests.support import (
    CSV_HEADER,
    SAMPLE_CSV_LINE,
    assert_same_rows,
    delivery,
    make_df,
    collect_sorted_rows,
)

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.files.openCostInBytes": "0",
}


def test_maps_columns_by_position_and_missing_markers_to_null(spark, tmp_path):
    lines = ['" Male ","a, ""b""",None,"NA",none,72.0, 7.2e1 ,49.9', "#N/A,,x"]
    records_df = ingest(spark, [delivery(spark, tmp_path / "a.csv", lines)]).records
    assert collect_sorted_rows(records_df, *DATA_COLUMNS) == [
        (" Male ", 'a, "b"', None, None, "none", 72.0, 72.0, 49.9),
        (None, None, "x", None, None, None, None, None),
    ]
    assert (
        collect_sorted_rows(records_df, *DELIVERY_COLUMNS)
        == [(date(2026, 6, 1), "a", "a.csv")] * 2
    )


def test_skips_only_empty_and_all_space_lines(spark, tmp_path):
    lines = ["", "   ", "\t", ",", SAMPLE_CSV_LINE, SAMPLE_CSV_LINE]
    ingested = ingest(spark, [delivery(spark, tmp_path / "a.csv", lines)])
    assert collect_sorted_rows(ingested.records, "gender") == [
        ("\t",),
        ("female",),
        ("female",),
        (None,),
    ]
    assert ingested.record_counts == {"a": 4}


def test_rejects_entire_malformed_files_and_reads_valid_ones(spark, tmp_path):
    contents = {
        "good": [SAMPLE_CSV_LINE],
        "narrow_header": f"a,b,c,d,e,f,g\n{SAMPLE_CSV_LINE}\n",
        "wide_header": f"{CSV_HEADER},i\n{SAMPLE_CSV_LINE}\n",
        "trailing_comma": [SAMPLE_CSV_LINE, f"{SAMPLE_CSV_LINE},"],
        "header_again": [SAMPLE_CSV_LINE, CSV_HEADER],
        "no_bytes": "",
        **{
            f"score_{i}": [SAMPLE_CSV_LINE, f"a,b,c,d,e,1,2,{score}"]
            for i, score in enumerate(
                ["7O", "7d", "Infinity", "1e999", " NA", " ", "0x10"]
            )
        },
    }
    deliveries = [
        delivery(spark, tmp_path / f"{name}.csv", text)
        for name, text in contents.items()
    ]
    ingested = ingest(spark, deliveries)
    assert set(ingested.refused) == set(contents) - {"good"}
    assert "7 fields instead of 8" in ingested.refused["narrow_header"]
    assert collect_sorted_rows(ingested.records, "batch_id") == [("good",)]


def test_returns_no_records_without_valid_files(spark, tmp_path):
    assert (
        ingest(spark, [delivery(spark, tmp_path / "a.csv", "x\n")]).records.count() == 0
    )
    assert ingest(spark, []).records.count() == 0


def test_raises_on_missing_file_or_duplicate_batch_id(spark, tmp_path, folder):
    existing = delivery(spark, tmp_path / "a.csv", [SAMPLE_CSV_LINE])
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        ingest(spark, [existing, Delivery.received_now(folder / "absent.csv")])
    with pytest.raises(InvalidSourceError):
        ingest(spark, [existing, existing])


def test_handles_special_file_names_crlf_and_gzip(spark, tmp_path):
    text = f"{BOM}{CSV_HEADER}\r\n{SAMPLE_CSV_LINE}\r\n{SAMPLE_CSV_LINE}"
    plain = delivery(spark, tmp_path / "june [100%] {x}.csv", text)
    compressed = delivery(spark, tmp_path / "packed.gz", gzip.compress(text.encode()))
    ingested = ingest(spark, [plain, compressed, replace(plain, batch_id="resent")])
    assert ingested.record_counts == {plain.batch_id: 2, "packed": 2, "resent": 2}
    assert collect_sorted_rows(ingested.records, "writing_score") == [(80.0,)] * 6


def test_drops_only_header_when_file_spans_partitions(spark, tmp_path):
    lines = [f"a,b,c,d,e,1,2,{i}" for i in range(900)]
    large_delivery = delivery(spark, tmp_path / "a.csv", lines)
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        ingested = ingest(spark, [large_delivery])
        assert collect_sorted_rows(ingested.records, "writing_score") == [
            (i,) for i in range(900)
        ]
    assert ingested.record_counts == {"a": 900}


csv_field_strategy = st.text(
    alphabet=' ,"\\\t#aN/A\N{LATIN SMALL LETTER E WITH ACUTE}', max_size=6
)
numbers = st.floats(allow_nan=False, allow_infinity=False)


@hypothesis_settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(*[csv_field_strategy] * len(CATEGORIES), *[numbers] * len(SCORES)),
        min_size=20,
    )
)
def test_csv_writer_output_round_trips(spark, tmp_path_factory, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([DATA_COLUMNS, *rows])
    csv_delivery = delivery(
        spark, tmp_path_factory.mktemp("csv") / "a.csv", buffer.getvalue()
    )
    expected = [
        [None if value in MISSING_MARKERS else value for value in row] for row in rows
    ]
    assert_same_rows(
        collect_sorted_rows(ingest(spark, [csv_delivery]).records, *DATA_COLUMNS),
        expected,
    )

    deliveries_df, lines_df = make_landing_dfs(
        spark, {"a": buffer.getvalue().split("\r\n")[1:]}
    )
    valid_df = landing.get_valid_records(
        landing.classify_lines(lines_df, deliveries_df)
    )
    assert_same_rows(collect_sorted_rows(valid_df, *DATA_COLUMNS), expected)


@pytest.mark.parametrize("start", ["", BOM])
@pytest.mark.parametrize("end", ["", "\n"])
def test_archive_returns_every_line_unchanged(spark, tmp_path, folder, start, end):
    lines = [f"{start}any header\r", "", "  ", '"open quote']
    lines += [f"line {i % 7}" for i in range(500)]
    archive = BronzeArchive(folder / "archive")
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        archive.store(
            [delivery(spark, tmp_path / "0123456789.csv", "\n".join(lines) + end)]
        )
    archived_df = archive.read()
    assert collect_sorted_rows(archived_df, "line_number", "line_text") == list(
        enumerate(lines, start=1)
    )
    assert archived_df.first().archive_name == "2026-06-01_01234567_0123456789.csv"


def test_archive_skips_first_line_of_later_parts_only_if_it_matches_header(
    spark, tmp_path, folder
):
    (tmp_path / "parts").mkdir()
    for i, text in enumerate(["head\none\n", "head\ntwo\n", "other head\nthree\n"]):
        (tmp_path / f"parts/{i}.csv").write_text(text)
    archive = BronzeArchive(folder / "archive")
    archive.store([Delivery.received_now(folder / "parts")])
    lines = ["head", "one", "two", "other head", "three"]
    assert collect_sorted_rows(archive.read(), "line_number", "line_text") == list(
        enumerate(lines, start=1)
    )


def test_ingested_records_do_not_depend_on_source_file(spark, tmp_path):
    ingested = ingest(spark, [delivery(spark, tmp_path / "a.csv", [SAMPLE_CSV_LINE])])
    (tmp_path / "a.csv").write_text("")
    assert collect_sorted_rows(ingested.records, "gender", "math_score") == [
        ("female", 80)
    ]


def test_archive_preserves_invalid_utf8_bytes(spark, tmp_path, folder):
    archive = BronzeArchive(folder / "archive")
    archive.store([delivery(spark, tmp_path / "a.csv", b"caf\xe9\n")])
    assert archive.read().selectExpr("hex(line_text)").first()[0] == "636166E9"


def test_corrected_file_does_not_overwrite_archived_batch(spark, tmp_path, folder):
    archive = BronzeArchive(folder / "archive")
    original = replace(
        delivery(spark, tmp_path / "a.csv", "first\n"), batch_id="run 1: a/b=5%"
    )
    assert archive.store([original]) == [original]
    corrected = delivery(spark, tmp_path / "a.csv", "corrected\n")
    assert archive.store([original, corrected]) == [corrected]
    assert collect_sorted_rows(archive.read(), "batch_id", "line_text") == [
        ("a", "corrected"),
        (original.batch_id, "first"),
    ]


def test_restored_file_matches_original(spark, tmp_path, folder):
    lines = [f'"a, {i}",b,c,d,e,1,2,{i}\r' for i in range(60)]
    original = delivery(spark, tmp_path / "a.csv", lines)
    other = delivery(spark, tmp_path / "b.csv", [SAMPLE_CSV_LINE])
    archive = BronzeArchive(folder / "archive")
    archive.store([original, other])
    restored = replace(original, path=archive.restore("a", folder / "restored"))
    assert collect_sorted_rows(
        ingest(spark, [restored]).records
    ) == collect_sorted_rows(ingest(spark, [original]).records)

    archive.store([replace(restored, batch_id="again")])
    columns = ("line_number", "line_text")
    assert collect_sorted_rows(archive.read("again"), *columns) == collect_sorted_rows(
        archive.read("a"), *columns
    )
    with pytest.raises(FileNotFoundError):
        archive.restore("unknown", folder / "nothing")


def make_landing_dfs(spark, lines_by_batch: dict[str, list[str]]):
    metadata = {
        "received_at": datetime(2026, 6, 1),
        "source_file": "x",
        "header_line": CSV_HEADER,
    }
    deliveries = [{"batch_id": batch_id, **metadata} for batch_id in lines_by_batch]
    lines = [
        (batch_id, line)
        for batch_id, batch_lines in lines_by_batch.items()
        for line in batch_lines
    ]
    numbered_lines = [(3 * i, *line) for i, line in enumerate(lines)]
    return (
        make_df(spark, TABLE_SCHEMAS["deliveries"], deliveries),
        literal_frame(spark, numbered_lines, TABLE_SCHEMAS["bronze_lines"]),
    )


def test_exports_large_delivery_as_ordered_part_files(spark, tmp_path, folder):
    lines = [f"line {i}" for i in range(400)]
    export_deliveries(*make_landing_dfs(spark, {"a": lines, "b": []}), folder / "out")
    parts = [
        file.read_text().splitlines()
        for file in sorted(tmp_path.glob("out/*=0/part-*"))
    ]
    assert len(parts) > 1 and all(part[0] == CSV_HEADER for part in parts)
    assert [line for part in parts for line in part[1:]] == lines
    assert [file.read_text() for file in tmp_path.glob("out/*=1/part-*")] == [
        f"{CSV_HEADER}\n"
    ]


def test_field_counts_match_csv_parser(spark):
    lines = [
        '5" disk,b,c,d,e,1,2,3',
        '"a,""b"",",b,c,d,e," 1 ",2,3',
        "," * 30_000,
        "a,b,c,d,e,x",
    ]
    deliveries_df, lines_df = make_landing_dfs(spark, {"a": lines})
    bom_deliveries_df = deliveries_df.withColumn(
        "header_line", F.lit(f'{BOM}"sex, as given",b,c,d,e,f,g,h')
    )
    assert collect_sorted_rows(landing.validate_files(bom_deliveries_df, lines_df)) == [
        ("a", "x", 8, 0, 4, 1, 1, 1, False)
    ]


def test_files_are_compared_as_multisets(spark):
    lines_by_batch = {
        "a": ["x", "x", "y"],
        "b": ["y", "x", "x"],
        "c": ["x", "z", "z"],
        "d": [],
        "e": [],
    }
    assert collect_sorted_rows(
        landing.diff_with_previous(*make_landing_dfs(spark, lines_by_batch)).drop(
            "source_file"
        )
    ) == [
        ("a", None, 0, 3, 0, False),
        ("b", "a", 3, 0, 0, True),
        ("c", "b", 1, 2, 2, False),
        ("d", "c", 0, 0, 3, False),
        ("e", "d", 0, 0, 0, True),
    ]
