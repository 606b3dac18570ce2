"""Column expressions for parsing and validating the lines and fields of a CSV delivery.

Fields are comma-separated and may be enclosed in double quotes, with embedded quotes doubled.
Records never span lines. Columns are mapped by position, regardless of the header names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradelake.functions.columns import any_of
from gradelake.schema import CATEGORIES, DATA_COLUMNS, SCORES

FIELD_COUNT = len(DATA_COLUMNS)
RAW_SCHEMA = ", ".join(f"{name} string" for name in DATA_COLUMNS)
DIALECT = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Strings that spreadsheets and statistics tools write for a missing value. They are matched
# case-sensitively against the whole field, because lowercase "none" is a valid category.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

# Stricter than Spark's cast, which also accepts "Infinity", "7d" and hexadecimal numbers.
DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"

# A quote is only treated as special at the start of a field.
_ANY_FIELD = r'(?:"[^"]*+")*+[^,]*+'
_TEXT_FIELD = r'(?:[^,"]*+|(?:"[^"]*+")++)'
_SHORT_NUMBER = r" *+-?+\d{1,9}+(?:\.\d*+)?+ *+"
_SCORE_FIELD = rf'(?:{_SHORT_NUMBER}|"{_SHORT_NUMBER}")'
_SIMPLE_RECORD_PATTERN = ",".join(
    [_TEXT_FIELD] * len(CATEGORIES) + [_SCORE_FIELD] * len(SCORES)
)


def is_blank(line: str) -> Column:
    """Check whether the line is empty or contains only spaces, and is therefore not a record."""
    return F.trim(line) == ""


def is_simple_record(line: str) -> Column:
    """Check whether the line is five strings and three plain numbers, needing no more validation.

    This fast path matches nearly all lines and is much cheaper than parsing them.
    """
    return F.col(line).rlike(rf"\A{_SIMPLE_RECORD_PATTERN}\z")


def field_count(line: str) -> Column:
    """Count the fields in a line. Quoted commas are ignored; a trailing comma adds a field."""
    return F.expr(f"regexp_count({line} || ',', r'{_ANY_FIELD},')")


def header_field_count(header: str) -> Column:
    """Count the fields in the header line, ignoring any leading byte order mark."""
    return field_count(f"trim(LEADING '{BYTE_ORDER_MARK}' FROM {header})")


def truncate_extra_fields(line: str) -> Column:
    """Truncate the line to its first eight fields, since there may be too many to parse."""
    return F.regexp_extract(
        line, rf"\A{_ANY_FIELD}(?:,{_ANY_FIELD}){{0,{FIELD_COUNT - 1}}}", 0
    )


def parse_raw_fields(line: Column | str) -> Column:
    """Parse the first eight fields into string columns. Missing trailing fields are null.

    Using a generator ensures each line is parsed once: Spark cannot inline it into later filters.
    """
    return F.inline(F.array(F.from_csv(line, RAW_SCHEMA, DIALECT)))


def is_missing(field: str) -> Column:
    """Check whether the raw field is null or a missing-value marker."""
    return F.expr(f"{field} IS NULL OR {field} IN ({_MARKER_LIST})")


def is_numeric(field: str) -> Column:
    """Check whether the raw field is a finite decimal number, allowing surrounding spaces."""
    is_finite = f"abs(try_cast({field} AS double)) < double('inf')"
    return F.expr(f"{field} RLIKE r'{DECIMAL_PATTERN}' AND {is_finite}")


def has_bad_score() -> Column:
    """Check whether any raw score field is neither missing nor numeric."""
    return any_of(~(is_missing(score) | is_numeric(score)) for score in SCORES)


def cast_raw_fields() -> list[Column]:
    """Convert a well-formed record's missing-value markers to null and its scores to double."""
    null_exprs = {
        name: f"if({name} IN ({_MARKER_LIST}), NULL, {name})" for name in DATA_COLUMNS
    }
    return [
        *(F.expr(f"{null_exprs[name]} AS {name}") for name in CATEGORIES),
        *(
            F.expr(f"try_cast({null_exprs[name]} AS double) AS {name}")
            for name in SCORES
        ),
    ]
