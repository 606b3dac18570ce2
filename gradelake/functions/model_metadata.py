"""Column expressions for parsing model metadata JSON, which may be malformed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_VERSION = "unknown"
VERSION_DIGITS = 12

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_json_object(column: str, *keys: str) -> Column:
    """Apply ``extract_json_fields``, or return null if the value is not exactly one JSON object."""
    # The parser stops after the first complete value and ignores trailing text. To detect that,
    # wrap the document in a two-element array, followed by its own hash as a sentinel.
    sentinel = F.sha2(column, 256)
    wrapped = F.concat(
        F.lit('{"items":['), column, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped,
        "items array<struct<seal: string>>, malformed string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = parsed["malformed"].isNull() & (
        F.get(parsed["items"], 1)["seal"] == sentinel
    )
    return F.when(
        F.col(column).rlike(r"\A\s*\{") & is_valid,
        extract_json_fields(F.col(column), *keys),
    )


def extract_json_fields(document: Column, *keys: str) -> Column:
    """Extract the given keys into a struct of strings, using the last value of a duplicate key."""
    return F.from_json(document, ", ".join(f"{key} string" for key in keys))


def content_version(content: Column | str) -> Column:
    """Derive a short version id from the leading hex digits of the content's SHA-256 hash."""
    return F.substring(F.sha2(content, 256), 1, VERSION_DIGITS)
