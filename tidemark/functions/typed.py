"""Strict parsers for string fields in JSON and CSV payloads.

Payload fields are declared as strings and cast individually, so a malformed value becomes null
without affecting other fields. The parsers never raise, whether or not ANSI mode is enabled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, floor, from_json, lit, when

from tidemark.functions.columns import ColumnOrName, as_column

ColumnParser = Callable[[Column], Column]

# Spark's casts alone are too lenient: they accept '12f' as a number and '2026' as a date.
_NUMBER_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?\s*+\z"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def _cast_if_matches(text: ColumnOrName, pattern: str, kind: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast(kind))


def read_text(text: ColumnOrName) -> Column:
    """Return the string unchanged."""
    return as_column(text)


def read_number(text: ColumnOrName) -> Column:
    """Parse a double. 'NaN' and malformed values become null."""
    return _cast_if_matches(text, _NUMBER_PATTERN, "double")


def read_money(text: ColumnOrName, kind: str = "decimal(18,4)") -> Column:
    """Parse a monetary amount as a decimal, with four decimal places by default."""
    return _cast_if_matches(text, _NUMBER_PATTERN, kind)


def read_whole(text: ColumnOrName) -> Column:
    """Parse a bigint, including forms such as '7.0' and '7e2'. Fractional values become null."""
    decimal_value = _cast_if_matches(text, _NUMBER_PATTERN, "decimal(38,18)")
    integer_value = when(
        decimal_value == floor(decimal_value), decimal_value.try_cast("bigint")
    )
    return coalesce(as_column(text).try_cast("bigint"), integer_value)


def read_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Invalid dates become null."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def read_time(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a ``TIMESTAMP_NTZ``."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_json_with_schema(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON with an explicit schema. Fields that do not match the schema become null."""
    return from_json(text, schema, _JSON_OPTIONS)


def parse_json_string_map(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of field names to string values."""
    return parse_json_with_schema(text, "MAP<STRING, STRING>")


def parse_json_variant_map(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of field names to VARIANT values."""
    return parse_json_with_schema(text, "MAP<STRING, VARIANT>")


def json_shape(text: ColumnOrName) -> Column:
    """Classify valid JSON as 'object', 'list' or 'scalar'. Return null for invalid JSON.

    ``from_json`` returns partial results for malformed input and ignores anything after the first
    value. Wrapping the input with a trailing sentinel field forces it to consume the whole string.
    """
    text = as_column(text)
    wrapped = concat(lit('{"value":'), text, lit(',"complete":true}'))
    json_type = (
        when(text.rlike(r"^\s*+\{"), "object")
        .when(text.rlike(r"^\s*+\["), "list")
        .otherwise("scalar")
    )
    return when(
        parse_json_with_schema(wrapped, "complete BOOLEAN")["complete"], json_type
    )
