"""Parse raw strings into typed values.

Each parser trims surrounding spaces and returns null for invalid input, so a value is
malformed if and only if it is non-blank and parses to null. Formats are validated
first because Spark's casts are too permissive: they accept ``2024`` as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, regexp_replace, trim, when

# Accepted boolean literals, matched case-insensitively.
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

# A lowercase UUID, with or without hyphens, optionally in braces.
_UUID_DIGITS = r"(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{32})"
UUID_PATTERN = rf"\A(?:{_UUID_DIGITS}|\{{{_UUID_DIGITS}\}})\z"

# An ISO date (year 0001 or later) with an optional time and UTC offset.
_YEAR = r"(?:[1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])"
_TIME = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
TIMESTAMP_PATTERN = rf"\A{_YEAR}-\d\d-\d\d(?:{_TIME}{TIMEZONE_PATTERN}?)?\z"


def parse_uuid(text: Column | str) -> Column:
    """Parse a UUID into its canonical lowercase, hyphenated form."""
    normalized = lower(trim(text))
    without_braces = btrim(normalized, lit("{}"))
    hyphenated = regexp_replace(
        without_braces, r"\A(\w{8})(\w{4})(\w{4})(\w{4})", "$1-$2-$3-$4-"
    )
    return when(normalized.rlike(UUID_PATTERN), hyphenated)


def parse_boolean(text: Column | str) -> Column:
    normalized = lower(trim(text))
    return when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def parse_timestamp(text: Column | str) -> Column:
    """Parse a timezone-naive timestamp. Any UTC offset is ignored, and a missing time defaults to midnight."""
    trimmed = trim(text)
    without_timezone = regexp_replace(trimmed, rf"{TIMEZONE_PATTERN}\z", "")
    return when(
        trimmed.rlike(TIMESTAMP_PATTERN), without_timezone.try_cast("timestamp_ntz")
    )


def parse_date(text: Column | str) -> Column:
    """Parse a date, ignoring any time or UTC offset."""
    trimmed = trim(text)
    return when(trimmed.rlike(TIMESTAMP_PATTERN), trimmed.try_cast("date"))
