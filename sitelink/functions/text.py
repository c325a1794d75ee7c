"""Text cleaning and normalization. All functions propagate nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, lower, nullif, regexp_replace, trim

# Unicode whitespace, excluding non-breaking spaces, which are treated as part of a word.
WHITESPACE_PATTERN = r"[\t-\r \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"

# Characters trimmed from both ends of a match key.
END_PUNCTUATION = " ,."


def trim_text(text: Column | str) -> Column:
    """Trim leading and trailing ASCII spaces; blank values become empty strings."""
    return trim(text)


def blank_to_null(text: Column | str) -> Column:
    """Trim leading and trailing ASCII spaces; blank values become null."""
    return nullif(trim(text), lit(""))


def strip_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, except non-breaking spaces."""
    return regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def fold_case(text: Column | str, upper: bool = False) -> Column:
    """Convert text to lowercase or uppercase. Match keys use lowercase, which preserves the German sharp s."""
    return F.upper(text) if upper else lower(text)


def normalize_text(text: Column | str) -> Column:
    """Normalize a name or address into a match key.

    Lowercases the text, collapses consecutive whitespace to a single space, and trims spaces,
    commas and periods from both ends. Accents and internal punctuation are preserved.
    """
    return btrim(
        regexp_replace(fold_case(text), f"{WHITESPACE_PATTERN}+", " "),
        lit(END_PUNCTUATION),
    )
