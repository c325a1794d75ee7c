"""Numeric cell formatting shared by the .xls and .xlsx readers."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from decimal import Decimal

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
BUILT_IN_DATE_FORMATS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59), *range(71, 82)]
)

# Matches quoted, escaped and padding characters, and bracketed colours or locales, but not elapsed time like [h].
_DECORATION = r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]'


def is_date_format(format_id: int, custom_formats: dict[int, str]) -> bool:
    if format_id not in custom_formats:
        return format_id in BUILT_IN_DATE_FORMATS
    return (
        re.search("[ymdhs]", re.sub(_DECORATION, "", custom_formats[format_id].lower()))
        is not None
    )


def format_numeric_cell(number: float, is_date: bool, is_1904_epoch: bool) -> str:
    """Format a cell as a timestamp rounded to the second, an integer, or the shortest decimal representation."""
    if is_date:
        # The 1900 date system includes a nonexistent 29 February 1900, so shift earlier dates forward a day.
        epoch = (
            datetime(1904, 1, 1)
            if is_1904_epoch
            else datetime(1899, 12, 31 if 1 <= number < 60 else 30)
        )
        try:
            return (epoch + timedelta(seconds=round(number * 86400))).isoformat(" ")
        except OverflowError:
            return format_numeric_cell(number, False, is_1904_epoch)
    decimal_value = Decimal(repr(number))
    return (
        str(int(decimal_value)) if number == int(number) else format(decimal_value, "f")
    )
