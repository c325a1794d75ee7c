"""Direct identifiers in a text: e-mail and IP addresses, card and phone numbers, found by JVM expressions."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    exists,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from sitelink.llm.expressions import let, prefix_scan


@dataclass(frozen=True)
class Detector:
    """A kind of protected entity. Matches that are not valid are dropped, and their text is not searched again."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    # The one spelling under which all mentions of an entity are counted.
    canonical: Callable[[Column], Column] = lower
    # Characters of which every match holds one. Looking for them is far cheaper than running the pattern.
    triggers: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return length(_extract_digits(value)).between(12, 19) & (
        aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# Possessive loops keep long runs off the JVM's stack, and the look-behinds keep a search that has
# failed at the start of a run from being repeated at each of its characters. Neither changes a match.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
DETECTORS = (
    Detector("email", _EMAIL_PATTERN, triggers="@"),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        triggers=string.digits,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card_number,
        _extract_digits,
        triggers=string.digits,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone_number,
        _extract_digits,
        triggers="+",
    ),
)


def find_matches(text: Column, detector: Detector) -> Column:
    """The valid leftmost matches: ``start`` and ``end`` in code points (end exclusive), and the canonical ``value``."""

    def located(found: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(found))
        ends = prefix_scan(
            zip_with(gaps, found, lambda gap, match: length(gap) + length(match)),
            lambda a, b: a + b,
        )
        return array_compact(zip_with(found, ends, described))

    def described(match: Column, end: Column) -> Column:
        fields = (
            (end - length(match)).alias("start"),
            end.alias("end"),
            detector.canonical(match).alias("value"),
        )
        return when(detector.is_valid(match), struct(*fields))

    def any_valid(found: Column) -> Column:
        return exists(found, lambda match: detector.is_valid(match))

    matches = regexp_extract_all(text, lit(detector.pattern), 0)
    if detector.triggers:
        matches = when(
            exists(
                lit(list(detector.triggers)), lambda trigger: text.contains(trigger)
            ),
            matches,
        )
    return let(
        matches, lambda found: when(any_valid(found), located(found)).otherwise(array())
    )


def find_identifiers(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """The matches of all detectors, each with its ``kind`` and that kind's ``rank``. Kinds may overlap."""

    def tagged(rank: int, detector: Detector) -> Column:
        return transform(
            find_matches(text, detector),
            lambda match: match.withField("rank", lit(rank)).withField(
                "kind", lit(detector.kind)
            ),
        )

    return concat(*(tagged(rank, detector) for rank, detector in enumerate(detectors)))
