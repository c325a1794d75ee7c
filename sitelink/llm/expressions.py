"""Array expression helpers for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log n passes, doubling the stride each time (Hillis and Steele, 1986)."""

    def apply_scan_pass(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, index: when(index < stride, value).otherwise(
                combine(get(acc, index - stride), value)
            ),
        )

    return let(
        values,
        lambda array: aggregate(_powers_of_two(size(array)), array, apply_scan_pass),
    )


def lower_bound(sorted_values: Column, value: Column) -> Column:
    """Count the elements less than ``value`` using binary search. Bind the ascending array with :func:`let` first."""
    return aggregate(
        reverse(_powers_of_two(size(sorted_values))),
        lit(0),
        lambda count, step: when(
            get(sorted_values, count + step - 1) < value, count + step
        ).otherwise(count),
    )


def _powers_of_two(limit: Column) -> Column:
    """Return the powers of two from 1 up to and including ``limit``."""
    exponents = sequence(lit(0), length(F.bin(limit)) - 1)
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )
