"""String similarity based on the Jaccard index of character trigrams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    concat,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[\p{L}\p{Nd}]+"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{Nd}]+"

# Matches three characters within one padded word. The lookahead allows overlapping matches.
_TRIGRAM_PATTERN = r"(?=(.[^ ].|  [^ ]))."


def _extract_trigrams(text: Column | str) -> Column:
    padded = concat(
        lit("  "), regexp_replace(lower(text), _WORD_SEPARATOR_PATTERN, "  "), lit(" ")
    )
    return regexp_extract_all(padded, lit(_TRIGRAM_PATTERN), 1)


def trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams of the lowercased words, each padded with two leading spaces and one trailing.

    For example, ``cat`` yields ``"  c"``, ``" ca"``, ``"cat"`` and ``"at "``.
    """
    return array_distinct(_extract_trigrams(text))


def trigram_hashes(text: Column | str) -> Column:
    """Return the distinct trigrams as 64-bit hashes, which are cheaper to shuffle and intersect."""
    return array_distinct(
        transform(_extract_trigrams(text), lambda trigram: xxhash64(trigram))
    )


def jaccard_from_counts(intersection_size: Column, total_size: Column) -> Column:
    """Compute Jaccard similarity from the intersection size and the sum of both set sizes; 0 for empty sets.

    A single correctly rounded division preserves the ordering and ties of the exact fractions,
    so 3/10 meets a threshold of 0.3.
    """
    return intersection_size / greatest(total_size - intersection_size, lit(1))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two arrays of distinct elements; null if either is null."""
    return jaccard_from_counts(
        array_size(array_intersect(left, right)), array_size(left) + array_size(right)
    )


def trigram_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the trigram similarity of two strings, from 0 to 1, ignoring case, punctuation and word order."""
    return jaccard_similarity(trigrams(left), trigrams(right))


def min_similarity_score(*scores: Column | str) -> Column:
    """Return the minimum non-null score, so that a shared address alone does not produce a match."""
    return least(*scores, lit(None))


def round_score(score: Column | str) -> Column:
    """Round a score half up to two decimal places for publishing; 23/40 becomes 0.58."""
    return F.round(score, 2)
