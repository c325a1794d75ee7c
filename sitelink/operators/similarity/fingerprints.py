"""Per-row fingerprints of trigram sets, with a bitmap prefilter and an exact similarity check for row pairs.

Pairs are joined DataFrames whose sides are aliased ``probe`` and ``target``. Helper columns
start with an underscore and are excluded from results.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from sitelink.functions.similarity import (
    jaccard_from_counts,
    jaccard_similarity,
    trigram_hashes,
    min_similarity_score,
)

# Indices of the 64-bit words in a bitmap. Three words keep it sparse for typical names and addresses.
BITMAP_WORD_INDICES = range(3)

# Relaxes bounds to absorb floating-point error, so that a pair exactly at the threshold passes.
ROUNDING_TOLERANCE = 1e-9


def with_fingerprints(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add each field's trigram hashes, trigram count, and a bitmap with one bit set per trigram.

    These columns are about ten times the size of the text, so add them after a shuffle and do not persist them.
    """
    # Split the hash range evenly across the bitmap words.
    bounds = [
        word * 2**64 // len(BITMAP_WORD_INDICES) - 2**63
        for word in range(len(BITMAP_WORD_INDICES) + 1)
    ]
    sizes = [f"array_size(_{field}_grams) AS _{field}_size" for field in fields]
    bitmaps = [
        f"""aggregate(_{field}_grams, 0L, (bits, gram) ->
                if(gram >= {low}L AND gram <= {high - 1}L, bits | shiftleft(1L, hash(gram)), bits)
            ) AS _{field}_bits{word}"""
        for field in fields
        for word, (low, high) in enumerate(pairwise(bounds))
    ]
    trigram_cols = {f"_{field}_grams": trigram_hashes(field) for field in fields}
    return df.withColumns(trigram_cols).selectExpr("*", *sizes, *bitmaps)


def fingerprint_columns(fields: Sequence[str]) -> list[str]:
    """Return the names of the fixed-width columns that :func:`may_meet_threshold` reads."""
    return [
        f"_{field}_{suffix}"
        for field in fields
        for suffix in ("size", *(f"bits{word}" for word in BITMAP_WORD_INDICES))
    ]


def may_meet_threshold(fields: Sequence[str], threshold: float) -> Column:
    """Build a cheap join prefilter that never rejects a pair at or above the threshold.

    Each bit that differs between two bitmaps implies a trigram found in only one text, and
    similar texts have few of those (Sandes, Teodoro and Melo, Information Systems 2020).
    A null field has no score, so it always passes.
    """
    max_diff_ratio = (1 - threshold) / (1 + threshold) + ROUNDING_TOLERANCE
    conditions = []
    for field in fields:
        probe, target = f"probe._{field}", f"target._{field}"
        hamming_distance = " + ".join(
            f"bit_count({probe}_bits{word} ^ {target}_bits{word})"
            for word in BITMAP_WORD_INDICES
        )
        conditions.append(
            f"coalesce({hamming_distance} <= {max_diff_ratio}D * ({probe}_size + {target}_size), true)"
        )
    return expr(" AND ".join(conditions))


def is_canonical_pair(probes: DataFrame) -> Column:
    """Build the condition that keeps each self-join pair once. Always true if there is no ``_order`` column."""
    return expr(
        "probe._order < target._order" if "_order" in probes.columns else "true"
    )


def meets_threshold(fields: Sequence[str], threshold: float) -> Column:
    """Build the exact threshold condition, for callers that do not need the scores."""
    scores = (
        jaccard_similarity(f"probe._{field}_grams", f"target._{field}_grams")
        for field in fields
    )
    return min_similarity_score(*scores) >= threshold


def apply_threshold(
    pairs: DataFrame,
    probes: DataFrame,
    targets: DataFrame,
    fields: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Compute exact scores and keep the pairs whose minimum non-null score meets the threshold.

    Returns the payload columns of ``probes`` and ``targets`` as the structs ``probe`` and ``target``,
    and one ``<field>_score`` per field. Pairs without fingerprints are scored from their text columns.
    """
    trigram_cols = {
        f"_{side}_{field}": (
            col(f"{side}._{field}_grams")
            if f"_{field}_grams" in pairs.columns
            else trigram_hashes(f"{side}.{field}")
        )
        for side in ("probe", "target")
        for field in fields
    }
    counts_sql = ", ".join(
        f"""array_size(array_intersect(_probe_{field}, _target_{field})) AS _{field}_shared,
            array_size(_probe_{field}) + array_size(_target_{field}) AS _{field}_sizes"""
        for field in fields
    )
    scores = {
        f"{field}_score": jaccard_from_counts(
            expr(f"_{field}_shared"), expr(f"_{field}_sizes")
        )
        for field in fields
    }
    # The inline() generator ensures that each intersection is computed once. With plain columns, the
    # optimizer would copy the expression into the join condition for every reference.
    return (
        pairs.withColumns(trigram_cols)
        .selectExpr("*", f"inline(array(struct({counts_sql})))")
        .select(
            _as_struct(probes, "probe"),
            _as_struct(targets, "target"),
            *(score.alias(name) for name, score in scores.items()),
        )
        .filter(min_similarity_score(*scores) >= threshold)
    )


def get_payload_columns(df: DataFrame) -> list[str]:
    """Return the caller's column names, excluding underscore-prefixed helper columns."""
    return [name for name in df.columns if not name.startswith("_")]


def _as_struct(df: DataFrame, alias: str) -> Column:
    return expr(
        f"struct({', '.join(f'{alias}.{name}' for name in get_payload_columns(df))}) AS {alias}"
    )
