"""Exact trigram-similarity joins within blocks, such as the sites of one city.

A block with few rows on at least one side is scanned: its fingerprints are compared in the
join condition, at a bounded cost per row, and only candidate pairs are emitted. A block that is
large on both sides uses the prefix index instead. Both strategies find every pair that
meets the threshold, so the limits affect performance but never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

from sitelink.concurrency import map_concurrently
from sitelink.operators.relational import join_aggregate, union_all
from sitelink.operators.similarity.fingerprints import (
    apply_threshold,
    is_canonical_pair,
    may_meet_threshold,
    get_payload_columns,
    meets_threshold,
    with_fingerprints,
)
from sitelink.operators.similarity.prefix_index import (
    find_similar_pairs,
    number_entries,
)
from sitelink.operators.similarity.salting import (
    SHARD_ROWS,
    count_rows_per_key,
    repartition_for_join,
    join_sides,
    salted_join,
    with_hot_key_counts,
)
from sitelink.sources.scratch import materialize

# Most misspellings score at least this high against their site, and searching at this threshold is far cheaper.
CLOSE_THRESHOLD = 0.6


@dataclass(frozen=True)
class JoinLimits:
    """Row-count thresholds that select the join strategy."""

    # Comparing a row with this many fingerprints costs about as much as indexing its trigrams.
    scan: int = 4_000
    # Above this size, a best-match search resolves close matches in a separate first pass.
    two_passes: int = 20_000
    shard: int = SHARD_ROWS
    # In a large block, a semi join tries this many targets before falling back to a full search.
    witnesses: int = 500
    # A small batch leaves most blocks without probes; pruning their targets early pays off above this count.
    idle: int = 50_000


DEFAULT_LIMITS = JoinLimits()


def build_blocking_key(*keys: str) -> Column:
    """Encode the key columns as a single string, which is null if any of them is null."""
    encoded_keys = ", ".join(f"length({key}), ':', {key}" for key in keys)
    return expr(f"concat({encoded_keys})")


def assign_blocks(df: DataFrame, *blocking_keys: Column) -> DataFrame:
    """Emit each row once per non-null blocking key, with the key in ``_block``."""
    return df.withColumn("_block", explode(array(*blocking_keys))).filter(
        "_block IS NOT NULL"
    )


def similarity_join(
    probes: DataFrame,
    targets: DataFrame,
    fields: Sequence[str],
    threshold: float,
    best_only: bool = False,
    limits: JoinLimits | None = None,
) -> DataFrame:
    """Return all pairs within a block whose minimum non-null score over ``fields`` meets the threshold.

    Both sides come from :func:`assign_blocks`. They are read more than once, so pass materialized tables.
    ``fields`` names one or two text columns. The result has the structs ``probe`` and ``target``
    and one unrounded ``<field>_score`` per field. With ``best_only``, pairs that score below their
    probe's best may be omitted. If the rows have an ``_order``, a probe only matches targets with a higher one.
    If both sides have ``in_runs``, a probe's best match is chosen per run, among the targets in that run.
    """
    validate_join_arguments(fields, threshold)
    limits = limits or DEFAULT_LIMITS

    def score_and_filter(pairs: DataFrame) -> DataFrame:
        return apply_threshold(pairs, probes, targets, fields, threshold)

    def add_fingerprints(side: DataFrame) -> DataFrame:
        return with_fingerprints(side, fields)

    block_sizes = count_rows_per_key(probes, targets, "_block")
    is_large = f"greatest(_probes, _targets) > {limits.scan}"
    max_smaller_side, should_prune_targets = block_sizes.selectExpr(
        f"max(least(_probes, _targets)) FILTER (WHERE {is_large})",
        f"sum(_targets) FILTER (WHERE _probes = 0) > greatest(sum(_targets) / 2, {limits.idle})",
    ).first()
    if should_prune_targets:
        targets = join_aggregate(
            targets, probes.select("_block").distinct(), "_block", "semi"
        )
    if max_smaller_side is None:
        pairs = join_sides(
            *(
                add_fingerprints(side.repartition("_block"))
                for side in (probes, targets)
            ),
            "_block",
        )
        return score_and_filter(
            pairs.filter(
                is_canonical_pair(probes) & may_meet_threshold(fields, threshold)
            )
        )

    large_blocks = materialize(block_sizes.filter(is_large), "large-blocks")
    use_index = expr(f"coalesce(least(_probes, _targets) > {limits.scan}, false)")

    def filter_blocks(side: DataFrame, condition: Column) -> DataFrame:
        return with_hot_key_counts(side, large_blocks, "_block").filter(condition)

    scanned = salted_join(
        filter_blocks(probes, ~use_index),
        filter_blocks(targets, ~use_index),
        "_block",
        limits.shard,
        add_fingerprints,
    )
    candidate_dfs = [
        scanned.filter(
            is_canonical_pair(probes) & may_meet_threshold(fields, threshold)
        )
    ]
    if max_smaller_side > limits.scan:
        entries = map_concurrently(
            probes.sparkSession,
            lambda side: number_entries(filter_blocks(side, use_index)),
            [probes, targets],
        )
        use_two_passes = (
            best_only
            and max_smaller_side > limits.two_passes
            and threshold < CLOSE_THRESHOLD
        )
        thresholds = [CLOSE_THRESHOLD, threshold] if use_two_passes else [threshold]
        candidate_dfs.append(
            find_similar_pairs(*entries, fields, thresholds, best_only, limits.shard)
        )
    return union_all(map(score_and_filter, candidate_dfs))


def similarity_semi_join(
    probes: DataFrame,
    targets: DataFrame,
    fields: Sequence[str],
    threshold: float,
    limits: JoinLimits | None = None,
) -> DataFrame:
    """Return the distinct probes, each in one block, that :func:`similarity_join` would match to any target.

    A common text is similar to much of its block, and one match is enough. Each probe therefore scans one
    shard of its block and stops at the first match; only unmatched probes search the whole block.
    """
    validate_join_arguments(fields, threshold)
    limits = limits or DEFAULT_LIMITS
    large_blocks = count_rows_per_key(probes, targets, "_block").filter(
        f"_targets > {limits.scan} OR _probes > {limits.shard}"
    )

    def scan_join(
        probe_df: DataFrame, target_df: DataFrame, how: str, *join_keys: str
    ) -> DataFrame:
        keys_match = expr(
            " AND ".join(f"probe.{key} = target.{key}" for key in join_keys)
        )
        is_match = (
            keys_match
            & may_meet_threshold(fields, threshold)
            & meets_threshold(fields, threshold)
        )
        probe_df, target_df = (
            with_fingerprints(repartition_for_join(side, *join_keys), fields)
            for side in (probe_df, target_df)
        )
        return probe_df.alias("probe").join(
            target_df.hint("merge").alias("target"), is_match, how
        )

    if large_blocks.isEmpty():
        return scan_join(probes, targets, "semi", "_block").select(
            *get_payload_columns(probes)
        )

    # Replicate any target shard that too many probes would scan, and spread the probes across the replicas.
    num_shards = f"if(_targets > {limits.scan}, ceil(_targets / {limits.witnesses}), 1)"
    num_copies = f"greatest(ceil(_probes / {num_shards} / {limits.shard}), 1)"
    large_blocks = materialize(
        large_blocks.selectExpr(
            "_block", f"{num_shards} AS _shards", f"{num_copies} AS _copies"
        ),
        "large-blocks",
    )
    salted_probes, salted_targets = (
        side.join(large_blocks, "_block", "left")
        .fillna({"_shards": 1, "_copies": 1})
        .withColumn("_shard", expr("pmod(xxhash64(*), _shards)"))
        for side in (probes, targets)
    )
    salted_probes = salted_probes.withColumn(
        "_copy", expr("pmod(xxhash64(*), _copies)")
    )
    salted_targets = salted_targets.withColumn(
        "_copy", expr("explode(sequence(0L, _copies - 1))")
    )
    join_keys = "_block", "_shard", "_copy"
    unmatched = scan_join(
        salted_probes.filter("_shards > 1"), salted_targets, "anti", *join_keys
    ).select(*probes.columns)
    fallback_pairs = similarity_join(
        materialize(unmatched, "unsettled"), targets, fields, threshold, limits=limits
    )
    matched = scan_join(salted_probes, salted_targets, "semi", *join_keys).select(
        *get_payload_columns(probes)
    )
    return matched.unionByName(fallback_pairs.select("probe.*").distinct())


def validate_join_arguments(fields: Sequence[str], threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    if len(fields) not in (1, 2):
        raise ValueError("name one or two fields to compare")
