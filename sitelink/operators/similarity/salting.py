"""Hot key salting for skewed many-to-many joins.

Adaptive query execution splits partitions by byte size, but the cost of these joins is the product
of two row counts. Rows are therefore counted per key and sharded on both sides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sitelink.operators.relational import union_all
from sitelink.sources.scratch import materialize

# Maximum rows per join key on either side; keys with more rows are salted.
SHARD_ROWS = 4_000

HAS_BOTH_SIDES = "_probes > 0 AND _targets > 0"
SHARD_COLUMNS = "_probe_shard", "_target_shard"

# Adds columns that are cheaper to compute after a shuffle than to include in it.
DataFrameTransform = Callable[[DataFrame], DataFrame]


def count_rows_per_key(probes: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """Count the rows per key on each side, as ``_probes`` and ``_targets``."""
    tagged = union_all(
        [
            probes.selectExpr(key, "true AS is_probe"),
            targets.selectExpr(key, "false AS is_probe"),
        ]
    )
    counts = expr("count_if(is_probe) AS _probes"), expr(
        "count_if(NOT is_probe) AS _targets"
    )
    return tagged.groupBy(key).agg(*counts)


def join_sides(probes: DataFrame, targets: DataFrame, *keys: str) -> DataFrame:
    """Equi-join the two sides, aliased as ``probe`` and ``target``.

    Both sides have been expanded in ways that Spark's size estimate ignores, so neither is safe to broadcast.
    """
    return probes.alias("probe").join(targets.hint("merge").alias("target"), list(keys))


def repartition_for_join(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for a small but compute-heavy join. An explicit partition count prevents AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def salt_sides(
    probes: DataFrame, targets: DataFrame, shard_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``SHARD_COLUMNS`` to both sides, splitting each key into tiles of up to about ``shard_rows`` rows per side.

    Rows must include their key's counts from :func:`count_rows_per_key`; null counts mean a small key. Each row
    is hashed to one shard of its own side and replicated to every shard of the other, so each
    pair is still joined exactly once.
    """

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        own_shards, other_shards = (
            f"ceil(coalesce(_{name}s, 1) / {shard_rows})" for name in (side, other_side)
        )
        return df.selectExpr(
            "*",
            f"if({own_shards} = 1, 0, pmod(xxhash64(*), {own_shards})) AS _{side}_shard",
            f"explode(sequence(0L, {other_shards} - 1)) AS _{other_side}_shard",
        )

    return add_salt(probes, "probe", "target"), add_salt(targets, "target", "probe")


def salted_join(
    probes: DataFrame,
    targets: DataFrame,
    key: str,
    shard_rows: int,
    post_shuffle: DataFrameTransform | None = None,
) -> DataFrame:
    """Run :func:`join_sides` on the salted key, so that each tile is joined independently."""
    sides = (
        repartition_for_join(side, key, *SHARD_COLUMNS)
        for side in salt_sides(probes, targets, shard_rows)
    )
    return join_sides(
        *(post_shuffle(side) if post_shuffle else side for side in sides),
        key,
        *SHARD_COLUMNS,
    )


def skew_join(
    probes: DataFrame,
    targets: DataFrame,
    key: str,
    shard_rows: int = SHARD_ROWS,
    post_shuffle: DataFrameTransform | None = None,
) -> DataFrame:
    """Join two materialized DataFrames, salting keys that have more than ``shard_rows`` rows on either side."""
    counts = count_rows_per_key(probes, targets, key).filter(
        f"greatest(_probes, _targets) > {shard_rows}"
    )
    hot_keys = materialize(counts, "hot-keys")
    return salted_join(
        with_hot_key_counts(probes, hot_keys, key),
        with_hot_key_counts(targets, hot_keys, key),
        key,
        shard_rows,
        post_shuffle,
    )


def with_hot_key_counts(df: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Add the row counts of hot keys, and drop rows whose hot key is missing from the other side."""
    return df.join(hot_keys, key, "left").filter(f"coalesce({HAS_BOTH_SIDES}, true)")
