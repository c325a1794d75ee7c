"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnull, lit, struct

BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``BROADCAST_ROWS`` rows; otherwise leave it to be shuffled.

    Expects a materialized DataFrame with a few fixed-width columns.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand struct fields into columns without a temporary column that could collide with an input column."""
    return df.withColumn(field_names[0], struct_col).withColumns(
        {name: col(field_names[0])[name] for name in field_names}
    )


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive prefix sum within each group for every entry in ``values``. Group keys must not be null.

    Each group is ordered by ``bucket``, then by ``order_cols``. One window runs over a bucket's rows and
    another over the bucket totals, so with about sqrt(n) buckets no task processes more than sqrt(n) of n rows.
    """

    def build_prefix_sums(window) -> dict[str, Column]:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: coalesce(F.sum(name).over(preceding_rows), lit(0)) for name in values
        }

    bucket_keys = [*group_cols, "_bucket"]
    bucketed_df = df.withColumns({"_bucket": bucket, **values})
    bucket_totals = bucketed_df.groupBy(*bucket_keys).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    bucket_offsets = bucket_totals.withColumns(
        build_prefix_sums(
            Window.partitionBy(*group_cols or [isnull("_bucket")]).orderBy("_bucket")
        )
    )
    return (
        bucketed_df.withColumns(
            build_prefix_sums(Window.partitionBy(*bucket_keys).orderBy(*order_cols))
        )
        .join(
            bucket_offsets.select(*bucket_keys, struct(*values).alias("_base")),
            bucket_keys,
        )
        .withColumns({name: col(name) + col("_base")[name] for name in values})
        .drop("_bucket", "_base")
    )
