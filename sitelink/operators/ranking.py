"""Distributed ranking and row numbering for groups of any size.

A window function processes each group in a single task, and a global rank does so for all rows.
Here rows are range-partitioned by the sort order and numbered within each partition, then
offset by the row counts of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    isnull,
    rank,
    row_number,
    spark_partition_id,
)

from sitelink.operators.relational import join_null_safe
from sitelink.sources.scratch import materialize

# Sort columns in order of precedence, each with its direction, such as ``F.desc_nulls_first``.
SortOrder = Mapping[str, Callable[[str], Column]]


def with_row_number(
    df: DataFrame, group_keys: Sequence[str], order: SortOrder, output_column: str
) -> DataFrame:
    """Number the rows of each group from 1; tied rows get consecutive numbers."""
    partitioned = _partition_by_range(df, [*group_keys, *_build_sort_columns(order)])
    offsets = _count_rows_in_earlier_ranges(partitioned, group_keys, "_offset")
    local_row_number = row_number().over(
        Window.partitionBy("_range", *group_keys).orderBy(*_build_sort_columns(order))
    )
    numbered = join_null_safe(
        partitioned.withColumn("_local", local_row_number),
        offsets,
        ["_range", *group_keys],
        "left",
    )
    return numbered.selectExpr(
        *df.columns, f"_local + coalesce(_offset, 0) AS {output_column}"
    )


def with_rank(df: DataFrame, order: SortOrder, output_column: str) -> DataFrame:
    """Sort the rows and prepend a global rank: 1 plus the number of rows that sort strictly earlier."""
    partitioned = _partition_by_range(df, _build_sort_columns(order))
    local_rank = rank().over(
        Window.partitionBy("_range").orderBy(*_build_sort_columns(order))
    )
    ranked = partitioned.withColumn("_local", local_rank).join(
        _count_rows_in_earlier_ranges(partitioned, [], "_offset"), "_range", "left"
    )
    tie_counts = _count_rows_in_earlier_ranges(partitioned, list(order), "_ties")
    return (
        join_null_safe(ranked, tie_counts, ["_range", *order], "left")
        .orderBy("_range", "_local")
        .selectExpr(
            f"_local + coalesce(_offset, 0) - coalesce(_ties, 0) AS {output_column}",
            *df.columns,
        )
    )


def _build_sort_columns(order: SortOrder) -> list[Column]:
    return [direction(column) for column, direction in order.items()]


def _partition_by_range(
    df: DataFrame, sort_columns: Sequence[Column | str]
) -> DataFrame:
    """Add the range partition id as ``_range`` and materialize the result, since range bounds are sampled.

    The input partition id is the last sort key, so large groups of equal rows are also split.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *sort_columns, "_origin"
    )
    return materialize(
        partitioned.select(*df.columns, spark_partition_id().alias("_range")), "ranges"
    )


def _count_rows_in_earlier_ranges(
    partitioned: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """For each key that spans range partitions, count its rows in the preceding partitions.

    Only one key can cross each boundary, so the result has at most one row per range.
    """
    # Without keys the window covers only one row per range; a constant key avoids Spark's unpartitioned window warning.
    key_window = Window.partitionBy(*keys or [isnull("_range")])
    preceding_window = key_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = partitioned.groupBy("_range", *keys).count()
    return broadcast(
        counts.select(
            "_range", *keys, F.sum("count").over(preceding_window).alias(output_column)
        ).filter(f"{output_column} > 0")
    )
