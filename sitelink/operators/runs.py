"""Represent a few runs' snapshots of a table as one DataFrame, so shared rows are processed once.

Each row has an ``in_runs`` bitmask, in which bit n is set if the row belongs to run n.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode_outer,
    get,
    lit,
    struct,
    when,
)

RUN_MASK_COLUMN = "in_runs"

# An aggregate function that returns one of its input values: min or max.
AggregateFunction = Callable[[Column], Column]


def build_run_mask(conditions: Iterable[Column]) -> Column:
    """Build the ``in_runs`` bitmask from one condition per run."""
    return sum(
        when(condition, 1 << run).otherwise(0)
        for run, condition in enumerate(conditions)
    )


def assign_to_all_runs(df: DataFrame, n_runs: int) -> DataFrame:
    return df.withColumn(RUN_MASK_COLUMN, lit((1 << n_runs) - 1))


def restrict_to_runs(df: DataFrame, run_mask: Column) -> DataFrame:
    """Restrict each row to the runs in ``run_mask``, dropping rows that no longer belong to any run."""
    return df.withColumn(
        RUN_MASK_COLUMN,
        (
            run_mask.bitwiseAND(col(RUN_MASK_COLUMN))
            if RUN_MASK_COLUMN in df.columns
            else run_mask
        ),
    ).filter(f"{RUN_MASK_COLUMN} != 0")


def filter_by_run(df: DataFrame, run: int) -> DataFrame:
    return df.filter(_is_in_run(run)).drop(RUN_MASK_COLUMN)


def aggregate_by_run(
    value: Column, n_runs: int, agg_func: AggregateFunction = F.min
) -> Column:
    """Aggregate ``value`` into an array with one element per run, null for runs with no rows."""
    return array(*(agg_func(when(_is_in_run(run), value)) for run in range(n_runs)))


def explode_runs(df: DataFrame, column: str, n_runs: int) -> DataFrame:
    """Explode an :func:`aggregate_by_run` column into one row per distinct value, masked to the runs with that value."""
    exploded = df.withColumn("_value", explode_outer(array_distinct(column)))
    run_mask = build_run_mask(
        get(column, run).eqNullSafe(col("_value")) for run in range(n_runs)
    )
    return (
        restrict_to_runs(exploded, run_mask)
        .drop(column)
        .withColumnRenamed("_value", column)
    )


def select_best_by_run(
    df: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[Column | str],
    n_runs: int,
    agg_func: AggregateFunction = F.min,
) -> DataFrame:
    """Select the min or max row per group and run, comparing ``sort_keys`` and then the other columns, nulls lowest.

    Using an aggregate means a skewed key shuffles only one row per task. Null keys are treated as equal.
    """
    value_columns = [
        name for name in df.columns if name not in (*keys, RUN_MASK_COLUMN)
    ]
    sortable_row = struct(
        struct(*sort_keys).alias("rank"), struct(*value_columns).alias("row")
    )
    best_rows = df.groupBy(*keys).agg(
        aggregate_by_run(sortable_row, n_runs, agg_func).row.alias("_row")
    )
    return (
        explode_runs(best_rows, "_row", n_runs)
        .filter("_row IS NOT NULL")
        .select(*keys, "_row.*", RUN_MASK_COLUMN)
    )


def _is_in_run(run: int) -> Column:
    return col(RUN_MASK_COLUMN).bitwiseAND(1 << run) != 0
