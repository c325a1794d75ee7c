"""Relational helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sitelink.sources.scratch import materialize

# Compressed input sizes: the minimum that justifies a separate task, and what Spark would assign per core anyway.
MIN_BYTES_PER_TASK = 128 * 2**10
TARGET_BYTES_PER_CORE = 8 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_aggregate(
    df: DataFrame,
    aggregate_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate that has one row per key.

    Without materialization, the join would reuse the aggregate's shuffle partitioning and send
    all rows of a skewed key to one task. Once the aggregate is materialized, Spark can broadcast
    it if it is small and split the skewed key if it is not.
    """
    return df.join(materialize(aggregate_df, "per-key"), on, how)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert or replace rows by a non-null key."""
    return (
        target.join(updates.select(*keys), list(keys), "anti")
        .unionByName(updates)
        .select(*target.columns)
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, treating null keys as equal.

    Spark applies the limit before and after the shuffle, so a skewed key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    Spark sizes tasks by bytes and assigns a few megabytes to a single task. An input that is
    large or has many files already has enough tasks and is not shuffled.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = _estimate_input_bytes(df)
    num_partitions = min(num_cores, input_bytes // MIN_BYTES_PER_TASK)
    if input_bytes > num_cores * TARGET_BYTES_PER_CORE or num_partitions <= max(
        1, len(df.inputFiles())
    ):
        return df
    return df.repartition(num_partitions)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's source tables from statistics captured when they were opened."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
