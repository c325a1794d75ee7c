"""Lineage metadata for raw rows, and the load and freshness metrics derived from it."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    lit,
    struct,
    unix_micros,
)

from sitelink.schemas import Source

# Optional columns that identify a row's position within the exports.
_EXPORT_POSITION_COLUMNS = ("export_date", "row_no")


@dataclass(frozen=True)
class LoadBatch:
    """A single loader run. All rows it loads, from any source, share its id and timestamp."""

    id: str = field(default_factory=lambda: str(uuid.uuid4()))
    loaded_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def add_lineage(records: DataFrame, batch: LoadBatch) -> DataFrame:
    """Add the batch id and load timestamp to records that already have a ``_source_file`` column."""
    return records.withColumns(
        {"_load_batch_id": lit(batch.id), "_loaded_at": lit(batch.loaded_at)}
    )


def enforce_raw_schema(records: DataFrame, source: Source) -> DataFrame:
    """Cast records to a source's raw schema by name. Missing columns become null; unknown ones raise an error."""
    position_columns = [
        name for name in _EXPORT_POSITION_COLUMNS if name in records.columns
    ]
    unknown_columns = sorted(
        set(records.columns) - {*source.raw_schema.names, *position_columns}
    )
    if unknown_columns:
        raise ValueError(
            f"{source.raw_table} has no column {', '.join(unknown_columns)}"
        )
    cast_exprs = [
        f"cast({column.name if column.name in records.columns else 'NULL'} AS {column.dataType.simpleString()})"
        f" AS {column.name}"
        for column in source.raw_schema
    ]
    return records.selectExpr(*cast_exprs, *position_columns)


def to_raw_table(records: DataFrame, source: Source, batch: LoadBatch) -> DataFrame:
    return enforce_raw_schema(add_lineage(records, batch), source)


def count_loaded_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Count rows and distinct ids per batch and source file."""
    return df.groupBy("_load_batch_id", "_source_file").agg(
        count("*").alias("row_count"),
        count_distinct(id_column).alias("distinct_ids"),
        F.max("_loaded_at").alias("loaded_at"),
    )


def source_freshness(df: DataFrame, now: datetime, max_age: timedelta) -> DataFrame:
    """Return one row describing a table's latest load and whether it is stale. An empty table is stale."""
    age_micros = unix_micros(lit(now)) - unix_micros("last._loaded_at")
    return (
        df.agg(F.max(struct("_loaded_at", "_load_batch_id")).alias("last"))
        .select(
            col("last._loaded_at").alias("last_loaded_at"),
            col("last._load_batch_id").alias("last_batch_id"),
            floor(age_micros.cast("decimal(20,0)") / 1_000_000)
            .cast("bigint")
            .alias("age_seconds"),
        )
        .withColumn(
            "is_stale",
            coalesce(col("age_seconds") > max_age.total_seconds(), lit(True)),
        )
    )
