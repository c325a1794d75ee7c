"""Change data capture between two full exports of a source.

A record's content is the set of its distinct rows over the business columns, compared with exact, null-safe
equality. That set is never collected in one place, so arbitrarily skewed ids are supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from sitelink.operators.relational import join_aggregate, union_all
from sitelink.schemas import LINEAGE_FIELDS, Source

_LINEAGE_COLUMNS = [field.name for field in LINEAGE_FIELDS]


def record_changes(old_df: DataFrame, new_df: DataFrame, source: Source) -> DataFrame:
    """Return every distinct row of each added, changed or removed record. Rows with a null id are excluded.

    In addition to ``record_id`` and ``change_kind``, the ``old`` and ``new`` structs hold the row and its
    lineage in each export, or null if the row is absent from that export.
    """
    exports = [
        old_df.withColumn("is_new", lit(False)),
        new_df.withColumn("is_new", lit(True)),
    ]
    combined_df = (
        union_all(exports)
        .withColumn("record_id", col(source.id_column))
        .filter("record_id IS NOT NULL")
    )

    def aggregate_lineage(condition: str) -> Column:
        return F.min(when(expr(condition), struct(*_LINEAGE_COLUMNS)))

    def build_row_image(side: str) -> Column:
        lineage_fields = (col(side)[name].alias(name) for name in _LINEAGE_COLUMNS)
        return when(isnotnull(side), struct(*source.columns, *lineage_fields)).alias(
            side
        )

    return (
        join_aggregate(
            combined_df, _find_changed_records(combined_df, source), "record_id"
        )
        .groupBy("record_id", "change_kind", *source.columns)
        .agg(
            aggregate_lineage("NOT is_new").alias("old"),
            aggregate_lineage("is_new").alias("new"),
        )
        .select(
            "record_id", "change_kind", build_row_image("old"), build_row_image("new")
        )
    )


def replay_changes(changes: DataFrame, source: Source) -> DataFrame:
    """Return the distinct rows left after replaying the changes of consecutive exports, starting from the first export."""
    row_delta = isnotnull("new").cast("int") - isnotnull("old").cast("int")
    deltas_df = changes.select(
        coalesce("new", "old").alias("row"), row_delta.alias("gained")
    ).select("row.*", "gained")
    return (
        deltas_df.groupBy(*source.columns)
        .agg(F.sum("gained").alias("gained"))
        .filter("gained > 0")
        .drop("gained")
    )


def _find_changed_records(df: DataFrame, source: Source) -> DataFrame:
    """Return the ``change_kind`` of each record that differs. For the unchanged majority, only row hashes are shuffled."""
    row_hash = unhex(sha2(to_json(struct(*source.columns)), 256))
    presence_df = df.groupBy("record_id", row_hash).agg(
        expr("bool_or(NOT is_new) AS in_old"), expr("bool_or(is_new) AS in_new")
    )
    change_kind = """
        CASE WHEN NOT bool_or(in_old) THEN 'added'
             WHEN NOT bool_or(in_new) THEN 'removed'
             WHEN bool_or(in_old != in_new) THEN 'changed' END AS change_kind
    """
    return (
        presence_df.groupBy("record_id")
        .agg(expr(change_kind))
        .filter("change_kind IS NOT NULL")
    )
