"""Change data capture (CDC): derive added, changed and removed records from full exports.

Each day's raw tables and changes are committed atomically, so an interrupted load stores neither.
Reloading the latest day overwrites its changes; earlier days are immutable.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from sitelink.concurrency import map_concurrently
from sitelink.operators.differences import record_changes, replay_changes
from sitelink.operators.relational import union_all
from sitelink.plans.ingest import (
    DayLoad,
    Exports,
    list_export_dates,
    raw_name,
    write_day,
)
from sitelink.schemas import SOURCES, Source
from sitelink.sources.warehouse import Update, Warehouse

_SUMMARY = (
    "export_date date, record_id string, change_kind string, previous_export_date date"
)


def feed_name(source: Source) -> str:
    return f"feeds/{source.name}"


def load_with_changes(files_df: DataFrame, warehouse: Warehouse) -> list[DayLoad]:
    """Load exports from the feed's latest date onward, in date order, and append each load's changes.

    A failed or skipped load appends nothing; the next successful load captures the missed changes.
    """
    latest_feed_date = max(
        warehouse.last_date(feed_name(source)) or date.min for source in SOURCES
    )
    export_dates = [
        day for day in list_export_dates(files_df) if day >= latest_feed_date
    ]
    exports = Exports.decode(files_df.filter(col("export_date").isin(export_dates)))
    return [_load_day(exports, warehouse, day) for day in export_dates]


def read_change_feeds(warehouse: Warehouse) -> DataFrame:
    """Return one row per export date, source and record in the stored change feeds."""
    return union_all(
        warehouse.read(feed_name(source), if_missing=_SUMMARY).selectExpr(
            "export_date",
            f"'{source.name}' AS source_name",
            "record_id",
            "change_kind",
            "previous_export_date",
        )
        for source in SOURCES
    ).distinct()


def read_records_as_of(warehouse: Warehouse, source: Source, day: date) -> DataFrame:
    """Replay the change feed to reconstruct a raw table's distinct rows with non-null IDs as of ``day``."""
    return replay_changes(
        warehouse.read(feed_name(source)).filter(col("export_date") <= day), source
    )


def _load_day(exports: Exports, warehouse: Warehouse, day: date) -> DayLoad:
    with warehouse.update() as update:
        load = write_day(exports, update, day)
        map_concurrently(
            warehouse.spark,
            lambda source: _append_changes(warehouse, update, source, day),
            load.raw,
        )
    return load


def _append_changes(
    warehouse: Warehouse, update: Update, source: Source, day: date
) -> None:
    # Track the feed's last two loads under separate names, since other jobs also overwrite the raw table.
    feed_table = feed_name(source)
    partition = day.isoformat()
    latest_snapshot = f"{feed_table}_last_load"
    previous_snapshot = f"{feed_table}_load_before"
    feed_dates = warehouse.dates(feed_table)
    if latest_snapshot in update and day not in feed_dates:
        update.copy(latest_snapshot, previous_snapshot)
    update.copy(raw_name(source), latest_snapshot)

    new_df = update.read(latest_snapshot)
    old_df = (
        update.read(previous_snapshot)
        if previous_snapshot in update
        else new_df.limit(0)
    )
    previous_date = max(
        (feed_date for feed_date in feed_dates if feed_date < day), default=None
    )
    date_columns = {
        "export_date": lit(day),
        "previous_export_date": lit(previous_date).cast("date"),
    }
    update.put(
        feed_table,
        partition,
        record_changes(old_df, new_df, source).withColumns(date_columns),
    )
    missing_id_df = new_df.filter(isnull(source.id_column)).withColumn(
        "reason", lit(f"missing {source.id_column}")
    )
    update.put(f"rejects/{source.name}_feed", partition, missing_id_df)
