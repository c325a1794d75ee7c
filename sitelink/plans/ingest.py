"""Ingest exported files into the string-typed raw tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from sitelink.concurrency import map_concurrently
from sitelink.operators.lineage import LoadBatch, to_raw_table
from sitelink.operators.relational import union_all
from sitelink.operators.sheets import (
    LOADABLE,
    conform_columns,
    get_rejected_files,
    detect_sheet_layouts,
)
from sitelink.schemas import SOURCES, Source
from sitelink.sources import csv_exports
from sitelink.sources.scratch import materialize
from sitelink.sources.spreadsheets.workbooks import decode_workbooks
from sitelink.sources.tables import create_local_df
from sitelink.sources.warehouse import Update, Warehouse

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

# Verdict for a workbook whose source cannot be inferred from its path.
MISPLACED = "misplaced"

REJECTED_FILES_TABLE = "rejects/files"
LOAD_REPORT_SCHEMA = """
    export_date date, source_name string, file_count bigint, faulty_files bigint, outcome string,
    table_rows bigint, table_export_date date
"""


def raw_name(source: Source) -> str:
    return f"raw/{source.raw_table}"


def list_export_dates(files_df: DataFrame) -> list[date]:
    return sorted(
        day for (day,) in files_df.select("export_date").dropna().distinct().collect()
    )


class LoadFailed(RuntimeError):
    """Raised for incomplete or invalid exports. ``faulty_files`` has each rejected ``file_name`` and its ``verdict``."""

    def __init__(self, summary: str, faulty_files: DataFrame):
        super().__init__(summary)
        self.faulty_files = faulty_files

    def lines(self) -> Iterator[str]:
        """Yield the summary, then one line per rejected file, fetching one partition at a time."""
        yield self.args[0]
        for file_name, verdict in (
            self.faulty_files.select("file_name", "verdict")
            .sort("file_name")
            .toLocalIterator()
        ):
            yield f"  {file_name} ({verdict})"

    def __str__(self) -> str:
        return "\n".join(self.lines())


@dataclass(frozen=True)
class Exports:
    """Decoded and materialized workbooks: the sheet ``rows``, and one ``layouts`` row per file."""

    rows: DataFrame
    layouts: DataFrame

    @classmethod
    def decode(
        cls, files_df: DataFrame, sources: Sequence[Source] = SOURCES
    ) -> Exports:
        """Decode workbooks from a DataFrame with ``file_name``, ``source_name``, ``export_date`` and ``content``."""
        source_files_df = files_df.filter(
            col("source_name").isin([source.name for source in sources])
        )
        rows_df = materialize(decode_workbooks(source_files_df), "sheet-rows")
        layouts = [
            detect_sheet_layouts(
                rows_df.filter(col("source_name") == source.name), source
            )
            for source in sources
        ]
        misplaced_df = (
            files_df.filter("source_name IS NULL")
            .drop("content")
            .withColumn("verdict", lit(MISPLACED))
        )
        return cls(rows_df, materialize(union_all([*layouts, misplaced_df]), "layouts"))

    def of_day(self, export_date: date) -> Exports:
        date_filter = col("export_date") == export_date
        return Exports(self.rows.filter(date_filter), self.layouts.filter(date_filter))

    def raw_rows(self, source: Source, batch: LoadBatch) -> DataFrame:
        """Return the records from the source's loadable files, conformed to its raw schema."""
        source_filter = col("source_name") == source.name
        records_df = conform_columns(
            self.rows.filter(source_filter), self.layouts.filter(source_filter), source
        )
        # Rebalance to avoid small files: each decoding task holds a few rows for every date and source.
        return to_raw_table(records_df, source, batch).hint("rebalance")


class SourceLoad(NamedTuple):
    file_count: int
    faulty_files: int
    outcome: str


@dataclass(frozen=True)
class DayLoad:
    """Per-source results of loading one day's exports."""

    export_date: date
    sources: dict[Source, SourceLoad]
    raw: dict[Source, DataFrame]
    refused: DataFrame

    @property
    def succeeded(self) -> bool:
        return all(load.outcome == LOADED for load in self.sources.values())

    def raise_if_failed(self) -> None:
        if self.succeeded:
            return
        errors = [
            f"no file of {source.name}"
            for source, load in self.sources.items()
            if not load.file_count
        ]
        if rejected_count := self.refused.count():
            errors.append(f"{rejected_count} faulty file{'s' * (rejected_count > 1)}")
        raise LoadFailed(
            f"cannot load the exports of {self.export_date}: {', '.join(errors)}",
            self.refused,
        )

    def report(self, warehouse: Warehouse) -> list[tuple]:
        """Return one ``LOAD_REPORT_SCHEMA`` row per source, with the load outcome and the raw table's current state."""

        def build_report_row(source: Source) -> tuple:
            table_name = raw_name(source)
            row_count = (
                warehouse.read(table_name).count() if table_name in warehouse else 0
            )
            return (
                self.export_date,
                source.name,
                *self.sources[source],
                row_count,
                warehouse.last_date(table_name),
            )

        return map_concurrently(warehouse.spark, build_report_row, self.sources)


def write_day(exports: Exports, update: Update, export_date: date) -> DayLoad:
    """Overwrite the raw tables with one day's exports. The caller must commit the update.

    Sources are validated in order. A source with no files or an invalid file fails, its table is left unchanged,
    and the remaining sources are skipped. A misplaced workbook could belong to any source, so it fails the first.
    """
    daily_exports = exports.of_day(export_date)
    counts_df = daily_exports.layouts.groupBy("source_name").agg(
        count("*"), count_if(col("verdict") != LOADABLE)
    )
    counts = {
        name: (file_count, rejected_count)
        for name, file_count, rejected_count in counts_df.collect()
    }
    loads, outcome = {}, LOADED
    for source in SOURCES:
        file_count, rejected_count = counts.get(source.name, (0, 0))
        if outcome != LOADED:
            outcome = SKIPPED
        elif rejected_count or not file_count or None in counts:
            outcome = FAILED
        loads[source] = SourceLoad(file_count, rejected_count, outcome)

    batch = LoadBatch()
    partition = export_date.isoformat()
    valid_sources = [source for source, load in loads.items() if load.outcome == LOADED]
    spark = daily_exports.rows.sparkSession
    raw_dfs = map_concurrently(
        spark,
        lambda source: update.replace(
            raw_name(source), daily_exports.raw_rows(source, batch), partition
        ),
        valid_sources,
    )
    rejected_df = update.put(
        REJECTED_FILES_TABLE, partition, get_rejected_files(daily_exports.layouts)
    )
    return DayLoad(
        export_date, loads, dict(zip(valid_sources, raw_dfs, strict=True)), rejected_df
    )


def load_day(files_df: DataFrame, warehouse: Warehouse, export_date: date) -> DataFrame:
    """Load all three sources from one day's workbooks and return the load report, or raise :class:`LoadFailed`."""
    exports = Exports.decode(files_df.filter(col("export_date") == export_date))
    with warehouse.update() as update:
        load = write_day(exports, update, export_date)
    load.raise_if_failed()
    return create_local_df(warehouse.spark, load.report(warehouse), LOAD_REPORT_SCHEMA)


def replay_loads(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Backfill every export date, continuing past failed loads, and report the table state after each.

    Dates are written concurrently and then committed in order.
    """
    exports = Exports.decode(files_df)
    updates = {day: warehouse.update() for day in list_export_dates(files_df)}
    report_rows = []
    for load in map_concurrently(
        warehouse.spark, lambda day: write_day(exports, updates[day], day), updates
    ):
        updates[load.export_date].commit()
        report_rows += load.report(warehouse)
    return create_local_df(warehouse.spark, report_rows, LOAD_REPORT_SCHEMA)


def archive_workbooks(
    files_df: DataFrame, warehouse: Warehouse, source: Source
) -> DataFrame:
    """Archive the records from a source's loadable workbooks, partitioned by export date.

    Unlike the daily load, a rejected file does not block other files. Reloading a date overwrites its partition.
    """
    exports = Exports.decode(files_df, [source])
    batch = LoadBatch()
    table_name = f"archive/{source.raw_table}"
    with warehouse.update() as update:

        def write_partition(day: date) -> None:
            update.put(
                table_name, day.isoformat(), exports.of_day(day).raw_rows(source, batch)
            )
            update.put(
                f"rejects/{source.name}_files",
                day.isoformat(),
                get_rejected_files(exports.of_day(day).layouts),
            )

        map_concurrently(
            warehouse.spark, write_partition, list_export_dates(exports.layouts)
        )
    return (
        warehouse.read(table_name)
        if table_name in warehouse
        else exports.raw_rows(source, batch)
    )


def load_sheet_rows(
    rows_df: DataFrame, warehouse: Warehouse, source: Source
) -> DataFrame:
    """Overwrite a raw table from already decoded sheet rows, and record the rejected files."""
    layouts_df = materialize(detect_sheet_layouts(rows_df, source), "layouts")
    tables = {
        raw_name(source): to_raw_table(
            conform_columns(rows_df, layouts_df, source), source, LoadBatch()
        ),
        f"rejects/{source.name}_sheets": get_rejected_files(layouts_df),
    }
    return warehouse.replace_all(tables)[raw_name(source)]


def load_large_csv(
    lines_df: DataFrame, warehouse: Warehouse, source: Source
) -> DataFrame:
    """Overwrite a raw table from CSV lines, or raise :class:`LoadFailed` if any file has an unclosed quote."""
    quote_state_df = csv_exports.with_quote_state(lines_df)
    unclosed_df = csv_exports.find_files_with_unclosed_quotes(
        quote_state_df
    ).withColumn("verdict", lit("unclosed_quote"))
    if not unclosed_df.isEmpty():
        raise LoadFailed(
            f"cannot load {source.name}: the records of some files cannot be told apart",
            unclosed_df,
        )
    return load_csv_records(
        csv_exports.parse_csv_lines(quote_state_df, source), warehouse, source
    )


def load_csv_records(
    records_df: DataFrame, warehouse: Warehouse, source: Source
) -> DataFrame:
    """Overwrite a raw table from parsed CSV records, and quarantine malformed records with their file name."""
    tables = {
        raw_name(source): to_raw_table(
            csv_exports.filter_well_formed(records_df), source, LoadBatch()
        ),
        f"rejects/{source.name}_csv_records": csv_exports.filter_malformed(records_df),
    }
    return warehouse.replace_all(tables)[raw_name(source)]
