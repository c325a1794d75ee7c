"""Queries that read and validate workbooks and CSV files and load them into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelink.operators import lineage, sheets
from sitelink.operators.relational import union_all
from sitelink.plans import change_feed, ingest
from sitelink.schemas import AUDITS, DOCUMENTS, SITES, SOURCES, Source
from sitelink.sources.csv_exports import parse_csv_files
from sitelink.sources.folders import read_csv_files, read_workbook_files
from sitelink.sources.scratch import materialize
from sitelink.sources.spreadsheets.workbooks import (
    decode_workbooks,
    explode_cells,
    unreadable_files,
)
from sitelink.sources.tables import read_table
from sitelink.sources.warehouse import Warehouse


def read_workbooks(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Return the text cells of each workbook's first sheet and write unreadable file names to a rejects table.

    Reads from ``folder`` if given, otherwise from the ``export_workbooks`` table in ``data_dir``.
    """
    files = (
        read_workbook_files(spark, folder)
        if folder
        else read_table(spark, data_dir, "export_workbooks")
    )
    rows = materialize(decode_workbooks(files), "sheet-rows")
    Warehouse(spark, root).replace("rejects/unreadable_files", unreadable_files(rows))
    return explode_cells(rows)


def read_legacy_workbooks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the rows of the regulator's binary .xls exports and write unreadable file names to a rejects table."""
    rows = materialize(
        decode_workbooks(read_table(spark, data_dir, "legacy_workbooks")), "sheet-rows"
    )
    Warehouse(spark, root).replace(
        "rejects/unreadable_legacy_files", unreadable_files(rows)
    )
    return rows.filter("row_no IS NOT NULL").select("file_name", "row_no", "cells")


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each workbook can be loaded and how its header differs from the raw schema."""
    layouts = ingest.Exports.decode(
        read_table(spark, data_dir, "export_workbooks")
    ).layouts
    return layouts.select(
        "file_name",
        "source_name",
        "verdict",
        "header_row",
        "missing_columns",
        "unknown_columns",
    )


def _archive_source(
    spark: SparkSession, data_dir: str, root: str | None, source: Source
) -> DataFrame:
    raw_df = ingest.archive_workbooks(
        read_table(spark, data_dir, "export_workbooks"), Warehouse(spark, root), source
    )
    return raw_df.select("_source_file", "export_date", "row_no", *source.columns)


def load_site_workbooks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load site workbooks for all export dates as raw rows with lineage, and record rejected files."""
    return _archive_source(spark, data_dir, root, SITES)


def load_audit_workbooks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load audit workbooks for all export dates as raw rows with lineage, and record rejected files."""
    return _archive_source(spark, data_dir, root, AUDITS)


def load_document_workbooks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the regulator's workbooks for all export dates as raw rows with lineage, and record rejected files."""
    return _archive_source(spark, data_dir, root, DOCUMENTS)


def load_raw_exports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the three raw tables from each day's workbooks in order, and summarize them after each load."""
    return ingest.replay_loads(
        read_table(spark, data_dir, "export_workbooks"), Warehouse(spark, root)
    )


def export_change_feed(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load each day's full exports in order and return the records inserted, updated or deleted by each load.

    Reads from ``folder`` if given, otherwise from the ``export_workbooks`` table in ``data_dir``.
    """
    warehouse = Warehouse(spark, root)
    files = (
        read_workbook_files(spark, folder)
        if folder
        else read_table(spark, data_dir, "export_workbooks")
    )
    change_feed.load_with_changes(files, warehouse)
    return change_feed.read_change_feeds(warehouse)


def detect_header(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the header row number and the declared and actual record counts of each regulator export.

    The names of files without a header are written to a rejects table.
    """
    headers = materialize(
        sheets.detect_header(
            read_table(spark, data_dir, "export_sheet_rows"), DOCUMENTS
        ),
        "headers",
    )
    files_without_header = headers.filter("header_row IS NULL").select("file_name")
    Warehouse(spark, root).replace("rejects/files_without_header", files_without_header)
    return headers


def conform_sheet_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load decoded regulator sheets with varying layouts as raw document rows, and record rejected files."""
    raw_df = ingest.load_sheet_rows(
        read_table(spark, data_dir, "export_sheet_rows"),
        Warehouse(spark, root),
        DOCUMENTS,
    )
    return raw_df.select("_source_file", "row_no", *DOCUMENTS.columns)


def read_csv_exports(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load bulk audit CSV exports as raw rows and quarantine malformed records.

    Reads from ``folder`` if given, otherwise from the ``audit_csv_files`` table in ``data_dir``.
    """
    files = (
        read_csv_files(spark, folder)
        if folder
        else read_table(spark, data_dir, "audit_csv_files")
    )
    raw_df = ingest.load_csv_records(
        parse_csv_files(files, AUDITS), Warehouse(spark, root), AUDITS
    )
    return raw_df.select("_source_file", *AUDITS.columns)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded into each raw and change table, by batch and source file."""
    return union_all(
        lineage.count_loaded_rows(
            read_table(spark, data_dir, table), source.id_column
        ).selectExpr(f"'{table}' AS table_name", "*")
        for source in SOURCES
        for table in (source.raw_table, source.change_table)
    )
