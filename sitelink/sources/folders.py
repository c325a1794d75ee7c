"""Read folders of exported files into DataFrames with one row per file or line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    substr,
    url_decode,
)

from sitelink.schemas import SOURCES
from sitelink.sources.files import Folder
from sitelink.sources.tables import create_file_stream_reader, create_local_df

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Extensions are case-insensitive. Unsupported workbook formats also match, and are later rejected by name.
_WORKBOOK_GLOB = "*.[xX][lL][sS]{,?}"
_CSV_GLOB = "*.[cC][sS][vV]"

# Directory layout of daily workbook exports: <export date>/<source name>/<file>.
_DATE_PATTERN = r"(?:\A|/)(\d{4}-\d\d-\d\d)/"
_DAILY_PATH_PATTERN = (
    rf"\A(?>.*?{_DATE_PATTERN})({'|'.join(source.name for source in SOURCES)})/[^/]+\z"
)

# Spark ignores files and folders whose names start with an underscore.
_HIDDEN_PATH_PREFIXES = ("_", "*/_", "_*/", "*/_*/")


def read_workbook_files(
    spark: SparkSession,
    folder: str,
    export_date: date | None = None,
    stream: bool = False,
) -> DataFrame:
    """Read the workbooks under a folder as ``file_name``, ``source_name``, ``export_date`` and ``content``.

    Source and date are parsed from a path such as ``2025-05-05/sites/part1.xlsx``. For other layouts the
    source is null, as is the date unless the file is under a date folder. If ``export_date`` is given, only
    that date's folder is listed and read; the result is empty if it does not exist.
    """
    root = Folder(spark, folder)
    if export_date is None:
        files = _files(spark, root, _WORKBOOK_GLOB, stream=stream)
    else:
        hidden_files = {
            (name, b"")
            for prefix in _HIDDEN_PATH_PREFIXES
            for name in root.names(f"{export_date}/{prefix}{_WORKBOOK_GLOB}")
        }
        files = create_local_df(spark, hidden_files, "file_name string, content binary")
        if root.has(str(export_date)):
            files = _files(spark, root, _WORKBOOK_GLOB, str(export_date)).union(files)
    return files.select(
        "file_name",
        nullif(regexp_extract("file_name", _DAILY_PATH_PATTERN, 2), lit("")).alias(
            "source_name"
        ),
        regexp_extract("file_name", _DATE_PATTERN, 1)
        .try_cast("date")
        .alias("export_date"),
        "content",
    )


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the UTF-8 CSV files under a folder as ``file_name`` and text ``content``."""
    return _files(spark, Folder(spark, folder), _CSV_GLOB).selectExpr(
        "file_name", "string(content) AS content"
    )


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files split across tasks as ``file_name`` and ``line``. ``chunk`` and ``place`` give the line order."""
    root = Folder(spark, folder)
    lines = spark.read.text(
        root.path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=_CSV_GLOB
    )
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return lines.select(
        _relative_path(root, path),
        col("_metadata.file_block_start").alias("chunk"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )


def _files(
    spark: SparkSession,
    root: Folder,
    pattern: str,
    subfolder: str = "",
    stream: bool = False,
) -> DataFrame:
    reader = (
        (create_file_stream_reader(spark) if stream else spark.read)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files = reader.load(
        root.child(subfolder), recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files.select(_relative_path(root, col("path")), "content")


def _relative_path(root: Folder, path: Column) -> Column:
    """Return the path relative to ``root`` as ``file_name``, so daily exports can reuse the same base name."""
    return substr(path, lit(len(root.path) + 2)).alias("file_name")
