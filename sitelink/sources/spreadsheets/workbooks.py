"""Decode workbooks in parallel, producing one DataFrame row per sheet row."""

from __future__ import annotations

import struct
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterator
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructType

from sitelink.operators.relational import repartition_if_small
from sitelink.sources.spreadsheets import cells, xls, xlsx

# The largest sheet dimensions that either format allows. These bound the work per file.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

ROWS_PER_BATCH = 10_000

# Exceptions raised when decoding a file that is corrupt, encrypted or not a workbook.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    OverflowError,
    ParseError,
    RuntimeError,
    ValueError,
    struct.error,
    zlib.error,
)

# Pickle the decoders by value so that executors do not need this package installed.
for _module in (cells, xls, xlsx, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with the ``row_no`` and text ``cells`` of its first sheet.

    Rows are numbered from 1 to the last non-empty row, and empty cells are null. Every file appears
    in the output: an empty or unreadable file produces a single row with a null ``row_no``. For an
    unreadable file, that row's ``error`` gives the reason.
    """
    fields = [field for field in files_df.schema if field.name != "content"]
    schema = (
        StructType(fields)
        .add("row_no", "integer")
        .add("cells", ArrayType(StringType()))
        .add("error", "string")
    )
    return repartition_if_small(files_df).mapInArrow(_decode_batches, schema)


def explode_cells(rows_df: DataFrame) -> DataFrame:
    """Return one row per non-null cell."""
    return (
        rows_df.selectExpr(
            "file_name", "row_no", "posexplode(cells) AS (position, cell_text)"
        )
        .filter("cell_text IS NOT NULL")
        .selectExpr("file_name", "row_no", "position + 1 AS column_no", "cell_text")
    )


def unreadable_files(rows_df: DataFrame) -> DataFrame:
    return rows_df.filter("error IS NOT NULL").drop("row_no", "cells")


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_batch in batches:
        buffer = []
        for file_index, content in enumerate(file_batch.column("content")):
            for row in _decode_file(content.as_py() or b""):
                buffer.append((file_index, *row))
                if len(buffer) == ROWS_PER_BATCH:
                    yield _to_batch(file_batch, buffer)
                    buffer = []
        if buffer:
            yield _to_batch(file_batch, buffer)


def _to_batch(file_batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    file_indices, row_numbers, cell_texts, errors = zip(*rows, strict=True)
    return (
        file_batch.drop_columns("content")
        .take(list(file_indices))
        .append_column("row_no", pa.array(row_numbers, pa.int32()))
        .append_column("cells", pa.array(cell_texts, pa.list_(pa.string())))
        .append_column("error", pa.array(errors, pa.string()))
    )


def _decode_file(
    content: bytes,
) -> Iterator[tuple[int | None, list[str | None] | None, str | None]]:
    """Yield ``(row_no, cells, error)`` after parsing the whole sheet, so a corrupt file yields no partial data."""
    read_cells = (
        xls.read_cells if content.startswith(xls.SIGNATURE) else xlsx.read_cells
    )
    sheet = defaultdict(dict)
    try:
        for row_no, column_no, text in read_cells(content):
            if not (0 < row_no <= MAX_ROWS and 0 < column_no <= MAX_COLUMNS):
                raise ValueError(
                    f"row {row_no}, column {column_no} lies outside any sheet"
                )
            sheet[row_no][column_no] = text
    except _CORRUPT_FILE_ERRORS as error:
        yield None, None, f"{type(error).__name__}: {error}"
        return
    if not sheet:
        yield None, None, None
    for row_no in range(1, max(sheet, default=0) + 1):
        row = sheet.get(row_no, {})
        yield row_no, [
            row.get(column_no) for column_no in range(1, max(row, default=0) + 1)
        ], None
