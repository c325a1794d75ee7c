"""Read and write web archives (WARC 1.1, ISO 28500) as DataFrames of records, on any storage Spark supports."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    replace,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

# Maps columns to WARC header fields. concurrent_to is an array, since that field may repeat.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
CONCURRENT_TO = "WARC-Concurrent-To"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(HEADER_FIELDS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "other_fields": pa.list_(
            pa.struct({"name": pa.string(), "value": pa.string()})
        ),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_HEADER_TO_COLUMN = {field.lower(): column for column, field in HEADER_FIELDS.items()}
_BATCH_BYTES = 8 * 2**20
_MAX_LINE_BYTES = 2**24
_MAX_BLOCK_BYTES = 2**31 - 2**20
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_LINE_FOLDING_PATTERN = re.compile(r"\r?\n[ \t]+")


def write_warc(
    records: DataFrame,
    output_dir: str,
    compress: bool = True,
    records_per_file: int = 6_000,
) -> None:
    """Write records in the :func:`read_warc` schema as WARC files in a new directory.

    Fields for missing or null columns are omitted, and a null ``payload`` is written as empty. Line breaks
    in field values are percent-encoded to prevent header injection. Spark's text writer commits and
    names the files; with ``compress``, each file is a single gzip stream.
    """

    def get_column_or_null(name: str) -> Column:
        return (
            col(name)
            if name in records.columns
            else lit(None).cast(from_arrow_schema(_RECORD_SCHEMA)[name].dataType)
        )

    def format_header_line(field: Column, value: Column) -> Column:
        escaped = replace(replace(value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
        return concat(field, lit(": "), escaped)

    http_head = concat(get_column_or_null("http_head"), lit("\r\n\r\n")).cast("binary")
    block = concat(
        coalesce(http_head, lit(b"")), coalesce(get_column_or_null("payload"), lit(b""))
    )
    header = concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        *(
            format_header_line(lit(field), get_column_or_null(column))
            for column, field in HEADER_FIELDS.items()
        ),
        transform(
            get_column_or_null("concurrent_to"),
            lambda record_id: format_header_line(lit(CONCURRENT_TO), record_id),
        ),
        transform(
            get_column_or_null("other_fields"),
            lambda field: format_header_line(field["name"], field["value"]),
        ),
        concat(lit("Content-Length: "), length(block), lit("\r\n\r\n")),
    )
    # The text writer passes bytes through unchanged, and its line separator acts as the record terminator.
    options = {
        "lineSep": "\r\n\r\n",
        "maxRecordsPerFile": records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    serialized_df = records.select(concat(header.cast("binary"), block).cast("string"))
    serialized_df.write.options(**options).text(
        output_dir, compression="gzip" if compress else "none"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under a path, one row per record. Files may be uncompressed or gzipped per file or per record.

    ``offset`` is in uncompressed bytes. An HTTP message is split into ``http_head`` and ``payload``,
    which is not decoded. For a corrupt file, the records before the corruption are kept and a final
    row holds the ``error``. A task loads a whole compressed file into memory, so files must be under 2 GB.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "content").mapInArrow(
        _parse_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in _parse_file(content.as_py()):
                buffer.append({"file": path, **record})
                buffered_bytes += len(record.get("payload", b"")) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _parse_file(content: bytes) -> Iterator[dict]:
    stream, offset = io.BytesIO(content), 0
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while first_line := stream.readline(_MAX_LINE_BYTES):
            bytes_read = 0
            if first_line.startswith(b"WARC/"):
                record, bytes_read = _parse_record(stream)
                yield {"offset": offset, **record}
            elif first_line.strip():
                raise ValueError("no record begins here")
            offset += len(first_line) + bytes_read
    except (EOFError, OSError, ValueError, zlib.error) as error:
        yield {"offset": offset, "error": f"{type(error).__name__}: {error}"}


def _parse_record(stream: BinaryIO) -> tuple[dict, int]:
    """Parse the record following a WARC version line and return it with the number of bytes consumed."""
    header = bytearray()
    while (line := stream.readline(_MAX_LINE_BYTES)).rstrip(b"\r\n"):
        header += line
    record = {"concurrent_to": [], "other_fields": []}
    content_length = -1
    for field in _LINE_FOLDING_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\n"
    )[:-1]:
        name, _, value = field.partition(":")
        key, value = name.lower(), value.strip(" \t\r")
        if key in _HEADER_TO_COLUMN:
            record[_HEADER_TO_COLUMN[key]] = value
        elif key == CONCURRENT_TO.lower():
            record["concurrent_to"].append(value)
        elif key == "content-length":
            content_length = int(value)
        else:
            record["other_fields"].append((name, value))
    if not 0 <= content_length <= _MAX_BLOCK_BYTES:
        raise ValueError("the record has no usable Content-Length")
    block = stream.read(content_length)
    if len(block) < content_length:
        raise EOFError("the record is cut short")
    if record.get("content_type", "").lower().startswith("application/http") and (
        separator := _HEADER_END_PATTERN.search(block)
    ):
        record["http_head"], block = (
            block[: separator.start()].decode(errors="replace"),
            block[separator.end() :],
        )
    return {**record, "payload": block}, len(header) + len(line) + content_length
