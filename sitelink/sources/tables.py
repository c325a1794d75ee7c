"""Read the Parquet tables in a data directory with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sitelink.schemas import SOURCES, Source

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1_000

SCHEMAS: dict[str, StructType | str] = {
    **{source.raw_table: source.raw_schema for source in SOURCES},
    **{source.change_table: source.change_schema for source in SOURCES},
    "export_workbooks": "file_name string, source_name string, export_date date, content binary",
    "legacy_workbooks": "file_name string, export_date date, content binary",
    "export_sheet_rows": "file_name string, row_no int, cells array<string>",
    "audit_csv_files": "file_name string, content string",
    "match_reviews": """
        review_id bigint, reviewed_at timestamp,
        record_name string, record_address string, record_city string, record_country string,
        site_name string, site_address string, site_city string, site_country string,
        is_match boolean
    """,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[Source, DataFrame]:
    return {source: read_table(spark, data_dir, source.raw_table) for source in SOURCES}


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader for new files of any age. By default, Spark skips files over a week older than the latest."""
    return spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=FILES_PER_BATCH
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream that also picks up files added later."""
    reader = create_file_stream_reader(spark).schema(SCHEMAS[name])
    # The file stream source rejects a single-file path but accepts a glob that matches one file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a local relation from a small number of in-memory rows, such as a job's log."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
