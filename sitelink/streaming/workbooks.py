"""Ingest each workbook as it arrives, atomically and exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from sitelink.concurrency import map_concurrently
from sitelink.operators.lineage import LoadBatch
from sitelink.operators.relational import union_all
from sitelink.plans.appending import unseen_rows
from sitelink.plans.ingest import Exports
from sitelink.schemas import SOURCES, Source
from sitelink.sources.warehouse import Warehouse
from sitelink.streaming.batches import start_stream

FILE_LOG_TABLE = "logs/files"
FILE_LOG_SCHEMA = "file_name string, source_name string, export_date date, verdict string, rows_loaded bigint"


def get_landing_table_name(source: Source) -> str:
    """Return the name of the raw table the stream appends to, separate from the one the daily load replaces."""
    return f"arrivals/{source.raw_table}"


def start_workbook_ingestion(
    files_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each valid file's rows to its landing table. Rejected files are only logged.

    Rows and log entries are committed atomically, and files already in the log are skipped.
    """

    def process_batch(batch_df: DataFrame) -> None:
        load_batch = LoadBatch()
        with warehouse.update() as update:
            exports = Exports.decode(
                unseen_rows(update, FILE_LOG_TABLE, batch_df, ["file_name"])
            )
            appended_dfs = map_concurrently(
                warehouse.spark,
                lambda source: update.append(
                    get_landing_table_name(source), exports.raw_rows(source, load_batch)
                ),
                SOURCES,
            )
            loaded_df = union_all(
                df.selectExpr("_source_file AS file_name") for df in appended_dfs
            )
            counts_df = loaded_df.groupBy("file_name").agg(
                count("*").alias("rows_loaded")
            )
            validation_df = exports.layouts.select(
                "file_name", "source_name", "export_date", "verdict"
            )
            update.append(
                FILE_LOG_TABLE,
                validation_df.join(counts_df, "file_name", "left").fillna(
                    {"rows_loaded": 0}
                ),
            )

    return start_stream(files_df, warehouse, "workbook_loads", process_batch, interval)


def read_file_log(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(FILE_LOG_TABLE, if_missing=FILE_LOG_SCHEMA)
