"""Streaming jobs that process all available input files and then stop.

When rerun with the same ``root``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelink.plans.snapshot import Snapshot
from sitelink.schemas import DOCUMENTS
from sitelink.sources.tables import read_table, stream_table
from sitelink.sources.warehouse import Warehouse
from sitelink.streaming import alerts, documents, promptness, workbooks


def stream_ncr_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Link incoming non-compliance reports to sites and return one alert per report."""
    warehouse = Warehouse(spark, root)
    changes = stream_table(spark, data_dir, "gmp_document_changes")
    alerts.start_ncr_alerts(
        changes, Snapshot.read(spark, data_dir).linker, warehouse
    ).awaitTermination()
    return alerts.read_alerts(warehouse)


def stream_document_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the change stream into the stored documents and return the current version of each document."""
    warehouse = Warehouse(spark, root)
    changes = stream_table(spark, data_dir, "gmp_document_changes")
    raw_documents = read_table(spark, data_dir, "raw_gmp_documents")
    documents.start_document_upsert(
        changes, raw_documents, warehouse
    ).awaitTermination()
    return documents.current_documents(warehouse).select(
        "certificate_number",
        "document_type",
        "site_name",
        "address_1",
        "issue_date",
        "last_updated_date",
        "change_id",
        "versions_received",
    )


def stream_site_compliance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update site compliance from new and corrected documents and return each site's current status."""
    snapshot = Snapshot.read(spark, data_dir)
    warehouse = Warehouse(spark, root)
    changes = stream_table(spark, data_dir, "gmp_document_changes")
    documents.start_site_status(
        changes, snapshot.raw[DOCUMENTS], snapshot.linker, warehouse
    ).awaitTermination()
    return documents.read_site_status(warehouse)


def stream_change_promptness(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate the lag in days between document issue and ingestion over six-hour windows."""
    warehouse = Warehouse(spark, root)
    changes = stream_table(spark, data_dir, "gmp_document_changes")
    promptness.start_promptness_stream(changes, warehouse).awaitTermination()
    return promptness.read_promptness(warehouse)


def stream_workbook_loads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load each incoming workbook exactly once and return the log of loaded and rejected files."""
    warehouse = Warehouse(spark, root)
    workbooks.start_workbook_ingestion(
        stream_table(spark, data_dir, "export_workbooks"), warehouse
    ).awaitTermination()
    return workbooks.read_file_log(warehouse)
