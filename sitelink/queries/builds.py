"""End-to-end builds from the raw tables or from daily workbooks."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitelink.operators.relational import union_all
from sitelink.plans import build, refresh, serving
from sitelink.queries.checks import TODAY
from sitelink.sources.tables import create_local_df, read_raw_tables, read_table
from sitelink.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def build_all_tables(
    spark: SparkSession, data_dir: str, root: str | None = None, today: date = TODAY
) -> DataFrame:
    """Rebuild all staging, match and mart tables from the raw tables, and report which pass the quality gates."""
    return build.build_all_tables(
        read_raw_tables(spark, data_dir), Warehouse(spark, root), today
    )


def gated_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the nine tables for each export date, gated by quality checks, and return the table outcome log."""
    warehouse = Warehouse(spark, root)
    refresh.replay(read_table(spark, data_dir, "export_workbooks"), warehouse)
    return warehouse.read(refresh.TABLE_LOG, if_missing=refresh.TABLE_LOG_SCHEMA)


def daily_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the daily job for each export date, and return the latest published site dimension."""
    warehouse = Warehouse(spark, root)
    refresh.replay(read_table(spark, data_dir, "export_workbooks"), warehouse)
    return refresh.read_published_sites(warehouse)


def serve_published_marts(
    spark: SparkSession,
    data_dir: str | None,
    root: str | None = None,
    pattern: str = "%steril%",
) -> DataFrame:
    """Serve the backend's three queries from the published marts, running the daily job first if there are none.

    Log a warning and return an empty DataFrame if no run can be published.
    """
    warehouse = Warehouse(spark, root)
    if data_dir and build.published_name("site_compliance") not in warehouse:
        refresh.replay(read_table(spark, data_dir, "export_workbooks"), warehouse)
    try:
        published_run = serving.PublishedRun.last(warehouse)
    except serving.NoPublishedRun as exc:
        _log.warning("%s", exc)
        return create_local_df(spark, [], serving.RESPONSE_SCHEMA)
    return union_all(
        published_run.answer(query_name, pattern) for query_name in serving.QUESTIONS
    )
