"""Individual data quality checks and summary reports. A check passes if it returns no rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sitelink.concurrency import map_concurrently
from sitelink.functions.compliance import DOCUMENT_TYPES
from sitelink.operators import checks, lineage
from sitelink.operators.master import site_master, site_survivors
from sitelink.operators.relational import union_all
from sitelink.operators.staging import stage_audits, stage_documents
from sitelink.operators.versions import apply_site_changes
from sitelink.plans import quality
from sitelink.plans.build import LAYERS
from sitelink.plans.snapshot import Snapshot
from sitelink.records import RECORD_KINDS
from sitelink.reports import profiles
from sitelink.schemas import SITES
from sitelink.sources.scratch import materialize
from sitelink.sources.tables import read_raw_tables, read_table
from sitelink.sources.warehouse import Warehouse

# Default reference time, fixed so that check results are reproducible.
NOW = datetime(2025, 6, 1, 12, tzinfo=UTC)
TODAY = NOW.date()


def _build_staging_tables_for_checks(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Build the staging tables to validate, retaining invalid IDs in the site master."""
    return {
        "site_master": site_survivors(read_table(spark, data_dir, "raw_sites")),
        "stage_audits": stage_audits(read_table(spark, data_dir, "raw_audits")),
        "stage_documents": _read_staged_documents(spark, data_dir),
    }


def _read_staged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_documents(read_table(spark, data_dir, "raw_gmp_documents"))


def _with_table_name(table: str, df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(f"'{table}' AS table_name", *(columns or ["*"]))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate IDs in the staging tables."""

    def find_duplicate_ids(table: str, df: DataFrame) -> DataFrame:
        column = quality.REQUIRED_COLUMNS[table][0]
        duplicates = checks.check_unique(df, column)
        return _with_table_name(
            table,
            duplicates,
            f"'{column}' AS column_name",
            "value AS id_value",
            "occurrences",
        )

    return union_all(
        find_duplicate_ids(*item)
        for item in _build_staging_tables_for_checks(spark, data_dir).items()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with nulls in required columns. A null audit address is only a warning."""

    def find_null_violations(table: str, df: DataFrame) -> DataFrame:
        required = quality.REQUIRED_COLUMNS[table]
        severity_entries = ", ".join(
            f"'{column}', '{quality.get_severity(table, 'not_null', column)}'"
            for column in required
        )
        select_exprs = (
            "column_name",
            f"{required[0]} AS record_id",
            f"map({severity_entries})[column_name] AS severity",
        )
        return _with_table_name(
            table, checks.check_not_null(df, required), *select_exprs
        )

    return union_all(
        find_null_violations(*item)
        for item in _build_staging_tables_for_checks(spark, data_dir).items()
    )


def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    column: str = "document_type",
    accepted: Sequence[str] = DOCUMENT_TYPES,
) -> DataFrame:
    """Return values of a staged document column (``document_type`` by default) that are not in ``accepted``."""
    violations = checks.check_accepted_values(
        _read_staged_documents(spark, data_dir), column, accepted
    )
    return _with_table_name(
        "stage_documents",
        violations,
        f"'{column}' AS column_name",
        "value AS found_value",
        "occurrences",
    )


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned matches whose site is missing from the master after applying site changes."""
    snapshot = Snapshot.read(spark, data_dir)
    updated_sites = apply_site_changes(
        snapshot.raw[SITES], read_table(spark, data_dir, "site_changes")
    )
    children = union_all(
        _with_table_name(
            kind.match_table, matches, f"{kind.id_column} AS record_id", "site_id"
        )
        for kind, matches in snapshot.match_tables(*RECORD_KINDS).items()
    )
    parents = materialize(
        site_master(updated_sites).select("site_id"), "changed-master"
    )
    return checks.check_relationship(children, parents, "site_id").select(
        *children.columns
    )


def check_document_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents issued before their inspection end date."""
    date_columns = "inspection_end_date", "issue_date"
    return checks.check_chronological_order(
        _read_staged_documents(spark, data_dir), *date_columns
    ).select("certificate_number", *date_columns)


def check_site_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated sites whose ``updated_at`` precedes ``created_at``."""
    timestamp_columns = "created_at", "updated_at"
    survivors = site_survivors(read_table(spark, data_dir, "raw_sites"))
    return checks.check_chronological_order(survivors, *timestamp_columns).select(
        "site_id", *timestamp_columns
    )


def check_future_dates(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return records dated after ``today``. Documents report their issue date regardless of which date failed."""
    snapshot = Snapshot.read(spark, data_dir)
    return union_all(
        checks.check_no_future_dates(
            snapshot.staged(kind), date_columns, today
        ).selectExpr(
            f"'{kind.label}' AS source",
            f"{kind.id_column} AS record_id",
            f"{kind.date_column} AS flagged_date",
        )
        for kind, date_columns in quality.PAST_DATE_COLUMNS.items()
    )


def check_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate links whose target is missing or is itself marked as a duplicate."""
    return checks.check_duplicate_links(read_table(spark, data_dir, "raw_sites"))


def check_row_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each derived table's row count with the count expected from its inputs."""
    snapshot = Snapshot.read(spark, data_dir)
    raw_tables = {source.raw_table: df for source, df in snapshot.raw.items()}
    return quality.reconcile_row_counts(raw_tables | snapshot.all_tables())


def check_oms_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OMS organisations with multiple site names and locations that belong to multiple organisations."""
    return profiles.find_hierarchy_conflicts(_read_staged_documents(spark, data_dir))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    max_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each raw source's last load time and whether it is stale."""
    return union_all(
        _with_table_name(source.raw_table, lineage.source_freshness(df, now, max_age))
        for source, df in read_raw_tables(spark, data_dir).items()
    )


def staging_quality_report(
    spark: SparkSession, data_dir: str, root: str | None = None, today: date = TODAY
) -> DataFrame:
    """Write the quality report for the raw and staging tables, flagging failures that block the build."""
    staged = _build_staging_tables_for_checks(spark, data_dir)

    def materialize_checked_columns(table: str) -> DataFrame:
        timestamp_columns = [
            name
            for name in ("created_at", "updated_at")
            if name in staged[table].columns
        ]
        return materialize(
            staged[table].select(*quality.REQUIRED_COLUMNS[table], *timestamp_columns),
            table,
        )

    survivors, audits, documents = map_concurrently(
        spark, materialize_checked_columns, staged
    )
    tables = {
        source.raw_table: df for source, df in read_raw_tables(spark, data_dir).items()
    }
    tables |= {
        "site_survivors": survivors,
        "stage_audits": audits,
        "stage_documents": documents,
    }
    check_results = quality.inspect_tables(spark, LAYERS["staging"], tables, today)
    return Warehouse(spark, root).replace(
        "quality/staging_report",
        quality.build_quality_report(spark, check_results.values()),
    )


def output_quality_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the quality report for the match tables and marts, flagging failures that block publication."""
    tables = Snapshot.read(spark, data_dir).all_tables()
    check_results = quality.inspect_tables(
        spark, [*LAYERS["intermediate"], *LAYERS["marts"]], tables, TODAY
    )
    return Warehouse(spark, root).replace(
        "quality/output_report",
        quality.build_quality_report(spark, check_results.values()),
    )
