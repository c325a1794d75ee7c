"""Queries that clean and cast the raw sources and build the site master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelink.operators import master, staging
from sitelink.operators.relational import union_all
from sitelink.plans.build import write_master, write_staged
from sitelink.records import AUDIT, DOCUMENT
from sitelink.reports import profiles
from sitelink.schemas import SITES
from sitelink.sources.tables import read_raw_tables, read_table
from sitelink.sources.warehouse import Warehouse


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw site name or address with its normalized match key."""
    return profiles.profile_match_keys(read_raw_tables(spark, data_dir))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values that cannot be parsed as their expected type (UUID, boolean, date or timestamp)."""
    return union_all(
        staging.find_unparseable_cells(df, source)
        for source, df in read_raw_tables(spark, data_dir).items()
    )


def stage_sites(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean and cast canonical sites, including soft-deleted ones, and quarantine unparseable rows."""
    canonical_sites = staging.filter_canonical_sites(
        read_table(spark, data_dir, "raw_sites")
    )
    Warehouse(spark, root).replace(
        "rejects/stage_sites", staging.find_rejected_rows(canonical_sites, SITES)
    )
    return staging.stage(canonical_sites, SITES)


def stage_audits(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write cleaned, typed audits with their match keys, and quarantine unparseable rows."""
    with Warehouse(spark, root).update() as update:
        return write_staged(read_table(spark, data_dir, "raw_audits"), AUDIT, update)


def stage_documents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write cleaned, typed documents with their match keys, and quarantine unparseable rows."""
    with Warehouse(spark, root).update() as update:
        return write_staged(
            read_table(spark, data_dir, "raw_gmp_documents"), DOCUMENT, update
        )


def dedup_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-deleted site per name and address, before null and duplicate IDs are removed."""
    return master.site_survivors(read_table(spark, data_dir, "raw_sites"))


def site_master(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one non-deleted canonical site per name and address, and record each excluded raw row with its reason."""
    with Warehouse(spark, root).update() as update:
        return write_master(read_table(spark, data_dir, "raw_sites"), update)[
            "site_master"
        ]


def site_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplication outcome and surviving site ID for each raw site row."""
    outcomes = master.Deduplication(read_table(spark, data_dir, "raw_sites")).fates()
    return outcomes.select("siteid", "sitename", "fate", "survivor_id")


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each optional field for certificates and non-compliance reports."""
    return profiles.document_field_profile(
        staging.stage_documents(read_table(spark, data_dir, "raw_gmp_documents"))
    )


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, lengths and approximate distinct counts for every raw column in a single pass."""
    return union_all(
        profiles.profile_source(df, source)
        for source, df in read_raw_tables(spark, data_dir).items()
    )
