"""Queries for duplicate sites and for records that refer to sites missing from the master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelink.operators.linkage import unmatched
from sitelink.operators.master import site_master
from sitelink.operators.staging import stage_sites
from sitelink.plans.snapshot import Snapshot
from sitelink.reports import duplicates
from sitelink.reports.duplicates import DUPLICATE_THRESHOLD
from sitelink.sources.tables import read_table


def missed_duplicate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate sites that were not linked in the source system."""
    raw_sites = read_table(spark, data_dir, "raw_sites")
    return duplicates.missed_duplicate_sites(
        stage_sites(raw_sites), site_master(raw_sites)
    )


def shared_address_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return differently named sites that share an address, making address-only matching ambiguous."""
    return duplicates.shared_address_sites(
        site_master(read_table(spark, data_dir, "raw_sites"))
    )


def near_duplicate_sites(
    spark: SparkSession, data_dir: str, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return likely duplicate pairs of master sites whose name and address similarities meet ``threshold``."""
    return duplicates.near_duplicate_sites(
        site_master(read_table(spark, data_dir, "raw_sites")), threshold
    )


def site_duplicate_clusters(
    spark: SparkSession, data_dir: str, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Group master sites into clusters of likely duplicates and propose a survivor for each."""
    return duplicates.site_duplicate_clusters(
        site_master(read_table(spark, data_dir, "raw_sites")), threshold
    )


def unmatched_record_clusters(
    spark: SparkSession, data_dir: str, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Cluster the match keys of unmatched documents and audits into proposed new sites."""
    unmatched_keys = unmatched(Snapshot.read(spark, data_dir).decisions())
    keys_with_counts = unmatched_keys.selectExpr(
        "*", "document_count + audit_count AS record_count"
    )
    return duplicates.propose_sites(keys_with_counts, threshold)


def resolve_duplicate_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each duplicate link to its root site, flagging cycles and dangling links."""
    return duplicates.resolve_duplicate_chains(read_table(spark, data_dir, "raw_sites"))
