"""Queries for compliance by country, by company and over time, and for coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelink.plans.snapshot import Snapshot
from sitelink.records import AUDIT, DOCUMENT, RECORD_KINDS
from sitelink.reports import compliance, coverage


def compliance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compliant, non-compliant and unknown sites by country and workflow status, with subtotals."""
    return compliance.compliance_rollup(
        Snapshot.read(spark, data_dir).site_compliance(*RECORD_KINDS)
    )


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's documents from newest to oldest. Rank 1 determines the site's compliance status."""
    return compliance.rank_documents(
        Snapshot.read(spark, data_dir).match_table(DOCUMENT)
    )


def compliance_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each site's compliant and non-compliant periods from its document issue dates."""
    return compliance.compliance_periods(
        Snapshot.read(spark, data_dir).match_table(DOCUMENT)
    )


def ncr_supersession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-compliance report with the site's preceding and superseding certificates."""
    return compliance.ncr_supersession(
        Snapshot.read(spark, data_dir).match_table(DOCUMENT)
    )


def audit_compliance_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audited site's compliance status as of the audit date."""
    matches = Snapshot.read(spark, data_dir).match_tables(*RECORD_KINDS)
    return compliance.audit_compliance_at_date(matches[AUDIT], matches[DOCUMENT])


def simultaneous_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites with multiple certificates for the same inspection and authorisation."""
    return compliance.simultaneous_certificates(
        Snapshot.read(spark, data_dir).match_table(DOCUMENT)
    )


def company_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracked, untracked and non-compliant registered locations per organisation."""
    snapshot = Snapshot.read(spark, data_dir)
    return coverage.company_coverage(snapshot.staged(DOCUMENT), snapshot.linker)


def untracked_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return onboarding candidates: registered locations missing from the master, with their latest document."""
    snapshot = Snapshot.read(spark, data_dir)
    return coverage.untracked_locations(snapshot.staged(DOCUMENT), snapshot.linker)


def coverage_gap_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each site without activity as a true coverage gap or a possible missed match."""
    snapshot = Snapshot.read(spark, data_dir)
    return coverage.coverage_gap_reasons(snapshot.decisions(), snapshot.linker.sites)
