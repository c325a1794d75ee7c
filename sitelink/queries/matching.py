"""Queries that link audits and documents to sites and report on match quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sitelink.operators import linkage
from sitelink.operators.linkage import DEFAULT_MATCH_THRESHOLD, get_distinct_match_keys
from sitelink.plans.build import stored_name
from sitelink.plans.snapshot import Snapshot
from sitelink.records import AUDIT, DOCUMENT, RECORD_KINDS
from sitelink.reports import matching
from sitelink.sources.warehouse import Warehouse


def match_audits(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each audit with its exact or best fuzzy site match, retaining unmatched audits."""
    matches = Snapshot.read(spark, data_dir).match_table(AUDIT)
    return Warehouse(spark, root).replace(stored_name("match_audits"), matches)


def match_documents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each document with its exact or best fuzzy site match, retaining unmatched documents."""
    matches = Snapshot.read(spark, data_dir).match_table(DOCUMENT)
    return Warehouse(spark, root).replace(stored_name("match_documents"), matches)


def exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join records to sites on normalized name and address."""
    snapshot = Snapshot.read(spark, data_dir)
    matches = linkage.exact_match(snapshot.all_records(), snapshot.keyed_sites())
    return matches.select("source", "reference_id", "record_name", "site_id")


def similarity_join(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_MATCH_THRESHOLD
) -> DataFrame:
    """Pair each distinct match key that has no exact match with the sites in its block that meet ``threshold``."""
    snapshot = Snapshot.read(spark, data_dir, threshold)
    match_keys = snapshot.linker.prepare(
        get_distinct_match_keys(snapshot.all_records())
    )
    return snapshot.linker.candidates(
        linkage.exclude_exact_matches(match_keys, snapshot.linker.sites)
    )


def audit_review_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all audit match results for manual review, sorted by match method and ID."""
    return matching.sort_for_review(
        Snapshot.read(spark, data_dir).match_table(AUDIT), AUDIT
    )


def document_review_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all document match results for manual review, with non-compliance reports first."""
    return matching.sort_for_review(
        Snapshot.read(spark, data_dir).match_table(DOCUMENT), DOCUMENT
    )


def block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, sites and candidate pairs in each fuzzy matching block (country and city)."""
    snapshot = Snapshot.read(spark, data_dir)
    return matching.block_sizes(snapshot.all_records(), snapshot.keyed_sites())


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three candidate sites for each fuzzy-matched record to expose ties and near ties."""
    snapshot = Snapshot.read(spark, data_dir)
    return matching.match_candidates(snapshot.stored_records(), snapshot.linker)


def match_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize document and audit counts and similarity scores by match method."""
    return matching.match_rate_summary(Snapshot.read(spark, data_dir).decisions())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of ``weaker_score`` to show how close fuzzy matches are to the threshold."""
    return matching.compute_score_quantiles(Snapshot.read(spark, data_dir).decisions())


def unmatched_record_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match failure reason for each unmatched document and audit."""
    snapshot = Snapshot.read(spark, data_dir)
    return matching.unmatched_record_reasons(snapshot.stored_records(), snapshot.linker)


def approx_unblocked_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site matches that blocking excluded because the record's city or country is wrong or missing."""
    snapshot = Snapshot.read(spark, data_dir)
    return matching.find_unblocked_matches(snapshot.all_records(), snapshot.linker)


def threshold_sweep(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = range(20, 100, 10)
) -> DataFrame:
    """Compare match counts and compliance statuses across similarity thresholds."""
    baseline = round(100 * DEFAULT_MATCH_THRESHOLD)
    snapshot = Snapshot.read(spark, data_dir, threshold=min(baseline, *percents) / 100)
    activity = snapshot.spelling_activity(*RECORD_KINDS)
    return matching.threshold_sweep(
        activity, snapshot.linker.master, percents, baseline
    )


def country_name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare country names across the three sources and count the unmatched records for each name."""
    snapshot = Snapshot.read(spark, data_dir)
    return matching.country_name_coverage(snapshot.decisions(), snapshot.linker.sites)
