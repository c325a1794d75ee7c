"""Compliance reports across sites and over time. ``documents`` and ``audits`` are match tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    desc_nulls_last,
    expr,
)

from sitelink.functions.compliance import (
    CERTIFICATE,
    UNKNOWN,
    compliance_status,
    document_recency,
    is_ncr,
    status_count_columns,
)
from sitelink.functions.text import fold_case
from sitelink.operators.linkage import filter_matched
from sitelink.operators.ranking import with_row_number
from sitelink.operators.timeline import build_validity_intervals, with_adjacent_events
from sitelink.sources.scratch import materialize


def compliance_rollup(sites: DataFrame) -> DataFrame:
    """Count sites by compliance status per country and workflow status, with subtotals labelled by ``grain``."""
    grain = expr(
        "elt(int(grouping_id()) + 1, 'country_status', 'country', 'status', 'total') AS grain"
    )
    counts = (
        sites.withColumn("country_key", fold_case("country"))
        .cube("country_key", "status")
        .agg(
            grain,
            count("*").alias("site_count"),
            *status_count_columns(),
            expr(
                f"count_if(compliance_status = '{UNKNOWN}' AND audit_count > 0) AS unknown_audited_sites"
            ),
        )
    )
    return counts.select("grain", *counts.drop("grain").columns)


def rank_documents(documents: DataFrame) -> DataFrame:
    """Rank each site's documents, latest first. Rank 1 determines the site's compliance status."""
    sort_order = {
        "issue_date": desc_nulls_first,
        "document_type": desc_nulls_last,
        "certificate_number": asc_nulls_last,
    }
    ranked = with_row_number(
        filter_matched(documents).select("site_id", *sort_order),
        ["site_id"],
        sort_order,
        "document_rank",
    )
    return ranked.select(
        "site_id", "document_rank", "certificate_number", "document_type", "issue_date"
    )


def _filter_dated_matches(documents: DataFrame) -> DataFrame:
    return filter_matched(documents).filter("issue_date IS NOT NULL")


def _get_daily_status_events(documents: DataFrame) -> DataFrame:
    """Return the document that determines the status for each site and issue date, as ``event``."""
    return (
        _filter_dated_matches(documents)
        .groupBy("site_id", "issue_date")
        .agg(
            F.max(document_recency()).alias("event"), count("*").alias("document_count")
        )
    )


def compliance_periods(documents: DataFrame) -> DataFrame:
    """Build each site's alternating compliant and non-compliant periods."""
    daily_statuses = _get_daily_status_events(documents).withColumn(
        "compliance_status", compliance_status("event")
    )
    return build_validity_intervals(
        daily_statuses,
        "site_id",
        "issue_date",
        ["compliance_status"],
        totals=["document_count"],
    )


def audit_compliance_at_date(audits: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each dated audit to the document in effect at its site as of the audit date."""
    dated_audits = (
        filter_matched(audits)
        .filter("audit_date IS NOT NULL")
        .select("audit_id", "site_id", "audit_date")
    )
    status_events = _get_daily_status_events(documents).selectExpr(
        "site_id", "issue_date AS audit_date", "event"
    )
    return with_adjacent_events(
        materialize(dated_audits, "audits"), status_events, "site_id", "audit_date"
    ).select(
        *dated_audits.columns,
        "previous.document_type",
        col("previous.issue_date").alias("document_date"),
        compliance_status("previous").alias("status_at_audit"),
    )


def ncr_supersession(documents: DataFrame) -> DataFrame:
    """Return each non-compliance report with the site's preceding and superseding certificates, if any."""
    columns = ["site_id", "certificate_number", "issue_date"]
    dated_documents = materialize(
        _filter_dated_matches(documents).select(*columns, "document_type"), "documents"
    )
    certificates = (
        dated_documents.filter(col("document_type") == CERTIFICATE)
        .groupBy("site_id", "issue_date")
        .agg(
            expr(
                "struct(min(certificate_number) AS number, issue_date AS day) AS event"
            )
        )
    )
    return with_adjacent_events(
        dated_documents.filter(is_ncr()), certificates, "site_id", "issue_date"
    ).selectExpr(
        *columns,
        "previous.number AS previous_certificate",
        "previous.day AS previous_date",
        "next.number AS next_certificate",
        "next.day AS next_date",
        "datediff(next.day, issue_date) AS days_to_recertify",
        "next IS NULL AS is_open",
    )


def simultaneous_certificates(documents: DataFrame) -> DataFrame:
    """Find inspections that produced multiple certificates for the same site and authorisation."""
    inspection_keys = ["site_id", "inspection_end_date", "mia_number"]
    return (
        documents.filter(col("document_type") == CERTIFICATE)
        .dropna(subset=["site_id", "inspection_end_date", "certificate_number"])
        .select(*inspection_keys, "certificate_number")
        .distinct()
        .groupBy(*inspection_keys)
        .agg(
            count("*").alias("certificate_count"),
            F.min("certificate_number").alias("first_certificate"),
            F.max("certificate_number").alias("last_certificate"),
        )
        .filter("certificate_count > 1")
    )
