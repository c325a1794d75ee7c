"""Derive a site's compliance status from its regulatory documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, isnull, struct, when

# Regulatory document types.
CERTIFICATE = "GMPC"
NON_COMPLIANCE_REPORT = "GMPNC"
DOCUMENT_TYPES = (CERTIFICATE, NON_COMPLIANCE_REPORT)

# Published compliance statuses.
COMPLIANT = "compliant"
NON_COMPLIANT = "non_compliant"
UNKNOWN = "unknown"
STATUSES = (COMPLIANT, NON_COMPLIANT, UNKNOWN)


def is_ncr(document_type_col: str = "document_type") -> Column:
    """Return whether a document is a non-compliance report; false if the type is null."""
    return col(document_type_col).eqNullSafe(NON_COMPLIANCE_REPORT)


def document_recency() -> Column:
    """Return a struct sort key whose maximum identifies the document that determines compliance status.

    Documents are ordered by issue date, with null dates treated as the latest. Ties are broken
    by document type, so a report takes precedence over a certificate. Using a plain max
    allows partial aggregation before the shuffle.
    """
    return struct(isnull("issue_date").alias("undated"), "issue_date", "document_type")


def compliance_status(latest_document_col: str) -> Column:
    """Derive the compliance status from the latest document's struct; unknown if the struct is null."""
    return (
        when(isnull(latest_document_col), UNKNOWN)
        .when(is_ncr(f"{latest_document_col}.document_type"), NON_COMPLIANT)
        .otherwise(COMPLIANT)
    )


def status_count_columns() -> list[Column]:
    """Return aggregate expressions that count sites by ``compliance_status``, one column per status."""
    return [
        count_if(col("compliance_status") == status).alias(f"{status}_sites")
        for status in STATUSES
    ]
