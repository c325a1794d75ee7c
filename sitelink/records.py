"""Metadata for the two record types that are linked to sites: audits and regulatory documents."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from sitelink.schemas import AUDITS, DOCUMENTS, Source


class SiteColumns(NamedTuple):
    """Names of the columns that identify a site in a table."""

    name: str
    address: str
    city: str
    country: str


@dataclass(frozen=True)
class RecordKind:
    """Table and column names for one record type across the staging, matching and mart layers."""

    source: Source
    label: str
    id_column: str
    date_column: str
    detail_column: str
    facts: tuple[str, ...]
    staged_place: SiteColumns
    own_place: SiteColumns
    staged_table: str
    match_table: str
    fact_table: str


AUDIT = RecordKind(
    source=AUDITS,
    label="audit",
    id_column="audit_id",
    date_column="audit_date",
    detail_column="standard",
    facts=("audit_id", "audit_date", "standard", "auditee_company"),
    staged_place=SiteColumns("site_name", "site_address", "site_city", "site_country"),
    own_place=SiteColumns(
        "audit_site_name", "audit_site_address", "audit_site_city", "audit_site_country"
    ),
    staged_table="stage_audits",
    match_table="match_audits",
    fact_table="site_audits",
)

DOCUMENT = RecordKind(
    source=DOCUMENTS,
    label="eudra",
    id_column="certificate_number",
    date_column="issue_date",
    detail_column="document_type",
    facts=(
        "certificate_number",
        "document_type",
        "mia_number",
        "site_nca_reference",
        "issue_date",
        "inspection_end_date",
        "last_updated_date",
    ),
    staged_place=SiteColumns("site_name", "address_1", "city", "country"),
    own_place=SiteColumns(
        "eudra_site_name", "eudra_address", "eudra_city", "eudra_country"
    ),
    staged_table="stage_documents",
    match_table="match_documents",
    fact_table="site_documents",
)

RECORD_KINDS = (DOCUMENT, AUDIT)
