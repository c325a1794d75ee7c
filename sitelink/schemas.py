"""The three source systems and their fixed raw schemas, in which all business columns are strings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINEAGE_FIELDS = (
    StructField("_source_file", StringType()),
    StructField("_load_batch_id", StringType()),
    StructField("_loaded_at", TimestampType()),
)


@dataclass(frozen=True)
class Source:
    """An upstream source system. Its first business column is the record id.

    ``header_marker`` is the first header cell of an export that has title rows above its
    header and human-readable column labels. If it is None, row 1 contains the column names.
    """

    name: str
    raw_table: str
    change_table: str
    columns: tuple[str, ...]
    header_marker: str | None = None

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def business_schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def raw_schema(self) -> StructType:
        return StructType([*self.business_schema, *LINEAGE_FIELDS])

    @property
    def change_schema(self) -> StructType:
        return StructType([StructField("change_id", LongType()), *self.raw_schema])


# The business columns of each export, in the order in which the source system writes them.
SITES = Source(
    name="sites",
    raw_table="raw_sites",
    change_table="site_changes",
    columns=(
        "siteid",
        "sitename",
        "address",
        "zip",
        "city",
        "countrycode",
        "country",
        "status",
        "isdeleted",
        "newentityreferenceid",
        "createdat",
        "updatedat",
    ),
)

AUDITS = Source(
    name="audits",
    raw_table="raw_audits",
    change_table="audit_changes",
    columns=(
        "auditid",
        "auditdate",
        "standard",
        "auditeecompany",
        "sitename",
        "siteaddress",
        "sitecity",
        "sitecountry",
    ),
)

DOCUMENTS = Source(
    name="documents",
    raw_table="raw_gmp_documents",
    change_table="gmp_document_changes",
    columns=(
        "certificate_number",
        "eudragmdp_document_reference_number",
        "document_type",
        "mia_number",
        "oms_organisation_identifier",
        "oms_location_identifier",
        "site_name",
        "address_1",
        "address_2",
        "address_3",
        "address_4",
        "city",
        "postcode",
        "country",
        "duns_number",
        "site_nca_reference",
        "inspection_end_date",
        "issue_date",
        "last_updated_date",
    ),
    header_marker="Certificate Number",
)

SOURCES = (SITES, AUDITS, DOCUMENTS)
