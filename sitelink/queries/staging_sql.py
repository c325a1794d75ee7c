"""DuckDB SQL equivalents of the staging queries."""

from sitelink.queries.expressions_sql import (
    as_boolean,
    as_date,
    as_timestamp,
    as_uuid,
    normalized,
    blank_to_null,
    trimmed,
    union_all,
    with_ctes,
)
from sitelink.schemas import AUDITS, DOCUMENTS, SITES, Source

_COLUMN_PARSERS = {
    SITES: {
        "siteid": as_uuid,
        "isdeleted": as_boolean,
        "createdat": as_timestamp,
        "updatedat": as_timestamp,
    },
    AUDITS: {"auditdate": as_date},
    DOCUMENTS: {
        "inspection_end_date": as_date,
        "issue_date": as_date,
        "last_updated_date": as_date,
    },
}


def readable(source: Source) -> str:
    return " AND ".join(
        f"({name} IS NULL OR {parse(name)} IS NOT NULL)"
        for name, parse in _COLUMN_PARSERS[source].items()
    )


_SITE_COLUMNS = f"""
    {as_uuid("siteid")} AS site_id,
    {trimmed("sitename")} AS site_name, {normalized("sitename")} AS site_name_normalized,
    {trimmed("address")} AS address, {normalized("address")} AS address_normalized,
    {blank_to_null("zip")} AS postal_code, {trimmed("city")} AS city,
    upper({trimmed("countrycode")}) AS country_code, {trimmed("country")} AS country, status,
    {as_boolean("isdeleted")} AS is_deleted,
    {as_timestamp("createdat")} AS created_at, {as_timestamp("updatedat")} AS updated_at
"""

_DEDUP_ORDER = """
    updated_at DESC NULLS FIRST, site_id NULLS LAST, site_name NULLS FIRST, address NULLS FIRST,
    postal_code NULLS FIRST, city NULLS FIRST, country_code NULLS FIRST, country NULLS FIRST,
    status NULLS FIRST, created_at NULLS FIRST
"""
_DEDUP_ROW_NUMBER = f"""
    row_number() OVER (PARTITION BY site_name_normalized, address_normalized ORDER BY {_DEDUP_ORDER})
"""


def staged_sites(raw_table: str) -> str:
    return f"SELECT {_SITE_COLUMNS} FROM {raw_table} WHERE newentityreferenceid IS NULL AND {readable(SITES)}"


def deduplicated_sites(raw_table: str) -> str:
    return f"SELECT * FROM ({staged_sites(raw_table)}) WHERE NOT is_deleted QUALIFY {_DEDUP_ROW_NUMBER} = 1"


def master_sites(raw_table: str) -> str:
    return f"""
        SELECT * FROM ({deduplicated_sites(raw_table)}) WHERE site_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY {_DEDUP_ORDER}) = 1
    """


def staged_audits(raw_table: str, more_columns: str = "") -> str:
    return f"""
        SELECT auditid AS audit_id, {as_date("auditdate")} AS audit_date, standard,
               {trimmed("auditeecompany")} AS auditee_company,
               {trimmed("sitename")} AS site_name, {normalized("sitename")} AS site_name_normalized,
               {trimmed("siteaddress")} AS site_address, {normalized("siteaddress")} AS site_address_normalized,
               {trimmed("sitecity")} AS site_city, {trimmed("sitecountry")} AS site_country, {more_columns}
        FROM {raw_table} WHERE {readable(AUDITS)}
    """


def staged_documents(raw_table: str, more_columns: str = "") -> str:
    return f"""
        SELECT certificate_number, eudragmdp_document_reference_number AS document_reference_number, document_type,
               {blank_to_null("mia_number")} AS mia_number,
               oms_organisation_identifier AS oms_org_id, oms_location_identifier AS oms_location_id,
               {trimmed("site_name")} AS site_name, {normalized("site_name")} AS site_name_normalized,
               {trimmed("address_1")} AS address_1, {normalized("address_1")} AS address_1_normalized,
               {blank_to_null("address_2")} AS address_2, {blank_to_null("address_3")} AS address_3,
               {blank_to_null("address_4")} AS address_4, {trimmed("city")} AS city,
               {blank_to_null("postcode")} AS postcode, {trimmed("country")} AS country,
               {blank_to_null("duns_number")} AS duns_number, {blank_to_null("site_nca_reference")} AS site_nca_reference,
               {as_date("inspection_end_date")} AS inspection_end_date, {as_date("issue_date")} AS issue_date,
               {as_date("last_updated_date")} AS last_updated_date, {more_columns}
        FROM {raw_table} WHERE {readable(DOCUMENTS)}
    """


STAGE_SITES = staged_sites("raw_sites")
STAGE_AUDITS = staged_audits("raw_audits")
STAGE_DOCUMENTS = staged_documents("raw_gmp_documents")
DEDUP_SURVIVORS = deduplicated_sites("raw_sites")
SITE_MASTER = master_sites("raw_sites")

NORMALIZE_TEXT = with_ctes(
    f"""
    SELECT raw_text, {normalized("raw_text")} AS normalized_text, count(*) AS occurrences
    FROM texts WHERE raw_text IS NOT NULL GROUP BY raw_text
    """,
    texts="""
        SELECT unnest([sitename, address]) AS raw_text FROM raw_sites
        UNION ALL SELECT unnest([sitename, siteaddress]) FROM raw_audits
        UNION ALL SELECT unnest([site_name, address_1]) FROM raw_gmp_documents
    """,
)

UNREADABLE_VALUES = union_all(
    f"""
    SELECT '{source.raw_table}' AS table_name, {source.id_column} AS record_id,
           '{name}' AS column_name, {name} AS raw_value
    FROM {source.raw_table}
    WHERE {name} IS NOT NULL AND {parse(name)} IS NULL {"AND newentityreferenceid IS NULL" if source is SITES else ""}
    """
    for source, parsers in _COLUMN_PARSERS.items()
    for name, parse in parsers.items()
)

SITE_DEDUP_REPORT = with_ctes(
    """
    SELECT siteid, sitename,
           CASE WHEN pointer IS NOT NULL THEN 'pointer' WHEN NOT is_readable THEN 'unreadable'
                WHEN twins.row_id IS NULL THEN 'not_live' WHEN place > 1 THEN 'duplicate'
                WHEN kept.row_id IS NULL THEN 'id_conflict' ELSE 'kept' END AS fate,
           CASE WHEN fate = 'pointer' THEN pointer WHEN fate IN ('duplicate', 'kept') THEN first_id END AS survivor_id
    FROM every_row LEFT JOIN twins ON twins.row_id = every_row.row_id LEFT JOIN kept ON kept.row_id = every_row.row_id
    """,
    every_row=f"""
        SELECT row_number() OVER (ORDER BY siteid, sitename) AS row_id, siteid, sitename,
               newentityreferenceid AS pointer, {readable(SITES)} AS is_readable, {_SITE_COLUMNS}
        FROM raw_sites
    """,
    twins=f"""
        SELECT row_id, row_number() OVER same AS place, first_value(site_id) OVER same AS first_id
        FROM every_row WHERE pointer IS NULL AND is_readable AND NOT is_deleted
        WINDOW same AS (PARTITION BY site_name_normalized, address_normalized ORDER BY {_DEDUP_ORDER}, row_id)
    """,
    kept=f"""
        SELECT row_id FROM every_row JOIN twins USING (row_id) WHERE place = 1 AND site_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY {_DEDUP_ORDER}) = 1
    """,
)

DOCUMENT_FIELD_PROFILE = with_ctes(
    """
    SELECT document_type, column_name, count(*) AS document_count, count(cell) AS filled_count,
           count(cell) / count(*) AS filled_share
    FROM (SELECT * REPLACE (last_updated_date::VARCHAR AS last_updated_date) FROM staged)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        mia_number, site_nca_reference, duns_number, postcode, address_2, address_3, address_4,
        oms_org_id, oms_location_id, last_updated_date
    ))
    WHERE document_type IN ('GMPC', 'GMPNC') GROUP BY ALL
    """,
    staged=STAGE_DOCUMENTS,
)
