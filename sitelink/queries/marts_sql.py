"""DuckDB SQL equivalents of the mart queries."""

from sitelink.queries.expressions_sql import (
    compliance_status_expr,
    union_all,
    with_ctes,
)
from sitelink.queries.matching_sql import MATCH_AUDITS, MATCH_DOCUMENTS
from sitelink.queries.staging_sql import SITE_MASTER

NEWEST_FIRST = "issue_date DESC NULLS FIRST, document_type DESC NULLS LAST"


def site_statuses(master: str, document_matches: str) -> str:
    """Build a query for each site's document counts, latest document and compliance status."""
    return f"""
        SELECT s.site_id, count(d.site_id) AS document_count,
               count(*) FILTER (document_type = 'GMPNC') AS active_ncr_count,
               first(document_type ORDER BY {NEWEST_FIRST}) AS latest_document_type,
               first(issue_date ORDER BY {NEWEST_FIRST}) AS latest_document_date,
               {compliance_status_expr("document_count > 0", "latest_document_type")} AS compliance_status
        FROM ({master}) s LEFT JOIN ({document_matches}) d ON d.site_id = s.site_id GROUP BY s.site_id
    """


SITE_COMPLIANCE = with_ctes(
    """
    SELECT site_id, site_name, address, city, country, country_code, status, document_count, active_ncr_count,
           (SELECT count(*) FROM audits WHERE audits.site_id = master.site_id) AS audit_count,
           latest_document_type, latest_document_date, compliance_status
    FROM master JOIN statuses USING (site_id)
    """,
    master=SITE_MASTER,
    audits=MATCH_AUDITS,
    statuses=site_statuses("FROM master", MATCH_DOCUMENTS),
)

_SITE_COLUMNS = "site_id, site_name, site_address, site_city, site_country, site_status"

SITE_DOCUMENTS = f"""
    SELECT {_SITE_COLUMNS}, * EXCLUDE ({_SITE_COLUMNS}, eudra_site_name, eudra_address, eudra_city, eudra_country)
    FROM ({MATCH_DOCUMENTS}) WHERE site_id IS NOT NULL
"""

SITE_AUDITS = f"""
    SELECT {_SITE_COLUMNS}, * EXCLUDE ({_SITE_COLUMNS}, audit_site_name, audit_site_address, audit_site_city, audit_site_country)
    FROM ({MATCH_AUDITS}) WHERE site_id IS NOT NULL
"""

ACTIVITY_FEED = with_ctes(
    """
    SELECT site_id, site_name, address, city, country, status, compliance_status,
           coalesce(source, 'none') AS source, activity.* EXCLUDE (site_id, source)
    FROM dimension LEFT JOIN activity USING (site_id)
    """,
    dimension=SITE_COMPLIANCE,
    activity=f"""
        SELECT site_id, 'eudra' AS source, certificate_number AS reference_id, document_type AS activity_detail,
               issue_date AS activity_date, match_method, name_score, address_score
        FROM ({MATCH_DOCUMENTS})
        UNION ALL
        SELECT site_id, 'audit', audit_id, standard, audit_date, match_method, name_score, address_score
        FROM ({MATCH_AUDITS})
    """,
)

NON_COMPLIANT_SITES = f"""
    SELECT site_id, site_name, city, country, active_ncr_count, latest_document_date
    FROM ({SITE_COMPLIANCE}) WHERE latest_document_type = 'GMPNC'
"""

COVERAGE_GAPS = (
    f"SELECT * FROM ({SITE_COMPLIANCE}) WHERE document_count + audit_count = 0"
)

SEARCH_ACTIVITY = f"""
    SELECT rank() OVER (ORDER BY activity_date DESC NULLS FIRST) AS sort_position, *
    FROM ({ACTIVITY_FEED}) WHERE contains(lower(site_name), 'steril')
"""

PUBLIC_MARTS = f"SELECT * EXCLUDE (name_score, address_score) FROM ({ACTIVITY_FEED})"

PUBLISH_MARTS_TO_DATABASE = union_all(
    f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count, count(DISTINCT site_id) AS site_count,
           max({date_column}) AS latest_date, 0::BIGINT AS differing_rows
    FROM ({mart_sql})
    """
    for table_name, mart_sql, date_column in [
        ("site_compliance", SITE_COMPLIANCE, "latest_document_date"),
        ("site_documents", SITE_DOCUMENTS, "issue_date"),
        ("site_audits", SITE_AUDITS, "audit_date"),
        ("activity_feed", ACTIVITY_FEED, "activity_date"),
    ]
)
