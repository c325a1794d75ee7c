"""DuckDB SQL for the compliance and coverage queries."""

from sitelink.queries.expressions_sql import (
    compliance_status_expr,
    union_all,
    with_ctes,
)
from sitelink.queries.marts_sql import (
    NEWEST_FIRST,
    SITE_AUDITS,
    SITE_COMPLIANCE,
    SITE_DOCUMENTS,
)
from sitelink.queries.matching_sql import document_matches, with_matching_ctes

_DATED_DOCUMENTS = f"SELECT * FROM ({SITE_DOCUMENTS}) WHERE issue_date IS NOT NULL"

COMPLIANCE_ROLLUP = with_ctes(
    union_all(
        f"""
        SELECT '{grain}' AS grain, {country} AS country_key, {status} AS status, count(*) AS site_count,
               count(*) FILTER (compliance_status = 'compliant') AS compliant_sites,
               count(*) FILTER (compliance_status = 'non_compliant') AS non_compliant_sites,
               count(*) FILTER (compliance_status = 'unknown') AS unknown_sites,
               count(*) FILTER (compliance_status = 'unknown' AND audit_count > 0) AS unknown_audited_sites
        FROM dimension GROUP BY 1, 2, 3
        """
        for grain, country, status in [
            ("country_status", "lower(country)", "status"),
            ("country", "lower(country)", "NULL"),
            ("status", "NULL", "status"),
            ("total", "NULL", "NULL"),
        ]
    ),
    dimension=SITE_COMPLIANCE,
)

RANK_DOCUMENTS = f"""
    SELECT site_id,
           row_number() OVER (PARTITION BY site_id ORDER BY {NEWEST_FIRST}, certificate_number NULLS LAST)
               AS document_rank,
           certificate_number, document_type, issue_date
    FROM ({SITE_DOCUMENTS})
"""

COMPLIANCE_PERIODS = with_ctes(
    """
    SELECT *, (
        SELECT count(*) FROM dated
        WHERE dated.site_id = periods.site_id AND issue_date >= valid_from AND coalesce(issue_date < valid_to, true)
    ) AS document_count
    FROM periods
    """,
    dated=_DATED_DOCUMENTS,
    turning_days=f"""
        SELECT site_id, issue_date, {compliance_status_expr("true", "max(document_type)")} AS compliance_status
        FROM dated GROUP BY site_id, issue_date
        QUALIFY compliance_status
            IS DISTINCT FROM lag(compliance_status) OVER (PARTITION BY site_id ORDER BY issue_date)
    """,
    periods="""
        SELECT site_id, issue_date AS valid_from,
               lead(issue_date) OVER (PARTITION BY site_id ORDER BY issue_date) AS valid_to, compliance_status
        FROM turning_days
    """,
)

NCR_SUPERSESSION = with_ctes(
    """
    SELECT r.site_id, r.certificate_number, r.issue_date,
           earlier.certificate_number AS previous_certificate, earlier.issue_date AS previous_date,
           later.certificate_number AS next_certificate, later.issue_date AS next_date,
           (later.issue_date - r.issue_date)::INT AS days_to_recertify, later.issue_date IS NULL AS is_open
    FROM (FROM dated WHERE document_type = 'GMPNC') r
    ASOF LEFT JOIN certificates earlier ON earlier.site_id = r.site_id AND r.issue_date >= earlier.issue_date
    ASOF LEFT JOIN certificates later ON later.site_id = r.site_id AND r.issue_date < later.issue_date
    """,
    dated=_DATED_DOCUMENTS,
    certificates="""
        SELECT DISTINCT ON (site_id, issue_date) site_id, issue_date, certificate_number
        FROM dated WHERE document_type = 'GMPC' ORDER BY certificate_number NULLS LAST
    """,
)

AUDIT_COMPLIANCE_AT_DATE = with_ctes(
    f"""
    SELECT audit_id, a.site_id, audit_date, document_type, issue_date AS document_date,
           {compliance_status_expr("issue_date IS NOT NULL", "document_type")} AS status_at_audit
    FROM audits a ASOF LEFT JOIN decisive d ON d.site_id = a.site_id AND audit_date >= issue_date
    """,
    audits=f"FROM ({SITE_AUDITS}) WHERE audit_date IS NOT NULL",
    decisive=f"SELECT site_id, issue_date, max(document_type) AS document_type FROM ({_DATED_DOCUMENTS}) GROUP BY ALL",
)

SIMULTANEOUS_CERTIFICATES = f"""
    SELECT site_id, inspection_end_date, mia_number, count(DISTINCT certificate_number) AS certificate_count,
           min(certificate_number) AS first_certificate, max(certificate_number) AS last_certificate
    FROM ({SITE_DOCUMENTS}) WHERE document_type = 'GMPC' AND inspection_end_date IS NOT NULL
    GROUP BY ALL HAVING certificate_count >= 2
"""

_LOCATIONS = f"""
    SELECT DISTINCT ON (oms_org_id, oms_location_id) *,
           count(*) OVER location AS document_count, bool_or(site_id IS NOT NULL) OVER location AS is_tracked,
           bool_or(site_id IS NOT NULL) OVER (PARTITION BY oms_org_id) AS company_is_tracked
    FROM ({document_matches(more_columns="oms_org_id, oms_location_id")})
    WHERE oms_org_id IS NOT NULL AND oms_location_id IS NOT NULL
    WINDOW location AS (PARTITION BY oms_org_id, oms_location_id)
    ORDER BY {NEWEST_FIRST}, eudra_site_name NULLS FIRST, eudra_address NULLS FIRST,
             eudra_city NULLS FIRST, eudra_country NULLS FIRST
"""

COMPANY_COVERAGE = f"""
    SELECT oms_org_id, count(*) AS location_count, count(*) FILTER (is_tracked) AS tracked_locations,
           location_count - tracked_locations AS untracked_locations,
           CASE tracked_locations WHEN 0 THEN 'none' WHEN location_count THEN 'full' ELSE 'partial' END AS coverage,
           sum(document_count)::BIGINT AS document_count,
           count(*) FILTER (document_type = 'GMPNC') AS non_compliant_locations
    FROM ({_LOCATIONS}) GROUP BY oms_org_id
"""

UNTRACKED_LOCATIONS = f"""
    SELECT oms_org_id, oms_location_id, eudra_site_name AS site_name, eudra_address AS address_1,
           eudra_city AS city, eudra_country AS country, document_type, issue_date, document_count, company_is_tracked
    FROM ({_LOCATIONS}) WHERE NOT is_tracked
"""

COVERAGE_GAP_REASONS = with_matching_ctes("""
    SELECT s.site_id, count(record_no) AS records_in_country,
           count(*) FILTER (city_key = lower(s.city)) AS records_in_city,
           count(*) FILTER (city_key = lower(s.city) AND r.site_id IS NULL) AS unmatched_in_city,
           CASE 0 WHEN records_in_country THEN 'no_records_in_country' WHEN records_in_city THEN 'no_records_in_city'
                  WHEN unmatched_in_city THEN 'all_matched_elsewhere' ELSE 'unmatched_records_nearby' END AS reason
    FROM (FROM sites ANTI JOIN linked USING (site_id)) s LEFT JOIN linked r ON country_key = lower(s.country)
    GROUP BY s.site_id
""")
