"""DuckDB SQL for the data quality queries."""

from sitelink.queries.changes_sql import UPSERT_SITES
from sitelink.queries.expressions_sql import union_all, with_ctes
from sitelink.queries.marts_sql import (
    ACTIVITY_FEED,
    SITE_AUDITS,
    SITE_COMPLIANCE,
    SITE_DOCUMENTS,
)
from sitelink.queries.matching_sql import MATCH_AUDITS, MATCH_DOCUMENTS
from sitelink.queries.staging_sql import (
    DEDUP_SURVIVORS,
    SITE_MASTER,
    STAGE_AUDITS,
    STAGE_DOCUMENTS,
    UNREADABLE_VALUES,
    readable,
)
from sitelink.schemas import AUDITS, DOCUMENTS, SOURCES

_STAGING_QUERIES = {
    "site_master": DEDUP_SURVIVORS,
    "stage_audits": STAGE_AUDITS,
    "stage_documents": STAGE_DOCUMENTS,
}
_OUTPUT_QUERIES = {
    "site_master": SITE_MASTER,
    "stage_audits": STAGE_AUDITS,
    "stage_documents": STAGE_DOCUMENTS,
    "match_audits": MATCH_AUDITS,
    "match_documents": MATCH_DOCUMENTS,
    "site_compliance": SITE_COMPLIANCE,
    "site_audits": SITE_AUDITS,
    "site_documents": SITE_DOCUMENTS,
}
_REQUIRED_COLUMNS = {
    "site_master": "site_id site_name address".split(),
    "stage_audits": "audit_id site_name site_address audit_date".split(),
    "stage_documents": "certificate_number document_type site_name address_1 issue_date inspection_end_date".split(),
}


def _get_severity(table: str, rule: str, column: str) -> str:
    return (
        "warn"
        if (table, rule, column) == ("stage_audits", "not_null", "site_address")
        else "error"
    )


CHECK_UNIQUE = with_ctes(
    union_all(f"""
        SELECT '{table}' AS table_name, '{key}' AS column_name, {key} AS id_value, count(*) AS occurrences
        FROM {table} GROUP BY {key} HAVING count({key}) > 1
        """ for table, (key, *_) in _REQUIRED_COLUMNS.items()),
    **_STAGING_QUERIES,
)

CHECK_NOT_NULL = with_ctes(
    union_all(f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {columns[0]} AS record_id,
               '{_get_severity(table, "not_null", column)}' AS severity
        FROM {table} WHERE {column} IS NULL
        """ for table, columns in _REQUIRED_COLUMNS.items() for column in columns),
    **_STAGING_QUERIES,
)

CHECK_ACCEPTED_VALUES = f"""
    SELECT 'stage_documents' AS table_name, 'document_type' AS column_name, document_type AS found_value,
           count(*) AS occurrences
    FROM ({STAGE_DOCUMENTS}) WHERE document_type NOT IN ('GMPC', 'GMPNC') GROUP BY document_type
"""

CHECK_RELATIONSHIP = f"""
    SELECT * FROM (
        SELECT 'match_audits' AS table_name, audit_id AS record_id, site_id FROM ({SITE_AUDITS})
        UNION ALL SELECT 'match_documents', certificate_number, site_id FROM ({SITE_DOCUMENTS})
    ) ANTI JOIN ({UPSERT_SITES}) USING (site_id)
"""

CHECK_DOCUMENT_DATES = f"""
    SELECT certificate_number, inspection_end_date, issue_date
    FROM ({STAGE_DOCUMENTS}) WHERE issue_date < inspection_end_date
"""

CHECK_SITE_TIMESTAMPS = f"SELECT site_id, created_at, updated_at FROM ({DEDUP_SURVIVORS}) WHERE updated_at < created_at"

CHECK_FUTURE_DATES = f"""
    SELECT * EXCLUDE (last_date) FROM (
        SELECT 'eudra' AS source, certificate_number AS record_id, issue_date AS flagged_date,
               greatest(issue_date, inspection_end_date) AS last_date
        FROM ({STAGE_DOCUMENTS})
        UNION ALL SELECT 'audit', audit_id, audit_date, audit_date FROM ({STAGE_AUDITS})
    ) WHERE last_date > DATE '2025-06-01'
"""

CHECK_DUPLICATE_LINKS = with_ctes(
    """
    SELECT siteid AS duplicate_site_id, newentityreferenceid AS points_to,
           unnest(coalesce(onward, [NULL])) AS target_also_points_to
    FROM raw_sites LEFT JOIN targets ON target = newentityreferenceid WHERE newentityreferenceid IS NOT NULL
    """,
    targets="""
        SELECT siteid AS target, list_filter(list(newentityreferenceid), lambda pointer: pointer IS NOT NULL) AS onward
        FROM raw_sites GROUP BY siteid
    """,
)

CHECK_ROW_CONSERVATION = with_ctes(
    union_all(
        f"""
        SELECT *, expected_rows = actual_rows AS conserved FROM (
            SELECT '{table}' AS table_name, (SELECT count(*) FROM {upstream}) AS expected_rows, count(*) AS actual_rows
            FROM {table}
        )
        """
        for table, upstream in {
            "stage_audits": f"raw_audits WHERE {readable(AUDITS)}",
            "stage_documents": f"raw_gmp_documents WHERE {readable(DOCUMENTS)}",
            "match_audits": "stage_audits",
            "match_documents": "stage_documents",
            "site_compliance": "site_master",
            "site_audits": "match_audits WHERE site_id IS NOT NULL",
            "site_documents": "match_documents WHERE site_id IS NOT NULL",
            "activity_feed": """
                site_master
                LEFT JOIN (SELECT site_id FROM match_audits UNION ALL SELECT site_id FROM match_documents)
                USING (site_id)
            """,
        }.items()
    ),
    **_OUTPUT_QUERIES,
    activity_feed=ACTIVITY_FEED,
)

CHECK_OMS_HIERARCHY = with_ctes(
    union_all(
        f"""
        SELECT '{rule}' AS rule_name, {key} AS oms_id, count(DISTINCT {value}) AS distinct_values,
               min({value}) AS lowest_value, max({value}) AS highest_value, count(*) AS document_count
        FROM staged WHERE {key} IS NOT NULL GROUP BY {key} HAVING distinct_values > 1
        """
        for rule, key, value in [
            ("one_name_per_organisation", "oms_org_id", "site_name"),
            ("one_organisation_per_location", "oms_location_id", "oms_org_id"),
        ]
    ),
    staged=STAGE_DOCUMENTS,
)

SOURCE_FRESHNESS = union_all(f"""
    SELECT '{source.raw_table}' AS table_name, max(_loaded_at) AS last_loaded_at,
           last(_load_batch_id ORDER BY _loaded_at, _load_batch_id) AS last_batch_id,
           floor(epoch(TIMESTAMPTZ '2025-06-01 12:00:00+00') - epoch(last_loaded_at))::BIGINT AS age_seconds,
           (age_seconds <= 86400) IS NOT TRUE AS is_stale
    FROM {source.raw_table}
    """ for source in SOURCES)


def _check_query(table: str, rule: str, column: str, violations: str) -> str:
    severity = _get_severity(table, rule, column)
    return f"""
        SELECT '{table}' AS table_name, '{rule}' AS rule_name, '{column}' AS column_name, '{severity}' AS severity,
               count(*) AS failures, '{severity}' = 'error' AND count(*) > 0 AS blocking
        FROM {violations}
    """


def _key_checks(table: str, key: str, *required_columns: str) -> list[str]:
    duplicate_keys = (
        f"(SELECT {key} FROM {table} GROUP BY {key} HAVING count({key}) > 1)"
    )
    not_null_checks = [
        _check_query(table, "not_null", column, f"{table} WHERE {column} IS NULL")
        for column in (key, *required_columns)
    ]
    return [_check_query(table, "unique", key, duplicate_keys), *not_null_checks]


def _accepted_values_check(table: str, column: str, *accepted: str) -> str:
    invalid_values = (
        f"(SELECT DISTINCT {column} FROM {table} WHERE {column} NOT IN {accepted})"
    )
    return _check_query(table, "accepted_values", column, invalid_values)


def _site_relationship_check(table: str, parent: str) -> str:
    orphans = f"{table} ANTI JOIN {parent} USING (site_id) WHERE site_id IS NOT NULL"
    return _check_query(table, "relationship", "site_id", orphans)


def _row_count_check(table: str, upstream: str) -> str:
    return _check_query(
        table,
        "rows_conserved",
        "*",
        f"(SELECT count(*) FROM {table} EXCEPT SELECT count(*) FROM {upstream})",
    )


STAGING_QUALITY_REPORT = with_ctes(
    union_all(
        [
            *(
                check
                for table, columns in _REQUIRED_COLUMNS.items()
                for check in _key_checks(table, *columns)
            ),
            _accepted_values_check("stage_documents", "document_type", "GMPC", "GMPNC"),
            _check_query(
                "site_master",
                "readable",
                "*",
                "unreadable WHERE table_name = 'raw_sites'",
            ),
            _check_query(
                "stage_audits",
                "readable",
                "*",
                "unreadable WHERE table_name = 'raw_audits'",
            ),
            _check_query(
                "stage_documents",
                "readable",
                "*",
                "unreadable WHERE table_name = 'raw_gmp_documents'",
            ),
            _check_query(
                "site_master", "dates_in_order", "*", f"({CHECK_SITE_TIMESTAMPS})"
            ),
            _check_query(
                "stage_documents", "dates_in_order", "*", f"({CHECK_DOCUMENT_DATES})"
            ),
            _check_query(
                "stage_audits", "no_future_dates", "*", "future WHERE source = 'audit'"
            ),
            _check_query(
                "stage_documents",
                "no_future_dates",
                "*",
                "future WHERE source = 'eudra'",
            ),
            _check_query(
                "site_master", "duplicate_links", "*", f"({CHECK_DUPLICATE_LINKS})"
            ),
        ]
    ),
    **_STAGING_QUERIES,
    unreadable=UNREADABLE_VALUES,
    future=CHECK_FUTURE_DATES,
)

_MATCH_METHODS = (
    "exact_name",
    "fuzzy_combined",
    "fuzzy_no_city_confirmation",
    "no match found",
)

OUTPUT_QUALITY_REPORT = with_ctes(
    union_all(
        [
            *_key_checks("match_audits", "audit_id", "match_method"),
            *_key_checks("match_documents", "certificate_number", "match_method"),
            *_key_checks("site_compliance", "site_id"),
            *_key_checks("site_audits", "audit_id", "site_id"),
            *_key_checks("site_documents", "certificate_number", "site_id"),
            _accepted_values_check("match_audits", "match_method", *_MATCH_METHODS),
            _accepted_values_check("match_documents", "match_method", *_MATCH_METHODS),
            _accepted_values_check("match_documents", "document_type", "GMPC", "GMPNC"),
            _accepted_values_check(
                "site_compliance",
                "compliance_status",
                "compliant",
                "non_compliant",
                "unknown",
            ),
            _site_relationship_check("match_audits", "site_master"),
            _site_relationship_check("match_documents", "site_master"),
            _site_relationship_check("site_audits", "site_compliance"),
            _site_relationship_check("site_documents", "site_compliance"),
            _row_count_check("match_audits", "stage_audits"),
            _row_count_check("site_compliance", "site_master"),
        ]
    ),
    **_OUTPUT_QUERIES,
)
