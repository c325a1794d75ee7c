"""Brute-force DuckDB SQL equivalents of the matching queries, scoring each record against every site in its block."""

from sitelink.queries.expressions_sql import (
    round_to_hundredths,
    score,
    compliance_status_expr,
    trigram_set,
    with_ctes,
)
from sitelink.queries.staging_sql import SITE_MASTER, STAGE_AUDITS, STAGE_DOCUMENTS

_AUDIT_KEYS = """
    site_name_normalized AS name_key, site_address_normalized AS address_key,
    lower(site_city) AS city_key, lower(site_country) AS country_key
"""
_DOCUMENT_KEYS = """
    site_name_normalized AS name_key, address_1_normalized AS address_key,
    lower(city) AS city_key, lower(country) AS country_key
"""

_ALL_RECORDS = f"""
    SELECT 'eudra' AS source, certificate_number AS reference_id, site_name AS record_name,
           document_type, issue_date, {_DOCUMENT_KEYS}
    FROM ({STAGE_DOCUMENTS})
    UNION ALL SELECT 'audit', audit_id, site_name, NULL, NULL, {_AUDIT_KEYS} FROM ({STAGE_AUDITS})
"""


def with_matching_ctes(
    query: str,
    records: str = _ALL_RECORDS,
    master: str = SITE_MASTER,
    **extra_ctes: str,
) -> str:
    """Prepend the ``sites``, ``records``, ``pairs``, ``best`` and ``linked`` CTEs and ``extra_ctes`` to ``query``."""
    return with_ctes(
        query,
        sites=f"""
            SELECT *, {trigram_set("site_name")} AS name_set, {trigram_set("address")} AS address_set FROM ({master})
        """,
        records=f"""
            SELECT r.*, row_number() OVER () AS record_no, s.site_id AS same_site,
                   {trigram_set("name_key")} AS name_set, {trigram_set("address_key")} AS address_set
            FROM ({records}) r
            LEFT JOIN sites s ON name_key = s.site_name_normalized AND address_key = s.address_normalized
        """,
        pairs=f"""
            SELECT record_no, s.site_id, {score("r.name_set", "s.name_set")} AS name_score,
                   {score("r.address_set", "s.address_set")} AS address_score,
                   least(name_score, address_score) AS weaker_score
            FROM records r, sites s
            WHERE same_site IS NULL AND country_key = lower(s.country)
              AND coalesce(city_key = lower(s.city), city_key IS NULL)
        """,
        best="""
            SELECT DISTINCT ON (record_no) * FROM (
                FROM pairs UNION ALL SELECT record_no, same_site, 1, 1, 1 FROM records WHERE same_site IS NOT NULL
            ) ORDER BY weaker_score DESC NULLS LAST, site_id
        """,
        linked=f"""
            SELECT r.*, b.site_id, s AS site,
                   CASE WHEN b.site_id IS NULL THEN 'no match found' WHEN b.site_id = same_site THEN 'exact_name'
                        WHEN city_key IS NULL THEN 'fuzzy_no_city_confirmation' ELSE 'fuzzy_combined'
                   END AS match_method,
                   {round_to_hundredths("name_score")} AS name_score, {round_to_hundredths("address_score")} AS address_score
            FROM records r
            LEFT JOIN (FROM best WHERE weaker_score >= 0.3::DOUBLE) b USING (record_no)
            LEFT JOIN sites s ON s.site_id = b.site_id
        """,
        **extra_ctes,
    )


_DECISION_COLUMNS = """
    site_id, site.site_name AS site_name, site.address AS site_address, site.city AS site_city,
    site.country AS site_country, site.status AS site_status, match_method, name_score, address_score
"""


def audit_matches(
    staged_sql: str = STAGE_AUDITS, master: str = SITE_MASTER, more_columns: str = ""
) -> str:
    query = f"""
        SELECT audit_id, audit_date, standard, auditee_company,
               site_name AS audit_site_name, site_address AS audit_site_address,
               site_city AS audit_site_city, site_country AS audit_site_country, {_DECISION_COLUMNS}, {more_columns}
        FROM linked
    """
    return with_matching_ctes(
        query, f"SELECT *, {_AUDIT_KEYS} FROM ({staged_sql})", master
    )


def document_matches(
    staged_sql: str = STAGE_DOCUMENTS, master: str = SITE_MASTER, more_columns: str = ""
) -> str:
    query = f"""
        SELECT certificate_number, document_type, mia_number, site_nca_reference,
               issue_date, inspection_end_date, last_updated_date,
               site_name AS eudra_site_name, address_1 AS eudra_address,
               city AS eudra_city, country AS eudra_country, {_DECISION_COLUMNS}, {more_columns}
        FROM linked
    """
    return with_matching_ctes(
        query, f"SELECT *, {_DOCUMENT_KEYS} FROM ({staged_sql})", master
    )


MATCH_AUDITS = audit_matches()
MATCH_DOCUMENTS = document_matches()

EXACT_MATCH = with_matching_ctes(
    "SELECT source, reference_id, record_name, same_site AS site_id FROM records"
)

SIMILARITY_JOIN = with_matching_ctes("""
    SELECT DISTINCT name_key, address_key, city_key, country_key, site_id, name_score, address_score
    FROM records JOIN pairs USING (record_no) WHERE weaker_score >= 0.3::DOUBLE
""")

AUDIT_REVIEW_ORDER = f"""
    SELECT rank() OVER (ORDER BY match_method, audit_id NULLS LAST) AS sort_position,
           audit_id, audit_site_name, audit_site_address,
           site_id, site_name, site_address, match_method, name_score, address_score
    FROM ({MATCH_AUDITS})
"""

DOCUMENT_REVIEW_ORDER = f"""
    SELECT rank() OVER (ORDER BY document_type DESC NULLS FIRST, match_method, certificate_number NULLS LAST)
               AS sort_position,
           certificate_number, document_type, eudra_site_name, eudra_address,
           site_id, site_name, site_address, match_method, name_score, address_score
    FROM ({MATCH_DOCUMENTS})
"""

BLOCK_SIZES = with_matching_ctes("""
    SELECT source, country_key, city_key, count(DISTINCT record_no) AS record_count,
           count(site_id) // count(DISTINCT record_no) AS site_count, count(site_id) AS pair_count
    FROM records LEFT JOIN pairs USING (record_no)
    WHERE same_site IS NULL AND country_key IS NOT NULL GROUP BY ALL
""")

MATCH_CANDIDATES = with_matching_ctes("""
    SELECT source, reference_id,
           (row_number() OVER (PARTITION BY record_no ORDER BY weaker_score DESC, site_id))::INT AS candidate_rank,
           site_id, name_score, address_score, count(*) OVER (PARTITION BY record_no) AS passing_candidates
    FROM records JOIN pairs USING (record_no) WHERE weaker_score >= 0.3::DOUBLE
    QUALIFY candidate_rank <= 3
""")

MATCH_RATE_SUMMARY = with_matching_ctes("""
    SELECT source, match_method, count(*) AS record_count,
           count(*) / sum(count(*)) OVER (PARTITION BY source) AS record_share,
           count(DISTINCT site_id) AS site_count,
           avg(name_score) AS mean_name_score, avg(address_score) AS mean_address_score
    FROM linked GROUP BY source, match_method
""")

APPROX_SCORE_QUANTILES = with_matching_ctes(
    """
    SELECT source, match_method, percent_point, record_count, weaker_score
    FROM placed, unnest([5, 25, 50, 75, 95]) AS points(percent_point)
    WHERE place = (percent_point * record_count + 99) // 100
    """,
    placed="""
        SELECT source, match_method, least(name_score, address_score) AS weaker_score,
               row_number() OVER (PARTITION BY source, match_method ORDER BY weaker_score) AS place,
               count(*) OVER (PARTITION BY source, match_method) AS record_count
        FROM linked WHERE match_method LIKE 'fuzzy%'
    """,
)

UNMATCHED_RECORD_REASONS = with_matching_ctes(
    """
    SELECT source, reference_id, record_name, coalesce(candidates, 0) AS candidate_count,
           CASE WHEN name_key IS NULL AND address_key IS NULL THEN 'no_text'
                WHEN country_key IS NULL THEN 'no_country'
                WHEN NOT EXISTS (FROM sites WHERE lower(country) = country_key) THEN 'unknown_country'
                WHEN candidates IS NULL THEN 'unknown_city'
                WHEN best_address >= 0.3::DOUBLE THEN 'address_only'
                WHEN best_name >= 0.3::DOUBLE THEN 'name_only' ELSE 'nothing_similar' END AS reason
    FROM linked LEFT JOIN searched USING (record_no) WHERE site_id IS NULL
    """,
    searched="""
        SELECT record_no, count(*) AS candidates, max(address_score) AS best_address, max(name_score) AS best_name
        FROM pairs GROUP BY record_no
    """,
)

# All matches the approximate search may return. It must achieve at least 90% recall against this set.
ALL_UNBLOCKED_MATCHES = with_matching_ctes(
    f"""
    SELECT name_key, address_key, site_id, {score("r.name_set", "s.name_set")} AS name_score,
           {score("r.address_set", "s.address_set")} AS address_score
    FROM left_over r, sites s WHERE name_score >= 0.6::DOUBLE AND address_score >= 0.6::DOUBLE
    """,
    left_over="""
        SELECT DISTINCT ON (name_key, address_key) name_key, address_key, name_set, address_set
        FROM linked WHERE site_id IS NULL
    """,
)

THRESHOLD_SWEEP = with_matching_ctes(
    """
    SELECT step::INT AS threshold_percent, coalesce(sum(s.documents), 0)::BIGINT AS matched_documents,
           coalesce(sum(s.audits), 0)::BIGINT AS matched_audits,
           count(*) FILTER (s.status = 'compliant') AS compliant_sites,
           count(*) FILTER (s.status = 'non_compliant') AS non_compliant_sites,
           count(*) FILTER (s.status = 'unknown') AS unknown_sites,
           count(*) FILTER (s.status != usual.status) AS changed_sites
    FROM range(20, 100, 10) AS steps(step)
    LEFT JOIN statuses s ON s.threshold_percent = step
    LEFT JOIN statuses usual ON usual.site_id = s.site_id AND usual.threshold_percent = 30
    GROUP BY step
    """,
    per_site="""
        SELECT threshold_percent::INT AS threshold_percent, s.site_id,
               count(*) FILTER (source = 'eudra') AS documents, count(*) FILTER (source = 'audit') AS audits,
               first(document_type ORDER BY issue_date DESC NULLS FIRST, document_type DESC NULLS LAST)
                   FILTER (source = 'eudra') AS latest_type
        FROM (SELECT site_id, unnest(range(20, 100, 10)) AS threshold_percent FROM sites) s
        LEFT JOIN (FROM best JOIN records USING (record_no)) b
               ON b.site_id = s.site_id AND weaker_score >= threshold_percent / 100
        GROUP BY ALL
    """,
    statuses=f"SELECT *, {compliance_status_expr('documents > 0', 'latest_type')} AS status FROM per_site",
)

COUNTRY_NAME_COVERAGE = with_matching_ctes("""
    SELECT country_key, count(*) FILTER (source = 'site') AS site_count,
           count(*) FILTER (source = 'eudra') AS document_count, count(*) FILTER (source = 'audit') AS audit_count,
           count(*) FILTER (site_id IS NULL) AS unmatched_count, bool_or(source = 'site') AS in_master
    FROM (SELECT country_key, source, site_id FROM linked UNION ALL SELECT lower(country), 'site', site_id FROM sites)
    WHERE country_key IS NOT NULL GROUP BY country_key
""")
