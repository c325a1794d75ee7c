"""DuckDB SQL batch queries that compute the final results of the streaming jobs over the full input."""

from sitelink.queries.changes_sql import INCREMENTAL_MATCH_DOCUMENTS, UPSERT_DOCUMENTS
from sitelink.queries.expressions_sql import with_ctes
from sitelink.queries.marts_sql import site_statuses
from sitelink.queries.matching_sql import document_matches
from sitelink.queries.staging_sql import SITE_MASTER, staged_documents

_CHANGES = staged_documents(
    "(SELECT DISTINCT * FROM gmp_document_changes)", "_loaded_at"
)

STREAM_NCR_ALERTS = f"""
    SELECT DISTINCT certificate_number, issue_date, last_updated_date,
           eudra_site_name, eudra_address, eudra_city, eudra_country,
           site_id, site_name, match_method, name_score, address_score
    FROM ({document_matches(_CHANGES)}) WHERE document_type = 'GMPNC'
"""

STREAM_DOCUMENT_UPSERT = with_ctes(
    """
    SELECT certificate_number, document_type, site_name, address_1, issue_date, last_updated_date, change_id,
           (SELECT count(*) FROM changes WHERE changes.certificate_number = winners.certificate_number)
               AS versions_received
    FROM winners
    """,
    winners=UPSERT_DOCUMENTS,
    changes=_CHANGES,
)

STREAM_SITE_COMPLIANCE = site_statuses(SITE_MASTER, INCREMENTAL_MATCH_DOCUMENTS)

STREAM_CHANGE_PROMPTNESS = f"""
    SELECT to_timestamp(floor(epoch(_loaded_at) / 21600) * 21600) AS window_start,
           document_type IS NOT DISTINCT FROM 'GMPNC' AS is_ncr,
           count(*) AS change_count, count(*) FILTER (lag > 1) AS late_count,
           avg(lag) AS mean_lag_days, max(lag)::INT AS max_lag_days
    FROM (SELECT *, make_timestamp(epoch_us(_loaded_at))::DATE - issue_date AS lag FROM ({_CHANGES}))
    GROUP BY ALL
"""
