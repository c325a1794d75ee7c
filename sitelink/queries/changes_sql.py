"""DuckDB SQL for the incremental queries, each implemented as a full recompute."""

from itertools import pairwise

from sitelink.queries.expressions_sql import as_uuid, union_all, with_ctes
from sitelink.queries.marts_sql import site_statuses
from sitelink.queries.matching_sql import (
    audit_matches,
    document_matches,
    with_matching_ctes,
)
from sitelink.queries.staging_sql import (
    master_sites,
    readable,
    staged_audits,
    staged_documents,
)
from sitelink.schemas import SITES

_RUN_DATES = ("2025-06-01", "2025-06-04", "2025-06-08")
_NULL_DELIVERY_COLUMNS = "NULL::BIGINT AS change_id, NULL::TIMESTAMPTZ AS delivered_at"
_DELIVERY_COLUMNS = "change_id, _loaded_at AS delivered_at"


def _upserted_documents(changes: str) -> str:
    return f"""
        SELECT DISTINCT ON (certificate_number) * EXCLUDE (delivered_at)
        FROM ({staged_documents("raw_gmp_documents", _NULL_DELIVERY_COLUMNS)} UNION ALL {staged_documents(changes, _DELIVERY_COLUMNS)})
        WHERE certificate_number IS NOT NULL
        ORDER BY last_updated_date DESC NULLS LAST, delivered_at DESC NULLS LAST, change_id DESC,
                 COLUMNS('.+') NULLS FIRST
    """


def _upserted_audits(changes: str) -> str:
    return f"""
        SELECT DISTINCT ON (audit_id) *
        FROM ({staged_audits("raw_audits", _NULL_DELIVERY_COLUMNS)} UNION ALL {staged_audits(changes, _DELIVERY_COLUMNS)})
        WHERE audit_id IS NOT NULL
        ORDER BY delivered_at DESC NULLS LAST, change_id DESC, audit_date DESC NULLS LAST, COLUMNS('.+') NULLS FIRST
    """


def _upserted_master(changes: str) -> str:
    upserted_sites = with_ctes(
        f"""
        SELECT * FROM raw_sites WHERE NOT EXISTS (FROM images WHERE uuid = {as_uuid("raw_sites.siteid")})
        UNION ALL BY NAME FROM images
        """,
        images=f"""
            SELECT DISTINCT ON (uuid) *, {as_uuid("siteid")} AS uuid FROM {changes}
            WHERE siteid IS NOT NULL AND {readable(SITES)} ORDER BY _loaded_at DESC, change_id DESC
        """,
    )
    return master_sites(f"({upserted_sites})")


UPSERT_DOCUMENTS = _upserted_documents("gmp_document_changes")
UPSERT_SITES = _upserted_master("site_changes")

INCREMENTAL_MATCH_DOCUMENTS = document_matches(
    UPSERT_DOCUMENTS, more_columns="change_id IS NOT NULL AS from_change"
)

INCREMENTAL_MATCH_AUDITS = audit_matches(
    _upserted_audits("audit_changes"),
    more_columns="change_id IS NOT NULL AS from_change",
)

DETECT_CHANGED_DOCUMENTS = with_ctes(
    """
    SELECT change_id, c.certificate_number,
           CASE WHEN sent.certificate_number IS NULL THEN 'rejected'
                WHEN held.certificate_number IS NULL THEN 'new'
                WHEN sent.content IS NOT DISTINCT FROM held.content THEN 'unchanged'
                WHEN sent.updated < held.updated THEN 'stale' ELSE 'changed' END AS change_kind,
           change_kind != 'rejected' AND sent.updated > (SELECT coalesce(max(updated), '-infinity') FROM held)
               AS seen_by_polling
    FROM deliveries c LEFT JOIN sent USING (change_id) LEFT JOIN held ON held.certificate_number = c.certificate_number
    """,
    deliveries="SELECT DISTINCT * FROM gmp_document_changes",
    **{
        cte_name: f"""
            SELECT {key_columns}, coalesce(last_updated_date, '-infinity') AS updated,
                   row(*COLUMNS(* EXCLUDE (change_id))) AS content
            FROM ({versions})
        """
        for cte_name, key_columns, versions in [
            (
                "sent",
                "change_id, certificate_number",
                staged_documents("deliveries", "change_id"),
            ),
            (
                "held",
                "certificate_number",
                _upserted_documents("(FROM gmp_document_changes WHERE false)"),
            ),
        ]
    },
)

_MATCH_KEY_STRUCT = "row(name_key, address_key, city_key, country_key) AS spelling"

RECONCILE_MATCHES = with_ctes(
    """
    SELECT source, reference_id,
           CASE WHEN was.site_id IS NULL THEN 'gained' WHEN now.site_id IS NULL THEN 'lost' ELSE 'moved' END
               AS change_kind,
           was.site_id AS old_site_id, was.match_method AS old_method,
           now.site_id AS new_site_id, now.match_method AS new_method
    FROM was JOIN now ON was.spelling IS NOT DISTINCT FROM now.spelling
    WHERE was.site_id IS DISTINCT FROM now.site_id
    """,
    was=with_matching_ctes(
        f"SELECT source, reference_id, {_MATCH_KEY_STRUCT}, site_id, match_method FROM linked"
    ),
    now=with_matching_ctes(
        f"SELECT DISTINCT {_MATCH_KEY_STRUCT}, site_id, match_method FROM linked",
        master=UPSERT_SITES,
    ),
)


def _changes_before_run(changes: str, run_date: str) -> str:
    return f"(FROM {changes} WHERE _loaded_at < TIMESTAMPTZ '{run_date} 06:00:00+00')"


def _master_as_of(run_date: str) -> str:
    return _upserted_master(_changes_before_run("site_changes", run_date))


def _matches_as_of(run_date: str) -> str:
    return document_matches(
        _upserted_documents(_changes_before_run("gmp_document_changes", run_date)),
        _master_as_of(run_date),
    )


def _validity_intervals(key: str, state_columns: str, snapshots: dict[str, str]) -> str:
    """Build SQL that collapses per-run snapshots into SCD Type 2 validity intervals.

    Uses gaps and islands: the run number minus the row number is constant across consecutive runs with the same state.
    """
    runs = union_all(
        f"SELECT {key}, {state_columns}, {run_number} AS run FROM ({query})"
        for run_number, query in enumerate(snapshots.values(), 1)
    )
    return f"""
        SELECT {key}, {list(snapshots)}[min(run)]::DATE AS valid_from, {list(snapshots)}[max(run) + 1]::DATE AS valid_to,
               {state_columns}
        FROM (SELECT *, run - row_number() OVER (PARTITION BY {key}, {state_columns} ORDER BY run) AS stretch FROM ({runs}))
        GROUP BY {key}, {state_columns}, stretch
    """


MATCH_HISTORY = _validity_intervals(
    "certificate_number",
    "site_id, match_method",
    {run_date: _matches_as_of(run_date) for run_date in _RUN_DATES},
)

COMPLIANCE_SNAPSHOTS = _validity_intervals(
    "site_id",
    "compliance_status",
    {
        run_date: site_statuses(_master_as_of(run_date), _matches_as_of(run_date))
        for run_date in _RUN_DATES
    },
)


def _phase_statuses(run_date: str, phase: str, document_cutoff: str) -> str:
    documents = _upserted_documents(
        _changes_before_run("gmp_document_changes", document_cutoff)
    )
    return with_ctes(
        f"""
        SELECT DATE '{run_date}' AS run_date, '{phase}' AS phase, site_id, document_count, active_ncr_count,
               (SELECT count(*) FROM run_audits WHERE run_audits.site_id = run_statuses.site_id) AS audit_count,
               latest_document_type, latest_document_date, compliance_status
        FROM run_statuses
        """,
        run_master=_master_as_of(run_date),
        run_audits=audit_matches(
            _upserted_audits(_changes_before_run("audit_changes", run_date)),
            "FROM run_master",
        ),
        run_statuses=site_statuses(
            "FROM run_master", document_matches(documents, "FROM run_master")
        ),
    )


def status_phases(*run_dates: str) -> str:
    """Build SQL for site statuses in the full and fast phases of each run.

    The full phase uses the documents available at run time; the fast phase adds those loaded before the next run.
    """
    return union_all(
        f"FROM ({_phase_statuses(run_date, phase, document_cutoff)})"
        for run_date, next_run_date in pairwise([*run_dates, "9999-01-01"])
        for phase, document_cutoff in [("full", run_date), ("fast", next_run_date)]
    )


TWO_SPEED_REFRESH = status_phases(*_RUN_DATES)
