"""DuckDB reference SQL for the report produced by a build from the raw tables."""

from sitelink.queries.checks_sql import OUTPUT_QUALITY_REPORT, STAGING_QUALITY_REPORT
from sitelink.queries.expressions_sql import union_all, with_ctes
from sitelink.queries.marts_sql import (
    ACTIVITY_FEED,
    SITE_AUDITS,
    SITE_COMPLIANCE,
    SITE_DOCUMENTS,
)
from sitelink.queries.matching_sql import MATCH_AUDITS, MATCH_DOCUMENTS
from sitelink.queries.staging_sql import SITE_MASTER, STAGE_AUDITS, STAGE_DOCUMENTS

_UPSTREAM_TABLES = [
    "site_master",
    "stage_audits",
    "stage_documents",
    "match_audits",
    "match_documents",
]

BUILD_ALL_TABLES = with_ctes(
    union_all(
        f"""
        SELECT '{table}' AS table_name, '{layer}' AS layer, count(*) AS row_count,
               (SELECT count(*) FROM blocked WHERE checked = '{table}') AS failed_checks,
               NOT EXISTS (FROM blocked WHERE list_contains({[table, *dependencies]}, checked)) AS released
        FROM ({query})
        """
        for table, layer, query, dependencies in [
            ("site_master", "staging", SITE_MASTER, []),
            ("stage_audits", "staging", STAGE_AUDITS, []),
            ("stage_documents", "staging", STAGE_DOCUMENTS, []),
            (
                "match_audits",
                "intermediate",
                MATCH_AUDITS,
                ["site_master", "stage_audits"],
            ),
            (
                "match_documents",
                "intermediate",
                MATCH_DOCUMENTS,
                ["site_master", "stage_documents"],
            ),
            ("site_compliance", "marts", SITE_COMPLIANCE, _UPSTREAM_TABLES),
            (
                "site_documents",
                "marts",
                SITE_DOCUMENTS,
                [*_UPSTREAM_TABLES, "site_compliance"],
            ),
            (
                "site_audits",
                "marts",
                SITE_AUDITS,
                [*_UPSTREAM_TABLES, "site_compliance"],
            ),
            (
                "activity_feed",
                "marts",
                ACTIVITY_FEED,
                [*_UPSTREAM_TABLES, "site_compliance"],
            ),
        ]
    ),
    blocked=f"""
        SELECT table_name AS checked FROM ({union_all([STAGING_QUALITY_REPORT, OUTPUT_QUALITY_REPORT])}) WHERE blocking
    """,
)
