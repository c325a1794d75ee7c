"""Per-table data quality checks and failure reporting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sitelink.concurrency import map_concurrently
from sitelink.functions.compliance import DOCUMENT_TYPES, STATUSES
from sitelink.operators import checks
from sitelink.operators.linkage import MATCH_METHODS, filter_matched
from sitelink.operators.marts import get_sites_without_activity
from sitelink.operators.relational import union_all
from sitelink.operators.staging import find_unparseable_cells, with_rejection_reason
from sitelink.records import AUDIT, DOCUMENT, RECORD_KINDS, RecordKind
from sitelink.schemas import AUDITS, DOCUMENTS, SITES
from sitelink.sources.scratch import materialize
from sitelink.sources.tables import create_local_df

# Raw and built tables by name, plus ``site_survivors``: the site master before its primary key is enforced.
Tables = Mapping[str, DataFrame]

WHOLE_TABLE = ("*",)

# Required columns of each staging table. The first is the primary key.
REQUIRED_COLUMNS = {
    "site_master": ("site_id", "site_name", "address"),
    "stage_audits": ("audit_id", "site_name", "site_address", "audit_date"),
    "stage_documents": (
        "certificate_number",
        "document_type",
        "site_name",
        "address_1",
        "issue_date",
        "inspection_end_date",
    ),
}

# Date columns that record past events and must not be in the future.
PAST_DATE_COLUMNS = {
    DOCUMENT: ("issue_date", "inspection_end_date"),
    AUDIT: ("audit_date",),
}

# Non-blocking checks. An audit without an address can still be linked by name.
WARN_ONLY_CHECKS = {("stage_audits", "not_null", "site_address")}


@dataclass(frozen=True)
class Check:
    """A data quality rule on table columns. For multi-column checks, ``violations`` must include ``column_name``.

    Each violation counts as one failure, unless a ``failures`` column provides the count.
    """

    rule: str
    columns: Sequence[str]
    violations: DataFrame


class CheckResult(NamedTuple):
    table_name: str
    rule_name: str
    column_name: str
    severity: str
    failures: int
    blocking: bool


def get_severity(table_name: str, rule: str, column: str) -> str:
    return "warn" if (table_name, rule, column) in WARN_ONLY_CHECKS else "error"


def _key_checks(df: DataFrame, required_columns: Sequence[str]) -> list[Check]:
    """Build a uniqueness check on the first required column and a not-null check on all of them."""
    return [
        Check(
            "unique", required_columns[:1], checks.check_unique(df, required_columns[0])
        ),
        Check(
            "not_null", required_columns, checks.check_not_null(df, required_columns)
        ),
    ]


def _accepted_values_check(df: DataFrame, column: str, values: Sequence[str]) -> Check:
    return Check(
        "accepted_values", [column], checks.check_accepted_values(df, column, values)
    )


def _site_relationship_check(df: DataFrame, sites_df: DataFrame) -> Check:
    return Check(
        "relationship", ["site_id"], checks.check_relationship(df, sites_df, "site_id")
    )


def _row_count_check(df: DataFrame, upstream_df: DataFrame) -> Check:
    return Check(
        "rows_conserved", WHOLE_TABLE, checks.check_row_counts_match(upstream_df, df)
    )


def _site_master_checks(tables: Tables, today: date) -> list[Check]:
    df = tables["site_survivors"]
    raw_df = tables[SITES.raw_table]
    return [
        *_key_checks(df, REQUIRED_COLUMNS["site_master"]),
        Check("readable", WHOLE_TABLE, find_unparseable_cells(raw_df, SITES)),
        Check(
            "dates_in_order",
            WHOLE_TABLE,
            checks.check_chronological_order(df, "created_at", "updated_at"),
        ),
        Check(
            "duplicate_links", WHOLE_TABLE, checks.count_invalid_duplicate_links(raw_df)
        ),
    ]


def _stage_audits_checks(tables: Tables, today: date) -> list[Check]:
    df = tables["stage_audits"]
    return [
        *_key_checks(df, REQUIRED_COLUMNS["stage_audits"]),
        Check(
            "readable",
            WHOLE_TABLE,
            find_unparseable_cells(tables[AUDITS.raw_table], AUDITS),
        ),
        Check(
            "no_future_dates",
            WHOLE_TABLE,
            checks.check_no_future_dates(df, PAST_DATE_COLUMNS[AUDIT], today),
        ),
    ]


def _stage_documents_checks(tables: Tables, today: date) -> list[Check]:
    df = tables["stage_documents"]
    return [
        *_key_checks(df, REQUIRED_COLUMNS["stage_documents"]),
        _accepted_values_check(df, "document_type", DOCUMENT_TYPES),
        Check(
            "readable",
            WHOLE_TABLE,
            find_unparseable_cells(tables[DOCUMENTS.raw_table], DOCUMENTS),
        ),
        Check(
            "dates_in_order",
            WHOLE_TABLE,
            checks.check_chronological_order(df, "inspection_end_date", "issue_date"),
        ),
        Check(
            "no_future_dates",
            WHOLE_TABLE,
            checks.check_no_future_dates(df, PAST_DATE_COLUMNS[DOCUMENT], today),
        ),
    ]


def _match_table_checks(kind: RecordKind, tables: Tables, today: date) -> list[Check]:
    df = tables[kind.match_table]
    common_checks = [
        *_key_checks(df, [kind.id_column, "match_method"]),
        _accepted_values_check(df, "match_method", MATCH_METHODS),
        _site_relationship_check(df, tables["site_master"]),
    ]
    if kind is AUDIT:
        return [*common_checks, _row_count_check(df, tables[kind.staged_table])]
    return [*common_checks, _accepted_values_check(df, "document_type", DOCUMENT_TYPES)]


def _site_compliance_checks(tables: Tables, today: date) -> list[Check]:
    df = tables["site_compliance"]
    return [
        *_key_checks(df, ["site_id"]),
        _accepted_values_check(df, "compliance_status", STATUSES),
        _row_count_check(df, tables["site_master"]),
    ]


def _fact_table_checks(kind: RecordKind, tables: Tables, today: date) -> list[Check]:
    df = tables[kind.fact_table]
    return [
        *_key_checks(df, [kind.id_column, "site_id"]),
        _site_relationship_check(df, tables["site_compliance"]),
    ]


CHECK_BUILDERS = {
    "site_master": _site_master_checks,
    "stage_audits": _stage_audits_checks,
    "stage_documents": _stage_documents_checks,
    "match_audits": partial(_match_table_checks, AUDIT),
    "match_documents": partial(_match_table_checks, DOCUMENT),
    "site_compliance": _site_compliance_checks,
    "site_audits": partial(_fact_table_checks, AUDIT),
    "site_documents": partial(_fact_table_checks, DOCUMENT),
}


@dataclass(frozen=True)
class ValidationResult:
    """Check results for one table. ``violations`` holds each invalid row or value as JSON."""

    results: list[CheckResult]
    violations: DataFrame


def validate_table(table_name: str, tables: Tables, today: date) -> ValidationResult:
    """Run all of a table's checks as one Spark job. A failing check does not stop the others."""
    table_checks = CHECK_BUILDERS[table_name](tables, today)
    violations_df = union_all(
        check.violations.selectExpr(
            f"'{table_name}' AS table_name",
            f"'{check.rule}' AS rule_name",
            (
                "column_name"
                if len(check.columns) > 1
                else f"'{check.columns[0]}' AS column_name"
            ),
            "to_json(struct(*)) AS violation",
            "failures" if "failures" in check.violations.columns else "1L AS failures",
        )
        for check in table_checks
    )
    violations_df = materialize(violations_df, "violations")
    count_rows = (
        violations_df.groupBy("rule_name", "column_name").sum("failures").collect()
    )
    failure_counts = {(rule, column): count for rule, column, count in count_rows}
    results = []
    for check in table_checks:
        for column in check.columns:
            count, severity = failure_counts.get((check.rule, column), 0), get_severity(
                table_name, check.rule, column
            )
            results.append(
                CheckResult(
                    table_name,
                    check.rule,
                    column,
                    severity,
                    count,
                    severity == "error" and count > 0,
                )
            )
    return ValidationResult(results, violations_df.drop("failures"))


def inspect_tables(
    spark: SparkSession, table_names: Iterable[str], tables: Tables, today: date
) -> dict[str, ValidationResult]:
    """Validate the named tables concurrently, skipping those without checks."""
    to_validate = [name for name in table_names if name in CHECK_BUILDERS]
    return dict(
        zip(
            to_validate,
            map_concurrently(
                spark, lambda name: validate_table(name, tables, today), to_validate
            ),
            strict=True,
        )
    )


def build_quality_report(
    spark: SparkSession, validations: Iterable[ValidationResult]
) -> DataFrame:
    """Return one row per check, including checks that passed."""
    return create_local_df(
        spark,
        (result for validation in validations for result in validation.results),
        "table_name string, rule_name string, column_name string, severity string, failures bigint, blocking boolean",
    )


def union_violations(
    spark: SparkSession, validations: Iterable[ValidationResult]
) -> DataFrame:
    """Union the violations of all tables, skipping tables without failures to avoid an extra scan."""
    empty_df = create_local_df(
        spark,
        [],
        "table_name string, rule_name string, column_name string, violation string",
    )
    violation_dfs = (
        item.violations
        for item in validations
        if any(result.failures for result in item.results)
    )
    return union_all([empty_df, *violation_dfs])


def reconcile_row_counts(tables: Tables) -> DataFrame:
    """Compare each derived table's actual row count with the count expected from its inputs."""
    matched_by_kind = {
        kind: filter_matched(tables[kind.match_table]).select("site_id")
        for kind in RECORD_KINDS
    }
    no_activity_df = get_sites_without_activity(
        tables["site_master"].select("site_id"), *matched_by_kind.values()
    )
    expected = {
        "site_compliance": tables["site_master"],
        "activity_feed": union_all([*matched_by_kind.values(), no_activity_df]),
    }
    for kind in RECORD_KINDS:
        expected[kind.staged_table] = with_rejection_reason(
            tables[kind.source.raw_table], kind.source
        ).filter("reason IS NULL")
        expected[kind.match_table] = tables[kind.staged_table]
        expected[kind.fact_table] = matched_by_kind[kind]
    return union_all(
        checks.compare_row_counts(expected_df, tables[table_name]).selectExpr(
            f"'{table_name}' AS table_name",
            "*",
            "expected_rows = actual_rows AS conserved",
        )
        for table_name, expected_df in expected.items()
    )
