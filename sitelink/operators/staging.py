"""Staging: clean and cast the raw rows, add their matching keys, and reject rows that fail to parse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, isnull, struct

from sitelink.functions.parsing import (
    parse_boolean,
    parse_date,
    parse_timestamp,
    parse_uuid,
)
from sitelink.functions.text import blank_to_null, fold_case, normalize_text, trim_text
from sitelink.operators.relational import repartition_if_small
from sitelink.schemas import AUDITS, DOCUMENTS, SITES, Source

DUPLICATE_POINTER_COLUMN = "newentityreferenceid"
PARSERS = (parse_uuid, parse_boolean, parse_date, parse_timestamp)


class Field(NamedTuple):
    """A staged column, its raw source column, and the cleaning function to apply."""

    name: str
    raw_name: str
    clean: Callable[[str], Column] = col


def _normalize_country_code(text: str) -> Column:
    return fold_case(trim_text(text), upper=True)


FIELDS = {
    SITES: (
        Field("site_id", "siteid", parse_uuid),
        Field("site_name", "sitename", trim_text),
        Field("site_name_normalized", "sitename", normalize_text),
        Field("address", "address", trim_text),
        Field("address_normalized", "address", normalize_text),
        Field("postal_code", "zip", blank_to_null),
        Field("city", "city", trim_text),
        Field("country_code", "countrycode", _normalize_country_code),
        Field("country", "country", trim_text),
        Field("status", "status"),
        Field("is_deleted", "isdeleted", parse_boolean),
        Field("created_at", "createdat", parse_timestamp),
        Field("updated_at", "updatedat", parse_timestamp),
    ),
    AUDITS: (
        Field("audit_id", "auditid"),
        Field("audit_date", "auditdate", parse_date),
        Field("standard", "standard"),
        Field("auditee_company", "auditeecompany", trim_text),
        Field("site_name", "sitename", trim_text),
        Field("site_name_normalized", "sitename", normalize_text),
        Field("site_address", "siteaddress", trim_text),
        Field("site_address_normalized", "siteaddress", normalize_text),
        Field("site_city", "sitecity", trim_text),
        Field("site_country", "sitecountry", trim_text),
    ),
    DOCUMENTS: (
        Field("certificate_number", "certificate_number"),
        Field("document_reference_number", "eudragmdp_document_reference_number"),
        Field("document_type", "document_type"),
        Field("mia_number", "mia_number", blank_to_null),
        Field("oms_org_id", "oms_organisation_identifier"),
        Field("oms_location_id", "oms_location_identifier"),
        Field("site_name", "site_name", trim_text),
        Field("site_name_normalized", "site_name", normalize_text),
        Field("address_1", "address_1", trim_text),
        Field("address_1_normalized", "address_1", normalize_text),
        Field("address_2", "address_2", blank_to_null),
        Field("address_3", "address_3", blank_to_null),
        Field("address_4", "address_4", blank_to_null),
        Field("city", "city", trim_text),
        Field("postcode", "postcode", blank_to_null),
        Field("country", "country", trim_text),
        Field("duns_number", "duns_number", blank_to_null),
        Field("site_nca_reference", "site_nca_reference", blank_to_null),
        Field("inspection_end_date", "inspection_end_date", parse_date),
        Field("issue_date", "issue_date", parse_date),
        Field("last_updated_date", "last_updated_date", parse_date),
    ),
}


def staged_columns(source: Source) -> list[str]:
    return [field.name for field in FIELDS[source]]


def _typed_fields(source: Source) -> list[Field]:
    return [field for field in FIELDS[source] if field.clean in PARSERS]


@cache
def _parse_cells(source: Source) -> Column:
    # The inline() generator ensures that each value is parsed once. With plain columns, the optimizer
    # would copy the parsing expressions into every filter that references them.
    parsed_cols = [
        field.clean(field.raw_name).alias(f"_{field.name}")
        for field in _typed_fields(source)
    ]
    return inline(array(struct(*parsed_cols)))


def with_parsed_cells(raw_df: DataFrame, source: Source) -> DataFrame:
    """Add the parsed columns that :func:`is_readable` and :func:`clean_columns` require."""
    return raw_df.select("*", _parse_cells(source))


def _parse_error_conditions(source: Source) -> dict[str, str]:
    """Map each typed raw column to a SQL condition that is true when a non-null value fails to parse."""
    return {
        raw_name: f"{raw_name} IS NOT NULL AND _{name} IS NULL"
        for name, raw_name, _ in _typed_fields(source)
    }


def is_readable(source: Source) -> Column:
    return expr(f"NOT ({' OR '.join(_parse_error_conditions(source).values())})")


@cache
def clean_columns(source: Source) -> tuple[Column, ...]:
    """Return the staged column expressions for parsed rows. Unparseable values become null."""
    return tuple(
        (
            col(f"_{field.name}")
            if field.clean in PARSERS
            else field.clean(field.raw_name)
        ).alias(field.name)
        for field in FIELDS[source]
    )


def stage(
    raw_df: DataFrame, source: Source, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the parseable rows, cleaned and cast, with the raw columns in ``extra_cols`` appended."""
    return (
        with_parsed_cells(repartition_if_small(raw_df), source)
        .filter(is_readable(source))
        .select(*clean_columns(source), *extra_cols)
    )


def filter_canonical_sites(raw_sites: DataFrame) -> DataFrame:
    """Keep sites that the source system has not merged into another. A blank duplicate pointer counts as merged."""
    return raw_sites.filter(isnull(DUPLICATE_POINTER_COLUMN))


def stage_sites(raw_sites: DataFrame) -> DataFrame:
    return stage(filter_canonical_sites(raw_sites), SITES)


def stage_audits(raw_audits: DataFrame) -> DataFrame:
    return stage(raw_audits, AUDITS)


def stage_documents(raw_documents: DataFrame) -> DataFrame:
    return stage(raw_documents, DOCUMENTS)


def with_rejection_reason(
    raw_df: DataFrame, source: Source, needs_id: bool = False
) -> DataFrame:
    """Add a ``reason`` column listing each raw row's validation errors, or null if the row is valid."""
    error_exprs = [
        f"if({condition}, 'unreadable {name}', NULL)"
        for name, condition in _parse_error_conditions(source).items()
    ]
    if needs_id:
        error_exprs.append(
            f"if({source.id_column} IS NULL, 'missing {source.id_column}', NULL)"
        )
    reason = f"nullif(concat_ws(', ', {', '.join(error_exprs)}), '') AS reason"
    return with_parsed_cells(raw_df, source).selectExpr(*raw_df.columns, reason)


def find_rejected_rows(
    raw_df: DataFrame, source: Source, needs_id: bool = False
) -> DataFrame:
    """Return the rejected raw rows, each with its ``reason``."""
    return with_rejection_reason(raw_df, source, needs_id).filter("reason IS NOT NULL")


def find_unparseable_cells(raw_df: DataFrame, source: Source) -> DataFrame:
    """Return one row per value that fails to parse. Merged sites are never staged, so they are not checked."""
    cell_structs = ", ".join(
        f"struct('{name}' AS column_name, {name} AS raw_value, {condition} AS broken)"
        for name, condition in _parse_error_conditions(source).items()
    )
    lineage_cols = (
        f"'{source.raw_table}' AS table_name",
        f"{source.id_column} AS record_id",
    )
    return (
        with_parsed_cells(
            filter_canonical_sites(raw_df) if source is SITES else raw_df, source
        )
        .selectExpr(*lineage_cols, f"inline(array({cell_structs}))")
        .filter("broken")
        .drop("broken")
    )
