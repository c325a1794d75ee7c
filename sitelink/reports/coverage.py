"""Coverage gaps in the site master: sites without activity and untracked register locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    desc_nulls_first,
    desc_nulls_last,
    every,
    expr,
    some,
    when,
)

from sitelink.functions.compliance import is_ncr
from sitelink.operators import marts
from sitelink.operators.linkage import MATCH_KEYS, Linker, with_match_keys
from sitelink.operators.relational import first_per_group, join_aggregate
from sitelink.records import DOCUMENT
from sitelink.sources.scratch import materialize

LOCATION = ["oms_org_id", "oms_location_id"]


def summarize_registered_locations(documents: DataFrame, linker: Linker) -> DataFrame:
    """Return each register location's document count, ``latest`` document, and whether any matched a site."""
    keyed_documents = with_match_keys(
        documents.dropna(subset=LOCATION), DOCUMENT.staged_place
    )
    activity = linker.prepare(
        marts.summarize_activity({DOCUMENT: keyed_documents}, [*LOCATION, *MATCH_KEYS])
    )
    return (
        linker.link_records(activity)
        .groupBy(*LOCATION)
        .agg(
            F.sum("document_count").alias("document_count"),
            F.max("latest").alias("latest"),
            expr("count(site_id) > 0 AS is_tracked"),
        )
    )


def company_coverage(documents: DataFrame, linker: Linker) -> DataFrame:
    """Count tracked, untracked and non-compliant locations per organisation."""
    coverage = (
        when(every("is_tracked"), "full")
        .when(some("is_tracked"), "partial")
        .otherwise("none")
    )
    return (
        summarize_registered_locations(documents, linker)
        .groupBy("oms_org_id")
        .agg(
            count("*").alias("location_count"),
            count_if("is_tracked").alias("tracked_locations"),
            expr("count_if(NOT is_tracked) AS untracked_locations"),
            coverage.alias("coverage"),
            F.sum("document_count").alias("document_count"),
            count_if(is_ncr("latest.document_type")).alias("non_compliant_locations"),
        )
    )


def untracked_locations(documents: DataFrame, linker: Linker) -> DataFrame:
    """Return locations with no document matched to a site, using the attributes of their latest document."""
    locations = materialize(
        summarize_registered_locations(documents, linker).drop("latest"), "locations"
    )
    companies = locations.groupBy("oms_org_id").agg(
        some("is_tracked").alias("company_is_tracked")
    )
    details = documents.select(
        *LOCATION, *DOCUMENT.staged_place, "document_type", "issue_date"
    )
    newest_first = [
        desc_nulls_first("issue_date"),
        desc_nulls_last("document_type"),
        *DOCUMENT.staged_place,
    ]
    untracked = first_per_group(details, LOCATION, newest_first).join(
        locations.filter("NOT is_tracked"), LOCATION
    )
    with_company = join_aggregate(untracked, companies, "oms_org_id")
    return with_company.select(*details.columns, "document_count", "company_is_tracked")


def coverage_gap_reasons(decisions: DataFrame, sites: DataFrame) -> DataFrame:
    """Classify why each site without activity has no matched records.

    Record counts for the site's country and city distinguish a true coverage gap from a failed match.
    """
    key_counts = decisions.selectExpr(
        "country_key", "city_key", "site_id", "document_count + audit_count AS records"
    )
    key_counts = materialize(key_counts, "decisions")
    country_counts = key_counts.groupBy("country_key").agg(
        F.sum("records").alias("records_in_country")
    )
    city_counts = key_counts.groupBy("country_key", "city_key").agg(
        F.sum("records").alias("records_in_city"),
        expr("sum(if(site_id IS NULL, records, 0)) AS unmatched_in_city"),
    )
    count_columns = ["records_in_country", "records_in_city", "unmatched_in_city"]
    sites_without_activity = marts.get_sites_without_activity(
        sites.select("site_id", "country_key", "city_key"), key_counts
    )
    with_country = join_aggregate(
        sites_without_activity, country_counts, "country_key", "left"
    )
    return (
        join_aggregate(with_country, city_counts, ["country_key", "city_key"], "left")
        .fillna(0, count_columns)
        .selectExpr(
            "site_id",
            *count_columns,
            """CASE WHEN records_in_country = 0 THEN 'no_records_in_country'
                    WHEN records_in_city = 0 THEN 'no_records_in_city'
                    WHEN unmatched_in_city = 0 THEN 'all_matched_elsewhere'
                    ELSE 'unmatched_records_nearby' END AS reason""",
        )
    )
