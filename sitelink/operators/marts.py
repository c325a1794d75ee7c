"""The four consumer-facing marts: the site dimension, two fact tables and the activity feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc_nulls_first,
    expr,
    isnull,
    lit,
)

from sitelink.functions.compliance import (
    NON_COMPLIANT,
    compliance_status,
    document_recency,
    is_ncr,
)
from sitelink.operators.linkage import MATCH_COLUMNS, SITE_COLUMNS, filter_matched
from sitelink.operators.relational import join_null_safe, union_all
from sitelink.records import AUDIT, DOCUMENT, RecordKind

# The ``source`` value of the placeholder feed row for a site with no records.
NO_ACTIVITY = "none"

SITE_DIMENSION_SCHEMA = """
    site_id string, site_name string, address string, city string, country string, country_code string,
    status string, document_count bigint, active_ncr_count bigint, audit_count bigint,
    latest_document_type string, latest_document_date date, compliance_status string
"""

_COUNT_COLUMNS = ["document_count", "active_ncr_count", "audit_count"]
_SITE_DETAIL_COLUMNS = [
    "site_id",
    "site_name",
    "address",
    "city",
    "country",
    "country_code",
    "status",
]


def summarize_activity(
    records: Mapping[RecordKind, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the document, NCR and audit counts and the ``latest`` document for each key."""
    return _merge_activity_summaries(_preaggregate_activity(records, keys), keys)


def _preaggregate_activity(
    records: Mapping[RecordKind, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Compute partial aggregates per key: one row for audits and one for each document type.

    Grouping by document type leaves only numbers and dates in the aggregation buffer, so
    Spark uses a hash aggregate instead of a sort aggregate for the pass over all records.
    """
    per_type = (
        records[DOCUMENT]
        .groupBy(*keys, "document_type")
        .agg(
            expr("count(*) AS document_count"),
            count_if(is_ncr()).alias("active_ncr_count"),
            expr("0L AS audit_count"),
            expr(
                "if(count(issue_date) < count(*), NULL, max(issue_date)) AS issue_date"
            ),
        )
    )
    summaries = [
        per_type.select(*keys, *_COUNT_COLUMNS, document_recency().alias("latest"))
    ]
    if AUDIT in records:
        count_exprs = (
            "0L AS document_count",
            "0L AS active_ncr_count",
            "count(*) AS audit_count",
        )
        summaries.append(records[AUDIT].groupBy(*keys).agg(*map(expr, count_exprs)))
    return union_all(summaries)


def _merge_activity_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up summaries to a coarser grain, such as from match keys to sites."""
    return summaries.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("latest").alias("latest"),
    )


def build_site_dimension(master: DataFrame, summaries: DataFrame) -> DataFrame:
    """Build the site dimension from summaries with a ``site_id``. Each site appears exactly once."""
    return master.join(
        _merge_activity_summaries(filter_matched(summaries), ["site_id"]),
        "site_id",
        "left",
    ).select(
        *_SITE_DETAIL_COLUMNS,
        *(expr(f"coalesce({name}, 0) AS {name}") for name in _COUNT_COLUMNS),
        expr("latest.document_type AS latest_document_type"),
        expr("latest.issue_date AS latest_document_date"),
        compliance_status("latest").alias("compliance_status"),
    )


def site_compliance(
    master: DataFrame, matches: Mapping[RecordKind, DataFrame]
) -> DataFrame:
    """Build the site dimension from match tables. Audits are counted but never affect the compliance status."""
    return build_site_dimension(master, _preaggregate_activity(matches, ["site_id"]))


def build_site_facts(matches: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the matched records with their site details, which the match table already contains."""
    return filter_matched(matches).select(*SITE_COLUMNS, *kind.facts, *MATCH_COLUMNS)


def to_activity_schema(
    matches: DataFrame, kind: RecordKind, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Project either record kind onto the shared activity schema."""
    return matches.selectExpr(
        f"'{kind.label}' AS source",
        f"{kind.id_column} AS reference_id",
        f"{kind.detail_column} AS activity_detail",
        f"{kind.date_column} AS activity_date",
        *extra_columns,
    )


def activity_feed(
    sites: DataFrame, matches: Mapping[RecordKind, DataFrame]
) -> DataFrame:
    """Return one row per matched record, plus a placeholder for each site that has none."""
    activity = union_all(
        to_activity_schema(filter_matched(df), kind, [*MATCH_COLUMNS, "site_id"])
        for kind, df in matches.items()
    )
    dimension_columns = [
        "site_id",
        "site_name",
        "address",
        "city",
        "country",
        "status",
        "compliance_status",
    ]
    # A left join from the sites would also work, but only an inner join lets Spark split a skewed site's records.
    placeholders = coverage_gaps(sites).select(
        *dimension_columns, lit(NO_ACTIVITY).alias("source")
    )
    return union_all(
        [sites.select(*dimension_columns).join(activity, "site_id"), placeholders]
    )


def build_facts_and_feed(
    sites: DataFrame, matches: Mapping[RecordKind, DataFrame]
) -> dict[str, DataFrame]:
    """Build the two fact tables and the activity feed, keyed by table name."""
    facts = {
        kind.fact_table: build_site_facts(df, kind) for kind, df in matches.items()
    }
    return facts | {"activity_feed": activity_feed(sites, matches)}


def get_active_site_ids(*matches: DataFrame) -> DataFrame:
    """Return the distinct ids of sites that have a matched record."""
    return union_all(filter_matched(df).select("site_id") for df in matches).distinct()


def get_sites_without_activity(sites: DataFrame, *matches: DataFrame) -> DataFrame:
    """Return the sites that have no matched records."""
    return sites.join(get_active_site_ids(*matches), "site_id", "anti")


def non_compliant_sites(sites: DataFrame) -> DataFrame:
    return sites.filter(col("compliance_status") == NON_COMPLIANT).select(
        "site_id",
        "site_name",
        "city",
        "country",
        "active_ncr_count",
        "latest_document_date",
    )


def coverage_gaps(sites: DataFrame) -> DataFrame:
    """Return the sites with no documents or audits, based on the counts in the site dimension."""
    return sites.filter("document_count = 0 AND audit_count = 0")


def search_activity(feed: DataFrame, pattern: str) -> DataFrame:
    """Filter on ``site_name`` with a case-insensitive LIKE pattern. Only % and _ are special characters."""
    return feed.filter(col("site_name").ilike(pattern.replace("\\", "\\\\")))


def build_activity_timeline(feed: DataFrame) -> DataFrame:
    """Sort the feed by date descending, nulls first, and add ``sort_position``."""
    # The window covers only one row per day; a constant partition key avoids Spark's unpartitioned window warning.
    date_window = Window.partitionBy(isnull("count")).orderBy(
        desc_nulls_first("activity_date")
    )
    position = F.sum("count").over(date_window) - col("count") + 1
    date_positions = (
        feed.groupBy("activity_date")
        .count()
        .select("activity_date", position.alias("sort_position"))
    )
    ranked = join_null_safe(feed, broadcast(date_positions), ["activity_date"])
    return ranked.orderBy("sort_position", "site_id", "reference_id").select(
        "sort_position", *feed.columns
    )


def drop_internal_columns(mart: DataFrame) -> DataFrame:
    """Drop the score columns from a mart for publishing; they are only used to validate matches."""
    return mart.drop("name_score", "address_score")
