"""Reports on match quality, unmatched records and matching cost.

``records`` is the union of documents and audits, each with its ``source`` and match keys. Records are
aggregated by match key before linking, and joined back only when a report needs one row per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count_distinct,
    desc_nulls_first,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from sitelink.concurrency import map_concurrently
from sitelink.functions.compliance import compliance_status, status_count_columns
from sitelink.functions.similarity import round_score, min_similarity_score
from sitelink.operators.linkage import (
    COMPARED_FIELDS,
    EXACT_KEYS,
    FUZZY,
    FUZZY_WITHOUT_CITY,
    MATCH_COLUMNS,
    SCORE_ALIASES,
    MATCH_KEYS,
    Linker,
    candidate_sort_order,
    count_by_match_key,
    get_distinct_match_keys,
    exclude_exact_matches,
    filter_matched,
    search_blocking_key,
    site_blocking_keys,
    unmatched,
)
from sitelink.operators.ranking import with_rank
from sitelink.operators.relational import (
    join_null_safe,
    repartition_if_small,
    union_all,
)
from sitelink.operators.similarity.join import assign_blocks
from sitelink.operators.similarity.minhash import minhash_join
from sitelink.records import AUDIT, DOCUMENT, RecordKind
from sitelink.sources.scratch import materialize
from sitelink.sources.tables import create_local_df

CANDIDATE_SHARDS = 32

# Sort order for manual review. Descending document type puts non-compliance reports before certificates.
REVIEW_ORDER = {
    AUDIT: {"match_method": asc, "audit_id": asc_nulls_last},
    DOCUMENT: {
        "document_type": desc_nulls_first,
        "match_method": asc,
        "certificate_number": asc_nulls_last,
    },
}


def sort_for_review(matches: DataFrame, kind: RecordKind) -> DataFrame:
    """Rank match decisions in review order, with the record's name and address next to the site's."""
    review_df = matches.select(
        kind.id_column,
        *(["document_type"] if kind is DOCUMENT else []),
        kind.own_place.name,
        kind.own_place.address,
        "site_id",
        "site_name",
        "site_address",
        *MATCH_COLUMNS,
    )
    return with_rank(review_df, REVIEW_ORDER[kind], "sort_position")


def _unpivot_source_counts(key_counts: DataFrame) -> DataFrame:
    """Unpivot match key counts into one row per ``source`` with a non-zero ``record_count``."""
    stack_expr = f"stack(2, '{DOCUMENT.label}', document_count, '{AUDIT.label}', audit_count) AS (source, record_count)"
    return key_counts.selectExpr("*", stack_expr).filter("record_count > 0")


def _count_sites_per_block(sites: DataFrame) -> DataFrame:
    return materialize(
        assign_blocks(sites, *site_blocking_keys()).groupBy("_block").count(),
        "sites-per-block",
    )


def _with_site_count(
    df: DataFrame, sites_per_block: DataFrame, blocking_key: Column, output_column: str
) -> DataFrame:
    joined = df.withColumn("_block", blocking_key).join(
        sites_per_block, "_block", "left"
    )
    return joined.selectExpr(*df.columns, f"coalesce(count, 0) AS {output_column}")


def block_sizes(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Count records without an exact match, candidate sites and candidate pairs per source and block."""
    non_exact_keys = _unpivot_source_counts(
        exclude_exact_matches(
            count_by_match_key(records.filter("country_key IS NOT NULL")), sites
        )
    )
    blocks = non_exact_keys.groupBy("source", "country_key", "city_key").agg(
        F.sum("record_count").alias("record_count")
    )
    return _with_site_count(
        blocks, _count_sites_per_block(sites), search_blocking_key(), "site_count"
    ).selectExpr("*", "record_count * site_count AS pair_count")


def match_candidates(records: DataFrame, linker: Linker, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` candidate sites per fuzzy-matched record, and the total that passed the threshold."""
    non_exact_keys = exclude_exact_matches(
        linker.prepare(get_distinct_match_keys(records)), linker.sites
    )
    # A generic match key can match much of its block, so prune candidates per shard first to limit skew.
    shard = pmod(xxhash64("site_id"), CANDIDATE_SHARDS)
    candidates = linker.candidates(non_exact_keys).withColumn("shard", shard)
    candidates = candidates.selectExpr(
        "*", "1 AS passing_candidates", "1 AS candidate_rank"
    )
    for window in (
        Window.partitionBy(*MATCH_KEYS, "shard"),
        Window.partitionBy(*MATCH_KEYS),
    ):
        total = F.sum(expr("if(candidate_rank = 1, passing_candidates, 0)")).over(
            window
        )
        rank = row_number().over(window.orderBy(*candidate_sort_order()))
        candidates = candidates.withColumns(
            {"passing_candidates": total, "candidate_rank": rank}
        )
        candidates = candidates.filter(f"candidate_rank <= {top_n}")
    return join_null_safe(records, materialize(candidates, "best"), MATCH_KEYS).select(
        "source",
        "reference_id",
        "candidate_rank",
        "site_id",
        "name_score",
        "address_score",
        "passing_candidates",
    )


def match_rate_summary(decisions: DataFrame) -> DataFrame:
    """Return record counts and mean rounded scores per source and match method."""

    def weighted_mean(score_column: str) -> Column:
        scored_count = F.sum(expr(f"nvl2({score_column}, record_count, NULL)"))
        return (
            F.sum(round_score(score_column) * col("record_count")) / scored_count
        ).alias(f"mean_{score_column}")

    per_method = (
        _unpivot_source_counts(decisions)
        .groupBy("source", "match_method")
        .agg(
            F.sum("record_count").alias("record_count"),
            count_distinct("site_id").alias("site_count"),
            weighted_mean("name_score"),
            weighted_mean("address_score"),
        )
    )
    return per_method.selectExpr(
        "source",
        "match_method",
        "record_count",
        "record_count / sum(record_count) OVER (PARTITION BY source) AS record_share",
        "site_count",
        "mean_name_score",
        "mean_address_score",
    )


def compute_score_quantiles(
    decisions: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute percentiles of the lower of the rounded name and address scores for fuzzy matches.

    Rounded scores have at most 101 distinct values, so a histogram is exact and smaller than any sketch.
    """
    group_keys = ["source", "match_method"]
    fuzzy_matches = _unpivot_source_counts(
        decisions.filter(col("match_method").isin(FUZZY, FUZZY_WITHOUT_CITY))
    )
    score = round_score(min_similarity_score("name_score", "address_score")).alias(
        "score"
    )
    histogram = fuzzy_matches.groupBy(*group_keys, score).agg(
        F.sum("record_count").alias("records")
    )
    group_window = Window.partitionBy(*group_keys)
    return (
        histogram.withColumn("record_count", F.sum("records").over(group_window))
        .withColumn("so_far", F.sum("records").over(group_window.orderBy("score")))
        .withColumn("percent_point", explode(lit(list(percentiles))))
        .filter("100 * so_far >= percent_point * record_count")
        .groupBy(*group_keys, "percent_point", "record_count")
        .agg(F.min("score").alias("weaker_score"))
    )


def unmatched_record_reasons(records: DataFrame, linker: Linker) -> DataFrame:
    """Label each unmatched record with the first matching step that left it without candidates."""
    unmatched_keys = unmatched(linker.decide(get_distinct_match_keys(records))).select(
        *MATCH_KEYS
    )
    match_keys = materialize(unmatched_keys, "unmatched")
    sites_per_block = _count_sites_per_block(linker.sites)
    diagnostics = _with_site_count(
        match_keys.select(*MATCH_KEYS),
        sites_per_block,
        search_blocking_key(),
        "candidate_count",
    )
    diagnostics = _with_site_count(
        diagnostics, sites_per_block, site_blocking_keys()[-1], "sites_in_country"
    )
    field_matches = map_concurrently(
        records.sparkSession,
        lambda field: linker.resembling(match_keys, field),
        COMPARED_FIELDS,
    )
    for field, similar_keys in zip(COMPARED_FIELDS, field_matches, strict=True):
        diagnostics = join_null_safe(
            diagnostics,
            similar_keys.selectExpr("*", f"true AS {field}_is_alike"),
            MATCH_KEYS,
            "left",
        )
    reasons = diagnostics.selectExpr(
        *MATCH_KEYS,
        "candidate_count",
        """CASE WHEN name_key IS NULL AND address_key IS NULL THEN 'no_text'
                WHEN country_key IS NULL THEN 'no_country'
                WHEN sites_in_country = 0 THEN 'unknown_country'
                WHEN candidate_count = 0 THEN 'unknown_city'
                WHEN address_key_is_alike THEN 'address_only'
                WHEN name_key_is_alike THEN 'name_only'
                ELSE 'nothing_similar' END AS reason""",
    )
    return join_null_safe(records, materialize(reasons, "reasons"), MATCH_KEYS).select(
        "source", "reference_id", "record_name", "candidate_count", "reason"
    )


def find_unblocked_matches(
    records: DataFrame, linker: Linker, threshold: float = 0.6
) -> DataFrame:
    """Find similar sites in any location for unmatched names and addresses, using an approximate MinHash join."""
    unmatched_keys = (
        unmatched(linker.decide(get_distinct_match_keys(records)))
        .select(*EXACT_KEYS)
        .dropna()
        .distinct()
    )
    pairs = minhash_join(
        repartition_if_small(unmatched_keys),
        linker.searchable_sites(),
        COMPARED_FIELDS,
        threshold,
    )
    return pairs.selectExpr("probe.*", "target.site_id", *SCORE_ALIASES)


def threshold_sweep(
    activity: DataFrame, master: DataFrame, percents: Sequence[int], baseline: int
) -> DataFrame:
    """Count matches and compliance statuses at each threshold. ``activity`` must be matched at the lowest.

    A match key's best site is the same at every threshold it passes, so a single search
    covers all thresholds.
    """

    def aggregate_at_threshold(percent: int) -> Column:
        filter_clause = (
            f"FILTER (WHERE least(name_score, address_score) >= {percent / 100}D)"
        )
        return expr(f"""
            struct(sum(document_count) {filter_clause} AS documents, sum(audit_count) {filter_clause} AS audits,
                   max(latest) {filter_clause} AS latest) AS under_{percent}
        """)

    per_site = (
        filter_matched(activity)
        .groupBy("site_id")
        .agg(*map(aggregate_at_threshold, sorted({*percents, baseline})))
    )
    stack_args = ", ".join(f"{percent}, under_{percent}" for percent in percents)
    totals = (
        master.select("site_id")
        .join(per_site, "site_id", "left")
        .withColumn("baseline_status", compliance_status(f"under_{baseline}.latest"))
        .selectExpr(
            "baseline_status",
            f"stack({len(percents)}, {stack_args}) AS (threshold_percent, site)",
        )
        .withColumn("compliance_status", compliance_status("site.latest"))
        .groupBy("threshold_percent")
        .agg(
            F.sum("site.documents").alias("matched_documents"),
            F.sum("site.audits").alias("matched_audits"),
            *status_count_columns(),
            expr("count_if(compliance_status != baseline_status) AS changed_sites"),
        )
    )
    thresholds = create_local_df(
        master.sparkSession, zip(percents), "threshold_percent int"
    )
    return thresholds.join(totals, "threshold_percent", "left").fillna(0)


def country_name_coverage(decisions: DataFrame, sites: DataFrame) -> DataFrame:
    """Count sites, documents, audits and unmatched records per country key."""
    records = decisions.selectExpr(
        "country_key",
        "document_count",
        "audit_count",
        "if(site_id IS NULL, document_count + audit_count, 0) AS unmatched_count",
    )
    count_columns = ["site_count", "document_count", "audit_count", "unmatched_count"]
    return (
        union_all([sites.selectExpr("country_key", "1 AS site_count"), records])
        .filter("country_key IS NOT NULL")
        .groupBy("country_key")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
        .selectExpr("*", "site_count > 0 AS in_master")
    )
