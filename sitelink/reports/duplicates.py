"""Reports on removed, missed and potential duplicates in the site list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from sitelink.operators.graph import connected_components, resolve_pointer_chains
from sitelink.operators.linkage import (
    COMPARED_FIELDS,
    MASTER_SITE_FIELDS,
    SCORE_ALIASES,
    MATCH_KEYS,
    with_match_keys,
)
from sitelink.operators.master import SITE_DEDUP_KEYS
from sitelink.operators.relational import first_per_group, join_aggregate
from sitelink.operators.similarity.join import (
    build_blocking_key,
    assign_blocks,
    similarity_join,
)
from sitelink.sources.scratch import materialize

# Minimum name and address similarity for two entries in the same city to count as duplicates.
DUPLICATE_THRESHOLD = 0.6


def missed_duplicate_sites(staged_sites: DataFrame, master: DataFrame) -> DataFrame:
    """Find names and addresses entered under multiple ids that the source system never linked."""
    per_id = (
        staged_sites.dropna(subset=["site_id", *SITE_DEDUP_KEYS])
        .groupBy(*SITE_DEDUP_KEYS, "site_id")
        .agg(expr("bool_or(NOT is_deleted) AS is_live"))
    )
    groups = per_id.groupBy(*SITE_DEDUP_KEYS).agg(
        count("*").alias("site_count"), count_if("is_live").alias("live_count")
    )
    master_ids = master.selectExpr(*SITE_DEDUP_KEYS, "site_id AS master_site_id")
    return groups.filter("site_count > 1").join(master_ids, SITE_DEDUP_KEYS, "left")


def shared_address_sites(master: DataFrame) -> DataFrame:
    """Find sites that share an address with a differently named site."""
    address_keys = ["country_key", "city_key", "address_normalized"]
    keyed_sites = with_match_keys(master, MASTER_SITE_FIELDS).dropna(subset=MATCH_KEYS)
    sites = materialize(
        keyed_sites.select("site_id", "site_name", *address_keys), "sites"
    )
    shared_addresses = (
        sites.groupBy(*address_keys)
        .agg(count("*").alias("sites_at_address"))
        .filter("sites_at_address > 1")
    )
    return join_aggregate(sites, shared_addresses, address_keys).select(
        *sites.columns, "sites_at_address"
    )


def find_near_duplicate_pairs(
    df: DataFrame, id_column: str, threshold: float
) -> DataFrame:
    """Find similar pairs within each city, with the lower id as ``probe``. ``df`` must have no null keys."""
    match_keys = materialize(df.select(id_column, *MATCH_KEYS), "spellings")
    blocked = assign_blocks(
        match_keys.withColumn("_order", col(id_column)),
        build_blocking_key("country_key", "city_key"),
    )
    return similarity_join(blocked, blocked, COMPARED_FIELDS, threshold)


def near_duplicate_sites(
    master: DataFrame, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Find pairs of sites in the same city whose names and addresses are both similar."""
    sites = with_match_keys(master, MASTER_SITE_FIELDS).dropna(subset=MATCH_KEYS)
    pairs = find_near_duplicate_pairs(sites, "site_id", threshold)
    return pairs.selectExpr(
        "probe.site_id AS site_id_a", "target.site_id AS site_id_b", *SCORE_ALIASES
    )


def with_clusters(
    df: DataFrame,
    id_column: str,
    edges: DataFrame,
    weight: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``cluster_id``, the total ``cluster_weight``, and ``head``, the cluster's first row by ``order_by``."""
    components = connected_components(edges).toDF(id_column, "component")
    members = df.join(components, id_column, "left").selectExpr(
        *df.columns, f"coalesce(component, {id_column}) AS cluster_id"
    )
    totals = members.groupBy("cluster_id").agg(F.sum(weight).alias("cluster_weight"))
    first_rows = first_per_group(members, ["cluster_id"], order_by)
    representatives = first_rows.select("cluster_id", struct(*df.columns).alias("head"))
    return join_aggregate(
        members, totals.join(representatives, "cluster_id"), "cluster_id"
    )


def site_duplicate_clusters(
    master: DataFrame, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Cluster near-duplicate sites and select each cluster's survivor using the master's survivorship rule."""
    master = materialize(master, "master")
    edges = near_duplicate_sites(master, threshold).select("site_id_a", "site_id_b")
    newest_first = [desc_nulls_first("updated_at"), "site_id"]
    return with_clusters(
        master.select("site_id", "updated_at"), "site_id", edges, lit(1), newest_first
    ).selectExpr(
        "site_id",
        "cluster_id",
        "cluster_weight AS cluster_size",
        "head.site_id AS survivor_id",
    )


def propose_sites(
    unmatched_keys: DataFrame, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Cluster unmatched keys and propose one new site per cluster, from the key with the highest ``record_count``."""
    non_null_keys = unmatched_keys.dropna(subset=MATCH_KEYS).select(
        *MATCH_KEYS, "record_count"
    )
    match_keys = materialize(
        non_null_keys.withColumn("spelling_id", monotonically_increasing_id()),
        "unmatched",
    )
    edges = find_near_duplicate_pairs(match_keys, "spelling_id", threshold).select(
        "probe.spelling_id", "target.spelling_id"
    )
    frequency_order = [desc("record_count"), "name_key", "address_key"]
    return with_clusters(
        match_keys, "spelling_id", edges, col("record_count"), frequency_order
    ).selectExpr(
        "country_key",
        "city_key",
        "name_key",
        "address_key",
        "record_count",
        "head.name_key AS proposed_name",
        "head.address_key AS proposed_address",
        "cluster_weight AS cluster_records",
    )


def resolve_duplicate_chains(raw_sites: DataFrame) -> DataFrame:
    """Resolve each duplicate pointer chain to its root. If an id has multiple pointers, use the lowest."""
    nodes = (
        raw_sites.filter("siteid IS NOT NULL")
        .groupBy("siteid")
        .agg(F.min("newentityreferenceid"))
    )
    return resolve_pointer_chains(nodes.toDF("node", "pointer")).toDF(
        "siteid", "outcome", "root_siteid", "hops"
    )
