"""DuckDB SQL for the duplicate site queries."""

from sitelink.queries.expressions_sql import score, trigram_set, with_ctes
from sitelink.queries.matching_sql import with_matching_ctes
from sitelink.queries.staging_sql import SITE_MASTER, STAGE_SITES

MISSED_DUPLICATE_SITES = f"""
    SELECT site_name_normalized, address_normalized, count(DISTINCT s.site_id) AS site_count,
           count(DISTINCT s.site_id) FILTER (NOT s.is_deleted) AS live_count, min(m.site_id) AS master_site_id
    FROM ({STAGE_SITES}) s LEFT JOIN ({SITE_MASTER}) m USING (site_name_normalized, address_normalized)
    WHERE site_name_normalized IS NOT NULL AND address_normalized IS NOT NULL
    GROUP BY ALL HAVING site_count >= 2
"""

SHARED_ADDRESS_SITES = f"""
    SELECT site_id, site_name, lower(country) AS country_key, lower(city) AS city_key, address_normalized,
           count(*) OVER (PARTITION BY country_key, city_key, address_normalized) AS sites_at_address
    FROM ({SITE_MASTER}) WHERE country || city || site_name || address IS NOT NULL
    QUALIFY sites_at_address >= 2
"""

NEAR_DUPLICATE_SITES = with_ctes(
    f"""
    SELECT a.site_id AS site_id_a, b.site_id AS site_id_b,
           {score("a.name_set", "b.name_set")} AS name_score,
           {score("a.address_set", "b.address_set")} AS address_score
    FROM sites a JOIN sites b ON lower(a.country) = lower(b.country) AND lower(a.city) = lower(b.city)
    WHERE a.site_id < b.site_id AND name_score >= 0.6::DOUBLE AND address_score >= 0.6::DOUBLE
    """,
    sites=f"""
        SELECT *, {trigram_set("site_name")} AS name_set, {trigram_set("address")} AS address_set FROM ({SITE_MASTER})
    """,
)

# Transitive closure: pair each node in ``nodes`` with every node reachable via ``edges``, including itself.
_REACHABLE_NODES = """
    WITH RECURSIVE reach(node, member) AS (
        SELECT node, node FROM nodes
        UNION
        SELECT node, CASE member WHEN a THEN b ELSE a END FROM reach JOIN edges ON member IN (a, b)
    )
    FROM reach
"""

SITE_DUPLICATE_CLUSTERS = with_ctes(
    """
    SELECT reached.node AS site_id, min(member) AS cluster_id, count(*) AS cluster_size,
           first(member ORDER BY updated_at DESC NULLS FIRST, member) AS survivor_id
    FROM reached JOIN nodes ON nodes.node = member GROUP BY reached.node
    """,
    nodes=f"SELECT site_id AS node, updated_at FROM ({SITE_MASTER})",
    edges=f"SELECT site_id_a AS a, site_id_b AS b FROM ({NEAR_DUPLICATE_SITES})",
    reached=_REACHABLE_NODES,
)

UNMATCHED_RECORD_CLUSTERS = with_matching_ctes(
    """
    SELECT own.country_key, own.city_key, own.name_key, own.address_key, own.record_count,
           first(m.name_key ORDER BY m.record_count DESC, m.name_key, m.address_key) AS proposed_name,
           first(m.address_key ORDER BY m.record_count DESC, m.name_key, m.address_key) AS proposed_address,
           sum(m.record_count)::BIGINT AS cluster_records
    FROM nodes own JOIN reached ON reached.node = own.node JOIN nodes m ON m.node = member GROUP BY ALL
    """,
    nodes="""
        SELECT country_key, city_key, name_key, address_key, count(*) AS record_count, min(record_no) AS node,
               first(name_set) AS name_set, first(address_set) AS address_set
        FROM linked WHERE site_id IS NULL AND country_key || city_key || name_key || address_key IS NOT NULL
        GROUP BY ALL
    """,
    edges=f"""
        SELECT one.node AS a, other.node AS b FROM nodes one JOIN nodes other USING (country_key, city_key)
        WHERE {score("one.name_set", "other.name_set")} >= 0.6::DOUBLE
          AND {score("one.address_set", "other.address_set")} >= 0.6::DOUBLE AND a < b
    """,
    reached=_REACHABLE_NODES,
)

RESOLVE_DUPLICATE_CHAINS = with_ctes(
    """
    SELECT DISTINCT ON (path[1]) path[1] AS siteid,
           CASE WHEN nodes.siteid IS NULL THEN 'dangling' WHEN pointer IS NULL THEN 'resolved' ELSE 'cycle' END
               AS outcome,
           CASE outcome WHEN 'resolved' THEN reached END AS root_siteid,
           CASE outcome WHEN 'resolved' THEN len(path)::INT END AS hops
    FROM walks LEFT JOIN nodes ON nodes.siteid = reached ORDER BY len(path) DESC
    """,
    nodes="SELECT siteid, min(newentityreferenceid) AS pointer FROM raw_sites WHERE siteid IS NOT NULL GROUP BY siteid",
    walks="""
        WITH RECURSIVE walk(path, reached) AS (
            SELECT [siteid], pointer FROM nodes WHERE pointer IS NOT NULL
            UNION ALL
            SELECT list_append(path, reached), pointer FROM walk JOIN nodes ON siteid = reached
            WHERE pointer IS NOT NULL AND NOT list_contains(path, reached)
        )
        FROM walk
    """,
)
