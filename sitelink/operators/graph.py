"""Graph traversal to any depth, in a number of iterations that is logarithmic in the depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from sitelink.operators.relational import join_aggregate
from sitelink.sources.scratch import materialize

RESOLVED = "resolved"
DANGLING = "dangling"
CYCLE = "cycle"

# Edges are far smaller than the rows that shuffle partitions are sized for, so they are written to fewer files.
EDGES_PER_FILE = 5_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the minimum node connected to it.

    ``edges`` has two columns of the same type. A component's minimum node has no output row.
    Large-star and small-star steps alternate until the graph is a star forest
    (Kiveris et al., SoCC 2014); neither step collects a node's adjacency list.
    """
    links = edges.toDF("one", "other").filter("one != other")
    links = materialize(
        links.selectExpr("greatest(one, other) AS high", "least(one, other) AS low"),
        "edges",
    )
    num_files = max(
        links.sparkSession.sparkContext.defaultParallelism,
        links.count() // EDGES_PER_FILE,
    )
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            updated_links = step(links, _find_min_neighbours(links).coalesce(num_files))
            links = materialize(updated_links.distinct().coalesce(num_files), "edges")
    return links.toDF("node", "component")


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = join_aggregate(links, lowest, expr("low = node"), "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_aggregate(links, lowest, expr("high = node"))
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = links.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    return (
        endpoints.groupBy("node")
        .agg(expr("max(is_high) = 1 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def resolve_pointer_chains(nodes: DataFrame) -> DataFrame:
    """Resolve each node's pointer chain to its root using pointer jumping.

    ``nodes`` has a unique ``node`` and its nullable ``pointer``. Each node with a pointer gets an
    ``outcome``, and if that is 'resolved' also its ``root`` and the number of ``hops`` to it.
    Each iteration doubles the distance covered. If an iteration completes no path, the remaining
    paths are cyclic, since the pending node nearest a chain's end always reaches it in the next iteration.
    """
    nodes = materialize(nodes, "nodes")
    targets = nodes.selectExpr("node AS target", "pointer IS NULL AS is_root")
    first_hop = nodes.filter("pointer IS NOT NULL").selectExpr(
        "node", "pointer AS target"
    )
    paths = first_hop.join(targets, "target", "left").selectExpr(
        "node",
        "target",
        "1L AS hops",
        f"CASE WHEN is_root IS NULL THEN '{DANGLING}' WHEN is_root THEN '{RESOLVED}' END AS outcome",
    )
    previous_pending_count = None
    while True:
        paths = materialize(paths, "paths")
        pending = paths.filter("outcome IS NULL")
        pending_count = pending.count()
        if pending_count in (0, previous_pending_count):
            break
        previous_pending_count = pending_count
        next_paths = paths.toDF("target", "next_target", "next_hops", "next_outcome")
        extended = pending.join(next_paths, "target").selectExpr(
            "node",
            "next_target AS target",
            "hops + next_hops AS hops",
            "next_outcome AS outcome",
        )
        paths = paths.filter("outcome IS NOT NULL").unionByName(extended)
    return paths.selectExpr(
        "node",
        f"coalesce(outcome, '{CYCLE}') AS outcome",
        f"if(outcome = '{RESOLVED}', target, NULL) AS root",
        f"if(outcome = '{RESOLVED}', int(hops), NULL) AS hops",
    )
