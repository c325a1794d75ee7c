import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, rank, row_number

from sitelink.operators.graph import connected_components, resolve_pointer_chains
from sitelink.operators.ranking import with_rank, with_row_number
from sitelink.sources.tables import create_local_df
from tests.support.frames import assert_rows, collect_row_counts

ORDER = {"day": desc_nulls_first, "label": asc_nulls_last}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows are identical. Coalescing is off so they span several range partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session.range(0, 3000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 3, nullif(id % 7, 0)) AS site",
        "if(id % 2 = 0, 5, nullif(id % 11, 0)) AS day",
        "if(id % 2 = 0, 'x', string(nullif(id % 13, 0))) AS label",
    )


def get_sort_columns():
    return [direction(name) for name, direction in ORDER.items()]


def test_with_row_number_matches_window_function(skewed):
    expected_df = skewed.withColumn(
        "place",
        row_number().over(Window.partitionBy("site").orderBy(*get_sort_columns())),
    )
    assert collect_row_counts(
        with_row_number(skewed, ["site"], ORDER, "place")
    ) == collect_row_counts(expected_df)


def test_with_rank_matches_window_function(skewed):
    expected_df = skewed.select(rank().over(Window.orderBy(*get_sort_columns())), "*")
    ranked = with_rank(skewed, ORDER, "place").toArrow()
    assert collect_row_counts(ranked) == collect_row_counts(expected_df)
    assert ranked["place"].to_pylist() == sorted(ranked["place"].to_pylist())


def test_connected_components_match_min_label_propagation(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 100)
    edges = list(zip(path, path[1:], strict=False))
    edges += [(199, leaf) for leaf in range(100, 160)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    edges += [(500, 500), (501, 502), (502, 501), (501, 502)]

    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    components_df = connected_components(create_local_df(spark, edges, "a int, b int"))
    assert_rows(
        components_df,
        [(node, component) for node, component in labels.items() if node != component],
    )


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(create_local_df(spark, [], "a int, b int")).isEmpty()


def test_pointer_chains_are_resolved_to_any_depth(spark):
    chain = [(node, node - 1) for node in range(1, 41)]
    dangling = [(node, node + 1) for node in range(50, 55)]
    cyclic = [(60, 60), (61, 62), (62, 63), (63, 61), (64, 61), (65, 64)]
    nodes_df = create_local_df(
        spark,
        [(0, None), (99, None), *chain, *dangling, *cyclic],
        "node int, pointer int",
    )
    assert_rows(
        resolve_pointer_chains(nodes_df),
        [(node, "resolved", 0, node) for node, _ in chain]
        + [(node, "dangling", None, None) for node, _ in dangling]
        + [(node, "cycle", None, None) for node, _ in cyclic],
    )
