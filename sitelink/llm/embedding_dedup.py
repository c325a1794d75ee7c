"""Exact near-duplicate search over embeddings using an epsilon grid order join (Böhm et al., SIGMOD 2001).

Unit vectors with cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other,
as do their projections onto any orthonormal axes. Vectors are sorted by their cell in a grid of
width epsilon over the leading principal axes. Two intervals of that sequence are joined by
recursive splitting, pruning pairs whose bounding boxes are more than epsilon apart. Spark handles
the recursion down to block level, and each task continues it locally.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    asc,
    col,
    concat_ws,
    count_distinct,
    explode,
    expr,
    first,
    floor,
    lit,
    size,
    transform,
    when,
    xxhash64,
)

from sitelink.llm.batches import concatenate_ranges, merge_components
from sitelink.operators.graph import connected_components
from sitelink.operators.ranking import with_row_number
from sitelink.sources.scratch import materialize

# Limits on the vectors and leading dimensions used to fit the PCA axes. They affect pruning, not results.
PCA_SAMPLE_SIZE = 5_000
PCA_MAX_DIMENSIONS = 1_024

_FAN_OUT = 16
_LEAF_ROWS = 256
_ROUNDING_TOLERANCE = 1e-6


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    n_axes: int = 8,
    block_rows: int = 4096,
) -> DataFrame:
    """Link vectors with the same ``label`` and dimension whose double-precision cosine similarity meets the threshold.

    Returns one row per input row: ``vec_id``, ``n_links`` (links to other vectors), ``component_id``
    (the lowest id in its connected component) and ``kept`` (whether the row has that id). Identical
    vectors are deduplicated before the search, and links are counted within each task without
    materializing the full edge list. A row has no links if its id or label is null, or if its
    ``embedding`` is null, all zeros, or contains a null or non-finite value. Duplicate rows count
    as one vector. No other column is read.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    is_valid = expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    point_key = when(
        is_valid,
        concat_ws(
            ":", *(F.hex(xxhash64(lit(seed), "label", "embedding")) for seed in (0, 1))
        ),
    )
    keyed_df = embeddings.select(
        col("vec_id").cast("long"), "label", "embedding", point_key.alias("point")
    )
    points = (
        keyed_df.filter("point IS NOT NULL")
        .groupBy("point")
        .agg(
            F.min("vec_id").alias("id"),
            count_distinct("vec_id").alias("copies"),
            first(xxhash64("label", size("embedding"))).alias("space"),
            first("embedding").alias("embedding"),
        )
    )
    points = materialize(points, "points")

    epsilon = math.sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE
    ordered_df = _with_grid_order(points, epsilon, n_axes).withColumn(
        "block", expr(f"(place - 1) div {block_rows}")
    )
    ordered_df = materialize(ordered_df, "ordered")
    boxes = materialize(
        ordered_df.groupBy("space", "block").agg(
            *_bounding_box_columns("location", "location", n_axes)
        ),
        "boxes",
    )
    block_ids = explode(array_distinct(array("one", "other")))
    block_pairs = _find_candidate_block_pairs(boxes, epsilon, n_axes).withColumn(
        "block", block_ids
    )
    links = (
        ordered_df.join(block_pairs, ["space", "block"])
        .groupBy("space", "one", "other")
        .applyInArrow(
            lambda table: _join_blocks(table, threshold, epsilon),
            "id long, n_links long, linked_id long",
        )
    )
    links = materialize(links, "links")

    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select("id", "linked_id").distinct()).toDF(
        "id", "component"
    )
    results = (
        points.join(link_counts, "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            "point",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(component, id) AS component_id",
        )
    )
    return keyed_df.join(materialize(results, "outcomes"), "point", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )


def _with_grid_order(points: DataFrame, epsilon: float, n_axes: int) -> DataFrame:
    """Add each point's PCA projection (``location``) and its grid-order row number within its space (``place``)."""
    axes = _compute_principal_axes(points, n_axes)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        projected = _normalize_vectors(vectors, len(axes)) @ axes
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * n_axes, projected.ravel()
        )

    projected_df = points.select(
        "space", "id", "copies", "embedding", project("embedding").alias("location")
    )
    grid_df = projected_df.withColumn(
        "cell", transform("location", lambda x: floor(x / epsilon))
    )
    return with_row_number(grid_df, ["space"], {"cell": asc, "id": asc}, "place").drop(
        "cell"
    )


def _compute_principal_axes(points: DataFrame, n_axes: int) -> np.ndarray:
    """Return the directions of greatest within-space variance as matrix columns, zero-padded to ``n_axes``."""
    sample = points.select(
        "point", "space", F.slice("embedding", 1, PCA_MAX_DIMENSIONS).alias("embedding")
    )
    sample = sample.orderBy("point").limit(PCA_SAMPLE_SIZE).toArrow()
    embeddings = sample["embedding"].combine_chunks()
    spaces = sample["space"].to_numpy()
    vectors = _normalize_vectors(
        embeddings, pc.max(embeddings.value_lengths()).as_py() or 1
    )
    for space in np.unique(spaces):
        vectors[spaces == space] -= vectors[spaces == space].mean(axis=0)
    top_axes = np.linalg.eigh(vectors.T @ vectors).eigenvectors[:, ::-1][:, :n_axes]
    return np.pad(top_axes, [(0, 0), (0, n_axes - top_axes.shape[1])])


def _bounding_box_columns(low_col: str, high_col: str, n_axes: int) -> list:
    bounds = {"low": (F.min, low_col), "high": (F.max, high_col)}
    return [
        array(*(agg_func(col(column)[axis]) for axis in range(n_axes))).alias(name)
        for name, (agg_func, column) in bounds.items()
    ]


def _find_candidate_block_pairs(
    boxes: DataFrame, epsilon: float, n_axes: int
) -> DataFrame:
    """Find each space's block pairs (``one``, ``other``) with bounding boxes within epsilon by refining parent pairs."""
    if boxes.filter("block > 0").isEmpty():
        return boxes.selectExpr("space", "block AS one", "block AS other")
    parents = boxes.groupBy("space", expr(f"block div {_FAN_OUT} AS block")).agg(
        *_bounding_box_columns("low", "high", n_axes)
    )
    pairs = _find_candidate_block_pairs(materialize(parents, "boxes"), epsilon, n_axes)
    for side in ("one", "other"):
        children = expr(
            f"explode(sequence({side} * {_FAN_OUT}, ({side} + 1) * {_FAN_OUT} - 1))"
        )
        bounds = boxes.selectExpr(
            "space", f"block AS {side}", f"low AS {side}_low", f"high AS {side}_high"
        )
        pairs = pairs.withColumn(side, children).join(bounds, ["space", side])
    gaps = (
        f"greatest(0, one_low[{i}] - other_high[{i}], other_low[{i}] - one_high[{i}])"
        for i in range(n_axes)
    )
    within_epsilon = sum(expr(gap) ** 2 for gap in gaps) <= epsilon**2
    return materialize(
        pairs.filter(expr("one <= other") & within_epsilon).select(
            "space", "one", "other"
        ),
        "intervals",
    )


def _normalize_vectors(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``n_dims`` dimensions."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    lengths = vectors.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    columns = concatenate_ranges(np.zeros_like(lengths), lengths)
    norms = np.sqrt(np.bincount(rows, values**2, len(vectors)))
    matrix = np.zeros((len(vectors), n_dims))
    in_bounds = columns < n_dims
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def _join_blocks(points: pa.Table, threshold: float, epsilon: float) -> pa.Table:
    """Return each linked point's link count and connected component representative within a block pair."""
    points = points.sort_by("place")
    ids, copies, blocks = (
        points[name].to_numpy() for name in ("id", "copies", "block")
    )
    vectors = _normalize_vectors(
        points["embedding"].combine_chunks(), len(points["embedding"][0])
    )
    projections = (
        points["location"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    ranks = np.argsort(np.argsort(ids))
    n_links = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    block_ranges = range(np.count_nonzero(blocks == blocks[0])), range(
        np.count_nonzero(blocks != blocks[-1]), len(ids)
    )
    for left, right in iter_candidate_interval_pairs(
        projections, *block_ranges, epsilon
    ):
        is_linked = (
            vectors[left.start : left.stop] @ vectors[right.start : right.stop].T
            >= threshold
        )
        rows, columns = np.nonzero(
            np.triu(is_linked, 1) if left == right else is_linked
        )
        rows = rows + left.start
        columns = columns + right.start
        np.add.at(n_links, rows, copies[columns])
        np.add.at(n_links, columns, copies[rows])
        merge_components(labels, ranks[rows], ranks[columns])
    return pa.table(
        {"id": ids, "n_links": n_links, "linked_id": np.sort(ids)[labels[ranks]]}
    ).filter(n_links > 0)


def iter_candidate_interval_pairs(
    projections: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Yield leaf-sized interval pairs that cover each pair of rows within epsilon exactly once.

    ``left`` and ``right`` are the row ranges to join and must be equal or disjoint.
    """
    left_points = projections[left.start : left.stop]
    right_points = projections[right.start : right.stop]
    gaps = np.maximum(
        left_points.min(axis=0) - right_points.max(axis=0),
        right_points.min(axis=0) - left_points.max(axis=0),
    ).clip(0)
    if gaps @ gaps > epsilon**2:
        return
    shorter, longer = sorted([left, right], key=len)
    if len(longer) <= _LEAF_ROWS:
        yield left, right
        return
    first_half = longer[: len(longer) // 2]
    second_half = longer[len(longer) // 2 :]
    self_join_pairs = [
        (first_half, first_half),
        (first_half, second_half),
        (second_half, second_half),
    ]
    for pair in (
        self_join_pairs
        if left == right
        else [(first_half, shorter), (second_half, shorter)]
    ):
        yield from iter_candidate_interval_pairs(projections, *pair, epsilon)
