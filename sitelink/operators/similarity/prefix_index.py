"""Candidate generation for large blocks, using prefix filtering on the rarest trigrams of each text.

Under a global trigram ordering, two sets that meet a threshold ``t`` must share one of the
first ``n - ceil(t * n) + 1`` of their ``n`` trigrams (Bayardo, Ma and Srikant, WWW 2007), and
enough trigrams must follow the first shared one to reach the required overlap (Xiao, Wang,
Lin and Yu, WWW 2008). Ordering rare trigrams first prevents legal forms and street words, which
most of a block has in common, from becoming join keys.

A pair must be similar in both fields, so a lookup on either finds it. Each probe uses the
index of its more selective field: its name if half the block shares its address,
its address if half the block shares its name.

Spark partitions a block into tiles and shuffles their text columns. Each task indexes its own tile, so neither
trigrams nor rejected pairs are ever shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from sitelink.functions.similarity import trigram_hashes
from sitelink.operators.relational import union_all
from sitelink.operators.runs import RUN_MASK_COLUMN
from sitelink.operators.similarity.fingerprints import is_canonical_pair
from sitelink.operators.similarity.postings import find_similar_rows
from sitelink.operators.similarity.salting import (
    SHARD_COLUMNS,
    repartition_for_join,
    salt_sides,
)
from sitelink.sources.scratch import materialize

# The index compares only a few of a tile's pairs, so each tile can span this many shards per side.
SHARDS_PER_TILE = 8

_PROBES_PER_BATCH = 100


def find_similar_pairs(
    probes: DataFrame,
    targets: DataFrame,
    fields: Sequence[str],
    thresholds: Sequence[float],
    best_only: bool,
    shard_rows: int,
) -> DataFrame:
    """Return each similar pair once per ``_block``. Both sides come from :func:`number_entries`, with block counts.

    Within each tile, a probe's pairs come from the first threshold that gives it a match.
    With ``best_only``, only its highest-scoring pairs are kept.
    """

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        entry_ids = table["_entry"].to_numpy()
        for matches in batched(
            find_similar_rows(table, fields, thresholds, best_only), _PROBES_PER_BATCH
        ):
            probe_indices, target_indices = zip(*matches, strict=True)
            probe_indices = np.repeat(
                probe_indices, [len(indices) for indices in target_indices]
            )
            yield pa.record_batch(
                {
                    "probe_entry": entry_ids[probe_indices],
                    "target_entry": entry_ids[np.concatenate(target_indices)],
                }
            )

    tile_keys = "_block", *SHARD_COLUMNS
    input_cols = [
        *tile_keys,
        "_entry",
        *fields,
        *({"_order", RUN_MASK_COLUMN} & set(probes.columns) & set(targets.columns)),
    ]
    sides = zip(
        salt_sides(probes, targets, shard_rows * SHARDS_PER_TILE),
        (True, False),
        strict=True,
    )
    tagged = union_all(
        side.select(*input_cols, lit(is_probe).alias("_is_probe"))
        for side, is_probe in sides
    )
    candidates = (
        repartition_for_join(tagged, *tile_keys)
        .withColumns({field: trigram_hashes(field) for field in fields})
        .groupBy(*tile_keys)
        .applyInArrow(search_tile, "probe_entry bigint, target_entry bigint")
    )
    return join_candidate_rows(candidates, probes, targets, shard_rows).filter(
        is_canonical_pair(probes)
    )


def number_entries(rows: DataFrame) -> DataFrame:
    """Assign each row a unique ``_entry`` ID, and materialize the result to keep the IDs stable."""
    return materialize(
        rows.withColumn("_entry", monotonically_increasing_id()), "entries"
    )


def join_candidate_rows(
    candidates: DataFrame, probes: DataFrame, targets: DataFrame, shard_rows: int
) -> DataFrame:
    """Join pairs of entry IDs back to their probe and target rows.

    Either side can be skewed: one site may match many misspellings, and one ambiguous spelling many
    sites. The pairs of a hot entry are therefore salted into shards, and its row is replicated to each.
    """
    candidates = materialize(candidates, "candidates")
    entry_refs = candidates.selectExpr(
        "stack(2, 'probe', probe_entry, 'target', target_entry) AS (side, _entry)"
    )
    shard_counts = entry_refs.groupBy("side", "_entry").agg(
        expr(f"ceil(count(*) / {shard_rows}) AS _shards")
    )
    hot_entries = materialize(shard_counts.filter("_shards > 1"), "hot-entries")
    if hot_entries.isEmpty():
        # limit(0) tells the optimizer that the relation is empty, so it eliminates the joins to it.
        hot_entries = hot_entries.limit(0)
    pairs, replicated = candidates, {}
    for side, df in {"probe": probes, "target": targets}.items():
        side_hot_entries = hot_entries.filter(col("side") == side).drop("side")
        shard = expr("pmod(xxhash64(probe_entry, target_entry), coalesce(_shards, 1))")
        pairs = pairs.join(
            side_hot_entries.toDF(f"{side}_entry", "_shards"), f"{side}_entry", "left"
        )
        pairs = pairs.withColumn(f"{side}_shard", shard).drop("_shards")
        all_shards = expr("explode(sequence(0L, coalesce(_shards, 1) - 1))")
        replicated[side] = df.join(side_hot_entries, "_entry", "left").withColumn(
            "_shard", all_shards
        )
    for side, df in replicated.items():
        join_condition = expr(
            f"{side}_entry = {side}._entry AND {side}_shard = {side}._shard"
        )
        df = repartition_for_join(df, "_entry", "_shard").hint("merge").alias(side)
        pairs = repartition_for_join(pairs, f"{side}_entry", f"{side}_shard").join(
            df, join_condition
        )
    return pairs
