"""An approximate similarity join using MinHash LSH, for searches without a blocking key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelink.concurrency import map_concurrently
from sitelink.operators.similarity.fingerprints import (
    apply_threshold,
    fingerprint_columns,
    may_meet_threshold,
    with_fingerprints,
)
from sitelink.operators.similarity.prefix_index import (
    join_candidate_rows,
    number_entries,
)
from sitelink.operators.similarity.salting import SHARD_ROWS, skew_join
from sitelink.sources.scratch import materialize


def compute_num_bands(recall: float, threshold: float, hashes_per_band: int) -> int:
    """Return the number of LSH bands needed to find a pair exactly at the threshold with probability ``recall``."""
    collision_prob = threshold**hashes_per_band
    return (
        1
        if collision_prob >= recall
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def minhash_join(
    probes: DataFrame,
    targets: DataFrame,
    fields: Sequence[str],
    threshold: float,
    recall: float = 0.98,
    hashes_per_field: int = 2,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return nearly all pairs whose scores are non-null and meet the threshold in every field.

    Each band combines MinHash values from all fields (Broder, 1997), so sites that only have a company
    or a street in common do not share a bucket. Each true pair is found with a probability of at
    least ``recall``, every candidate is scored exactly, and fixed seeds make the result deterministic.
    """
    num_bands = compute_num_bands(recall, threshold, hashes_per_field * len(fields))
    entries = map_concurrently(probes.sparkSession, number_entries, [probes, targets])
    buckets = map_concurrently(
        probes.sparkSession,
        lambda side: _assign_lsh_buckets(side, fields, num_bands, hashes_per_field),
        entries,
    )
    candidates = (
        skew_join(*buckets, "bucket", shard_rows)
        .filter(may_meet_threshold(fields, threshold))
        .selectExpr("probe._entry AS probe_entry", "target._entry AS target_entry")
        .distinct()
    )
    return apply_threshold(
        join_candidate_rows(candidates, *entries, shard_rows),
        probes,
        targets,
        fields,
        threshold,
    )


def _assign_lsh_buckets(
    entries: DataFrame, fields: Sequence[str], num_bands: int, hashes_per_field: int
) -> DataFrame:
    """Return one bucket row per band for each entry that has at least one word in every field."""

    def build_band_key(field: str) -> str:
        seeds = range(hashes_per_field)
        hash_arrays = (
            f"transform(_{field}_grams, gram -> xxhash64(gram, band, {seed}))"
            for seed in seeds
        )
        return (
            f"xxhash64({', '.join(f'array_min({hashes})' for hashes in hash_arrays)})"
        )

    buckets_sql = f"transform(sequence(0, {num_bands - 1}), band -> xxhash64({', '.join(map(build_band_key, fields))}))"
    has_words = " AND ".join(f"_{field}_size > 0" for field in fields)
    passthrough_cols = ["_entry", *fingerprint_columns(fields)]
    signatures = with_fingerprints(entries, fields).selectExpr(
        *passthrough_cols, f"if({has_words}, {buckets_sql}, NULL) AS buckets"
    )
    return materialize(signatures, "signatures").selectExpr(
        *passthrough_cols, "explode(buckets) AS bucket"
    )
