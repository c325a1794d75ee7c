"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Build signature posting lists with a shuffle, prune documents that cannot have a match,
   and partition the rest into neighbourhoods so that every similar pair falls within one.
3. Split neighbourhoods into blocks of bounded size. Build an inverted index of each block's shingles
   and search it with DivideSkip for documents that reach the required overlap.

Shingles are compared as 64-bit hashes. No step uses sampling, truncation or estimation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from sitelink.llm.batches import merge_components, get_bytes_and_offsets
from sitelink.llm.divide_skip import InvertedIndex
from sitelink.llm.frames import broadcast_if_small
from sitelink.llm.shingles import JaccardThreshold, iter_shingle_batches
from sitelink.operators.graph import connected_components
from sitelink.operators.relational import first_per_group, join_aggregate
from sitelink.sources.scratch import materialize

_PROBES_SCHEMA = "array<struct<n_shingles: long, digest: binary, needed: int, signatures: array<long>>>"
_PROBE_ARROW_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "needed": pa.int32(),
        "signatures": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a similarity of at least ``threshold``.

    Only ``doc_id`` and ``text`` are read. Text that is null or has no words yields an empty set and no matches.
    A row with a null id has no matches and a null component. Rows with the same id share their matches.
    """

    width: int = 5
    threshold: float = 0.8
    # Average size of one indexed block; a task processes at most two blocks.
    block_documents: int = 512
    block_shingles: int = 500_000

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its connected component).

        Documents known to be connected are not compared again. Every block is compared with the
        anchor, the most central document of its neighbourhood, and only documents still disconnected
        from it probe the other blocks. This keeps the cost linear for large clusters of near-duplicates.
        """
        probes, duplicates, sets = self._prepare(docs)
        block = explode(
            expr("if(doc_id = anchor, sequence(0, n_blocks - 1), array(block))")
        )
        blocked = sets.withColumn("block", block).withColumns(
            {"part": col("doc_id"), **_role_columns(True, True)}
        )
        local_components = materialize(
            self._connect(blocked.withColumn("probe_block", col("block"))).distinct(),
            "parts",
        )
        edges = local_components.union(duplicates)

        multi_block = sets.filter("n_blocks > 1")
        if not multi_block.isEmpty():
            labelled = self._without_loners(multi_block).join(
                local_components, "doc_id", "left"
            )
            labelled = materialize(
                labelled.withColumn("part", coalesce("part", "doc_id")), "parts"
            )
            if not (disconnected := labelled.filter("part != anchor")).isEmpty():
                edges = edges.union(
                    self._connect(self._block_pairs(disconnected, labelled))
                )
        return (
            probes.filter("size_class = 0")
            .join(connected_components(edges), expr("doc_id = node"), "left")
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
            )
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return each similar pair as ``doc_id``, a lower ``other_id`` and their ``similarity``.

        A document with a duplicate shingle set is paired only with the lowest id for that set, which carries the other pairs.
        """
        _, duplicates, sets = self._prepare(docs)
        multi_block = self._without_loners(sets.filter("n_blocks > 1"))
        sets = materialize(sets.filter("n_blocks = 1").unionByName(multi_block), "sets")
        threshold = JaccardThreshold.at_least(self.threshold)
        matches = self._block_pairs(sets, sets).groupBy(
            "anchor", "probe_block", "block"
        )
        matches = matches.applyInArrow(
            lambda rows: _find_similar_pairs(threshold, rows),
            "doc_id long, other_id long, similarity double",
        )
        return matches.union(
            duplicates.filter("doc_id != original").withColumn("similarity", lit(1.0))
        ).distinct()

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per component, the one with the lowest id, with all columns. Rows with a null id are all kept."""
        duplicates = (
            self.components(docs)
            .groupBy("doc_id")
            .agg(
                expr("bool_or(doc_id != component_id) AS is_copy"),
                expr("count(doc_id) > 1 AS is_repeated"),
            )
        )
        duplicates = materialize(duplicates.filter("is_copy OR is_repeated"), "surplus")
        rows = docs.select("doc_id", struct("*").alias("row"))
        deduplicated = rows.join(broadcast_if_small(duplicates), "doc_id", "anti")
        if not (repeated_ids := duplicates.filter("NOT is_copy")).isEmpty():
            deduplicated = deduplicated.union(
                first_per_group(
                    rows.join(repeated_ids, "doc_id", "semi"), ["doc_id"], ["row.text"]
                )
            )
        return deduplicated.select("row.*")

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each row's signatures by size class, the duplicate-to-original mapping, and the blocked shingle sets."""
        width = self.width
        threshold = JaccardThreshold.at_least(self.threshold)
        docs = docs.select(col("doc_id").cast("long"), "text")

        @arrow_udf(_PROBES_SCHEMA)
        def compute_probes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in iter_shingle_batches(batches, width):
                yield pa.array(
                    [_probes(threshold, shingles) for shingles in batch],
                    pa.list_(_PROBE_ARROW_TYPE),
                )

        @arrow_udf("binary")
        def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in iter_shingle_batches(batches, width):
                yield pa.array([shingles.tobytes() for shingles in batch], pa.binary())

        probes = docs.select(
            "doc_id", posexplode(compute_probes("text")).alias("size_class", "it")
        )
        probes = probes.selectExpr(
            "doc_id", "size_class", "it.*", "size(it.signatures) AS n_signatures"
        )
        probes = materialize(
            probes.withColumn("probe", monotonically_increasing_id()), "signatures"
        )
        valid_probes = probes.filter("doc_id IS NOT NULL AND n_shingles > 0")
        duplicates = _copies(valid_probes)
        members = self._in_blocks(
            _assign_neighbourhoods(
                valid_probes.join(broadcast_if_small(duplicates), "probe", "anti")
            )
        )
        sets = docs.join(broadcast_if_small(members), "doc_id")
        sets = sets.withColumns(
            {
                "shingles": compute_shingles("text"),
                "set_no": monotonically_increasing_id(),
            }
        ).drop("text")
        return (
            probes,
            duplicates.select("doc_id", "original").distinct(),
            materialize(sets, "sets"),
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        anchor = max_by("doc_id", struct("centrality", bitwise_not("doc_id"))).alias(
            "anchor"
        )
        with_block_counts = join_aggregate(
            members,
            members.groupBy("neighbourhood").agg(anchor, self._n_blocks()),
            "neighbourhood",
        )
        block = pmod(xxhash64("doc_id"), "n_blocks").alias("block")
        return materialize(
            with_block_counts.select(
                "doc_id", "n_shingles", "anchor", "n_blocks", block
            ),
            "members",
        )

    def _without_loners(self, sets: DataFrame) -> DataFrame:
        """Drop sets with too many unshared shingles to reach the threshold, such as texts that only share a long passage."""

        @arrow_udf("array<long>")
        def unpack_shingles(packed: pa.Array) -> pa.Array:
            data, offsets = get_bytes_and_offsets(packed)
            return pa.ListArray.from_arrays(
                (offsets // 8).astype(np.int32), data.view(np.int64)
            )

        postings = sets.select(
            "anchor", "set_no", explode(unpack_shingles("shingles")).alias("shingle")
        )
        posting_lists = postings.groupBy("anchor", "shingle").agg(
            count("*").alias("length"), F.min("set_no").alias("set_no")
        )
        singleton_counts = (
            posting_lists.filter("length = 1")
            .groupBy("set_no")
            .agg(count("*").alias("n_alone"))
        )
        threshold = JaccardThreshold.at_least(self.threshold)
        size = expr("length(shingles) div 8")
        is_candidate = (
            threshold.denominator * (size - coalesce("n_alone", lit(0)))
            >= threshold.numerator * size
        )
        return (
            sets.join(singleton_counts, "set_no", "left")
            .filter(is_candidate)
            .drop("n_alone")
        )

    def _n_blocks(self) -> Column:
        fractional_blocks = greatest(
            count("*") / self.block_documents, F.sum("n_shingles") / self.block_shingles
        )
        return ceil(fractional_blocks).alias("n_blocks")

    def _block_pairs(self, probe_side: DataFrame, build_side: DataFrame) -> DataFrame:
        """Replicate both sides to pair each ``probe_block`` with each build-side ``block`` in its neighbourhood."""
        block_counts = materialize(
            probe_side.groupBy("anchor").agg(self._n_blocks().alias("n_probe_blocks")),
            "blocks",
        )
        probe_side = probe_side.join(block_counts, "anchor").withColumn(
            "block", expr("explode(sequence(0, n_blocks - 1))")
        )
        probe_side = probe_side.withColumn(
            "probe_block", pmod(xxhash64("doc_id"), "n_probe_blocks")
        )
        build_side = build_side.join(block_counts, "anchor")
        build_side = build_side.withColumn(
            "probe_block", expr("explode(sequence(0, n_probe_blocks - 1))")
        )
        return probe_side.withColumns(_role_columns(True, False)).unionByName(
            build_side.withColumns(_role_columns(False, True))
        )

    def _connect(self, rows: DataFrame) -> DataFrame:
        threshold = JaccardThreshold.at_least(self.threshold)
        blocks = rows.groupBy("anchor", "probe_block", "block")
        return blocks.applyInArrow(
            lambda block: _merge_linked_components(threshold, block),
            "doc_id long, part long",
        )


def _role_columns(is_probe: bool, is_indexed: bool) -> dict[str, Column]:
    return {"searches": lit(is_probe), "indexed": lit(is_indexed)}


def _probes(threshold: JaccardThreshold, shingles: np.ndarray) -> list[tuple]:
    digest = xxhash.xxh3_128_digest(shingles.tobytes())
    return [
        (len(shingles), digest, min_overlap, signatures)
        for min_overlap, signatures in threshold.signatures(shingles)
    ]


def _copies(probes: DataFrame) -> DataFrame:
    """Return each ``probe`` that duplicates another's shingle set, with its ``doc_id`` and the id of the ``original``."""
    representatives = probes.groupBy("digest", "size_class").agg(
        F.min("doc_id").alias("original"),
        min_by("probe", "doc_id").alias("first_probe"),
        count("*").alias("n"),
    )
    duplicates = join_aggregate(
        probes, representatives.filter("n > 1"), ["digest", "size_class"]
    ).filter("probe != first_probe")
    return materialize(duplicates.select("probe", "doc_id", "original"), "copies")


def _assign_neighbourhoods(probes: DataFrame) -> DataFrame:
    """Return the documents that may have a match, each with its ``neighbourhood`` and ``centrality``.

    A match must appear in at least ``needed`` of a probe's posting lists. Probes with too many singleton
    lists are therefore pruned, and the rest can skip their ``needed - 1`` longest lists without missing a match.
    Each list is reduced to its length and lowest probe, which connects its members without enumerating pairs.
    """
    postings = probes.select(
        "probe",
        "doc_id",
        "n_shingles",
        "needed",
        explode("signatures").alias("signature"),
    )
    posting_lists = postings.groupBy("signature").agg(
        count("*").alias("length"), F.min("probe").alias("first_probe")
    )
    list_counts = posting_lists.groupBy(
        "first_probe", "length", expr("if(length > 1, signature, NULL) AS signature")
    ).count()
    list_counts = materialize(list_counts, "lists")

    singleton_counts = list_counts.filter("length = 1").selectExpr(
        "first_probe AS probe", "count AS n_alone"
    )
    candidates = probes.join(singleton_counts, "probe", "left").filter(
        "n_signatures - coalesce(n_alone, 0) >= needed"
    )
    candidates = broadcast_if_small(materialize(candidates.select("probe"), "hopeful"))
    shared_postings = postings.join(candidates, "probe", "semi").join(
        list_counts.filter("length > 1"), "signature"
    )
    by_probe = shared_postings.groupBy("probe", "doc_id", "n_shingles", "needed").agg(
        sort_array(collect_list(struct("length", "signature", "first_probe"))).alias(
            "lists"
        ),
        F.sum("length").alias("centrality"),
    )
    hubs = expr(
        "explode(array_distinct(slice(lists.first_probe, 1, size(lists) - needed + 1))) AS probe"
    )
    edges = by_probe.select("doc_id", "n_shingles", "centrality", hubs)
    edges = materialize(
        edges.join(probes.selectExpr("probe", "doc_id AS hub"), "probe"), "ties"
    )

    members = edges.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in ("n_shingles", "centrality"))
    )
    components = connected_components(edges.select("doc_id", "hub").distinct())
    members = members.join(components, expr("doc_id = node"), "left")
    return materialize(
        members.withColumn("neighbourhood", coalesce("component", "doc_id")),
        "neighbourhoods",
    )


class _JoinBlock:
    """The input of one join task: probe-side rows and an inverted index of the build-side rows."""

    def __init__(self, threshold: JaccardThreshold, rows: pa.Table):
        self.rule = threshold
        self.ids = rows["doc_id"].to_numpy()
        self.sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in rows["shingles"].to_pylist()
        ]
        self.targets = np.flatnonzero(rows["indexed"].to_numpy())
        self.searchers = (
            np.flatnonzero(rows["searches"].to_numpy()) if len(self.targets) else []
        )
        self._index = (
            InvertedIndex([self.sets[row] for row in self.targets])
            if len(self.searchers)
            else None
        )

    def partners(
        self, row: int, target_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and similarities of the targets in ``target_mask`` that match ``row``."""
        size = len(self.sets[row])
        target_sizes = self._index.sizes
        matches, overlaps = self._index.search(
            self.sets[row], self.rule.required_overlap(size, target_sizes), target_mask
        )
        return self.targets[matches], overlaps / (
            size + target_sizes[matches] - overlaps
        )


def _find_similar_pairs(threshold: JaccardThreshold, rows: pa.Table) -> pa.Table:
    block = _JoinBlock(threshold, rows)
    pairs = [(block.ids[:0], block.ids[:0], np.empty(0))]
    for row in block.searchers:
        matches, similarities = block.partners(
            row, block.ids[block.targets] < block.ids[row]
        )
        pairs.append(
            (np.full(len(matches), block.ids[row]), block.ids[matches], similarities)
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*pairs)],
        ["doc_id", "other_id", "similarity"],
    )


def _merge_linked_components(threshold: JaccardThreshold, rows: pa.Table) -> pa.Table:
    """Merge components linked by a similar pair. Label each with the anchor if it contains it, else with its lowest id."""
    block = _JoinBlock(threshold, rows)
    component_ids, row_components = np.unique(
        rows["part"].to_numpy(), return_inverse=True
    )
    has_anchor = component_ids == rows["anchor"][0].as_py()
    labels = np.arange(len(component_ids))
    target_ids = block.ids[block.targets]
    target_components = row_components[block.targets]
    for row in block.searchers:
        # Compare each pair in one direction: towards the anchor's component, otherwise from the higher id to the lower.
        eligible = (
            has_anchor[target_components] | (target_ids < block.ids[row])
        ) & ~has_anchor[row_components[row]]
        for target_mask in (
            eligible & has_anchor[target_components],
            eligible & ~has_anchor[target_components],
        ):
            if (
                target_mask := target_mask
                & (labels[target_components] != labels[row_components[row]])
            ).any():
                matches, _ = block.partners(row, target_mask)
                merge_components(
                    labels,
                    row_components[matches],
                    np.full(len(matches), row_components[row]),
                )
    merged_ids = np.where(
        np.isin(labels, labels[has_anchor]),
        rows["anchor"][0].as_py(),
        component_ids[labels],
    )
    return pa.table({"doc_id": component_ids, "part": merged_ids}).filter(
        component_ids != merged_ids
    )
