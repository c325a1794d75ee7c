"""Mix sources to target weights, interleaved so that the proportions stay roughly constant throughout training.

Each source is shuffled once per epoch and split into blocks of equal word count. Each schedule slot
maps to a point in a golden-ratio sequence and takes the next block of the source whose range of the unit
interval contains it. Only built-in expressions, joins and windows are used, and no window spans a whole source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sitelink.llm.expressions import extract_words
from sitelink.llm.frames import with_prefix_sums
from sitelink.operators.ranking import with_row_number
from sitelink.operators.relational import first_per_group, join_null_safe
from sitelink.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame that has one row per ``source``, with its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

_POINTS_PER_CELL = 64
_MAX_STEP_CANDIDATES = 200


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mixture."""
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def cyclic_weights(*weights: float) -> WeightFunction:
    """Assign the weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [], {"source": asc_nulls_last}, "weight")
        weight_index = ((col("weight") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), weight_index)
        )

    return assign_weights


@dataclass(frozen=True)
class DataMixture:
    # One row per document: key, doc_id, source and size, with its source's source_size and target.
    documents: DataFrame
    # One row per document segment in a block: slot, offset (in the block), source, key, doc_id,
    # epoch, start (word offset in the document) and n_words.
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return every document with the number of words ``taken`` from it, including repeats, and its ``first_slot``."""
        totals = self.schedule.groupBy("key").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        doc_usage = self.documents.join(totals, "key", "left").fillna({"taken": 0})
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        )

    def apply_to(self, docs: DataFrame) -> DataFrame:
        """Return the mixture's input rows in schedule order, each repeated as often as it is sampled.

        A source's quota may end mid-document. That copy is kept in full if at least half of it is scheduled.
        """
        doc_epochs = self.schedule.groupBy("key", "epoch").agg(
            F.sum("n_words").alias("taken"),
            F.min("slot").alias("slot"),
            min_by("offset", "slot").alias("offset"),
        )
        selected = doc_epochs.join(self.documents.select("key", "size"), "key").filter(
            "2 * taken >= size"
        )
        rows = first_per_group(
            docs.select(_document_key(), struct("*").alias("row")), ["key"], ["key"]
        )
        return rows.join(selected, "key").orderBy("slot", "offset").select("row.*")


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> DataMixture:
    """Schedule ``share`` times the corpus's word count, allocated across ``source`` values by weight.

    Each source's target is capped at ``max_epochs`` times its size; the excess is redistributed by weight.
    Each source contributes its target, rounded to a whole word. The result is deterministic regardless of
    partitioning. Null is treated as its own source. Texts without words have size 0 and are never
    sampled. Rows are deduplicated on ``doc_id``, ``source`` and ``text`` with null-safe equality.
    """
    doc_sizes = docs.select(
        _document_key(),
        "doc_id",
        "source",
        size(extract_words("text")).cast("long").alias("size"),
    )
    doc_sizes = materialize(doc_sizes.distinct(), "sizes")
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    sources = weight_fn(materialize(sources, "sources")).fillna({"weight": 0})
    sources = _allocate_targets(materialize(sources, "weights"), share, max_epochs)
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    sources = sources.withColumn(
        "n_blocks", expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    sources = materialize(
        _with_source_prefix_sums(sources, {"first_point": col("n_blocks")}), "quotas"
    )

    documents = join_null_safe(doc_sizes, sources, ["source"])
    schedule = _build_shuffled_blocks(documents, block_words, seed).join(
        _rank_slots(sources), ["source_no", "block"]
    )
    return DataMixture(
        documents.select("key", "doc_id", "source", "size", "source_size", "target"),
        schedule.select(
            "slot", "offset", "source", "key", "doc_id", "epoch", "start", "n_words"
        ),
    )


def find_golden_ratio_step(n_slots: int) -> int:
    """Find a step near n/phi that is coprime with n, so that every source gets exactly its number of slots.

    The discrepancy of the points ``slot * step mod n`` is bounded by the sum of the partial
    quotients of ``step / n``, which are all 1 for the golden ratio. The returned step minimises that sum.
    """

    def sum_partial_quotients(step: int) -> float:
        total, dividend = 0, n_slots
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total if dividend == 1 else math.inf

    ideal_step = round(n_slots * (math.sqrt(5) - 1) / 2)
    candidates = range(
        max(1, ideal_step - _MAX_STEP_CANDIDATES), ideal_step + _MAX_STEP_CANDIDATES
    )
    return min(
        candidates,
        key=lambda step: (sum_partial_quotients(step), abs(step - ideal_step)),
    )


def _document_key() -> Column:
    content_hash = xxhash64(isnull("source"), "source", isnull("text"), "text")
    return concat_ws(":", col("doc_id").cast("string"), F.hex(content_hash)).alias(
        "key"
    )


def _with_source_prefix_sums(
    sources: DataFrame, value_columns: Mapping[str, Column]
) -> DataFrame:
    return with_prefix_sums(
        sources, [], floor(sqrt("source_no")), ["source_no"], value_columns
    )


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate targets by water-filling: each source gets a common level times its weight, up to its cap.

    Sources saturate in order of cap / weight. Treating any prefix of that order as saturated gives a lower
    bound on the true level, and the correct prefix attains it, so the level is the maximum over all prefixes.
    """
    total_size, total_weight, min_weight = sources.agg(
        F.sum("source_size"), F.sum("weight"), F.min("weight")
    ).first()
    if min_weight is not None and min_weight < 0:
        raise ValueError("weights must not be negative")
    cap = max_epochs * col("source_size")
    order = {"full_at": asc_nulls_last, "source": asc_nulls_last}
    numbered = with_row_number(
        sources.withColumn("full_at", try_divide(cap, "weight")), [], order, "source_no"
    )
    numbered = materialize(numbered, "sources")
    prefix_sums = _with_source_prefix_sums(
        numbered.filter("weight > 0"), {"given": cap, "weight_served": col("weight")}
    )
    levels = try_divide(
        lit(total_size) * share - col("given"), lit(total_weight) - col("weight_served")
    )
    level = prefix_sums.agg(F.max(levels)).first()[0] or 0.0
    return numbered.withColumn(
        "target", least(cap.cast("double"), level * col("weight"))
    )


def _rank_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block``, which is its rank among that source's slots."""
    n_slots = sources.agg(F.sum("n_blocks")).first()[0] or 0
    point = expr(
        f"bigint(cast(id AS decimal(19)) * {find_golden_ratio_step(n_slots)} % {max(n_slots, 1)})"
    )
    slots = sources.sparkSession.range(n_slots).select(
        col("id").alias("slot"), point.alias("point")
    )
    # Bin the interval into cells to turn the range join on cumulative weights into an equi-join without hot keys.
    ranges = sources.filter("n_blocks > 0").withColumn(
        "last_point", expr("first_point + n_blocks - 1")
    )
    cells = expr(
        f"sequence(first_point div {_POINTS_PER_CELL}, last_point div {_POINTS_PER_CELL})"
    )
    ranges = ranges.select(
        "source_no", "first_point", "last_point", explode(cells).alias("cell")
    )
    assigned = (
        slots.withColumn("cell", expr(f"point div {_POINTS_PER_CELL}"))
        .join(ranges.hint("merge"), "cell")
        .filter("point BETWEEN first_point AND last_point")
        .select("slot", "source_no")
    )
    ranked = with_prefix_sums(
        assigned, ["source_no"], floor(sqrt("slot")), ["slot"], {"block": lit(1)}
    )
    return materialize(ranked, "slots")


def _build_shuffled_blocks(
    documents: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents per epoch, concatenate them up to its quota, and split them into blocks."""
    epochs = explode(expr("sequence(0, (quota - 1) div source_size)"))
    doc_epochs = documents.filter("size > 0 AND quota > 0").withColumn("epoch", epochs)
    doc_epochs = doc_epochs.withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
    n_buckets = ceil(sqrt("n_documents"))
    bucket = col("epoch") * n_buckets + pmod("draw", n_buckets)
    with_offsets = with_prefix_sums(
        doc_epochs, ["source_no"], bucket, ["draw", "key"], {"begin": col("size")}
    )
    block_start = col("block") * block_words
    segment_start = greatest("begin", block_start)
    return (
        with_offsets.filter("begin < quota")
        .withColumn("end", expr("least(begin + size, quota)"))
        .withColumn(
            "block",
            explode(
                expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")
            ),
        )
        .withColumn("offset", segment_start - block_start)
        .withColumn("start", segment_start - col("begin"))
        .withColumn("n_words", least("end", block_start + block_words) - segment_start)
    )
