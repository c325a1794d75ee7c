"""Best-fit packing: fill training sequences without splitting any document that fits into one.

The method follows Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024).
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
)

from sitelink.llm.batches import concatenate_ranges, lengths_to_offsets
from sitelink.llm.encoding import Vocabulary
from sitelink.sources.scratch import materialize_bucketed

ID_BYTES = 4
PIECES_PER_SHARD = 50_000

# A power of two, so that each task's monotonically increasing ids start on a chunk boundary.
_PIECES_PER_CHUNK = 2**12


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit). A null or empty text yields one piece containing
    only the end token. Every row is encoded, even if its id is null or duplicated.
    """

    @arrow_udf("array<binary>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder()
        for texts in batches:
            for ids, counts in encoder.encode(texts):
                yield _split_token_ids(
                    np.insert(ids, np.cumsum(counts), end_id), counts + 1, capacity
                )

    return docs.select(
        "doc_id", posexplode(encode_pieces("text")).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        expr(f"length(ids) div {ID_BYTES}").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using best-fit decreasing bin packing.

    Each task distributes its pieces round-robin across shards in length order, regardless of key, so all
    shards get nearly the same length distribution. Spark sorts each shard and streams it through the packer,
    which keeps only its open sequences in memory. Ties on ``length`` are broken by ``doc_id`` and
    ``piece``; duplicate rows are packed separately. A length outside 1 to ``capacity`` is an error.

    The packer sees only lengths, and its placements are joined back to the bucketed pieces. The pieces are
    therefore not shuffled until :func:`assemble_sequences`, and no task receives a whole shard's tokens.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), "length"
    )
    sharding_columns = {
        "number": monotonically_increasing_id(),
        "first_shard": F.hash(spark_partition_id()),
    }
    numbered = rows.sortWithinPartitions("length").withColumns(sharding_columns)
    chunk = expr(f"number div {_PIECES_PER_CHUNK} AS chunk")
    bucketed = materialize_bucketed(numbered.select("*", chunk), "pieces", "chunk")
    n_shards = max(1, -(-bucketed.count() // pieces_per_shard))
    shard = expr(f"int(pmod(first_shard + number, {n_shards})) AS shard")

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity)
        for batch in batches:
            placements = np.array(
                [packer.place(length) for length in batch["length"].to_pylist()],
                np.int64,
            )
            bin_ids, offsets = placements.reshape(-1, 2).T
            placement_columns = {
                "sequence_id": bin_ids * n_shards + batch["shard"].to_numpy(),
                "offset": offsets,
            }
            yield pa.record_batch({"number": batch["number"], **placement_columns})

    # One row per chunk, with the placements of its pieces sorted by number.
    chunk_placements = (
        bucketed.select(shard, "number", "length", "row.doc_id", "row.piece")
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(desc("length"), "doc_id", "piece", "number")
        .mapInArrow(pack_shard, "number long, sequence_id long, offset long")
        .groupBy(chunk)
        .agg(
            expr(
                "sort_array(collect_list(struct(number, sequence_id, offset))) AS places"
            )
        )
    )
    return (
        bucketed.join(chunk_placements.hint("shuffle_hash"), "chunk")
        .withColumn("place", expr(f"places[number % {_PIECES_PER_CHUNK}]"))
        .select("row.*", "place.sequence_id", "place.offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus the ``doc_ids`` and ``offsets`` needed for attention masks."""
    ordered_window = Window.partitionBy("sequence_id").orderBy("offset")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    collected = packed.select(
        "sequence_id",
        collect_list(struct("offset", "doc_id", "ids"))
        .over(full_window)
        .alias("pieces"),
        lag("offset").over(ordered_window).alias("offset_before"),
    )
    return collected.filter("offset_before IS NULL").select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


class BestFitPacker:
    """A best-fit bin packer that indexes open bins by free space in a segment tree.

    Leaf ``r`` stores ``r`` while some bin has exactly that much free space, and each parent stores the maximum
    of its children. Finding and updating the best-fitting bin takes O(log capacity), however many are open.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins_by_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, opening a new one if needed. Return the bin id and the offset in it."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {self._capacity}"
            )
        if self._tree[1] >= length:
            free_space = self._tightest_room(length)
            bin_id = self._bins_by_room[free_space].pop()
            if not self._bins_by_room[free_space]:
                self._set_leaf(free_space, 0)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if remaining := free_space - length:
            self._bins_by_room[remaining].append(bin_id)
            self._set_leaf(remaining, remaining)
        return bin_id, self._capacity - free_space

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def _split_token_ids(ids: np.ndarray, counts: np.ndarray, capacity: int) -> pa.Array:
    """Split each document's token ids into a list of pieces, all backed by one buffer."""
    n_pieces = -(-counts // capacity)
    piece_indices = concatenate_ranges(np.zeros_like(n_pieces), n_pieces)
    starts = (
        np.repeat(lengths_to_offsets(counts)[:-1], n_pieces) + capacity * piece_indices
    )
    buffers = [
        None,
        pa.py_buffer(ID_BYTES * np.append(starts, len(ids))),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(n_pieces).astype(np.int32), pieces
    )
