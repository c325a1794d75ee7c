"""Order MinHash fingerprints, which unlike plain MinHash are sensitive to reordered and repeated text.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance"
(Bioinformatics 2019). Each fingerprint is a single row-level expression of built-in functions and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sitelink.llm.expressions import let, lower_bound, extract_words

# Each k-mer is packed into a long (hash in the high bits, text position in the low bits) so it sorts by hash first.
_POSITION_BITS = 31
_HASH_BITS = 64 - _POSITION_BITS
_POSITION_MASK = 2**_POSITION_BITS - 1


def order_minhash(
    symbols: Column,
    k: int = 5,
    tuple_size: int = 2,
    hashes: int = 2,
    rotations: int = 32,
) -> Column:
    """Compute a fingerprint of ``hashes * rotations`` integers from an array of words or characters.

    Each k-mer is tagged with its occurrence number, so duplicates become distinct elements. Each
    fingerprint entry takes the ``tuple_size`` smallest elements under a random permutation and
    hashes them in text order. The permutations are rotations (``hash - offset`` modulo the hash
    range) of a few hash functions. Each is uniform, and all rotations of a hash share one sorted
    array, accessed by binary search.

    An input with fewer than ``k`` symbols, including an empty one, forms a single k-mer.
    """
    offsets = lit(
        [
            (2 * rotation + 1) * 2**63 // rotations - 2**63
            for rotation in range(rotations)
        ]
    ).cast("array<long>")

    def compute_entries(elements: Column, seed: Column) -> Column:
        rehashed = transform(
            elements,
            lambda x: _pack_hash_and_position(
                xxhash64(_unpack_hash(x), seed), _unpack_position(x)
            ),
        )
        return let(
            sort_array(rehashed),
            lambda ring: transform(
                offsets,
                lambda offset: _hash_tuple(_take_from_ring(ring, offset, tuple_size)),
            ),
        )

    return let(
        _hash_kmer_occurrences(_extract_kmers(symbols, k)),
        lambda elements: flatten(
            transform(
                lit(list(range(hashes))), lambda seed: compute_entries(elements, seed)
            )
        ),
    )


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    **minhash_params: int,
) -> DataFrame:
    """Add a word-level fingerprint column, passing ``minhash_params`` to :func:`order_minhash`.

    Identical texts get identical fingerprints, and all texts that are null or have no words share one.
    Duplicate rows are preserved and no other column is read. Runs in O(n log n) time in the text length.
    """
    return docs.withColumn(
        output_col, order_minhash(extract_words(text_col), **minhash_params)
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint entries, which decreases from 1 as the texts' edit distance grows."""
    return size(array_remove(zip_with(left, right, lambda a, b: a == b), False)) / size(
        left
    )


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per entry."""
    digits = transform(
        fingerprint,
        lambda entry: lpad(F.hex(entry.cast("long").bitwiseAND(2**32 - 1)), 8, "0"),
    )
    return lower(array_join(digits, ""))


def _extract_kmers(symbols: Column, k: int) -> Column:
    def hash_windows(symbol_hashes: Column) -> Column:
        starts = sequence(lit(0), greatest(size(symbol_hashes) - k, lit(0)))
        return transform(
            starts,
            lambda start: _pack_hash_and_position(
                xxhash64(*(get(symbol_hashes, start + i) for i in range(k))), start
            ),
        )

    return let(transform(symbols, lambda symbol: xxhash64(symbol)), hash_windows)


def _hash_kmer_occurrences(kmers: Column) -> Column:
    """Hash each k-mer with its count of earlier occurrences, which immediately precede it after sorting."""

    def hash_occurrence(sorted_kmers: Column, kmer: Column, index: Column) -> Column:
        is_duplicate = get(sorted_kmers, index - 1) >= _unpack_hash(kmer)
        occurrence = when(
            is_duplicate, index - lower_bound(sorted_kmers, _unpack_hash(kmer))
        ).otherwise(0)
        return _pack_hash_and_position(
            xxhash64(_unpack_hash(kmer), occurrence), _unpack_position(kmer)
        )

    return let(
        sort_array(kmers),
        lambda sorted_kmers: transform(
            sorted_kmers, lambda kmer, index: hash_occurrence(sorted_kmers, kmer, index)
        ),
    )


def _take_from_ring(ring: Column, offset: Column, count: int) -> Column:
    """Return up to ``count`` elements of the sorted hash ring, starting at hash ``offset`` and wrapping around."""
    steps = sequence(lit(0), least(size(ring), lit(count)) - 1)
    return let(
        lower_bound(ring, offset),
        lambda start: transform(
            steps, lambda step: get(ring, (start + step) % size(ring))
        ),
    )


def _hash_tuple(elements: Column) -> Column:
    """Hash the elements in text order. Positions are used only for sorting and are excluded from the hash."""

    def swap_hash_and_position(element: Column) -> Column:
        return shiftleft(element, _HASH_BITS).bitwiseOR(
            shiftrightunsigned(element, _POSITION_BITS)
        )

    in_text_order = sort_array(transform(elements, swap_hash_and_position))
    return F.hash(
        transform(in_text_order, lambda element: shiftleft(element, _POSITION_BITS))
    )


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    return _unpack_hash(hash_value).bitwiseOR(position)


def _unpack_hash(element: Column) -> Column:
    return element.bitwiseAND(~_POSITION_MASK)


def _unpack_position(element: Column) -> Column:
    return element.bitwiseAND(_POSITION_MASK)
