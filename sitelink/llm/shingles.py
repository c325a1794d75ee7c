"""Word shingle sets as sorted 64-bit hashes, and the signatures that similar sets must share."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sitelink.llm.batches import iter_slices_by_bytes, split_words

# Intermediate arrays take about twenty times as many bytes as the texts being shingled.
_BATCH_BYTES = 2**20


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles after ASCII lowercasing. Shorter texts form one shingle."""
    for chunk in iter_slices_by_bytes(texts, _BATCH_BYTES):
        yield from _compute_shingles(chunk, width)


def iter_shingle_batches(
    batches: Iterator[pa.Array], width: int
) -> Iterator[list[np.ndarray]]:
    """Yield the shingle sets of a task's batches in small chunks, to avoid holding a whole batch's results in memory."""
    for texts in batches:
        for chunk in iter_slices_by_bytes(texts, _BATCH_BYTES):
            yield list(_compute_shingles(chunk, width))


def _compute_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    vocabulary, word_ids, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[word_ids]
    # Zero-pad each text so that shingles never cross text boundaries and a short text still fills one shingle.
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for position in range(width):
        shingles = _splitmix64_finalize(
            shingles + word_hashes[position : position + len(shingles)]
        )
    for text_index, (start, stop) in enumerate(pairwise(offsets.tolist())):
        count = min(stop - start, max(1, stop - start - width + 1))
        sorted_hashes = np.sort(shingles[start + text_index * width :][:count])
        yield np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold and the bounds it implies, in exact integer arithmetic."""

    numerator: int
    denominator: int

    @classmethod
    def at_least(cls, threshold: float) -> JaccardThreshold:
        if not 0.5 <= threshold <= 1:
            raise ValueError("the threshold must lie between 0.5 and 1")
        return cls(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())

    def required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        return -(
            -self.numerator
            * (size + other_sizes)
            // (self.numerator + self.denominator)
        )

    def signatures(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the required number of shared signatures and the set's signatures for each size class it can match in.

        A pair is compared in the size class of its larger set. The hash range is split into more partitions
        than two similar sets of that class can have differences, so some partitions are equal (Deng et al.,
        VLDB 2015). A signature hashes a whole partition, which holds shingles from across the text, so it stays
        selective even when individual shingles are common. The largest partitions are chosen as the most selective.
        """
        size = len(shingles)
        max_match_size = size * self.denominator // self.numerator
        for size_class in range(size.bit_length(), max_match_size.bit_length() + 1):
            max_class_size = 2**size_class - 1
            min_shared = self._most_differences(max_class_size, max_class_size) // 7 + 1
            n_partitions = (
                self._most_differences(max_class_size, max_class_size) + min_shared
            )
            partition_ids = ((shingles >> 32) * n_partitions >> 32).astype(np.int64)
            partition_hashes = _splitmix64_finalize(
                np.arange(n_partitions, dtype=np.uint64) + (size_class << 40)
            )
            np.add.at(partition_hashes, partition_ids, shingles)
            largest_first = np.argsort(
                -np.bincount(partition_ids, minlength=n_partitions), kind="stable"
            )
            selected_ids = largest_first[
                : self._most_differences(size, min(max_class_size, max_match_size))
                + min_shared
            ]
            yield min_shared, partition_hashes[selected_ids].view(np.int64)

    def _most_differences(self, size: int, other_size: int) -> int:
        return (
            (self.denominator - self.numerator)
            * (size + other_size)
            // (self.denominator + self.numerator)
        )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
