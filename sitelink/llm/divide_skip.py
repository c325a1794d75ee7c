"""T-occurrence search over a block of sets: find the sets that appear in at least T of a query's posting lists.

DivideSkip and MergeSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms
for Approximate String Searches" (ICDE 2008).
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from sitelink.llm.batches import concatenate_ranges, lengths_to_offsets

# Cost of one vectorized binary search step relative to the heap merge (mu in the paper).
_PROBE_COST = 0.0005
_INITIAL_PROBES = 64


class InvertedIndex:
    """Index over sorted token sets that maps each token to the ascending ids of the sets containing it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self._tokens, self._starts, self._lengths = np.unique(
            tokens[order], return_index=True, return_counts=True
        )
        self._postings = np.repeat(np.arange(len(sets)), self.sizes)[order]
        # Encode (list id, set id) as a sorted composite key so one binary search can probe many posting lists.
        self._keys = (
            np.repeat(np.arange(len(self._tokens)), self._lengths) * len(sets)
            + self._postings
        )

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlaps of candidate sets whose overlap with the query meets their ``min_overlaps`` entry."""
        positions = np.searchsorted(self._tokens, query)
        list_ids = positions[self._tokens.take(positions, mode="clip") == query]
        candidate_mask = candidate_mask & (
            min_overlaps <= np.minimum(len(list_ids), self.sizes)
        )
        if not candidate_mask.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        threshold = int(min_overlaps[candidate_mask].min())
        list_ids = list_ids[np.argsort(self._lengths[list_ids], kind="stable")]
        n_long = min(
            threshold - 1,
            int(threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[-1]]) + 1)),
        )
        short_lists = list_ids[: len(list_ids) - n_long]
        long_lists = list_ids[len(list_ids) - n_long :]

        merged = list(
            merge_skip(
                self._wanted_postings(short_lists, candidate_mask), threshold - n_long
            )
        )
        set_ids, overlaps = np.array(merged, np.int64).reshape(-1, 2).T
        batch_size = _INITIAL_PROBES
        while True:
            can_match = overlaps + len(long_lists) >= min_overlaps[set_ids]
            set_ids = set_ids[can_match]
            overlaps = overlaps[can_match]
            if not (len(set_ids) and len(long_lists)):
                return set_ids, overlaps
            probe_keys = long_lists[:batch_size, None] * len(self.sizes) + set_ids
            overlaps += (
                self._keys.take(np.searchsorted(self._keys, probe_keys), mode="clip")
                == probe_keys
            ).sum(axis=0)
            long_lists = long_lists[batch_size:]
            batch_size = 2 * batch_size

    def _wanted_postings(
        self, list_ids: np.ndarray, candidate_mask: np.ndarray
    ) -> list[list[int]]:
        postings = self._postings[
            concatenate_ranges(self._starts[list_ids], self._lengths[list_ids])
        ]
        mask = candidate_mask[postings]
        filtered = postings[mask].tolist()
        offsets = lengths_to_offsets(mask)[
            lengths_to_offsets(self._lengths[list_ids])
        ].tolist()
        return [
            filtered[start:stop] for start, stop in pairwise(offsets) if start < stop
        ]


def merge_skip(
    posting_lists: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(item, count)`` for each item in at least ``threshold`` of the ascending posting lists."""
    heap = [
        (postings[0], list_id, 0)
        for list_id, postings in enumerate(posting_lists)
        if postings
    ]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        min_item, popped = heap[0][0], []
        while heap and heap[0][0] == min_item:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            yield min_item, len(popped)
            target = min_item + 1
        else:
            # After threshold - 1 pops, items below the heap's top occur only in the popped lists and cannot qualify.
            popped.extend(
                [heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))]
            )
            target = heap[0][0]
        for _, list_id, position in popped:
            position = bisect_left(posting_lists[list_id], target, position)
            if position < len(posting_lists[list_id]):
                heapq.heappush(
                    heap, (posting_lists[list_id][position], list_id, position)
                )
