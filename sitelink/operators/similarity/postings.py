"""The in-memory inverted index search that each prefix index task runs over its rows."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from sitelink.operators.runs import RUN_MASK_COLUMN
from sitelink.operators.similarity.fingerprints import ROUNDING_TOLERANCE

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Postings:
    """An inverted index over one field: the trigrams of each row, and a posting list of targets per trigram."""

    def __init__(self, trigrams: pa.ListArray, is_target: np.ndarray):
        self.is_null = trigrams.is_null().to_numpy(zero_copy_only=False)
        self._sizes = pc.list_value_length(trigrams).fill_null(0).to_numpy()
        self._starts = np.cumsum(self._sizes) - self._sizes
        encoded = trigrams.flatten().dictionary_encode()
        self._tokens = encoded.indices.to_numpy()
        row_indices = np.repeat(np.arange(len(trigrams), dtype=np.int32), self._sizes)
        target_tokens = self._tokens[is_target[row_indices]]
        self._counts = np.bincount(target_tokens, minlength=len(encoded.dictionary))
        self._holders = np.split(
            row_indices[is_target[row_indices]][np.argsort(target_tokens)],
            np.cumsum(self._counts),
        )
        self._lacking = np.flatnonzero(self.is_null & is_target)
        self._marks = np.zeros(len(encoded.dictionary), bool)

    def prefix(self, row: int, threshold: float) -> np.ndarray:
        """Return the row's rarest trigrams. Every similar text contains at least one of them."""
        tokens = self._tokens_of(row)
        return tokens[np.argsort(self._counts[tokens])][
            : int(len(tokens) * (1 - threshold + ROUNDING_TOLERANCE)) + 1
        ]

    def company(self, prefix: np.ndarray) -> int:
        return self._counts[prefix].sum() + len(self._lacking) * len(prefix)

    def candidates(self, row: int, prefix: np.ndarray, threshold: float) -> np.ndarray:
        """Return targets that can reach the required overlap, plus null ones to be scored on the other field alone."""
        if not len(prefix):
            return self._lacking
        targets, overlap = np.unique(
            np.concatenate([self._holders[token] for token in prefix]),
            return_counts=True,
        )
        min_overlap = (threshold / (1 + threshold) - ROUNDING_TOLERANCE) * (
            self._sizes[row] + self._sizes[targets]
        )
        return np.concatenate(
            [
                targets[overlap + (self._sizes[row] - len(prefix)) >= min_overlap],
                self._lacking,
            ]
        )

    def scores(self, row: int, targets: np.ndarray) -> np.ndarray:
        """Return the row's exact Jaccard similarity to each target, or NaN where the target's field is null."""
        sizes = self._sizes[targets]
        segment_ids = np.repeat(np.arange(len(targets)), sizes)
        token_offsets = (self._starts[targets] - np.cumsum(sizes) + sizes)[
            segment_ids
        ] + np.arange(len(segment_ids))
        self._marks[self._tokens_of(row)] = True
        overlap = np.bincount(
            segment_ids[self._marks[self._tokens[token_offsets]]],
            minlength=len(targets),
        )
        self._marks[self._tokens_of(row)] = False
        return np.where(
            self.is_null[targets],
            np.nan,
            overlap / np.maximum(self._sizes[row] + sizes - overlap, 1),
        )

    def _tokens_of(self, row: int) -> np.ndarray:
        return self._tokens[self._starts[row] : self._starts[row] + self._sizes[row]]


def find_similar_rows(
    table: pa.Table, fields: Sequence[str], thresholds: Sequence[float], best_only: bool
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row indices of each probe and its matching targets, at the first threshold that gives a match.

    If the table has a run mask, each of a probe's runs is resolved separately against the targets in that run.
    """
    is_probe = table["_is_probe"].to_numpy()
    indexes = [Postings(table[field].combine_chunks(), ~is_probe) for field in fields]
    ranks = (
        pc.rank(table["_order"], tiebreaker="dense").to_numpy()
        if "_order" in table.column_names
        else None
    )
    run_masks = (
        table[RUN_MASK_COLUMN].to_numpy()
        if RUN_MASK_COLUMN in table.column_names
        else np.ones(len(table), np.int8)
    )
    for probe in np.flatnonzero(is_probe):
        pending_runs = int(run_masks[probe])
        usable_indexes = [index for index in indexes if not index.is_null[probe]]
        for threshold in thresholds if usable_indexes else ():
            lookups = [
                (index, index.prefix(probe, threshold)) for index in usable_indexes
            ]
            index, prefix = min(
                lookups, key=lambda lookup: lookup[0].company(lookup[1])
            )
            targets = index.candidates(probe, prefix, threshold)
            if ranks is not None:
                targets = targets[ranks[targets] > ranks[probe]]
            if not len(targets):
                continue
            min_scores = np.fmin.reduce(
                [index.scores(probe, targets) for index in usable_indexes]
            )
            is_match = min_scores >= threshold
            is_selected = np.zeros(len(targets), bool)
            for run in range(pending_runs.bit_length() if is_match.any() else 0):
                is_run_match = is_match & (
                    run_masks[targets] & (pending_runs & 1 << run) != 0
                )
                if is_run_match.any():
                    is_selected |= (
                        is_run_match & (min_scores == min_scores[is_run_match].max())
                        if best_only
                        else is_run_match
                    )
                    pending_runs ^= 1 << run
            if is_selected.any():
                yield probe, targets[is_selected]
            if not pending_runs:
                break
