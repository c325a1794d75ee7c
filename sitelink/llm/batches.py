"""Array helpers for processing an Arrow batch within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_balanced_ranges(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split items into index ranges of similar total size. A range may exceed the target by less than one item."""
    n_ranges = max(1, -(-int(offsets[-1]) // target_size))
    split_points = np.searchsorted(
        offsets,
        (np.arange(1, n_ranges) * offsets[-1] // n_ranges).astype(offsets.dtype),
    )
    return pairwise(sorted({0, *split_points.tolist(), len(offsets) - 1}))


def iter_slices_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of roughly ``target_bytes`` bytes, releasing unused Arrow memory after the last one."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, stop in iter_balanced_ranges(lengths_to_offsets(lengths), target_bytes):
        yield texts[start:stop]
    release_freed_memory()


def release_freed_memory() -> None:
    """Release unused Arrow pool memory. Spark reuses Python workers, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Tokenize on ASCII whitespace and return the vocabulary, each word's vocabulary index, and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    return (
        encoded.dictionary.cast(pa.large_binary()).to_pylist(),
        encoded.indices.to_numpy(),
        offsets,
    )


def merge_components(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge connected components in place. On entry and exit, each label is the lowest index in its component."""
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != (roots := labels[labels])).any():
            labels[:] = roots
