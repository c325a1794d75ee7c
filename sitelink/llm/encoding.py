"""Batch tokenization that produces the same token ids as running the tokenizer on each full text.

Texts are split into segments at boundaries that no token can span. Segments are grouped into
batches of equal byte size regardless of text length, and deduplicated within each batch before
encoding. Texts are left unsplit if the tokenizer has no known safe boundary.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from sitelink.llm.batches import (
    iter_balanced_ranges,
    lengths_to_offsets,
    release_freed_memory,
    iter_slices_by_bytes,
    get_bytes_and_offsets,
)

BATCH_BYTES = 32 * 2**20
CALL_BYTES = 8 * 2**10
# Number of bytes or segments processed per chunk, to keep intermediate arrays small.
_STEP = 2**18

# Segmenting is only safe if the tokenizer is limited to these normalizers, followed by one of these pre-tokenizers.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_KEEPING_SPACE = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_SPLIT_DROPPING_SPACE = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

# Possible second-to-last UTF-8 bytes of a non-ASCII whitespace character.
_WIDE_SPACE_BYTES = np.array([0x80, 0x81, 0x9A, 0xC2], np.uint8)
_SPACE = ord(" ")
_IDS = pa.list_(pa.uint32())


@dataclass(frozen=True)
class Vocabulary:
    """Contents of a tokenizer file. Serialized with the tasks, so only the driver needs access to the file."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Read a tokenizers ``.json`` or SentencePiece ``.model`` file. ``directory`` defaults to TOKENIZER_DIR."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(path.read_bytes(), path.suffix == ".model")

    def encoder(self, batch_bytes: int = BATCH_BYTES) -> Encoder:
        backend_cls = (
            _SentencePieceBackend if self.is_sentencepiece else _TokenizersBackend
        )
        return Encoder(backend_cls(self.content), batch_bytes)


class _SegmentChunk(NamedTuple):
    """A chunk of consecutive segments from one batch."""

    # Token ids of the batch's distinct segments, and the dictionary index of each segment in this chunk.
    distinct: pa.ListArray
    numbers: pa.Array
    # Per-text token counts within this chunk, and the total number of texts completed by the end of it.
    counts: np.ndarray
    finished: int


@dataclass(frozen=True)
class Encoder:
    """Batch text encoder that applies no special tokens, truncation or padding."""

    library: _TokenizersBackend | _SentencePieceBackend
    batch_bytes: int

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return sum(
            (chunk.counts for chunk in self._runs(texts)),
            np.zeros(len(texts), np.int64),
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield concatenated token ids and per-text token counts for successive groups of texts."""
        pending = []
        counts = np.zeros(len(texts), np.int64)
        n_emitted = 0
        for chunk in self._runs(texts):
            pending.append(chunk.distinct.take(chunk.numbers).flatten().to_numpy())
            counts += chunk.counts
            if chunk.finished > n_emitted:
                ids, remainder = np.split(
                    np.concatenate(pending), [counts[n_emitted : chunk.finished].sum()]
                )
                yield ids, counts[n_emitted : chunk.finished]
                pending, n_emitted = [remainder], chunk.finished
        if n_emitted < len(texts):
            yield np.empty(0, np.uint32), counts[n_emitted:]
        release_freed_memory()

    def _runs(self, texts: pa.Array) -> Iterator[_SegmentChunk]:
        data, text_offsets = self.library.prepare(*get_bytes_and_offsets(texts))
        boundaries = np.concatenate(
            [
                self._cuts(data, text_offsets, start)
                for start in range(0, len(data) + 1, _STEP)
            ]
        )
        segments = pa.Array.from_buffers(
            pa.binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        first_segments = np.searchsorted(boundaries, text_offsets.astype(np.int32))
        for start, stop in iter_balanced_ranges(boundaries, self.batch_bytes):
            batch = segments[start:stop].dictionary_encode()
            token_ids = self.library.encode(batch.dictionary)
            lengths = token_ids.value_lengths()
            for chunk_start in range(0, len(batch), _STEP):
                indices = batch.indices[chunk_start : chunk_start + _STEP]
                text_bounds = first_segments - start - chunk_start
                counts = np.diff(
                    lengths_to_offsets(lengths.take(indices).to_numpy()).take(
                        text_bounds, mode="clip"
                    )
                )
                yield _SegmentChunk(
                    token_ids,
                    indices,
                    counts,
                    np.count_nonzero(text_bounds[1:] <= len(indices)),
                )

    def _cuts(
        self, data: np.ndarray, text_offsets: np.ndarray, start: int
    ) -> np.ndarray:
        """Return the segment boundaries in one chunk of bytes, using two bytes of context on each side."""
        is_boundary = np.zeros(_STEP, bool)
        scan_start = max(start, 2)
        scan_stop = min(start + _STEP, len(data) - 1)
        if self.library.splits_words and scan_start < scan_stop:
            context = (
                data[scan_start + shift : scan_stop + shift] for shift in range(-2, 2)
            )
            is_boundary[scan_start - start : scan_stop - start] = self.library.may_cut(
                *context
            )
        is_boundary[
            text_offsets[slice(*np.searchsorted(text_offsets, [start, start + _STEP]))]
            - start
        ] = True
        return (start + np.flatnonzero(is_boundary)).astype(np.int32)


class _TokenizersBackend:
    def __init__(self, content: bytes):
        # A Spark task gets one core, but the library would otherwise start a thread for every core on the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        # Segments are already deduplicated, so the word cache would cost time and memory without any hits.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
        self.splits_words = (
            pre_tokenizers in (_SPLIT_KEEPING_SPACE, _SPLIT_DROPPING_SPACE)
            and all(
                step in _LOCAL_NORMALIZERS
                for step in _get_pipeline_steps(config["normalizer"], "normalizers")
            )
            and not any(map(_may_cross_segment_boundary, config["added_tokens"]))
        )
        self._dropped = (
            " \t\n\v\f\r"
            if self.splits_words and pre_tokenizers == _SPLIT_DROPPING_SPACE
            else ""
        )
        self._word_ends = _word_ends(config) if self._dropped else None

    def prepare(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return data, offsets

    def may_cut(
        self,
        lookbehind: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
        lookahead: np.ndarray,
    ) -> np.ndarray:
        """Mark safe boundaries: non-whitespace followed by whitespace, or a letter followed by a comma or period."""
        after_space = _is_whitespace(before) | (
            (before >= 0x80) & np.isin(lookbehind, _WIDE_SPACE_BYTES, kind="sort")
        )
        after_letter = (before | 0x20) - ord("a") < 26
        return (_is_whitespace(after) & ~after_space) | (
            after_letter & ((after == ord(",")) | (after == ord(".")))
        )

    def encode(self, segments: pa.Array) -> pa.ListArray:
        batches = (
            [text.lstrip(self._dropped) for text in texts]
            for texts in _iter_text_batches(segments)
        )
        return pa.concat_arrays([self._encode_call(texts) for texts in batches])

    def _encode_call(self, texts: list[str]) -> pa.ListArray:
        """Encode one batch, joining alphabetic words for speed when end-of-word tokens can separate them again."""
        if self._word_ends is not None:
            is_word = np.fromiter(map(str.isalpha, texts), bool, len(texts))
            joined_ids, *non_word_ids = self._ids(
                [" ".join(compress(texts, is_word)), *compress(texts, ~is_word)]
            )
            joined_ids = np.array(joined_ids, np.uint32)
            offsets = np.flatnonzero(np.append(True, self._word_ends[joined_ids]))
            if len(offsets) - 1 == is_word.sum():
                word_ids = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), joined_ids
                )
                inverse_order = np.argsort(np.argsort(~is_word, kind="stable"))
                return pa.concat_arrays([word_ids, pa.array(non_word_ids, _IDS)]).take(
                    inverse_order
                )
        return pa.array(self._ids(texts), _IDS)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _SentencePieceBackend:
    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        adds_prefix_space = self._model.normalize("a") == "▁a"
        self.splits_words = adds_prefix_space and not any(
            "▁" in piece.lstrip("▁") for piece in pieces
        )

    def prepare(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """When segmenting, prepend a space to each non-empty text so every segment starts with one."""
        needs_prefix = (np.diff(offsets) > 0) & self.splits_words
        return np.insert(
            data, offsets[:-1][needs_prefix], _SPACE
        ), offsets + lengths_to_offsets(needs_prefix)

    def may_cut(
        self,
        lookbehind: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
        lookahead: np.ndarray,
    ) -> np.ndarray:
        """Mark safe boundaries: just before a space that lies between visible ASCII characters."""
        return (
            (before > _SPACE)
            & (before < 0x7F)
            & (after == _SPACE)
            & (lookahead > _SPACE)
            & (lookahead < 0x7F)
        )

    def encode(self, segments: pa.Array) -> pa.ListArray:
        # Strip the leading space because the model adds it back.
        batches = (
            [text[1:] for text in texts] if self.splits_words else texts
            for texts in _iter_text_batches(segments)
        )
        return pa.concat_arrays(
            [
                pa.array(self._model.encode(texts, num_threads=1), _IDS)
                for texts in batches
            ]
        )


def _iter_text_batches(segments: pa.Array) -> Iterator[list[str]]:
    for batch in iter_slices_by_bytes(segments, CALL_BYTES):
        yield [
            raw.decode(errors="replace") for raw in batch.to_numpy(zero_copy_only=False)
        ]


def _word_ends(config: dict) -> np.ndarray | None:
    """Return a mask of end-of-word token ids, or None if the model has no such suffix or an added token is alphabetic."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    if not model.get("end_of_word_suffix") or any(
        token["content"].isalpha() for token in added_tokens
    ):
        return None
    is_word_end = np.zeros(
        1 + max(*model["vocab"].values(), *(token["id"] for token in added_tokens)),
        bool,
    )
    is_word_end[
        [
            token_id
            for token, token_id in model["vocab"].items()
            if token.endswith(model["end_of_word_suffix"])
        ]
    ] = True
    return is_word_end


def _get_pipeline_steps(stage: dict | None, sequence_key: str) -> list[dict]:
    steps = stage.get(sequence_key, [stage]) if stage else []
    return [
        {key: value for key, value in step.items() if key != "trim_offsets"}
        for step in steps
    ]


def _may_cross_segment_boundary(added_token: dict) -> bool:
    depends_on_context = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return depends_on_context or any(
        character.isspace() or character in ",." for character in added_token["content"]
    )


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == _SPACE) | (data - ord("\t") < 5)
