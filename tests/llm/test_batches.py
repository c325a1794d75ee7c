"""Processing a large batch in slices must not change the results."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sitelink.llm.batches import (
    iter_slices_by_bytes,
    split_words,
    get_bytes_and_offsets,
)
from sitelink.llm.byte_network import WINDOW_BYTES, ByteNetwork
from sitelink.llm.language import LanguageModel
from sitelink.llm.shingles import iter_shingle_sets
from tests.llm.support import words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aBé1 \n\x0b\x1c\xa0", max_size=300), min_size=1, max_size=20
)
RANDOM_BYTES = np.random.default_rng(1).integers(
    256, size=(4, WINDOW_BYTES), dtype=np.uint8
)
MODEL = LanguageModel(
    ["aa", "bb"],
    ByteNetwork.train(RANDOM_BYTES, np.arange(4) % 2, filters_per_width=2, steps=1),
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 50))
def test_slice_results_match_standalone_batch(texts, max_bytes):
    slices = list(iter_slices_by_bytes(pa.array(texts, pa.string()), max_bytes))
    assert [text for batch_slice in slices for text in batch_slice.to_pylist()] == texts
    for batch_slice in slices:
        values = batch_slice.to_pylist()
        copy = pa.array(values, pa.string())
        data, offsets = get_bytes_and_offsets(batch_slice)
        assert [part.tobytes().decode() for part in np.split(data, offsets[1:-1])] == [
            text or "" for text in values
        ]
        vocab, word_ids, offsets = split_words(batch_slice)
        assert [
            [vocab[i].decode() for i in part]
            for part in np.split(word_ids, offsets[1:-1])
        ] == [*map(words, values)]
        assert all(
            map(
                np.array_equal,
                iter_shingle_sets(batch_slice, 3),
                iter_shingle_sets(copy, 3),
            )
        )
        assert MODEL.predict(batch_slice) == MODEL.predict(copy)
