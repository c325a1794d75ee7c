import json
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sitelink.llm import encoding
from sitelink.llm.encoding import Vocabulary
from sitelink.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from sitelink.llm.token_counts import count_tokens
from tests.llm.support import get_executed_plan, generate_text, create_texts_df
from tests.support.events import recorded

WORD_BPE_FILE = "word_bpe_49k.json"
# Synthetic edge cases for chunk boundaries: whitespace variants, punctuation, diacritics, contractions, special tokens.
FRAGMENTS = [
    *"aZ9 \n\t\r.,'!é中Σİ́  　\u0085\x1c\x00😀▁",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
    "<s>",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "same text",
    "same text",
    "x" * 20_000,
    generate_text(random.Random(1), 30_000, "bb"),
]


def load_reference_encoder(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: model.encode(text or "")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", [WORD_BPE_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunking_preserves_token_ids(monkeypatch, name):
    monkeypatch.setattr(encoding, "_STEP", 3)
    encoder = Vocabulary.read(name).encoder(batch_bytes=16)
    reference_encode = load_reference_encoder(name)
    assert encoder.library.splits_words

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        ids, counts = map(
            np.concatenate, zip(*encoder.encode(pa.array(texts, pa.string())))
        )
        assert ids.tolist() == [
            token for text in texts for token in reference_encode(text)
        ]
        assert counts.tolist() == [len(reference_encode(text)) for text in texts]

    assert_matches_reference()


def test_skips_chunking_for_tokenizer_without_known_boundaries():
    config = json.loads(Vocabulary.read("byte_bpe_50k.json").content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one,two\nthree."
    ((ids, _),) = (
        Vocabulary(json.dumps(config).encode(), False)
        .encoder()
        .encode(pa.array([text]))
    )
    assert (
        ids.tolist()
        == tokenizers.Tokenizer.from_str(json.dumps(config)).encode(text).ids
    )


def test_token_counts_match_reference_on_edge_cases(spark):
    docs = create_texts_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"n_tokens": lit("clash"), "extra": lit(7)}
    )
    counts_df = count_tokens(
        docs.union(docs), Vocabulary.read(WORD_BPE_FILE), batch_bytes=50_000
    )
    reference_encode = load_reference_encoder(WORD_BPE_FILE)
    expected = [
        (i, len((text or "").encode()), len(reference_encode(text)), 7)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert sorted(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "extra").collect()
    ) == sorted(2 * expected)
    assert "Exchange" not in get_executed_plan(counts_df)
    assert count_tokens(docs.limit(0), Vocabulary.read(WORD_BPE_FILE)).collect() == []


@settings(deadline=None, database=None)
@given(
    st.integers(1, 70).flatmap(
        lambda cap: st.tuples(st.just(cap), st.lists(st.integers(1, cap), max_size=80))
    )
)
def test_best_fit_packer_matches_linear_search(case):
    capacity, lengths = case
    packer, free_space = BestFitPacker(capacity), {}
    for length in lengths:
        best_fit_space = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        bin_id, offset = packer.place(length)
        assert free_space.get(bin_id, capacity) == best_fit_space == capacity - offset
        free_space[bin_id] = best_fit_space - length


@pytest.mark.parametrize("length", [None, 0, 9])
def test_packer_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        BestFitPacker(8).place(length)


def test_packed_sequences_preserve_all_documents(spark):
    rng = random.Random(2)
    capacity = 128
    reference_encode = load_reference_encoder(WORD_BPE_FILE)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(900)),
    ]
    rows = [*enumerate(texts), (3, "same text"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "length", lit("clash")
    )
    pieces = split_into_pieces(docs, Vocabulary.read(WORD_BPE_FILE), capacity, end_id=1)
    pieces = pieces.withColumns({"offset": lit("clash"), "row": lit(1)})
    packed_df = pack_pieces(pieces, capacity, pieces_per_shard=700)

    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_encode(text), 1]
        for start in range(0, len(ids), capacity):
            expected[
                doc_id, start // capacity, start, tuple(ids[start : start + capacity])
            ] += 1
    assembled = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        actual[
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length]),
        ] += 1
    assert actual == expected
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / capacity


def test_packing_handles_empty_input(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                create_texts_df(spark, []), Vocabulary.read(WORD_BPE_FILE), 8, 1
            ),
            8,
        ).collect()
        == []
    )


def test_token_ids_are_shuffled_only_once(spark, tmp_path):
    ids_expr = "unhex(array_join(transform(sequence(0, id % 64), n -> md5(concat(id, ':', n))), '')) AS ids"
    pieces = spark.range(3_200).selectExpr(
        "id AS doc_id", "0 AS piece", "4 * (id % 64 + 1) AS length", ids_expr
    )
    n_bytes = 50 * 16 * sum(range(65))
    with recorded(spark, tmp_path / "log") as metrics:
        sequences = assemble_sequences(
            pack_pieces(pieces, 256, pieces_per_shard=700)
        ).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(3_200)
    )
    assert sum(len(row.ids) for row in sequences) == n_bytes
    assert metrics.shuffles_of(n_bytes // 2, "Bytes") == 1


def test_shard_tokens_are_distributed_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    ids_expr = "unhex(array_join(transform(sequence(1, 32), n -> md5(concat(id, ':', n))), '')) AS ids"
    pieces = session.range(10_000, numPartitions=2).selectExpr(
        "id AS doc_id", "0 AS piece", "128L AS length", ids_expr
    )
    n_bytes = 10_000 * 512
    tables_before = session.catalog.listTables()
    with recorded(session, tmp_path / "log") as metrics:
        sequences = assemble_sequences(pack_pieces(pieces, 256)).collect()
    assert sorted(row.doc_ids for row in sequences) == [
        [doc_id, doc_id + 1] for doc_id in range(0, 10_000, 2)
    ]
    assert sum(len(row.ids) for row in sequences) == n_bytes
    assert (
        max(
            task["Task Metrics"]["Shuffle Read Metrics"]["Local Bytes Read"]
            for task in metrics.tasks
        )
        < n_bytes / 4
    )
    assert metrics.shuffles_of(n_bytes // 2, "Bytes") == 1
    assert session.catalog.listTables() == tables_before
