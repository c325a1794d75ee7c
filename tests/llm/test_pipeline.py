"""The documents and the address in them are made up for the test."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from sitelink.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, TOKENIZER_FILE
from sitelink.llm.tables import read_table
from sitelink.sources.scratch import materialize
from tests.llm.support import DOCUMENTS_SCHEMA, apply_random_edits, generate_text
from tests.llm.test_tokens_and_packing import load_reference_encoder


def assert_sequences_match_docs(sequences, docs):
    encode = load_reference_encoder(TOKENIZER_FILE)
    expected = Counter()
    actual = Counter()
    for doc in docs:
        ids = [*encode(doc.text), END_OF_DOCUMENT_ID]
        for start in range(0, len(ids), SEQUENCE_TOKENS):
            expected[doc.doc_id, tuple(ids[start : start + SEQUENCE_TOKENS])] += 1
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= SEQUENCE_TOKENS
        actual.update(
            zip(
                sequence.doc_ids,
                (
                    tuple(piece.tolist())
                    for piece in np.split(ids, sequence.offsets[1:])
                ),
            )
        )
    assert actual == expected


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    langs = ["aa", "bb"] * 30
    texts = [generate_text(rng, 150, lang) for lang in langs]
    texts[2], texts[4], texts[6] = (
        texts[0],
        apply_random_edits(rng, texts[0], 1),
        texts[6] + " write to someone@example.org",
    )
    texts[7], texts[8], texts[9], texts[10] = (
        None,
        "",
        "12345",
        generate_text(rng, 6_000),
    )
    langs[11] = None
    sources = [None if doc_id > 55 else f"s{doc_id % 2}" for doc_id in range(60)]
    rows = [
        (doc_id, *row, len(row[0] or ""))
        for doc_id, row in enumerate(zip(texts, langs, sources))
    ]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([*rows, rows[1]], DOCUMENTS_SCHEMA).write.parquet(
        str(path / "documents.parquet")
    )
    return str(path)


def test_stage_outputs_and_end_to_end_run(spark, folder):
    docs = read_table(spark, folder, "documents")
    outputs = {}
    conflicting_columns = {
        name: lit("clash")
        for name in ("score", "row", "key", "spans", "length", "offset")
    }
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(spark, docs.withColumns(conflicting_columns), folder), name
        )
        outputs[name] = docs.collect()
        assert (
            name == "packing"
            or docs.dtypes == read_table(spark, folder, "documents").dtypes
        )
    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in outputs.items()
        if name != "packing"
    }

    assert set(id_counts["language_id"]) == set(range(60)) - {7, 8, 9}
    assert [row.lang for row in outputs["language_id"] if row.doc_id == 11] == ["bb"]
    assert (
        id_counts["near_duplicates"]
        == id_counts["pii"]
        == Counter(set(id_counts["language_id"]) - {2, 4})
    )
    redacted = set(outputs["pii"]) - set(outputs["near_duplicates"])
    assert [
        (row.doc_id, row.text[-10:], row.n_chars - len(row.text)) for row in redacted
    ] == [(6, "to [EMAIL]", 0)]
    assert set(outputs["source_mix"]) <= set(outputs["pii"])
    assert [id_counts["source_mix"][doc_id] for doc_id in range(56, 60)] == [3] * 4
    assert_sequences_match_docs(outputs["packing"], outputs["source_mix"])
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        outputs["packing"]
    )


def test_packing_stage_emits_tokens_for_every_row(spark):
    rows = [
        (0, "twice"),
        (0, "twice"),
        (1, None),
        (2, generate_text(random.Random(2), 6_000)),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert_sequences_match_docs(
        corpus_pipeline.pack_into_sequences(spark, docs, "").collect(), docs.collect()
    )


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_stages_handle_empty_input_and_all_null_row(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    counts = [
        len(stage(spark, docs, "").collect()) for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, len(rows), len(rows), 0, len(rows)]
