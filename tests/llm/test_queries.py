"""Test the corpus queries on the sample tables against reference SQL and held-out labels."""

import hashlib
import zlib

import pandas as pd
import pytest

from sitelink.llm import queries, queries_sql
from tests.llm.test_sanitization import REFERENCE_RULES, find_reference_spans
from tests.support.frames import collect_row_counts, run_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


def join_ground_truth(result_df, data_dir, table_name):
    return result_df.toPandas().merge(
        pd.read_parquet(data_dir / f"{table_name}.parquet")
    )


def assign_folds(doc_ids, num_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES_SQL),
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["embeddings", "documents"],
)
def test_query_equals_its_sql(spark, data_dir, query, statement):
    actual = query(spark, str(data_dir))
    expected = run_sql(statement, data_dir)
    assert actual.columns == expected.column_names
    assert collect_row_counts(actual) == collect_row_counts(expected)


def test_pii_counts_and_hashes_match_reference(spark, data_dir):
    for row in join_ground_truth(
        queries.personal_data(spark, str(data_dir)), data_dir, "documents"
    ).to_dict("records"):
        expected_spans = [
            f"{pii_type}:{start}:{end}"
            for pii_type, start, end in find_reference_spans(row["text"])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{pii_type}"]
            == sum(span.startswith(pii_type) for span in expected_spans)
            for pii_type in REFERENCE_RULES
        )
        assert set(expected_spans) <= set(row["spans"].split(","))


def test_predicts_languages_for_held_out_documents(spark, data_dir):
    predictions = join_ground_truth(
        queries.document_languages(spark, str(data_dir)), data_dir, "documents"
    )
    assert predictions.held_out.equals(assign_folds(predictions.doc_id, 4) == 2)
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98


def test_predicts_held_out_toxicity_without_data_leakage(spark, data_dir):
    predictions = join_ground_truth(
        queries.toxicity_scores(spark, str(data_dir)), data_dir, "labels"
    )
    assert predictions.held_out.equals(assign_folds(predictions.doc_id, 3) == 1)
    held_out = predictions[predictions.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.7
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02
    assert not {
        example["doc_id"] for evidence in predictions.evidence for example in evidence
    } & set(held_out.doc_id)
