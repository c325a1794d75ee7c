import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sitelink.llm import toxicity
from sitelink.llm.block_max import BlockMaxIndex
from sitelink.llm.toxicity import (
    fit_isotonic_regression,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    apply_random_edits,
    get_executed_plan,
    generate_text,
    create_texts_df,
)

# Synthetic placeholders for insults.
INSULTS = ["grobnik", "flarg", "snërd", "plonk", "zurp"]
LABELS_SCHEMA = "doc_id long, toxic int"
TRAIN_SIZE = 600


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    toxic_labels = [int(rng.random() < 0.15) for _ in range(900)]
    texts = [
        " ".join(
            [
                generate_text(rng, 80),
                *rng.choices(INSULTS, k=is_toxic * rng.randint(1, 4)),
            ]
        )
        for is_toxic in toxic_labels
    ]
    toxic_text = f"{generate_text(rng, 200)} bystander flarg"
    texts[:40], toxic_labels[:40] = [
        apply_random_edits(rng, toxic_text, 1) for _ in range(40)
    ], [1] * 40
    return texts, toxic_labels


@pytest.fixture(scope="module")
def labels(spark, corpus):
    return spark.createDataFrame(
        [
            *enumerate(corpus[1][:TRAIN_SIZE]),
            (0, 1),
            (None, 1),
            (700, None),
            (5_000, 1),
        ],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark, corpus, labels):
    return train_toxicity_model(create_texts_df(spark, corpus[0]), labels)


def compute_confidence(has_term, toxic_labels):
    observed = np.bincount(2 * has_term + toxic_labels, minlength=4).reshape(2, 2)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    g_statistic = (
        2
        * (
            observed[observed > 0]
            * np.log(observed[observed > 0] / expected[observed > 0])
        ).sum()
    )
    return min(1, g_statistic / 15.13) * (
        has_term[toxic_labels == 1].mean() >= 5 * has_term[toxic_labels == 0].mean()
    )


def test_classifies_held_out_texts_with_nearest_neighbors_as_evidence(
    spark, corpus, model
):
    texts, toxic_labels = corpus
    # With about a thousand non-toxic words, one may be significant at p = 0.0001 by chance.
    assert sorted(model.terms[:5]) == sorted(INSULTS) and len(model.terms) <= 6
    word_counts = [Counter(text.split()) for text in texts]
    term_counts = np.array(
        [
            [counts[term] for term in model.terms + model.rare_terms]
            for counts in word_counts
        ]
    )
    full_vectors = np.where(term_counts, 1 + np.log(term_counts.clip(1)), 0) * (
        np.log(901 / (1 + (term_counts > 0).sum(axis=0))) + 1
    )
    full_vectors *= [
        compute_confidence(has_term, model.example_labels)
        for has_term in (term_counts[model.example_ids] > 0).T
    ]
    primary_vectors = full_vectors[:, : len(model.terms)]
    primary_vectors, full_vectors = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-9)
        for matrix in (primary_vectors, full_vectors)
    )
    scored_df = score_toxicity(create_texts_df(spark, texts), model)
    assert "Exchange" not in get_executed_plan(scored_df)
    held_out = scored_df.collect()[TRAIN_SIZE:]
    assert (
        np.mean([(row.score >= 0.7) == toxic_labels[row.doc_id] for row in held_out])
        >= 0.99
    )
    for row in held_out:
        vectors = primary_vectors if primary_vectors[row.doc_id].any() else full_vectors
        cosines = np.sort(vectors[model.example_ids] @ vectors[row.doc_id])[::-1][:15]
        assert [example.cosine for example in row.evidence] == pytest.approx(
            cosines[cosines > 0].tolist()
        )
        assert all(
            example.cosine
            == pytest.approx(vectors[example.doc_id] @ vectors[row.doc_id])
            for example in row.evidence
        )


def test_scores_edge_case_rows(spark, model):
    docs_df = create_texts_df(
        spark,
        [
            None,
            "",
            "?!",
            "bystander",
            generate_text(random.Random(2), 100_000) + " (SNËRD!)",
        ],
    )
    docs_df = docs_df.union(docs_df).withColumns(
        {"score": lit("clash"), "evidence": lit(0), "doc_id": lit(None)}
    )
    assert [
        round(row.score) for row in score_toxicity(docs_df, model).collect()
    ] == 2 * [0, 0, 0, 0, 1]
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(("given", "score"), [([], 0.0), ([(0, 1)], 1.0)])
def test_score_falls_back_to_base_rate_without_discriminative_terms(
    spark, given, score
):
    docs_df = create_texts_df(spark, ["one", "two", None])
    model = train_toxicity_model(docs_df, spark.createDataFrame(given, LABELS_SCHEMA))
    assert (
        score_toxicity(docs_df, model).select("score", "evidence").collect()
        == [(score, [])] * 3
    )


def test_single_toxic_example_matches_itself_and_other_texts_get_base_rate(spark):
    docs_df = create_texts_df(spark, ["one", "two", None])
    model = train_toxicity_model(
        docs_df, spark.createDataFrame([(0, 1), (1, 0)], LABELS_SCHEMA)
    )
    actual = score_toxicity(docs_df, model).select("score", "evidence").collect()
    assert actual == [(1.0, [(0, 1, 1.0)]), (0.5, []), (0.5, [])]


def test_detects_rare_toxic_term(spark, corpus):
    rng = random.Random(4)
    # "vorkle" is a synthetic insult.
    rare_texts = [f"{generate_text(rng, 20)} vorkle" for _ in range(3)]
    texts = rare_texts + corpus[0][:TRAIN_SIZE]
    toxic_labels = [1] * 3 + corpus[1][:TRAIN_SIZE]
    model = train_toxicity_model(
        create_texts_df(spark, texts),
        spark.createDataFrame(list(enumerate(toxic_labels)), LABELS_SCHEMA),
    )
    assert "vorkle" not in model.terms
    for row in score_toxicity(
        create_texts_df(spark, [*rare_texts, *rare_texts, "you vorkle"]), model
    ).collect():
        assert row.score >= 0.7 and row.evidence[0].doc_id < 3
    non_toxic_df = score_toxicity(
        create_texts_df(spark, [generate_text(rng, 80) for _ in range(300)]), model
    )
    assert non_toxic_df.filter("score >= 0.7").count() <= 3


def test_model_respects_size_limits(spark, monkeypatch, corpus, labels):
    monkeypatch.setattr(toxicity, "MAX_POSTINGS", 20)
    model = train_toxicity_model(
        create_texts_df(spark, corpus[0]), labels, max_examples=400, max_terms=3
    )
    assert len(model.terms) == 3
    assert (
        0
        < sum(
            term in corpus[0][doc_id]
            for doc_id in model.example_ids
            for term in model.terms
        )
        <= 20
    )


@pytest.mark.parametrize("levels", [2, 1_000])
def test_block_max_search_matches_brute_force(levels):
    rng = np.random.default_rng(3)
    matrix = (
        rng.integers(1, levels + 1, (2_000, 30)) * (rng.random((2_000, 30)) < 0.1) / 1.0
    )
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0])
    for query in matrix[:100]:
        scores = matrix @ query
        expected = np.argsort(-scores, kind="stable")[
            : min(10, np.count_nonzero(scores))
        ]
        assert (
            index.nearest(np.flatnonzero(query), query[query > 0], 10)[0].tolist()
            == expected.tolist()
        )


def test_isotonic_regression_pools_adjacent_violators():
    votes, probabilities = fit_isotonic_regression(
        np.array([0, 0, 0.4, 0.6, 0.9]), np.array([0, 0, 1, 0, 1])
    )
    assert (votes.tolist(), probabilities.tolist()) == ([0, 0.5, 0.9], [0, 0.5, 1])
