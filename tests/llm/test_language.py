import random
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sitelink.llm.byte_network import WINDOW_BYTES, ByteNetwork
from sitelink.llm.language import identify_language, train_language_model
from tests.llm.support import (
    SYLLABLES,
    get_executed_plan,
    generate_text,
    create_texts_df,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 60, lang), lang)
        for lang, count in (("aa", 200), ("bb", 20), ("cc", 5))
        for _ in range(count)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("123", "digits"),
        ("unlabelled", None),
        rows[0],
    ]
    return spark.createDataFrame(rows + edge_cases, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_windows=600, steps=150)


def test_identifies_language_of_held_out_texts(spark, model):
    rng = random.Random(2)
    langs = [*SYLLABLES] * 50
    result_df = identify_language(
        create_texts_df(
            spark, [generate_text(rng, rng.randint(4, 80), lang) for lang in langs]
        ),
        model,
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert (
        np.mean(
            [
                row.lang_pred == langs[row.doc_id] and 0.5 < row.score <= 1
                for row in result_df.collect()
            ]
        )
        > 0.98
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    rng = random.Random(3)
    mixed_language_text = (
        generate_text(rng, 20_000, "aa") + " " + generate_text(rng, 60_000, "bb")
    )
    docs = create_texts_df(spark, [None, "", "12 ?! 😀", mixed_language_text])
    docs = docs.union(docs).withColumns(
        {"score": lit("clash"), "lang_pred": lit(0), "doc_id": lit(None)}
    )
    actual = [
        (row.lang_pred, row.score) for row in identify_language(docs, model).collect()
    ]
    assert actual == 2 * [
        ("und", 0.0),
        ("und", 0.0),
        ("und", 0.0),
        ("bb", pytest.approx(0.8, abs=0.05)),
    ]


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = train_language_model(
        labelled.repartition(3), max_windows=600, steps=150
    )
    assert np.array_equal(retrained.network.filters, model.network.filters)


def test_model_trained_without_labels_predicts_undetermined(labelled):
    model = train_language_model(labelled.limit(0))
    assert identify_language(labelled, model).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0.0)]
    assert identify_language(labelled.limit(0), model).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    windows = rng.integers(256, size=(6, WINDOW_BYTES), dtype=np.uint8)
    classes = np.arange(6) % 3
    weights = [
        weight.astype(np.float64)
        for weight in astuple(ByteNetwork.train(windows, classes, 3, steps=1))
    ]

    def compute_loss(params):
        return -np.log(
            ByteNetwork(*params).probabilities(windows)[np.arange(6), classes]
        ).mean()

    for i, gradient in enumerate(ByteNetwork(*weights).gradients(windows, classes)):
        delta = 1e-7 * rng.standard_normal(gradient.shape)
        perturbed = [
            weight + delta if j == i else weight for j, weight in enumerate(weights)
        ]
        assert compute_loss(perturbed) - compute_loss(weights) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
