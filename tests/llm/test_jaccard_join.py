import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sitelink.llm import frames
from sitelink.llm.divide_skip import InvertedIndex, merge_skip
from sitelink.llm.jaccard_join import JaccardJoin
from sitelink.llm.shingles import JaccardThreshold
from tests.llm.support import (
    components,
    apply_random_edits,
    generate_text,
    create_texts_df,
    words,
)


def shingles(text, width):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_jaccard_pairs(sets, threshold):
    pairs = (
        (a, b, len(sets[a] & sets[b])) for b, a in combinations(range(len(sets)), 2)
    )
    scores = {
        (a, b): Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    corpus = [
        None,
        "",
        " \t",
        " \t",
        "One",
        "one",
        "one two",
        "ONE  two\n",
        "É",
        "é",
        "la " * 5_000,
        "la la la la la",
    ]
    for size in (12, 30, 62, 66, 127, 300, 4_000):
        base = generate_text(rng, size)
        corpus += [
            base,
            base,
            *(
                apply_random_edits(rng, base, rng.randint(1, 1 + size // 30))
                for _ in range(5)
            ),
        ]
        corpus += [
            " ".join(base.split()[: size * percent // 100])
            for percent in (78, 81, 89, 91)
        ]
    revision = generate_text(rng, 200)
    corpus += [revision := apply_random_edits(rng, revision, 2) for _ in range(25)]
    template = generate_text(rng, 150)
    boilerplate = generate_text(rng, 80)
    corpus += [apply_random_edits(rng, template, rng.randint(1, 4)) for _ in range(120)]
    corpus += [
        f"{generate_text(rng, rng.randint(2, 40))} {boilerplate}" for _ in range(80)
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("width", "threshold", "block", "broadcast_rows"),
    [(3, 0.9, 512, 10**6), (5, 0.8, 16, -1)],
)
def test_components_match_brute_force(
    spark, monkeypatch, texts, width, threshold, block, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    sets = [shingles(text, width) for text in texts]
    component_ids = components(
        range(len(texts)), brute_force_jaccard_pairs(sets, threshold)
    )
    result_df = JaccardJoin(width, threshold, block_documents=block).components(
        create_texts_df(spark, texts)
    )
    assert sorted(result_df.collect()) == [
        (i, len(sets[i]), component_ids[i]) for i in range(len(texts))
    ]


def test_pairs_match_brute_force(spark, texts):
    sets = [shingles(text, 3) for text in texts]
    expected = {
        (a, b): score
        for (a, b), score in brute_force_jaccard_pairs(sets, 0.9).items()
        if sets.index(sets[b]) == b and sets.index(sets[a]) in (a, b)
    }
    actual = (
        JaccardJoin(3, 0.9, block_documents=32)
        .pairs(create_texts_df(spark, texts))
        .collect()
    )
    assert sorted(actual) == sorted((*pair, score) for pair, score in expected.items())


def test_deduplicate_keeps_one_row_per_component(spark):
    text = generate_text(random.Random(2), 100)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (7, None),
        (8, None),
        (9, "other"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns(
        {name: lit("clash") for name in ("row", "component_id", "anchor", "n_shingles")}
    )
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, None, 7, 8, 9]
    )


def test_deduplicate_handles_empty_input(spark):
    assert JaccardJoin().deduplicate(create_texts_df(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
def test_sets_at_threshold_share_required_signatures(threshold):
    rng = np.random.default_rng(3)
    jaccard = JaccardThreshold.at_least(threshold)
    for union_size in range(1, 700):
        tokens = rng.integers(2**64, size=union_size, dtype=np.uint64)
        diff_size = union_size + (
            -union_size * jaccard.numerator // jaccard.denominator
        )
        n_left_only = rng.choice([0, diff_size // 2, diff_size])
        left, right = np.sort(
            tokens[: union_size - (diff_size - n_left_only)]
        ), np.sort(tokens[n_left_only:])
        signature_pairs = [
            (a, b) for a in jaccard.signatures(left) for b in jaccard.signatures(right)
        ]
        assert any(
            len(np.intersect1d(a[1], b[1])) >= max(a[0], b[0])
            for a, b in signature_pairs
        )


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 15)).map(sorted), max_size=8), st.integers(1, 6))
def test_merge_skip_matches_naive_count(posting_lists, threshold):
    counts = Counter(item for postings in posting_lists for item in postings)
    assert list(merge_skip(posting_lists, threshold)) == sorted(
        pair for pair in counts.items() if pair[1] >= threshold
    )


def test_divide_skip_matches_brute_force_intersection():
    rng = np.random.default_rng(4)
    sets = [
        np.flatnonzero(rng.random(600) < rng.random()).astype(np.uint64)
        for _ in range(60)
    ]
    index = InvertedIndex(sets)
    for query in sets:
        overlaps = np.array([len(np.intersect1d(query, other)) for other in sets])
        min_overlaps = np.maximum(1, overlaps + rng.integers(-2, 3, 60))
        candidate_mask = rng.random(60) < 0.2
        matches, counts = index.search(query, min_overlaps, candidate_mask)
        assert (
            matches.tolist()
            == np.flatnonzero(candidate_mask & (overlaps >= min_overlaps)).tolist()
        )
        assert counts.tolist() == overlaps[matches].tolist()
