import random
from bisect import bisect_left
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, lit

from sitelink.llm.expressions import let, lower_bound, prefix_scan
from sitelink.llm.fingerprints import (
    fingerprint_similarity,
    order_minhash,
    to_hex,
    with_fingerprint,
)
from tests.llm.support import (
    assert_no_python_udfs,
    apply_random_edits,
    get_executed_plan,
    generate_text,
    create_texts_df,
)


def collision_probability(left, right, k):
    """Return the probability that both texts have the same two lowest-hash (k-mer, occurrence) pairs, in the same order."""

    def get_kmer_positions(symbols):
        occurrences, positions = Counter(), {}
        for start in range(len(symbols) - k + 1):
            kmer = tuple(symbols[start : start + k])
            positions[kmer, occurrences[kmer]] = start
            occurrences[kmer] += 1
        return positions

    left_pos = get_kmer_positions(left)
    right_pos = get_kmer_positions(right)
    pairs = combinations(left_pos.keys() & right_pos.keys(), 2)
    n_concordant = sum(
        (left_pos[a] < left_pos[b]) == (right_pos[a] < right_pos[b]) for a, b in pairs
    )
    union_size = len(left_pos.keys() | right_pos.keys())
    return n_concordant / (union_size * (union_size - 1) / 2)


def test_similarity_approximates_exact_collision_probability(spark):
    rng = random.Random(1)
    text = generate_text(rng, 400)
    base = text.split()
    pairs = [
        (base, apply_random_edits(rng, text, 5).split()),
        (base, apply_random_edits(rng, text, 40).split()),
        (base, base[200:] + base[:200]),
        (base, base + base),
        (base, generate_text(rng, 400).split()),
        (list("a" * 200 + "b" * 200), list("b" * 200 + "a" * 200)),
    ]
    left, right = (
        order_minhash(col(name), k=3, hashes=64, rotations=16)
        for name in ("one", "other")
    )
    df = spark.createDataFrame(pairs, "one array<string>, other array<string>")
    actual = df.select(fingerprint_similarity(left, right)).collect()
    assert [row[0] for row in actual] == pytest.approx(
        [collision_probability(*pair, k=3) for pair in pairs], abs=0.06
    )


def test_fingerprints_edge_case_rows(spark):
    long_text = generate_text(random.Random(2), 100_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "one",
        "two",
        "one two",
        "two one",
        long_text,
        long_text[:300_000],
        "la " * 100_000,
    ]
    docs = create_texts_df(spark, texts).withColumns(
        {"fingerprint": lit("clash"), "doc_id": lit(None)}
    )
    fingerprinted_df = with_fingerprint(docs)
    assert_no_python_udfs(fingerprinted_df)
    assert "Exchange" not in get_executed_plan(fingerprinted_df)
    fingerprints = [
        row[0] for row in fingerprinted_df.select(to_hex("fingerprint")).collect()
    ]
    assert {len(fingerprint) for fingerprint in fingerprints} == {512}
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[3] == fingerprints[4]
    )
    assert len(set(fingerprints)) == 8
    assert with_fingerprint(create_texts_df(spark, [])).collect() == []


def test_lower_bound_and_prefix_scan_match_stdlib(spark):
    cases = [
        ([2 * (i // 2) for i in range(size)], probe)
        for size in range(10)
        for probe in range(-1, 11)
    ]
    result_df = spark.createDataFrame(cases, "items array<int>, probe int").select(
        let(col("items"), lambda items: lower_bound(items, col("probe"))),
        prefix_scan(col("items"), lambda a, b: a + b),
    )
    assert result_df.collect() == [
        (bisect_left(items, probe), list(accumulate(items))) for items, probe in cases
    ]
