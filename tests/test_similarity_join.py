import random
from collections import Counter
from fractions import Fraction

import pytest

from sitelink.operators.similarity.join import (
    JoinLimits,
    build_blocking_key,
    assign_blocks,
    similarity_join,
    similarity_semi_join,
)
from sitelink.operators.similarity.minhash import minhash_join
from sitelink.sources.scratch import materialize
from sitelink.sources.tables import create_local_df
from tests.support.brute_force import similarity
from tests.support.frames import collect_row_counts

FIELDS = ["address", "name"]
SYLLABLES = ["ka", "lo", "mir", "ten", "su", "ра", "𠮷野", "bé"]


def generate_rows(count: int, seed: int) -> list[dict]:
    """Generate synthetic sites, two thirds in one city, including null, punctuation-only and very long values."""
    rng = random.Random(seed)

    def generate_text(suffix: str) -> str | None:
        words = [
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
            for _ in range(rng.choice([1, 1, 2]))
        ]
        return rng.choices(
            [" ".join([*words, suffix]), None, "--", suffix], [80, 12, 3, 5]
        )[0]

    rows = [
        {
            "name": generate_text(rng.choice(["GmbH", "Ltd"])),
            "address": generate_text(f"Road {rng.randrange(30)}"),
            "city": rng.choices(["hot", "small", "", None], [66, 20, 10, 4])[0],
        }
        for _ in range(count)
    ]
    long_name = " ".join(f"w{i}x" for i in range(600 + 20 * seed))
    rows += [{"name": long_name, "address": None, "city": "hot"}, rows[0]]
    rows += [
        {"name": name, "address": name, "city": "hot"} for name in ("abcde", "abcxyz")
    ]
    return [row | {"id": i} for i, row in enumerate(rows)]


PROBES = generate_rows(200, seed=1)
TARGETS = generate_rows(300, seed=2)


def materialize_rows(spark, rows: list[dict]):
    values = [tuple(row.values()) for row in rows]
    return materialize(
        create_local_df(
            spark, values, "name string, address string, city string, id int"
        ),
        "rows",
    )


@pytest.fixture(scope="module")
def sides(spark):
    return [
        assign_blocks(materialize_rows(spark, rows), build_blocking_key("city"))
        for rows in (PROBES, TARGETS)
    ]


def compute_expected_pairs(
    fields: list[str], threshold: str, blocked: bool = True
) -> Counter:
    pairs = Counter()
    for probe in PROBES:
        for target in TARGETS:
            if blocked and (probe["city"] is None or probe["city"] != target["city"]):
                continue
            scores = [similarity(probe[field], target[field]) for field in fields]
            if min(
                (score for score in scores if score is not None), default=0
            ) >= Fraction(threshold):
                pairs[
                    probe["id"],
                    target["id"],
                    *(score and round(float(score), 9) for score in scores),
                ] += 1
    return pairs


def collect_actual_pairs(pairs_df, fields: list[str]) -> Counter:
    return collect_row_counts(
        pairs_df.selectExpr(
            "probe.id",
            "target.id AS target_id",
            *(f"{field}_score" for field in fields),
        )
    )


@pytest.mark.parametrize(
    ("fields", "threshold", "limits"),
    [
        pytest.param(FIELDS, "0.3", JoinLimits(), id="scanned"),
        pytest.param(FIELDS, "0.3", JoinLimits(scan=0), id="indexed"),
        pytest.param(
            FIELDS, "0.2", JoinLimits(scan=50, shard=7), id="mixed and salted"
        ),
        pytest.param(FIELDS, "0.7", JoinLimits(scan=0), id="high threshold"),
        pytest.param(["name"], "1", JoinLimits(scan=0), id="one field, equal sets"),
    ],
)
def test_every_join_strategy_matches_brute_force(sides, fields, threshold, limits):
    expected = compute_expected_pairs(fields, threshold)
    assert len(expected) > 20
    assert (
        collect_actual_pairs(
            similarity_join(*sides, fields, float(threshold), limits=limits), fields
        )
        == expected
    )


def test_pruning_targets_without_probes_preserves_results(sides):
    probe_ids = {probe["id"] for probe in PROBES if probe["city"] == "small"}
    pairs_df = similarity_join(
        sides[0].filter("city = 'small'"),
        sides[1],
        FIELDS,
        0.3,
        limits=JoinLimits(idle=0),
    )
    assert collect_actual_pairs(pairs_df, FIELDS) == Counter(
        pair for pair in compute_expected_pairs(FIELDS, "0.3") if pair[0] in probe_ids
    )


def test_two_pass_join_keeps_all_best_pairs(sides):
    def get_best_pairs(pairs: Counter) -> Counter:
        min_scores = {
            pair: min(score for score in pair[2:] if score is not None)
            for pair in pairs
        }
        best_scores = {
            pair[0]: score
            for pair, score in sorted(min_scores.items(), key=lambda item: item[1])
        }
        return Counter(
            {
                pair: count
                for pair, count in pairs.items()
                if min_scores[pair] == best_scores[pair[0]]
            }
        )

    expected = compute_expected_pairs(FIELDS, "0.3")
    actual = collect_actual_pairs(
        similarity_join(*sides, FIELDS, 0.3, True, JoinLimits(scan=0, two_passes=0)),
        FIELDS,
    )
    assert actual < expected
    assert get_best_pairs(actual) == get_best_pairs(expected)


@pytest.mark.parametrize(
    "limits",
    [JoinLimits(), JoinLimits(scan=5, witnesses=20)],
    ids=["whole blocks", "one shard first"],
)
def test_semi_join_returns_exactly_the_matched_probes(sides, limits):
    expected = {(pair[0],) for pair in compute_expected_pairs(["name"], "0.7")}
    assert 20 < len(expected) < 150
    assert collect_row_counts(
        similarity_semi_join(*sides, ["name"], 0.7, limits).select("id")
    ) == Counter(expected)


def test_blocking_keys_do_not_collide(spark):
    keys_df = create_local_df(
        spark, [("ab", "c"), ("a", "bc"), ("a", ""), ("a", None)], "a string, b string"
    )
    composite_keys, single_keys = zip(
        *keys_df.select(
            build_blocking_key("a", "b"), build_blocking_key("a")
        ).collect(),
        strict=True,
    )
    assert composite_keys[3] is None
    assert len({*composite_keys[:3], *single_keys}) == 5


def test_zero_threshold_is_rejected(sides):
    with pytest.raises(ValueError, match="threshold"):
        similarity_join(*sides, FIELDS, 0)


def test_minhash_join_has_high_recall_and_no_false_positives(sides):
    expected = {
        pair
        for pair in compute_expected_pairs(FIELDS, "0.5", blocked=False)
        if None not in pair
    }
    actual = collect_actual_pairs(minhash_join(*sides, FIELDS, 0.5), FIELDS)
    assert set(actual.values()) == {1}
    assert set(actual) <= expected
    assert len(actual) >= 0.9 * len(expected) > 20
