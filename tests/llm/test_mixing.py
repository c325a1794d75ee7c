import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from sitelink.llm.mixing import (
    fixed_weights,
    find_golden_ratio_step,
    mix_sources,
    cyclic_weights,
)
from tests.llm.support import assert_no_python_udfs, generate_text, words

SCHEMA = "doc_id long, text string, source string"
BLOCK_SIZE = 16


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = (
        ["hot"] * 400
        + ["Zeta"] * 90
        + ["small"] * 3
        + ["é"] * 25
        + [None] * 60
        + [""] * 40
    )
    base_rows = [
        (doc_id, generate_text(rng, rng.randint(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *base_rows,
        (900, None, "hot"),
        (901, " \n", "blank"),
        (902, generate_text(rng, 5_000), "hot"),
        (None, "no id", None),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    conflicting_columns = dict.fromkeys(["key", "size", "row", "slot"], lit("clash"))
    return spark.createDataFrame([*rows, *rows[:5]], SCHEMA).withColumns(
        conflicting_columns
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, cyclic_weights(1, 2, 3), block_words=BLOCK_SIZE)


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: i % 3 + 1 for i, name in enumerate(names)}, {}
    while True:
        uncapped = [name for name in names if name not in targets]
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[name] for name in uncapped
        )
        if not (
            over_cap := [
                name for name in uncapped if scale * weights[name] > 3 * sizes[name]
            ]
        ):
            return targets | {name: scale * weights[name] for name in uncapped}
        targets |= {name: 3 * sizes[name] for name in over_cap}


def test_each_source_meets_its_capped_target(rows, mix):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = compute_expected_targets(sizes)
    assert targets["small"] == 3 * sizes["small"] and targets["é"] == 3 * sizes["é"]
    assert_no_python_udfs(mix.usage())
    usage = mix.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_blocks_have_equal_size_and_prefixes_preserve_source_proportions(mix):
    slot_sizes, slot_sources = defaultdict(int), {}
    for row in sorted(mix.schedule.collect(), key=lambda row: (row.slot, row.offset)):
        assert (
            row.offset == slot_sizes[row.slot]
            and slot_sources.setdefault(row.slot, row.source) == row.source
        )
        slot_sizes[row.slot] += row.n_words
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    for source in set(slot_sources.values()):
        mask = np.array(
            [slot_source == source for slot_source in slot_sources.values()]
        )
        assert (
            np.abs(mask.cumsum() - mask.mean() * np.arange(1, len(mask) + 1)).max() < 4
        )
        assert {slot_sizes[slot] for slot in np.flatnonzero(mask)[:-1]} == {BLOCK_SIZE}


def test_schedule_is_independent_of_partitioning(docs, mix):
    repartitioned_mix = mix_sources(
        docs.repartition(3), cyclic_weights(1, 2, 3), block_words=BLOCK_SIZE
    )
    assert Counter(repartitioned_mix.schedule.collect()) == Counter(
        mix.schedule.collect()
    )


def test_apply_to_repeats_whole_rows_and_excludes_unlisted_sources(docs, rows):
    mixed_df = mix_sources(
        docs, fixed_weights({"small": 1, None: 2}), max_epochs=2
    ).apply_to(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(row[:3] for row in mixed_df.collect()) == {
        row: 2 for row in rows if row[2] in ("small", None)
    }


def test_excludes_source_with_null_weight(spark):
    docs = spark.createDataFrame(
        [(1, "one two", "weighed"), (2, "three four", "unweighed")], SCHEMA
    )
    mix = mix_sources(
        docs,
        lambda sources: sources.withColumn(
            "weight", expr("if(source = 'weighed', 1D, NULL)")
        ),
    )
    assert {row.doc_id: (row.target, row.taken) for row in mix.usage().collect()} == {
        1: (4.0, 4),
        2: (0.0, 0),
    }


@pytest.mark.parametrize("given", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_schedule(spark, given):
    mix = mix_sources(spark.createDataFrame(given, SCHEMA), cyclic_weights(1, 2, 3))
    assert [row[:5] for row in mix.usage().collect()] == [(1, 0, 0, 0.0, 0)] * len(
        given
    )


@pytest.mark.parametrize("n_slots", [1, 2, 6, 30_030, 10**6, 2**40])
def test_golden_ratio_step_is_coprime_with_slot_count(n_slots):
    assert math.gcd(find_golden_ratio_step(n_slots), n_slots) == 1
