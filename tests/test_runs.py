"""Test that runs sharing one similarity search each get their own best match."""

import pyarrow as pa

from sitelink.operators.runs import RUN_MASK_COLUMN
from sitelink.operators.similarity.postings import find_similar_rows


def test_best_match_is_selected_independently_per_run():
    shared_trigrams = [10, 10, 7, 7, 6, 4, 3, 9]
    run_masks = [0b0111, 0b0001, 0b0011, 0b0010, 0b0011, 0b0111, 0b0111, 0b1000]
    name_trigrams = [list(range(count)) for count in shared_trigrams]
    table = pa.table(
        {
            "name": name_trigrams,
            RUN_MASK_COLUMN: run_masks,
            "_is_probe": [True] + [False] * 7,
        }
    )
    actual = [
        (probe, targets.tolist())
        for probe, targets in find_similar_rows(
            table, ["name"], [0.6, 0.3], best_only=True
        )
    ]
    assert actual == [(0, [1, 2, 3]), (0, [5])]
