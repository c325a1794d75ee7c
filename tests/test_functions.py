import math
import random
from datetime import date, datetime
from fractions import Fraction

from pyspark.sql.functions import col, expr

from sitelink.functions import parsing, similarity, text
from sitelink.sources.tables import create_local_df
from tests.support import brute_force


def evaluate(spark, function, inputs) -> dict:
    result_df = create_local_df(spark, zip(inputs), "value string").select(
        "value", function("value")
    )
    return dict(result_df.collect())


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices("aabcÄß𠮷ж1 ,.\t\n\u00a0\u0301\u3000", k=rng.randrange(14)))
        for _ in range(count)
    ]


def test_normalize_text(spark):
    expected = {
        "  ALDER \t\n Pharma, S.A. ,.": "alder pharma, s.a",
        "Haupt\u3000\u2009Straße\x0b5": "haupt straße 5",
        "\u00a0a\u2007b\u202f": "\u00a0a\u2007b\u202f",
        "Mu\u0308ller MÜLLER": "mu\u0308ller müller",
        " ., ": "",
        None: None,
    }
    assert evaluate(spark, text.normalize_text, expected) == expected


def test_normalize_text_is_idempotent(spark):
    keys = set(
        evaluate(spark, text.normalize_text, generate_random_texts(500)).values()
    )
    assert evaluate(spark, text.normalize_text, keys) == {key: key for key in keys}


def test_trim_removes_only_ascii_spaces(spark):
    assert evaluate(spark, text.trim_text, [" \ta ", "  "]) == {
        " \ta ": "\ta",
        "  ": "",
    }
    assert evaluate(spark, text.blank_to_null, ["\t", "  "]) == {"\t": "\t", "  ": None}
    assert evaluate(spark, text.strip_white_space, ["\t a  b\u3000\n"]) == {
        "\t a  b\u3000\n": "a  b"
    }


def test_parse_uuid(spark):
    uuid = "0a1b2c3d-0000-4000-8000-00000000abcd"
    uuid_hex = uuid.replace("-", "")
    valid_inputs = [uuid, uuid.upper(), f" {{{uuid}}} ", uuid_hex, f"{{{uuid_hex}}}"]
    invalid_inputs = [
        "",
        uuid[:-1],
        f"{{{uuid}",
        f"{uuid}\n",
        uuid.replace("-", "", 1),
        uuid.replace("a", "g"),
    ]
    expected = dict.fromkeys(valid_inputs, uuid) | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parsing.parse_uuid, expected) == expected


def test_parse_boolean(spark):
    expected = {
        "TRUE": True,
        " on ": True,
        "Y": True,
        "1": True,
        "Off": False,
        "f": False,
        "0": False,
    }
    expected |= dict.fromkeys(["", "maybe", "2", "tr", "\ttrue", None])
    assert evaluate(spark, parsing.parse_boolean, expected) == expected


def test_timestamps_and_dates_are_parsed_without_timezone_conversion(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-31 02:30:00 ": datetime(2024, 3, 31, 2, 30),
        "2024-01-05T23:59:59.123456-05:00": datetime(2024, 1, 5, 23, 59, 59, 123456),
        "2024-01-05 00:00:01.5Z": datetime(2024, 1, 5, 0, 0, 1, 500000),
        "9999-12-30 23:00:00": datetime(9999, 12, 30, 23),
    }
    expected |= dict.fromkeys(
        [
            "",
            "2024",
            "2023-02-29",
            "2024-1-5",
            "05/01/2024",
            "0000-01-01",
            "2024-01-05Z",
            "2024-01-05\n",
        ]
        + [
            "2024-01-05 24:00:00",
            "2024-01-05 10:00",
            "2024-01-05 10:00:60",
            "2024-01-05 10:00:00.1234567",
        ]
    )
    assert evaluate(spark, parsing.parse_timestamp, expected) == expected
    expected_dates = {
        raw: ts and date(ts.year, ts.month, ts.day) for raw, ts in expected.items()
    }
    assert evaluate(spark, parsing.parse_date, expected) == expected_dates


def test_trigrams_match_brute_force(spark):
    actual = evaluate(spark, similarity.trigrams, ["cat", *generate_random_texts(500)])
    assert actual["cat"] == ["  c", " ca", "cat", "at "]
    assert {raw: sorted(trigrams) for raw, trigrams in actual.items()} == {
        raw: sorted(brute_force.trigrams(raw)) for raw in actual
    }


def test_trigram_similarity(spark):
    expected = {
        ("cat", "CAT"): 1.0,
        ("word", "two words"): 4 / 11,
        ("alpha beta", "beta, alpha alpha"): 1.0,
        ("müller", "muller"): 0.4,
        ("hauptstraße 5", "hauptstrasse 5"): 11 / 18,
        ("abcde", "abcxyz"): 0.3,
        ("---", "abc"): 0.0,
        ("", ""): 0.0,
        (None, "abc"): None,
    }
    pairs_df = create_local_df(spark, expected, "a string, b string")
    for column_order in ("ab", "ba"):
        scored_rows = pairs_df.select(
            "a", "b", similarity.trigram_similarity(*column_order)
        ).collect()
        assert {(a, b): score for a, b, score in scored_rows} == expected


def test_score_rounding_and_threshold_match_exact_arithmetic(spark):
    counts_df = spark.range(1, 401).selectExpr(
        "id AS total", "explode(sequence(0L, id)) AS shared"
    )
    score = similarity.jaccard_from_counts(col("shared"), expr("total + shared"))
    for total, shared, rounded, passes in counts_df.select(
        "*", similarity.round_score(score), score >= 0.7
    ).collect():
        exact = Fraction(shared, total)
        assert rounded == math.floor(100 * exact + Fraction(1, 2)) / 100
        assert passes == (exact >= Fraction(7, 10))
