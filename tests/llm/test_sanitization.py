"""Every address, number and name here is made up for the test."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from sitelink.llm.identifiers import Detector, find_identifiers
from sitelink.llm.sanitization import sanitize
from tests.llm.support import assert_no_python_udfs, generate_text, create_texts_df
from tests.support.events import recorded


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(part) <= 255 for part in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_identifiers_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [*"@.+- _(9)0😀\n", "a", "x.org", "a@b.c", "1.2.3.4", "0255.", "256."]
    parts += ["4111 1111 1111 1111", "+1 555 010 9999"]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3_000)),
    ]
    actual = (
        create_texts_df(spark, texts)
        .select("text", find_identifiers(col("text")))
        .collect()
    )
    for text, spans in actual:
        assert sorted((span.kind, span.start, span.end) for span in spans) == sorted(
            find_reference_spans(text)
        ), text
    assert {span.kind for _, spans in actual for span in spans} == set(REFERENCE_RULES)


def test_generalizes_or_removes_terms_and_handles_edge_cases(spark):
    many_emails = " ".join(f"user{i}@example.org" for i in range(20_000))
    cases = {
        "ask Quillon in 94107 at q@example.org": "ask [REMOVED] in 941* at [EMAIL]",
        "😀 Q@example.org is quillon, in 94107": "😀 [EMAIL] is [REMOVED], in 941*",
        "﻿pay +4222222222222 now": "﻿pay [PHONE] now",
        "one 10.0.0.1 hapax": "one [IP] [REMOVED]",
        many_emails: " ".join(["[EMAIL]"] * 20_000),
        **{
            text: text
            for text in (
                None,
                "",
                "x" * 300_000,
                "7" * 300_000,
                "1-" * 100_000,
                "b." * 100_000,
            )
        },
        **{
            text: text for text in (f"ask in 941{i} at the shop" for i in range(10, 40))
        },
        "one is to pay now": "one is to pay now",
    }
    docs = create_texts_df(spark, cases).withColumns(
        dict.fromkeys(["spans", "row", "text_key", "terms"], lit("clash"))
    )
    docs = docs.union(docs.filter("doc_id IN (3, 5)").withColumn("doc_id", lit(None)))
    sanitized_df = sanitize(docs)
    assert_no_python_udfs(sanitized_df)
    rows = sanitized_df.collect()
    assert len(rows) == len(cases) + 2
    assert all(
        row.sanitized_text == cases[row.text] and row.row == row.terms == "clash"
        for row in rows
    )
    spans = {row.doc_id: [tuple(span) for span in row.spans] for row in rows}
    assert spans[0] == [("term", 4, 11), ("term", 15, 20), ("email", 24, 37)]
    assert spans[2] == [("phone", 5, 19), ("card", 6, 19)]
    assert spans[5] == spans[6] == []


def test_redacted_terms_match_reference_implementation(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, 30) for _ in range(300)]
    for doc_id in range(0, 120):
        texts[doc_id] += f" nick{rng.randrange(40)} alias{doc_id % 30} <{doc_id % 30}>"
    texts += texts[:10]
    terms = [set(re.findall(r"\w+", text)) for text in texts]
    doc_frequency = Counter(term for doc_terms in terms for term in doc_terms)
    mentions = defaultdict(list)
    # Tags come last in each text, so the context window is the tag's own term plus the ten preceding terms.
    context = [re.findall(r"\w+", text)[-11:] for text in texts]
    for doc_id, text in enumerate(texts):
        for entity in re.findall(r"<\d+>", text):
            mentions[entity].append(doc_id)
    expected = set()
    for doc_ids in mentions.values():
        for term in set().union(*(terms[doc_id] for doc_id in doc_ids)):
            shared_ids = [doc_id for doc_id in doc_ids if term in terms[doc_id]]
            pmi = math.log2(
                len(texts) * len(shared_ids) / len(doc_ids) / doc_frequency[term]
            )
            is_associated = len({texts[i] for i in shared_ids}) >= 2 or any(
                term in context[i] for i in shared_ids
            )
            if is_associated and pmi > 0.8 * math.log2(len(texts) / len(doc_ids)):
                expected |= {
                    (doc_id, term) for doc_id in shared_ids if not term.isdigit()
                }

    rows = sanitize(
        create_texts_df(spark, texts), [Detector("tag", r"<\d+>")], max_disclosure=0.8
    ).collect()
    actual = {
        (row.doc_id, row.text[span.start : span.end])
        for row in rows
        for span in row.spans
        if span.kind == "term"
    }
    assert actual == expected
    assert len(expected) >= 130


@pytest.mark.parametrize(
    ("min_support", "distant"), [(2, "xylograph"), (1, "[REMOVED]")]
)
def test_redacts_terms_near_single_document_entity(spark, min_support, distant):
    filler = " and so on" * 4
    cases = {
        f"ask Zorvath at z@example.org{filler} xylograph zorvath": (
            f"ask [REMOVED] at [EMAIL]{filler} {distant} [REMOVED]"
        ),
        "card 4111 1111 1111 1111 of acc77120": "card [CARD] of acc*",
        **{
            text: text
            for text in (f"ask at card account {i} of{filler}" for i in range(100))
        },
    }
    texts = [*cases, *list(cases)[1:] * 20]
    rows = sanitize(create_texts_df(spark, texts), min_support=min_support).collect()
    assert Counter((row.text, row.sanitized_text) for row in rows) == Counter(
        (text, cases[text]) for text in texts
    )


def test_sanitize_handles_empty_input(spark):
    assert sanitize(create_texts_df(spark, [])).collect() == []


def test_common_words_are_never_paired_with_entities(spark, tmp_path):
    n_texts, n_words = 400, 300
    filler = " ".join(f"word{i}" for i in range(n_words))
    texts = [
        f"nick{i // 2} {filler} {'ab'[i % 2]} u{i // 2}@example.org"
        for i in range(n_texts)
    ]
    with recorded(spark, tmp_path / "log") as metrics:
        rows = sanitize(create_texts_df(spark, texts)).collect()
    expected = {f"nic* {filler} {letter} [EMAIL]": n_texts // 2 for letter in "ab"}
    assert Counter(row.sanitized_text for row in rows) == expected
    assert (
        metrics.rows()["shuffled"] + metrics.rows()["written"] < n_texts * n_words / 4
    )


def test_redacts_any_number_of_terms_per_document(spark):
    names = " ".join(f"name{i} and" for i in range(200))
    texts = [
        f"{names} to a@example.org",
        f"{names} or a@example.org",
        *["name and to or"] * 50,
    ]
    rows = sanitize(create_texts_df(spark, texts)).filter("doc_id = 0").collect()
    assert [row.sanitized_text for row in rows] == ["nam* and " * 200 + "to [EMAIL]"]
