"""Helpers for building small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ["ka", "mi", "to", "ru", "na", "shi", "ko", "ya"],
    "bb": ["stra", "ück", "berg", "sch", "ung", "ein", "pf", "ö"],
    "cc": ["при", "ве", "т", "го", "род", "на", "я", "ль"],
}


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_texts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df) -> None:
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(df))
