"""DuckDB scalar expressions and helpers for composing SQL queries."""

from __future__ import annotations

from collections.abc import Iterable

WHITE_SPACE = r"[\x{9}-\x{D}\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"


def with_ctes(query: str, **steps: str) -> str:
    """Prefix ``query`` with one materialized CTE per keyword argument, using the keyword as the CTE name."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED ({cte_query})"
        for cte_name, cte_query in steps.items()
    )
    return f"WITH {ctes}\n{query}"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def trimmed(text: str) -> str:
    return f"trim({text}, ' ')"


def blank_to_null(text: str) -> str:
    return f"nullif({trimmed(text)}, '')"


def normalized(text: str) -> str:
    return f"trim(regexp_replace(lower({text}), '{WHITE_SPACE}+', ' ', 'g'), ' ,.')"


def as_uuid(text: str) -> str:
    uuid_pattern = (
        "([0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})"
    )
    is_valid = f"regexp_full_match(lower({trimmed(text)}), '{uuid_pattern}|[{{]{uuid_pattern}[}}]')"
    return f"CASE WHEN {is_valid} THEN TRY_CAST(trim({text}, ' {{}}') AS UUID)::VARCHAR END"


def as_boolean(text: str) -> str:
    return f"""CASE WHEN lower({trimmed(text)}) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                    WHEN lower({trimmed(text)}) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END"""


def as_timestamp(text: str) -> str:
    timestamp_pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
    return f"""CASE WHEN regexp_full_match({trimmed(text)}, '{timestamp_pattern}') AND {trimmed(text)} >= '0001'
                    THEN TRY_CAST(regexp_extract({trimmed(text)}, '^.{{10}}(.[0-9:.]+)?') AS TIMESTAMP) END"""


def as_date(text: str) -> str:
    return f"({as_timestamp(text)})::DATE"


def trigram_set(text: str) -> str:
    words = rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{Nd}}]+')"
    word_trigrams = "list_transform(range(1, length(word) + 2), lambda i: substr('  ' || word || ' ', i, 3))"
    return (
        f"list_distinct(flatten(list_transform({words}, lambda word: {word_trigrams})))"
    )


def score(left: str, right: str) -> str:
    """Build an expression for the Jaccard similarity of two trigram sets."""
    return f"""CASE WHEN {left} IS NULL OR {right} IS NULL THEN NULL
                    WHEN len({left}) = 0 OR len({right}) = 0 THEN 0
                    ELSE len(list_intersect({left}, {right})) / len(list_distinct({left} || {right})) END"""


def round_to_hundredths(fraction: str) -> str:
    """Build an expression that rounds half up to two decimal places.

    The epsilon ensures that ties still round up when floating-point error puts them just below the midpoint.
    """
    return f"floor({fraction} * 100 + 0.5 + 1e-9) / 100"


def compliance_status_expr(has_document: str, document_type: str) -> str:
    return f"""CASE WHEN NOT ({has_document}) THEN 'unknown'
                    WHEN {document_type} = 'GMPNC' THEN 'non_compliant' ELSE 'compliant' END"""
