"""Information-theoretic sanitization: redact protected entities and the terms that could disclose them.

Masking an address is not enough if a nickname next to it occurs nowhere else. Following Sánchez
and Batet, "C-sanitized" (JASIST 2016), an entity c has an information content of IC(c) = -log p(c)
bits, of which a term t discloses PMI(c; t) = log p(c, t) / (p(c) p(t)). All probabilities are relative
document frequencies in the corpus. Only built-in expressions, joins and aggregations are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_prepend,
    array_sort,
    bit_xor,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    explode,
    first,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    log2,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from sitelink.llm.expressions import let, lower_bound, prefix_scan
from sitelink.llm.frames import BROADCAST_ROWS
from sitelink.llm.identifiers import DETECTORS, Detector, find_identifiers, find_matches
from sitelink.operators.relational import join_aggregate
from sitelink.sources.scratch import materialize

TERM_DETECTOR = Detector("term", r"[\p{L}\p{M}\p{N}]+")
STEM_LENGTH = 3
REDACTION_PLACEHOLDER = "[REMOVED]"
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

_UTF32_BOM = b"\x00\x00\xfe\xff"
# Exceeds any rounding error, so an upper bound never prunes a term that the exact value would redact.
_TOLERANCE_BITS = 1e-9
# Up to this array length, a linear scan is cheaper than a binary search.
_SHORT_ARRAY_LENGTH = 64


def sanitize(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_disclosure: float = 0.9,
    min_support: int = 2,
    window_size: int = 10,
) -> DataFrame:
    """Add the ``spans`` of ``text`` to redact, ordered by start and then kind, and the ``sanitized_text``.

    Each detector match is a protected entity and is replaced by its kind, e.g. ``[EMAIL]``.
    In documents that mention an entity, a term is also redacted if it discloses more than
    ``max_disclosure`` of the entity's information. Any rare word in a long text does so by chance, so
    the term must also be associated with the entity: it either occurs within ``window_size`` terms of a
    mention in at least one text, or co-occurs with the entity in at least ``min_support`` distinct texts.
    The term is generalized to its prefix, e.g. ``941*``, or removed if it is no longer than the
    prefix or the prefix itself discloses too much. Overlapping spans are redacted in full.

    Texts without an entity, including null and empty ones, are unchanged, have no spans and are
    never shuffled. Only ``text`` is read. Duplicate rows are kept, and each counts toward the probabilities.
    """
    docs = docs.drop("spans", "sanitized_text")
    identifiers = find_identifiers(col("text"), detectors)
    non_empty_identifiers = explode(
        F.filter(array(identifiers), lambda matches: size(matches) > 0)
    )
    matched_df = docs.select(
        struct("*").alias("row"), non_empty_identifiers.alias("identifiers")
    )
    matched_df = materialize(
        matched_df.withColumn("text_key", unhex(sha2("row.text", 256))), "marked"
    )

    disclosing_df = _find_disclosing_features(
        docs, _deduplicate_texts(matched_df), max_disclosure, min_support, window_size
    )
    entity_spans = transform(
        "identifiers",
        lambda x: _build_span(x, x.rank, x.kind, format_string("[%S]", x.kind)),
    )
    term_spans = _find_term_spans(
        col("row.text"), col("revealing"), rank=len(detectors)
    )
    spans = array_sort(
        when(isnull("revealing"), entity_spans).otherwise(
            concat(entity_spans, term_spans)
        )
    )
    spans_df = join_aggregate(matched_df, disclosing_df, "text_key", "left").select(
        "row", _resolve_span_overlaps(spans).alias("hidden")
    )
    redacted_df = spans_df.select(
        "row",
        transform("hidden", lambda span: struct(span.kind, span.start, span.end))
        .cast(SPANS_SCHEMA)
        .alias("spans"),
        _replace_spans(col("row.text"), col("hidden")).alias("sanitized_text"),
    ).select("row.*", "spans", "sanitized_text")
    unmatched_df = docs.filter(size(identifiers) == 0)
    return unmatched_df.withColumns(
        {"spans": array().cast(SPANS_SCHEMA), "sanitized_text": col("text")}
    ).union(redacted_df)


def _deduplicate_texts(matched_df: DataFrame) -> DataFrame:
    texts = matched_df.groupBy("text_key").agg(
        first("row.text").alias("text"),
        first("identifiers").alias("identifiers"),
        count("*").alias("copies"),
    )
    return materialize(texts, "texts")


def _find_disclosing_features(
    docs: DataFrame,
    texts: DataFrame,
    max_disclosure: float,
    min_support: int,
    window_size: int,
) -> DataFrame:
    """For each ``text_key``, return the features that disclose one of its entities as the sorted array ``revealing``."""
    n_docs = lit(float(docs.count()))
    frequencies = materialize(
        docs.select(explode(_extract_features()).alias("feature"))
        .groupBy("feature")
        .count(),
        "counts",
    )
    max_pmi = max_disclosure * log2(n_docs / col("n_entity"))
    entity_groups = _build_entity_groups(texts, window_size).withColumns(
        {
            # PMI is bounded by a feature's own information content, so more frequent features cannot exceed the threshold.
            "max_count": n_docs / F.pow(2.0, max_pmi - _TOLERANCE_BITS),
            # If an entity occurs in only one text, its distant terms have a support of 1 and count only if that suffices.
            "with_distant": col("n_texts") >= min(min_support, 2),
        }
    )
    rare_features = _find_rare_features(texts, entity_groups, frequencies)

    features_by_text = rare_features.groupBy("text_key").agg(
        collect_list(struct("feature", "count")).alias("rare")
    )
    candidates = F.filter("rare", lambda x: x["count"] <= col("max_count")).feature
    candidates_df = join_aggregate(
        entity_groups, features_by_text, "text_key"
    ).withColumn("suspects", candidates)
    keys = "circle", "n_entity", "text_key", "copies"
    near_df = candidates_df.select(
        *keys, explode(array_intersect("suspects", "nearby")).alias("feature")
    )
    distant_df = candidates_df.filter("with_distant").select(
        *keys, explode(array_except("suspects", "nearby"))
    )
    cooccurrences = near_df.withColumn("is_near", lit(True)).union(
        distant_df.withColumn("is_near", lit(False))
    )
    cooccurrences = materialize(cooccurrences, "meetings")

    joint_counts = cooccurrences.groupBy("circle", "n_entity", "feature").agg(
        F.sum("copies").alias("n_both"),
        (bool_or("is_near") | (count("*") >= min_support)).alias("is_tied"),
    )
    pmi = log2(n_docs * col("n_both") / col("count") / col("n_entity"))
    disclosing_df = join_aggregate(
        joint_counts.filter("is_tied"),
        rare_features.select("feature", "count").distinct(),
        "feature",
    )
    disclosing_df = disclosing_df.filter(pmi > max_pmi).select("circle", "feature")
    matches = join_aggregate(cooccurrences, disclosing_df, ["circle", "feature"])
    return matches.groupBy("text_key").agg(
        sort_array(collect_set("feature")).alias("revealing")
    )


def _find_rare_features(
    texts: DataFrame, entity_groups: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return each ``feature`` of a text whose ``count`` is low enough to disclose one of the text's entities.

    Most words in a text are common. Their counts are broadcast to filter them out before any shuffle.
    """
    text_filters = entity_groups.groupBy("text_key").agg(
        F.max("max_count").alias("max_count"),
        when(
            ~bool_or("with_distant"), array_distinct(flatten(collect_list("nearby")))
        ).alias("only"),
    )
    features = texts.join(text_filters, "text_key").select(
        "text_key",
        "max_count",
        explode(coalesce("only", _extract_features())).alias("feature"),
    )
    # The broadcast is bounded for any corpus size: at most n features can each account for 1/n of all occurrences.
    (total_occurrences,) = frequencies.agg(F.sum("count")).first()
    common_features = frequencies.filter(
        col("count") >= (total_occurrences or 0) / BROADCAST_ROWS
    )
    is_rare = coalesce("count", lit(0)) <= col("max_count")
    candidates_df = (
        features.join(broadcast(common_features), "feature", "left")
        .filter(is_rare)
        .drop("count")
    )
    rare_features = candidates_df.join(frequencies.hint("merge"), "feature").filter(
        is_rare
    )
    return materialize(rare_features.select("text_key", "feature", "count"), "rare")


def _find_term_spans(text: Column, features: Column, rank: int) -> Column:
    """Return the spans of terms in the sorted ``features`` array. A term whose stem is also listed is fully redacted."""

    def build_spans(sorted_features: Column) -> Column:
        def is_listed(value: Column) -> Column:
            feature = xxhash64(value)
            binary_search_hit = get(
                sorted_features, lower_bound(sorted_features, feature)
            ).eqNullSafe(feature)
            return when(
                size(sorted_features) <= _SHORT_ARRAY_LENGTH,
                array_contains(sorted_features, feature),
            ).otherwise(binary_search_hit)

        def build_term_span(term: Column) -> Column:
            stem = _stem(term.value)
            replacement = coalesce(
                when(~is_listed(stem), stem), lit(REDACTION_PLACEHOLDER)
            )
            return _build_span(term, lit(rank), lit(TERM_DETECTOR.kind), replacement)

        return transform(
            F.filter(
                find_matches(text, TERM_DETECTOR), lambda term: is_listed(term.value)
            ),
            build_term_span,
        )

    return let(features, build_spans)


def _build_entity_groups(texts: DataFrame, window_size: int) -> DataFrame:
    """Return each entity's texts with their ``nearby`` features, plus its document and distinct text counts.

    Entities that occur in exactly the same texts have the same statistics and form one group (``circle``),
    so a mirrored directory of ten thousand addresses is joined with its terms only once.
    """
    mentions = texts.select(
        "text_key", "copies", inline(_extract_mentions(window_size))
    )
    nearby = array_distinct(flatten(collect_list("nearby"))).alias("nearby")
    mentions = materialize(
        mentions.groupBy("text_key", "copies", "entity").agg(nearby), "mentions"
    )
    entity_stats = mentions.groupBy("entity").agg(
        bit_xor(xxhash64("text_key")).alias("circle"),
        F.sum("copies").alias("n_entity"),
        count("*").alias("n_texts"),
    )
    entity_groups = join_aggregate(mentions, entity_stats, "entity").groupBy(
        "circle", "n_entity", "n_texts", "text_key", "copies"
    )
    return materialize(entity_groups.agg(nearby), "circles")


def _extract_mentions(window_size: int) -> Column:
    """Return each identifier's ``entity`` and the ``nearby`` features of its terms and ``window_size`` terms on each side."""

    def build_mentions(terms: Column, starts: Column, ends: Column) -> Column:
        def build_mention(match: Column) -> Column:
            window_start = greatest(
                lower_bound(ends, match.start + 1) - window_size, lit(0)
            )
            context = F.slice(
                terms,
                window_start + 1,
                lower_bound(starts, match.end) + window_size - window_start,
            )
            return struct(
                concat_ws(":", match.kind, match.value).alias("entity"),
                _hash_terms(context.value).alias("nearby"),
            )

        return transform("identifiers", build_mention)

    def bind_offsets(terms: Column) -> Column:
        return let(
            terms.start,
            lambda starts: let(
                terms.end, lambda ends: build_mentions(terms, starts, ends)
            ),
        )

    return let(find_matches(col("text"), TERM_DETECTOR), bind_offsets)


def _extract_features() -> Column:
    raw_terms = array_distinct(
        regexp_extract_all("text", lit(TERM_DETECTOR.pattern), 0)
    )
    return _hash_terms(
        transform(raw_terms, lambda raw_term: TERM_DETECTOR.canonical(raw_term))
    )


def _hash_terms(terms: Column) -> Column:
    """Return the distinct hashes of the terms and their stems."""

    def hash_with_stems(bound_terms: Column) -> Column:
        stems = array_compact(transform(bound_terms, _stem))
        return transform(concat(bound_terms, stems), lambda feature: xxhash64(feature))

    return array_distinct(let(terms, hash_with_stems))


def _stem(term: Column) -> Column:
    return when(
        length(term) > STEM_LENGTH, concat(substring(term, 1, STEM_LENGTH), lit("*"))
    )


def _build_span(
    match: Column, rank: Column, kind: Column, replacement: Column
) -> Column:
    fields = {
        "start": match.start,
        "rank": rank,
        "end": match.end,
        "kind": kind,
        "replacement": replacement,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _resolve_span_overlaps(spans: Column) -> Column:
    """Add ``covered``, the maximum end offset of the preceding spans, and drop terms contained in an identifier."""

    def add_covered_offset(sorted_spans: Column) -> Column:
        prior_max_ends = F.slice(
            array_prepend(prefix_scan(sorted_spans.end, greatest), 0),
            1,
            size(sorted_spans),
        )
        return zip_with(
            sorted_spans,
            prior_max_ends,
            lambda span, covered: span.withField("covered", covered),
        )

    return F.filter(
        let(spans, add_covered_offset),
        lambda span: (span.kind != TERM_DETECTOR.kind) | (span.end > span.covered),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace the spans. UTF-32 allows constant-time indexing, whereas UTF-8 must be rescanned for each span."""

    def apply_replacements(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_UTF32_BOM),
                    substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        outer_spans = F.filter(spans, lambda span: span.end > span.covered)
        segments = transform(
            outer_spans,
            lambda span: concat(slice_text(span.covered, span.start), span.replacement),
        )
        return concat(
            array_join(segments, ""), slice_text(array_max(spans.end), length(text))
        )

    return let(encode(text, "UTF-32"), apply_replacements)
