"""k-nearest-neighbour toxicity scoring by TF-IDF cosine similarity, with the labelled neighbours as evidence.

Over the full vocabulary, a text's nearest neighbours share its topic rather than its few toxic terms.
The vectors are therefore restricted to terms associated with the toxic label, a standard feature selection
step for nearest-neighbour text classifiers (Yang and Pedersen, ICML 1997). A text with no statistically
significant term falls back to a search on rarer associated terms, at lower weights. Both searches are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    inline,
    size,
    xxhash64,
)

from sitelink.llm.batches import iter_slices_by_bytes, split_words
from sitelink.llm.block_max import BlockMaxIndex
from sitelink.llm.frames import broadcast_if_small, with_struct_fields
from sitelink.llm.shingles import iter_shingle_sets
from sitelink.operators.relational import first_per_group
from sitelink.sources.scratch import materialize

# A term is associated with toxicity if it is MIN_LIFT times more frequent in toxic texts, and significant at p <= 0.0001.
MIN_LIKELIHOOD_RATIO = 15.13
MIN_LIFT = 5
MAX_POSTINGS = 5_000_000
COPY_COSINE = 0.8

_BETWEEN_TERMS = r"[^\p{L}\p{M}\p{N}]+"
_BATCH_BYTES = 8 * 2**20
_LEAST_DISTANCE = 0.2
_VERDICT_DDL = (
    "score double, evidence array<struct<doc_id: long, toxic: int, cosine: double>>"
)
_EVIDENCE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "toxic": pa.int32(), "cosine": pa.float64()})
)


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[str]
    rare_terms: list[str]
    # IDF scaled by confidence in the term's association with toxicity, for terms followed by rare_terms.
    term_weights: np.ndarray
    index: BlockMaxIndex
    rare_index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    # Mask of the examples that contain no significant term.
    is_subtle: np.ndarray
    neighbours: int
    # Points on the monotonic curve that maps a vote to the fraction of examples with that vote that are toxic.
    calibration: tuple = ((0.0, 1.0), (0.0, 1.0))
    rare_calibration: tuple = ((0.0, 1.0), (0.0, 1.0))

    def judge(self, texts: pa.Array) -> pa.StructArray:
        postings = np.stack(_count_terms(texts, self.terms + self.rare_terms))
        significant_postings = postings[:, postings[1] < len(self.terms)]
        rare_postings = postings[:, ~np.isin(postings[0], significant_postings[0])]
        scores = np.full(len(texts), np.interp(0, *self.rare_calibration))
        evidence = [[] for _ in range(len(texts))]
        searches = (significant_postings, self.index, self.calibration), (
            rare_postings,
            self.rare_index,
            self.rare_calibration,
        )
        for counts, index, calibration in searches:
            for row, term_ids, weights in _iter_sparse_vectors(
                *_compute_tf_idf(*counts, self.term_weights)
            ):
                nearest, cosines = index.nearest(term_ids, weights, self.neighbours)
                # Leave-one-out calibration excludes an example from its own vote, so it does not apply to near-duplicates.
                duplicate_labels = self.example_labels[
                    nearest[self.is_subtle[nearest] & (cosines >= COPY_COSINE)]
                ]
                scores[row] = (
                    duplicate_labels.mean()
                    if len(duplicate_labels)
                    else np.interp(self.vote(nearest, cosines), *calibration)
                )
                columns = (
                    self.example_ids[nearest],
                    self.example_labels[nearest],
                    cosines,
                )
                evidence[row] = list(zip(*(column.tolist() for column in columns)))
        return pa.StructArray.from_arrays(
            [pa.array(scores), pa.array(evidence, _EVIDENCE)], ["score", "evidence"]
        )

    def vote(self, nearest: np.ndarray, cosines: np.ndarray) -> float:
        """Return the toxic fraction of votes, weighted by cosine over distance and smoothed with one non-toxic vote."""
        weights = cosines / (1 - cosines + _LEAST_DISTANCE)
        return weights @ self.example_labels[nearest] / (weights.sum() + 1)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Index the documents whose ``toxic`` value in ``labels`` is 0 or 1, and calibrate their votes.

    The model size is bounded: at most ``max_examples`` examples, sampled by text hash and truncated to fit
    MAX_POSTINGS, and ``max_terms`` significant terms. All other terms associated with toxicity are rare terms.
    Document frequencies are computed over all of ``docs``.
    Near-duplicates with the same label count as one example. Null labels, ids and texts are ignored, and a
    document with conflicting labels is toxic. Calibration uses isotonic regression on leave-one-out votes.
    """
    examples = _examples(docs, labels, max_examples)
    terms, n_significant, class_counts, totals = _select_toxic_terms(
        examples, max_terms
    )
    idf = _compute_idf(docs, terms)
    term_weights = idf * _term_confidence(class_counts, totals)

    vectors_df = materialize(
        examples.select("doc_id", "toxic", "draw", _term_counts(terms).alias("counts")),
        "vectors",
    )
    sizes = (
        vectors_df.select("draw", size("counts").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    n_within_limit = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), MAX_POSTINGS, side="right"
    )
    if n_within_limit < sizes.num_rows:
        vectors_df = vectors_df.filter(
            col("draw") < sizes["draw"][n_within_limit].as_py()
        )
    table = vectors_df.toArrow().sort_by(
        [("draw", "ascending"), ("toxic", "ascending")]
    )
    counts = table["counts"].combine_chunks()
    postings = pc.list_parent_indices(counts), *counts.flatten().flatten()
    postings = np.stack([column.to_numpy() for column in postings])
    rows, term_ids, weights = _compute_tf_idf(
        *postings[:, postings[1] < n_significant], term_weights
    )

    # Sort examples by their highest-weighted term to keep the block-max bounds tight.
    top_term_ids = np.full(table.num_rows, len(terms))
    for row, row_term_ids, row_weights in _iter_sparse_vectors(rows, term_ids, weights):
        top_term_ids[row] = row_term_ids[row_weights.argmax()]
    order = np.argsort(top_term_ids, kind="stable")
    positions = np.argsort(order)
    index = BlockMaxIndex(positions[rows], term_ids, weights)
    all_rows, all_term_ids, all_weights = _compute_tf_idf(*postings, term_weights)
    rare_index = BlockMaxIndex(positions[all_rows], all_term_ids, all_weights)
    doc_ids = table["doc_id"].to_numpy()
    toxic = table["toxic"].to_numpy()
    lacks_significant_terms = top_term_ids == len(terms)
    vocabulary = terms[:n_significant], terms[n_significant:], term_weights
    model = ToxicityModel(
        *vocabulary,
        index,
        rare_index,
        doc_ids[order],
        toxic[order],
        lacks_significant_terms[order],
        neighbours,
    )

    def compute_leave_one_out_votes(
        search_index: BlockMaxIndex, vectors: tuple
    ) -> np.ndarray:
        votes = np.zeros(table.num_rows)
        for row, row_term_ids, row_weights in _iter_sparse_vectors(*vectors):
            nearest, cosines = search_index.nearest(
                row_term_ids, row_weights, neighbours + 1
            )
            other_indices = np.flatnonzero(nearest != positions[row])[:neighbours]
            votes[row] = model.vote(nearest[other_indices], cosines[other_indices])
        return votes

    # A single label can determine a rare term's association, so each example is also excluded from its own term weights.
    rare_postings = postings[:, lacks_significant_terms[postings[0]]]
    confidence = _term_confidence(
        class_counts[rare_postings[1]] - np.eye(2, dtype=int)[toxic[rare_postings[0]]],
        totals,
    )
    rare_votes = compute_leave_one_out_votes(
        rare_index, _compute_tf_idf(*rare_postings, idf, confidence)
    )
    return replace(
        model,
        calibration=fit_isotonic_regression(
            compute_leave_one_out_votes(index, (rows, term_ids, weights)), toxic
        ),
        rare_calibration=fit_isotonic_regression(
            rare_votes[lacks_significant_terms], toxic[lacks_significant_terms]
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the ``score`` of each ``text``, a calibrated probability, and its nearest examples as ``evidence``.

    A text with no significant term is searched by its rare terms. If it reaches COPY_COSINE with examples
    that also have no significant term, its score is the fraction of those that are toxic. A text with no term
    associated with toxicity, such as a null or empty one, gets no evidence and the calibrated score for a vote
    of 0; a model without examples returns 0. Ties between examples are broken deterministically based on their
    texts. Duplicate rows are kept, no other column is read, and there is no shuffle.
    """

    @arrow_udf(_VERDICT_DDL)
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.judge(chunk) for chunk in iter_slices_by_bytes(texts, _BATCH_BYTES)]
        )

    # Spark would inline a deterministic UDF into a downstream filter and evaluate it twice.
    return with_struct_fields(
        docs, predict.asNondeterministic()("text"), ["score", "evidence"]
    )


def fit_isotonic_regression(
    votes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm and return each pool's mean vote and positive rate."""
    unique_votes, inverse, counts = np.unique(
        votes, return_inverse=True, return_counts=True
    )
    pools = []
    for pool in np.stack(
        [
            counts,
            unique_votes * counts,
            np.bincount(inverse, labels, len(unique_votes)),
        ],
        axis=1,
    ):
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, vote_sums, positive_counts = np.array(pools or [[1.0, 0.0, 0.0]]).T
    return vote_sums / sizes, positive_counts / sizes


def _examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    @arrow_udf("binary")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles[:1].tobytes() for shingles in iter_shingle_sets(texts, 5)],
            pa.binary(),
        )

    texts = docs.filter("text IS NOT NULL").select(
        "doc_id", "text", xxhash64("text").alias("draw")
    )
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    labelled_df = texts.select("doc_id", "draw").join(doc_labels, "doc_id")
    sample_keys = (
        labelled_df.groupBy("draw", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .orderBy("draw", "toxic")
        .limit(limit)
    )
    sample_df = texts.join(
        broadcast_if_small(materialize(sample_keys, "drawn")), ["doc_id", "draw"]
    )
    deduplicated_df = first_per_group(
        sample_df.withColumn("sketch", compute_minhash("text")),
        ["sketch", "toxic"],
        ["draw"],
    )
    return materialize(deduplicated_df, "examples")


def _select_toxic_terms(
    examples: DataFrame, max_significant: int
) -> tuple[list[str], int, np.ndarray, np.ndarray]:
    """Select the terms that are associated with toxicity, or would be with one fewer clean example.

    Returns the terms (significant first), the number of significant terms, and clean and toxic example counts per term and overall.
    """

    def count_examples_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, rows, term_ids = _extract_terms(batch["text"])
            rows, term_ids, _ = _count_row_term_pairs(rows, term_ids)
            toxic_counts = np.bincount(
                term_ids, batch["toxic"].to_numpy()[rows], len(terms)
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": toxic_counts,
                    "n": np.bincount(term_ids, minlength=len(terms)),
                }
            )

    n_examples, n_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
    totals = np.array([n_examples - n_toxic, n_toxic])
    if n_toxic in (0, n_examples):
        return [], 0, np.zeros((0, 2), int), totals
    term_stats = (
        examples.select("text", "toxic")
        .mapInArrow(count_examples_per_term, "term string, toxic long, n long")
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"), (F.sum("n") - F.sum("toxic")).alias("clean")
        )
    )
    is_candidate = (
        col("toxic") * (n_examples - n_toxic) >= MIN_LIFT * (col("clean") - 1) * n_toxic
    )
    candidates_df = materialize(
        term_stats.filter((col("toxic") > 0) & is_candidate), "terms"
    )
    # Each term needs at least one posting, so at most MAX_POSTINGS terms can be indexed.
    table = (
        candidates_df.orderBy(desc("toxic"), "term")
        .limit(min(candidates_df.count(), MAX_POSTINGS))
        .toArrow()
        .sort_by("term")
    )
    class_counts = np.stack(
        [table["clean"].to_numpy(), table["toxic"].to_numpy()], axis=1
    )
    ratios = _log_likelihood_ratios(class_counts, totals)
    order = np.argsort(-ratios, kind="stable")
    n_significant = min(
        max_significant, np.count_nonzero(ratios >= MIN_LIKELIHOOD_RATIO)
    )
    return (
        table["term"].take(order).to_pylist(),
        n_significant,
        class_counts[order],
        totals,
    )


def _log_likelihood_ratios(class_counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return Dunning's log-likelihood ratio for each (clean, toxic) count pair, or 0 if not associated with toxicity."""
    clean, toxic = class_counts.T
    ratios = 2 * (
        _log_likelihood(class_counts)
        + _log_likelihood(totals - class_counts)
        - _log_likelihood(totals)
    )
    return np.where(
        (toxic > 0) & (toxic * totals[0] >= MIN_LIFT * clean * totals[1]), ratios, 0
    )


def _log_likelihood(counts: np.ndarray) -> np.ndarray:
    return (
        counts * np.log(counts.clip(1) / counts.sum(axis=-1, keepdims=True).clip(1))
    ).sum(axis=-1)


def _term_confidence(class_counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return (_log_likelihood_ratios(class_counts, totals) / MIN_LIKELIHOOD_RATIO).clip(
        0, 1
    )


def _compute_idf(docs: DataFrame, terms: list[str]) -> np.ndarray:
    doc_frequencies = np.zeros(len(terms))
    counts_table = (
        docs.select(inline(_term_counts(terms))).groupBy("term").count().toArrow()
    )
    doc_frequencies[counts_table["term"].to_numpy()] = counts_table["count"].to_numpy()
    return np.log((1 + docs.count()) / (1 + doc_frequencies)) + 1


def _term_counts(terms: list[str]) -> Column:
    @arrow_udf("array<struct<term: long, n: long>>")
    def vectorize(texts: pa.Array) -> pa.Array:
        arrays = []
        for chunk in iter_slices_by_bytes(texts, _BATCH_BYTES):
            rows, term_ids, counts = _count_terms(chunk, terms)
            offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
            pairs = pa.StructArray.from_arrays([term_ids, counts], ["term", "n"])
            arrays.append(pa.ListArray.from_arrays(offsets, pairs))
        return pa.concat_arrays(arrays)

    return vectorize("text")


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct lowercase alphanumeric terms, and the row index and term id of each occurrence."""
    words, word_ids, offsets = split_words(texts)
    lowercase_words = pc.utf8_lower(
        pa.array([word.decode(errors="replace") for word in words], pa.string())
    )
    tokens = pc.split_pattern_regex(lowercase_words, _BETWEEN_TERMS)
    terms = tokens.flatten().dictionary_encode()
    term_ids_by_word = pa.ListArray.from_arrays(tokens.offsets, terms.indices).take(
        word_ids
    )
    rows = np.repeat(
        np.repeat(np.arange(len(texts)), np.diff(offsets)),
        term_ids_by_word.value_lengths().to_numpy(),
    )
    term_ids = term_ids_by_word.flatten().to_numpy()
    is_non_empty = (pc.binary_length(terms.dictionary).to_numpy() > 0)[term_ids]
    return terms.dictionary, rows[is_non_empty], term_ids[is_non_empty]


def _count_terms(
    texts: pa.Array, vocabulary: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, rows, term_ids = _extract_terms(texts)
    term_ids = (
        pc.index_in(terms, pa.array(vocabulary, pa.string()))
        .fill_null(-1)
        .to_numpy()[term_ids]
    )
    return _count_row_term_pairs(rows[term_ids >= 0], term_ids[term_ids >= 0])


def _count_row_term_pairs(
    rows: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(rows << 32 | term_ids, return_counts=True)
    return pairs >> 32, pairs & (2**32 - 1), counts


def _compute_tf_idf(
    rows: np.ndarray,
    term_ids: np.ndarray,
    counts: np.ndarray,
    idf: np.ndarray,
    factors: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, ...]:
    weights = (1 + np.log(counts)) * idf[term_ids] * factors
    rows, term_ids, weights = (
        column[weights > 0] for column in (rows, term_ids, weights)
    )
    return rows, term_ids, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _iter_sparse_vectors(
    rows: np.ndarray, term_ids: np.ndarray, weights: np.ndarray
) -> Iterator[tuple]:
    for start, stop in pairwise([*np.unique(rows, return_index=True)[1], len(rows)]):
        yield rows[start], term_ids[start:stop], weights[start:stop]
