"""Queries that apply the corpus operators to the tables in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from sitelink.llm.embedding_dedup import find_near_duplicate_vectors
from sitelink.llm.encoding import Vocabulary
from sitelink.llm.identifiers import DETECTORS
from sitelink.llm.jaccard_join import JaccardJoin
from sitelink.llm.language import LanguageModel, identify_language, train_language_model
from sitelink.llm.mixing import DataMixture, mix_sources, cyclic_weights
from sitelink.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from sitelink.llm.sanitization import TERM_DETECTOR, sanitize
from sitelink.llm.tables import read_table
from sitelink.llm.token_counts import count_tokens
from sitelink.llm.toxicity import score_toxicity, train_toxicity_model

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of the PII spans, and all spans to redact."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: format_string("%s:%d:%d", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return sanitize(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS),
        sha2(
            format_spans(
                F.filter("spans", lambda span: span.kind != TERM_DETECTOR.kind)
            ),
            256,
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans(TERM_DETECTOR.kind),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the number of words sampled from it."""
    return build_default_mixture(read_table(spark, data_dir, "documents")).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(docs, train_default_language_model(docs))
    return predictions.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece with its position in a training sequence."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label matches at cosine similarity >= 0.98, its component, and whether it is kept."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        Vocabulary.read(TOKENIZER_FILE, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, matching on three-word shingles at Jaccard similarity >= 0.9."""
    return JaccardJoin(width=3, threshold=0.9).components(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence. A third of the labels are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    scored = score_toxicity(
        docs,
        train_toxicity_model(
            docs, read_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def build_default_mixture(docs: DataFrame) -> DataMixture:
    """Build a mixture with the corpus's word count, source weights cycling through 1, 2 and 3, and at most three epochs."""
    return mix_sources(docs, cyclic_weights(1, 2, 3), share=1.0, max_epochs=3)


def train_default_language_model(docs: DataFrame) -> LanguageModel:
    """Train on three quarters of the documents, holding out the rest for evaluation."""
    return train_language_model(docs.filter(~_is_language_holdout()))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents and return each piece's placement, with a checksum instead of its token ids."""
    pieces = _build_default_pieces(docs, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences, each with its token ids and the document id and offset of each piece."""
    return assemble_sequences(
        pack_pieces(_build_default_pieces(docs, tokenizer_dir), SEQUENCE_TOKENS)
    )


def _build_default_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return split_into_pieces(
        docs,
        Vocabulary.read(TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )


def _is_language_holdout() -> Column:
    return _assign_fold(4) == 2


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
