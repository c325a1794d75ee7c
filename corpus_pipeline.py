"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last return the ``documents`` columns.
Extra columns are ignored, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from sitelink.llm.jaccard_join import JaccardJoin
from sitelink.llm.language import UNDETERMINED_LANGUAGE, identify_language
from sitelink.llm.queries import (
    train_default_language_model,
    build_default_mixture,
    build_training_sequences,
)
from sitelink.llm.sanitization import sanitize
from sitelink.llm.tables import read_table
from sitelink.sources.scratch import new_scratch_path, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts with no letters or a language score below 0.5, and fill null ``lang`` with the prediction.

    Null and empty texts are dropped. Duplicate rows and rows with nulls in other columns are kept.
    """
    predictions_df = identify_language(
        docs.select(COLUMNS), train_default_language_model(docs)
    )
    accepted_df = predictions_df.filter(
        (col("lang_pred") != UNDETERMINED_LANGUAGE)
        & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return accepted_df.withColumn("lang", coalesce("lang", "lang_pred")).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Rows are also deduplicated by id. Rows with a null id and texts with no words are never treated as duplicates.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs.select(COLUMNS))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it. No rows are dropped, and null texts remain null."""
    sanitized_text = col("sanitized_text")
    sanitized_df = sanitize(docs.select(COLUMNS)).withColumns(
        {"text": sanitized_text, "n_chars": length(sanitized_text).cast("long")}
    )
    return sanitized_df.select(COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return documents in training order, upsampling or downsampling each source to its target weight.

    Null is treated as its own source. Duplicate rows count once, and texts with no words are never sampled.
    """
    return build_default_mixture(docs).apply_to(docs.select(COLUMNS))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per training sequence. Duplicates are kept; a null text becomes one end token."""
    return build_training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("pii", hide_personal_data),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each stage on ``documents``, writing its output to shared storage and cleaning up its scratch tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
