"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    ceil,
    col,
    explode,
    get,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from sitelink.llm.batches import iter_slices_by_bytes, get_bytes_and_offsets
from sitelink.llm.byte_network import WINDOW_BYTES, ByteNetwork, split_into_windows
from sitelink.llm.frames import with_struct_fields

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 2_000

_LETTER_PATTERN = r"\p{L}"
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language by averaging its window probabilities, weighted by letter byte count."""
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            has_letter = (
                pc.match_substring_regex(texts, _LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            windows, text_indices = split_into_windows(*get_bytes_and_offsets(texts))
            weights = (
                np.count_nonzero((windows - ord("a") < 26) | (windows >= 0x80), axis=1)
                * has_letter[text_indices]
            )
            np.add.at(
                scores[:, 1:],
                text_indices,
                self.network.probabilities(windows) * weights[:, None],
            )
            scores /= np.maximum(scores.sum(axis=1, keepdims=True), 0.5)
        predictions = pa.array([UNDETERMINED_LANGUAGE, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores.max(axis=1))], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_docs: DataFrame,
    max_windows: int = 64_000,
    filters_per_width: int = 16,
    steps: int = 1_000,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a sample of at most ``max_windows`` 128-byte windows.

    The sample is stratified equally by language and drawn from all windows of all texts by hashing the
    text, so the model does not depend on ids or partitioning. Rows with no label or no letters are
    ignored, and duplicate rows are sampled once. Use more filters and steps for more languages.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    encoded = valid_docs.select(
        "lang",
        col("text").cast("binary").alias("bytes"),
        xxhash64("text").alias("text_hash"),
    )
    windows_per_language = encoded.groupBy("lang").agg(
        F.sum(ceil(length("bytes") / WINDOW_BYTES))
    )
    counts = dict(
        windows_per_language.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return LanguageModel([], None)

    sampling_rates = [max_windows / len(counts) / count for count in counts.values()]
    sample = (
        encoded.withColumn(
            "number", array_position(lit(list(counts)), col("lang")).cast("int") - 1
        )
        .withColumn(
            "start", explode(sequence(lit(1), length("bytes"), lit(WINDOW_BYTES)))
        )
        .withColumn(
            "draw",
            pmod(xxhash64("text_hash", "start"), 2**53)
            / 2**53
            / get(lit(sampling_rates), "number"),
        )
        .filter("draw < 1")
        .select(
            "draw",
            "number",
            substring("bytes", col("start"), WINDOW_BYTES).alias("window"),
        )
        .distinct()
        .orderBy("draw", "number")
        .limit(max_windows)
        .toArrow()
    )
    if not sample.num_rows:
        return LanguageModel([], None)
    windows, row_indices = split_into_windows(
        *get_bytes_and_offsets(sample["window"].combine_chunks())
    )
    first_window_indices = np.unique(row_indices, return_index=True)[1]
    network = ByteNetwork.train(
        windows[first_window_indices],
        sample["number"].to_numpy(),
        filters_per_width,
        steps,
    )
    return LanguageModel(list(counts), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, computed from the full ``text`` and no other column.

    The result is 'und' with score 0 if the text is null or has no letters, or if the model is
    untrained. Ties go to the first language by name. Duplicate rows are kept. There is no shuffle.
    """

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.predict(batch)
                for batch in iter_slices_by_bytes(texts, _BATCH_BYTES)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    return with_struct_fields(
        docs, predict_language.asNondeterministic()("text"), ["lang_pred", "score"]
    )
