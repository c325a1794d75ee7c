"""Exact token counts, for budgeting a training run and finding documents that exceed its context window."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from sitelink.llm.encoding import BATCH_BYTES, Vocabulary
from sitelink.llm.expressions import null_to_empty


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each ``text``, without a shuffle.

    Only the counts are returned from Python. Work is batched by ``batch_bytes`` rather than row count, and
    longer texts are split at boundaries that do not affect the count (see :mod:`sitelink.llm.encoding`).
    Null and empty texts count as 0. Duplicate rows are kept, and no other column is read.
    """

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder(batch_bytes)
        for texts in batches:
            yield pa.array(encoder.count(texts))

    return docs.withColumns(
        {
            "n_bytes": octet_length(null_to_empty("text")).cast("long"),
            "n_tokens": n_tokens("text"),
        }
    )
