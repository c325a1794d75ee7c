"""Group WARC records across archives into captures: the request, response and metadata records of one fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    sha1,
    struct,
    when,
)

from sitelink.llm.frames import broadcast_if_small
from sitelink.operators.relational import first_per_group, join_aggregate
from sitelink.sources.scratch import materialize

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Record types that describe the fetched content. Each such record is the primary record of one capture.
PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")

_RELATED_RECORD_COLUMNS = (
    ("requests", "request"),
    ("metadata", "metadata"),
    ("others", "other"),
)


def assemble_captures(records_df: DataFrame, max_companions: int = 1_000) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``part``, ``response``, ``requests``, ``metadata`` and ``others``.

    Nested records keep all input columns, and arrays are sorted by ``record_id``. Each related record
    is assigned to the primary record reachable in the fewest ``concurrent_to`` hops, with ties going to
    the lowest id. Links are treated as undirected because crawlers differ in which direction they write.
    A record with no reachable primary record, or with no id, gets its own row. Records are deduplicated
    by id, and each appears exactly once. A capture with more than ``max_companions`` related records is
    split into parts of roughly that size; only part 0 contains the response.
    """
    record_type = lower("record_type")
    kind = when(record_type.isin(*PRIMARY_RECORD_TYPES), "centre").when(
        record_type.isin("request", "metadata"), record_type
    )
    record_key = coalesce(
        "record_id", concat(lit("unidentified:"), monotonically_increasing_id())
    )
    keyed_df = records_df.select(
        record_key.alias("id"),
        kind.otherwise("other").alias("kind"),
        struct("*").alias("record"),
    )
    keyed_df = materialize(keyed_df, "records")
    primary_df = keyed_df.filter("kind = 'centre'")
    related_df = keyed_df.filter("kind != 'centre'")

    assignments_df = _resolve_capture_ids(keyed_df)
    part_counts_df = assignments_df.groupBy("capture_id").agg(
        ceil(count("*") / max_companions).alias("parts")
    )
    assignments_df = join_aggregate(
        assignments_df, part_counts_df.filter("parts > 1"), "capture_id", "left"
    )
    joined_df = _deduplicate_records(related_df).join(assignments_df, "id", "left")
    nested_df = joined_df.groupBy(
        coalesce("capture_id", "id").alias("capture_id"),
        expr("int(pmod(xxhash64(id), coalesce(parts, 1))) AS part"),
    ).agg(
        expr(
            "array_sort(collect_list(struct(id, kind, record)), (a, b) -> if(a.id < b.id, -1, 1)) AS members"
        )
    )
    responses_df = _deduplicate_records(primary_df).selectExpr(
        "id AS capture_id", "0 AS part", "record AS response"
    )
    return responses_df.join(nested_df, ["capture_id", "part"], "full").selectExpr(
        "capture_id",
        "part",
        "response",
        *(
            f"coalesce(filter(members, it -> it.kind = '{kind}').record, array()) AS {name}"
            for name, kind in _RELATED_RECORD_COLUMNS
        ),
    )


def deduplicate_payloads(
    records_df: DataFrame, precedence_col: str, min_bytes: int = 1_000
) -> DataFrame:
    """Convert responses with duplicate payloads of at least ``min_bytes`` into revisit records.

    The response with the highest ``precedence_col`` (then ``record_id``) is kept as the original. Duplicates get an
    empty ``payload``, the revisit ``profile`` and a ``refers_to`` link to it. All responses get a SHA-1
    ``payload_digest`` (null hashes as empty). Responses without an id and other record types are never converted.
    """
    missing_columns = [
        name
        for name in ("payload_digest", "refers_to", "profile")
        if name not in records_df.columns
    ]
    records_df = records_df.withColumns(
        dict.fromkeys(missing_columns, lit(None).cast("string"))
    )
    is_response = col("record_type") == "response"
    digest = concat(lit("sha1:"), sha1(coalesce("payload", lit(b""))))
    hashed_df = records_df.withColumn(
        "payload_digest", when(is_response, digest).otherwise(col("payload_digest"))
    )
    is_eligible = (
        is_response & col("record_id").isNotNull() & (length("payload") >= min_bytes)
    )
    keyed_df = hashed_df.select(
        struct("*").alias("row"),
        when(is_eligible, col("payload_digest")).alias("digest"),
    )

    original_id = F.max(struct(col("row")[precedence_col], "row.record_id"))[
        "record_id"
    ].alias("original")
    originals_df = (
        keyed_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(original_id, count("*").alias("n"))
        .filter("n > 1")
    )
    joined_df = keyed_df.join(
        broadcast_if_small(materialize(originals_df, "originals")), "digest", "left"
    )
    revisit_record = (
        col("row")
        .withField("record_type", lit("revisit"))
        .withField("refers_to", col("original"))
        .withField("profile", lit(IDENTICAL_PAYLOAD_PROFILE))
        .withField("payload", lit(b""))
    )
    is_duplicate = col("original") != col("row.record_id")
    return joined_df.select(
        when(is_duplicate, revisit_record).otherwise(col("row")).alias("row")
    ).select("row.*")


def with_original_records(captures_df: DataFrame) -> DataFrame:
    """Add the ``original`` record that each revisit refers to; null for other captures or if it is not found."""
    materialized_df = materialize(captures_df.drop("original"), "captures")
    originals_df = materialized_df.filter(
        "lower(response.record_type) != 'revisit'"
    ).select(col("response").alias("original"))
    has_reference = col("response.refers_to").isNotNull()
    resolved_df = materialized_df.filter(has_reference).join(
        originals_df, expr("response.refers_to = original.record_id"), "left"
    )
    return resolved_df.unionByName(
        materialized_df.filter(~has_reference), allowMissingColumns=True
    )


def _deduplicate_records(keyed_df: DataFrame) -> DataFrame:
    return first_per_group(keyed_df, ["id"], ["kind"])


def _resolve_capture_ids(keyed_df: DataFrame) -> DataFrame:
    """Map each reachable related record's ``id`` to a ``capture_id`` by breadth-first search from primary records."""
    directed_edges_df = keyed_df.select(
        "id", explode("record.concurrent_to").alias("other")
    )
    edges_df = directed_edges_df.union(directed_edges_df.select("other", "id"))
    frontier_df = keyed_df.filter("kind = 'centre'").selectExpr(
        "id", "id AS capture_id"
    )
    unvisited_df = keyed_df.filter("kind != 'centre'").select("id")
    assignments_df = frontier_df.limit(0)
    while True:
        neighbors_df = edges_df.join(unvisited_df, "id", "semi").join(
            frontier_df.withColumnRenamed("id", "other"), "other"
        )
        frontier_df = materialize(
            neighbors_df.groupBy("id").agg(F.min("capture_id").alias("capture_id")),
            "attached",
        )
        assignments_df = assignments_df.union(frontier_df)
        unvisited_df = materialize(
            unvisited_df.join(frontier_df, "id", "anti"), "waiting"
        )
        if unvisited_df.isEmpty() or frontier_df.isEmpty():
            return assignments_df
