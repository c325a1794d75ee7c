"""Parse CSV exports for bulk loads into the raw tables. Each file has a header and a source's columns in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lag,
    last,
    length,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    when,
)

from sitelink.operators.relational import join_aggregate, repartition_if_small
from sitelink.schemas import Source
from sitelink.sources.scratch import materialize

# The grammar of RFC 4180. Possessive quantifiers keep long fields from overflowing the stack.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:(?={_QUOTED_PATTERN})|(?!")){_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z'
)
_BOM_PATTERN = r"\A\x{FEFF}"


def parse_csv_files(files: DataFrame, source: Source) -> DataFrame:
    """Split the text ``content`` of each file into records and fields.

    Returns ``_source_file``, the source's columns and ``malformed_record``, which holds the text
    of a record with too few or too many fields and is otherwise null. Text is preserved exactly,
    including line breaks within quotes, which Spark's CSV reader rewrites. Empty fields become null.
    """
    raw_records = regexp_extract_all(
        regexp_replace("content", _BOM_PATTERN, ""), lit(_RECORD_PATTERN), 1
    )
    records = repartition_if_small(files).select(
        "file_name",
        posexplode(array_remove(raw_records, "")).alias("position", "record"),
    )
    return _split_into_fields(records.filter("position > 0"), source)


def with_quote_state(lines: DataFrame) -> DataFrame:
    """Add ``begins_quoted`` and ``ends_quoted`` flags to the lines of files split across tasks.

    A line's end state depends on earlier lines only through its start state. Each chunk is evaluated
    for both start states, then a pass over one row per chunk resolves which one applies.
    """
    text_by_state = {"if_plain": col("line"), "if_quoted": concat(lit('"'), "line")}
    transitions = lines.withColumns(
        {
            name: text.rlike(_UNCLOSED_QUOTE_PATTERN)
            for name, text in text_by_state.items()
        }
    )
    chunk_window = Window.partitionBy("file_name", "chunk").orderBy("place")
    file_window = Window.partitionBy("file_name").orderBy("chunk")
    line_states = materialize(
        _propagate_quote_state(transitions, chunk_window), "csv-lines"
    )
    chunks = line_states.groupBy("file_name", "chunk").agg(
        *(max_by(name, "place").alias(name) for name in text_by_state)
    )
    starts_quoted = (
        lag("if_plain", default=False).over(file_window).alias("chunk_is_quoted")
    )
    chunk_start_states = _propagate_quote_state(chunks, file_window).select(
        "file_name", "chunk", starts_quoted
    )
    lines_with_state = (
        join_aggregate(line_states, chunk_start_states, ["file_name", "chunk"])
        .withColumn("ends_quoted", expr("if(chunk_is_quoted, if_quoted, if_plain)"))
        .withColumn(
            "begins_quoted",
            coalesce(lag("ends_quoted").over(chunk_window), "chunk_is_quoted"),
        )
        .withColumn(
            "record_in_chunk", count_if(~col("begins_quoted")).over(chunk_window)
        )
    )
    return materialize(lines_with_state, "csv-lines")


def find_files_with_unclosed_quotes(lines_with_state: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each file that ends inside a quoted field."""
    last_lines = lines_with_state.groupBy("file_name").agg(
        max_by("ends_quoted", struct("chunk", "place")).alias("is_open")
    )
    return last_lines.filter("is_open").select("file_name")


def parse_csv_lines(lines_with_state: DataFrame, source: Source) -> DataFrame:
    """Parse the output of :func:`with_quote_state`. Equivalent to :func:`parse_csv_files`, for files of any size."""
    preceding_chunks = (
        Window.partitionBy("file_name")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record_offset = coalesce(
        F.sum(F.max("record_in_chunk")).over(preceding_chunks), lit(0)
    ).alias("records_before")
    numbered = join_aggregate(
        lines_with_state,
        lines_with_state.groupBy("file_name", "chunk").agg(record_offset),
        ["file_name", "chunk"],
    )
    numbered = numbered.withColumn("position", expr("records_before + record_in_chunk"))

    is_multiline = expr("begins_quoted OR ends_quoted")
    concatenated_lines = expr(
        "array_join(sort_array(collect_list(struct(chunk, place, line))).line, '\\n') AS line"
    )
    multiline_records = (
        numbered.filter(is_multiline)
        .groupBy("file_name", "position")
        .agg(concatenated_lines)
    )
    records = (
        numbered.filter(~is_multiline)
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    records = records.withColumn("record", regexp_replace("line", r"\r\z", "")).filter(
        "record != ''"
    )
    headers = records.groupBy("file_name").agg(F.min("position").alias("position"))
    return _split_into_fields(
        join_aggregate(records, headers, ["file_name", "position"], "anti"), source
    )


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over ``window``.

    ``if_plain`` and ``if_quoted`` hold the end state for each start state. A transition preserves,
    toggles or resets the state, so only the last reset and the toggles after it matter.
    """
    flipped = col("flipped")
    transitions = transitions.withColumn(
        "flipped", count_if(expr("if_plain AND NOT if_quoted")).over(window) % 2 == 1
    )
    last_reset = last(
        expr("if(if_plain = if_quoted, if_plain != flipped, NULL)"), ignorenulls=True
    ).over(window)
    start_states = {"if_plain": False, "if_quoted": True}
    return transitions.withColumns(
        {
            name: coalesce(last_reset, lit(state)) != flipped
            for name, state in start_states.items()
        }
    )


def _split_into_fields(records: DataFrame, source: Source) -> DataFrame:
    fields = regexp_extract_all(
        concat("record", lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    parsed = records.select(
        "file_name", "record", transform(fields, _unquote).alias("fields")
    ).selectExpr(
        "file_name AS _source_file",
        *(
            f"get(fields, {position}) AS {name}"
            for position, name in enumerate(source.columns)
        ),
        f"if(array_size(fields) = {len(source.columns)}, NULL, record) AS malformed_record",
    )
    return materialize(parsed, "csv-records")


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def filter_well_formed(records: DataFrame) -> DataFrame:
    return records.filter("malformed_record IS NULL").drop("malformed_record")


def filter_malformed(records: DataFrame) -> DataFrame:
    return records.filter("malformed_record IS NOT NULL").select(
        "_source_file", "malformed_record"
    )
