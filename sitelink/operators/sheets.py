"""Conform decoded spreadsheet rows, whose layout varies by file, to a fixed raw schema.

Sheet rows have a ``file_name``, a 1-based ``row_no`` and a string array of ``cells``. Header metadata
is aggregated per file and joined back, so a file's rows never need to be shuffled to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    expr,
    get,
    lower,
    regexp_extract,
    struct,
    transform,
    translate,
    when,
)

from sitelink.functions.text import strip_white_space
from sitelink.schemas import Source

# Number of leading rows to scan for a header that follows title rows.
HEADER_SEARCH_ROWS = 15

# Matches the title row in which the regulator declares an export's record count.
DECLARED_TOTAL_PATTERN = r"\ATotal Records: ([0-9]{1,18})(?![0-9])"

LOADABLE = "ok"

_ROW_COLUMNS = ("row_no", "cells", "error")
_HAS_VALUE = "exists(cells, cell -> cell IS NOT NULL)"


def _is_header(source: Source) -> Column:
    if source.header_marker is None:
        return expr(f"row_no = 1 AND {_HAS_VALUE}")
    return expr(f"row_no <= {HEADER_SEARCH_ROWS}") & (
        strip_white_space(get("cells", 0)) == source.header_marker
    )


def _normalize_column_name(heading: Column) -> Column:
    return translate(lower(strip_white_space(heading)), " ", "_")


def detect_header(sheet_rows: DataFrame, source: Source) -> DataFrame:
    """Find each file's ``header_row`` and check its data row count against the total declared in its title."""
    declared_total = regexp_extract(
        get("cells", 0), DECLARED_TOTAL_PATTERN, 1
    ).try_cast("bigint")
    title = when(
        declared_total.isNotNull(), struct("row_no", declared_total.alias("total"))
    )
    return (
        sheet_rows.selectExpr(
            "*",
            f"{_HAS_VALUE} AS has_value",
            f"row_no <= {HEADER_SEARCH_ROWS} AS is_near_top",
        )
        .groupBy("file_name")
        .agg(
            F.min(when(_is_header(source), col("row_no"))).alias("header_row"),
            F.min(when(col("is_near_top"), title)).alias("title"),
            expr("count_if(has_value) AS filled_rows"),
            expr(
                "collect_set(row_no) FILTER (WHERE has_value AND is_near_top) AS filled_near_top"
            ),
        )
        .selectExpr(
            "file_name",
            "header_row",
            """nvl2(header_row, filled_rows - array_size(filter(filled_near_top, row_no -> row_no <= header_row)), NULL)
               AS data_rows""",
            "if(title.row_no < header_row, title.total, NULL) AS declared_rows",
        )
        .selectExpr("*", "data_rows = declared_rows AS is_complete")
    )


def detect_sheet_layouts(sheet_rows: DataFrame, source: Source) -> DataFrame:
    """Validate each file's header, returning a ``verdict`` and the ``positions`` of the source's columns.

    The verdict is 'unreadable', 'no_header', 'unknown_column', 'repeated_column' or 'ok'.
    Missing columns are allowed. File metadata columns, such as the export date, are preserved.
    """
    file_columns = [name for name in sheet_rows.columns if name not in _ROW_COLUMNS]
    expected_columns = f"array({', '.join(repr(name) for name in source.columns)})"
    header_cells = col("header.cells")
    per_file = sheet_rows.groupBy(*file_columns).agg(
        F.min(when(_is_header(source), struct("row_no", "cells"))).alias("header"),
        expr(f"max(if({_HAS_VALUE}, row_no, NULL)) AS last_row"),
        expr(
            "max(error) AS error"
            if "error" in sheet_rows.columns
            else "string(NULL) AS error"
        ),
    )
    return (
        per_file.withColumn(
            "headings",
            (
                transform(header_cells, _normalize_column_name)
                if source.header_marker
                else header_cells
            ),
        )
        .withColumn("named", array_compact("headings"))
        .withColumn("unknown", expr(f"array_except(named, {expected_columns})"))
        .selectExpr(
            *file_columns,
            f"""CASE WHEN error IS NOT NULL THEN 'unreadable'
                     WHEN header IS NULL THEN 'no_header'
                     WHEN array_size(unknown) > 0 THEN 'unknown_column'
                     WHEN array_distinct(named) != named THEN 'repeated_column'
                     ELSE '{LOADABLE}' END AS verdict""",
            "header.row_no AS header_row",
            f"array_join(sort_array(array_except({expected_columns}, named)), ',') AS missing_columns",
            "array_join(sort_array(unknown), ',') AS unknown_columns",
            "error",
            "last_row",
            f"transform({expected_columns}, name -> int(array_position(headings, name)) - 1) AS positions",
        )
    )


def get_rejected_files(layouts: DataFrame) -> DataFrame:
    """Return the name and rejection reason of each file that cannot be loaded."""
    return layouts.filter(col("verdict") != LOADABLE).drop("last_row", "positions")


def conform_columns(
    sheet_rows: DataFrame, layouts: DataFrame, source: Source
) -> DataFrame:
    """Extract records from the loadable files, mapping each cell unchanged to its raw column.

    Exports with title rows also contain blank padding rows, which are dropped. In other
    exports, a blank row between records is kept for the data quality checks to flag.
    """
    valid_layouts = layouts.filter(col("verdict") == LOADABLE).select(
        "file_name", "header_row", "last_row", "positions"
    )
    records = (
        sheet_rows.join(valid_layouts, "file_name")
        .filter("row_no > header_row AND row_no <= last_row")
        .selectExpr(
            "file_name AS _source_file",
            *(["export_date"] if "export_date" in sheet_rows.columns else []),
            "row_no",
            *(
                f"get(cells, positions[{index}]) AS {name}"
                for index, name in enumerate(source.columns)
            ),
        )
    )
    return drop_blank_rows(records, source) if source.header_marker else records


def drop_blank_rows(records: DataFrame, source: Source) -> DataFrame:
    """Drop rows in which every business column is null; whitespace counts as a value."""
    return records.dropna(how="all", subset=list(source.columns))
