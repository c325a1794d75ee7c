"""DuckDB SQL equivalents of the ingestion queries that read decoded rows."""

from sitelink.queries.expressions_sql import WHITE_SPACE, union_all, with_ctes
from sitelink.schemas import DOCUMENTS, SOURCES


def _trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


_SHEET_ROWS = f"""
    SELECT *, min(row_no) FILTER (row_no <= 15 AND {_trim_whitespace("cells[1]")} = 'Certificate Number')
                  OVER (PARTITION BY file_name) AS header_row
    FROM export_sheet_rows
"""

DETECT_HEADER = f"""
    SELECT file_name, header_row,
           CASE WHEN header_row IS NOT NULL THEN count(*) FILTER (row_no > header_row AND list_count(cells) > 0) END
               AS data_rows,
           (arg_min(total, row_no) FILTER (row_no < header_row AND length(total) BETWEEN 1 AND 18))::BIGINT
               AS declared_rows,
           data_rows = declared_rows AS is_complete
    FROM (SELECT *, regexp_extract(cells[1], '^Total Records: ([0-9]+)', 1) AS total FROM ({_SHEET_ROWS}))
    GROUP BY file_name, header_row
"""

_CELLS_BY_HEADING = ", ".join(
    f"cells[list_position(headings, '{name}')] AS {name}" for name in DOCUMENTS.columns
)

CONFORM_SHEET_ROWS = with_ctes(
    f"""
    SELECT file_name AS _source_file, row_no, {_CELLS_BY_HEADING}
    FROM sheet_rows JOIN headers USING (file_name)
    WHERE row_no > header_row AND coalesce({", ".join(DOCUMENTS.columns)}) IS NOT NULL
      AND len(list_intersect(headings, {list(DOCUMENTS.columns)})) = list_count(headings)
    """,
    sheet_rows=_SHEET_ROWS,
    headers=f"""
        SELECT file_name, list_transform(cells, lambda cell: replace(lower({_trim_whitespace("cell")}), ' ', '_'))
                   AS headings
        FROM sheet_rows WHERE row_no = header_row
    """,
)

LOAD_COUNTS = union_all(f"""
    SELECT '{table}' AS table_name, _load_batch_id, _source_file, count(*) AS row_count,
           count(DISTINCT {source.id_column}) AS distinct_ids, max(_loaded_at) AS loaded_at
    FROM {table} GROUP BY ALL
    """ for source in SOURCES for table in (source.raw_table, source.change_table))
