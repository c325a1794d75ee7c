"""Helpers for comparing results as multisets of rows and running DuckDB queries on a data directory."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_row_counts(result: DataFrame | pa.Table) -> Counter:
    """Count occurrences of each row tuple. Floats are rounded because sums of doubles may differ in the last bits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [round(v, 9) if isinstance(v, float) else v for v in column.to_pylist()]
        for column in table.columns
    )
    return Counter(zip(*columns, strict=True))


def assert_rows(actual_df: DataFrame, expected) -> None:
    assert collect_row_counts(actual_df) == Counter(expected)


def run_sql(
    statement: str, data_dir: Path | None = None, **tables: pa.Table
) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()
