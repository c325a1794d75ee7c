"""Compare each query with its DuckDB reference SQL, if any, on sample tables with dirty rows added."""

import importlib
import importlib.util
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sitelink.operators.similarity import join
from sitelink.queries.catalog import QUERIES
from sitelink.schemas import SOURCES
from sitelink.sources.tables import SCHEMAS
from tests.support.frames import collect_row_counts, run_sql


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), name.upper(), None
    )


def add_dirty_rows(table: pa.Table, columns: tuple[str, ...]) -> pa.Table:
    """Add exact duplicates, duplicate keys with null or blank values, and many copies of one row to create skew."""
    rng = random.Random(11)
    rows = table.to_pylist()
    dirty_rows = [
        row
        | {name: rng.choice([None, None, None, " "]) for name in rng.sample(columns, 2)}
        for row in rng.sample(rows, len(rows) // 8)
    ]
    if "change_id" in table.column_names:
        dirty_rows = [row | {"change_id": -i} for i, row in enumerate(dirty_rows, 1)]
    duplicate_rows = rng.sample(rows + dirty_rows, len(rows) // 10) + [rows[0]] * (
        len(rows) // 2
    )
    return pa.Table.from_pylist(dirty_rows + rows + duplicate_rows, table.schema)


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("rough")
    columns = {
        name: source.columns
        for source in SOURCES
        for name in (source.raw_table, source.change_table)
    }
    for name in SCHEMAS:
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        pq.write_table(
            add_dirty_rows(table, columns[name]) if name in columns else table,
            folder / f"{name}.parquet",
        )
    return folder


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    items = (
        item
        for item in request.session.items
        if item.originalname == "test_query_equals_its_sql"
    )
    selected = [
        item.callspec.params["name"] for item in items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: query(spark, str(data_dir)).toArrow(), QUERIES[name]
        )
        for name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_equals_its_sql(results, data_dir, name):
    actual = results[name].result()
    expected = run_sql(get_reference_sql(name), data_dir)
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert collect_row_counts(actual) == collect_row_counts(expected)


@pytest.mark.parametrize(
    "name", ["match_documents", "near_duplicate_sites", "unmatched_record_reasons"]
)
def test_large_block_join_strategies_match_reference_sql(
    spark, data_dir, monkeypatch, name
):
    monkeypatch.setattr(
        join,
        "DEFAULT_LIMITS",
        join.JoinLimits(scan=3, two_passes=5, shard=10, witnesses=4, idle=0),
    )
    assert collect_row_counts(
        QUERIES[name](spark, str(data_dir))
    ) == collect_row_counts(run_sql(get_reference_sql(name), data_dir))
