"""Test queries on the sample workbooks against reference results: plain Python for parsing, DuckDB for the build."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from sitelink.cli import main
from sitelink.operators.sheets import detect_header
from sitelink.plans import build, refresh
from sitelink.queries import ingestion, streams
from sitelink.schemas import AUDITS, DOCUMENTS, SITES, SOURCES
from sitelink.sources.warehouse import Warehouse
from tests.support import brute_force
from tests.support.frames import assert_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def files(data_dir):
    files = pq.read_table(f"{data_dir}/export_workbooks.parquet").to_pylist()
    for file in files:
        (file["source"],) = (
            source for source in SOURCES if source.name == file["source_name"]
        )
        file["cells"] = brute_force.parse_sample_sheet(file["content"])
        file["judgement"], file["records"] = brute_force.validate_sheet(
            file["cells"], file["source"]
        )
    return files


@pytest.fixture(scope="module")
def days(files):
    grouped = defaultdict(lambda: defaultdict(list))
    for file in sorted(files, key=lambda file: file["export_date"]):
        grouped[file["export_date"]][file["source"]].append(file)
    return grouped


def test_read_workbooks(spark, data_dir, files):
    cells = [
        (file["file_name"], *position, text)
        for file in files
        for position, text in (file["cells"] or {}).items()
    ]
    assert_rows(ingestion.read_workbooks(spark, data_dir), cells)


def test_validate_workbooks(spark, data_dir, files):
    expected = [
        (file["file_name"], file["source_name"], *file["judgement"]) for file in files
    ]
    assert len({row[2] for row in expected}) > 2
    assert_rows(ingestion.validate_workbooks(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (ingestion.load_site_workbooks, SITES),
        (ingestion.load_audit_workbooks, AUDITS),
        (ingestion.load_document_workbooks, DOCUMENTS),
    ],
)
def test_load_workbooks(spark, data_dir, files, query, source):
    source_files = [file for file in files if file["source"] is source]
    expected = [
        (file["file_name"], file["export_date"], *row)
        for file in source_files
        for row in file["records"]
    ]
    assert_rows(query(spark, data_dir), expected)


def test_reload_overwrites_rows_and_records_rejected_files(
    spark, data_dir, files, tmp_path
):
    audit_files = [file for file in files if file["source"] is AUDITS]
    for _ in range(2):
        assert (
            main(
                [
                    "query",
                    "load_audit_workbooks",
                    "--data",
                    data_dir,
                    "--root",
                    str(tmp_path),
                ]
            )
            == 0
        )
    warehouse = Warehouse(spark, str(tmp_path))
    batch_counts_df = (
        warehouse.read("archive/raw_audits").groupBy("_load_batch_id").count()
    )
    assert_rows(
        batch_counts_df.select("count"),
        [(sum(len(file["records"]) for file in audit_files),)],
    )
    rejected_files = [
        (file["file_name"],) for file in audit_files if file["judgement"][0] != "ok"
    ]
    assert_rows(
        warehouse.read("rejects/audits_files").select("file_name"), rejected_files
    )


def test_stream_workbook_loads(spark, data_dir, files):
    expected = [
        (
            file["file_name"],
            file["source_name"],
            file["export_date"],
            file["judgement"][0],
            len(file["records"]),
        )
        for file in files
    ]
    assert_rows(streams.stream_workbook_loads(spark, data_dir), expected)


def test_load_raw_exports(spark, data_dir, days):
    last_loaded = dict.fromkeys(SOURCES, (0, None))
    expected = []
    for day, by_source in days.items():
        status = "loaded"
        for source in SOURCES:
            invalid_count = sum(
                file["judgement"][0] != "ok" for file in by_source[source]
            )
            status = (
                "skipped"
                if status != "loaded"
                else "failed" if invalid_count else "loaded"
            )
            if status == "loaded":
                last_loaded[source] = (
                    sum(len(file["records"]) for file in by_source[source]),
                    day,
                )
            expected.append(
                (
                    day,
                    source.name,
                    len(by_source[source]),
                    invalid_count,
                    status,
                    *last_loaded[source],
                )
            )
    assert_rows(ingestion.load_raw_exports(spark, data_dir), expected)


def test_files_without_header_are_recorded_in_rejects(spark, data_root, tmp_path):
    rows = pq.read_table(data_root / "sf0.1" / "export_sheet_rows.parquet").to_pylist()
    first_cells = (
        (row["file_name"], row["cells"][0] or "")
        for row in rows
        if row["row_no"] <= 15 and row["cells"]
    )
    files_with_header = {
        name for name, cell in first_cells if cell.strip() == "Certificate Number"
    }
    expected = {row["file_name"] for row in rows} - files_with_header
    ingestion.detect_header(spark, str(data_root / "sf0.1"), str(tmp_path))
    assert expected
    assert_rows(
        Warehouse(spark, str(tmp_path)).read("rejects/files_without_header"),
        zip(expected),
    )


def test_legacy_workbook_row_counts_match_declared_totals(spark, data_root, tmp_path):
    rows_df = ingestion.read_legacy_workbooks(
        spark, str(data_root / "sf0.1"), str(tmp_path)
    )
    headers = detect_header(rows_df, DOCUMENTS).collect()
    rejected_files = (
        Warehouse(spark, str(tmp_path))
        .read("rejects/unreadable_legacy_files")
        .collect()
    )
    file_names = pq.read_table(data_root / "sf0.1" / "legacy_workbooks.parquet")[
        "file_name"
    ].to_pylist()
    assert sorted(row.file_name for row in headers + rejected_files) == sorted(
        file_names
    )
    # Some sample files do not declare a row count, and a few declare an incorrect one.
    count_matches = [
        row.is_complete for row in headers if row.declared_rows is not None
    ]
    assert rejected_files and sum(count_matches) > 0.95 * len(count_matches) > 200
