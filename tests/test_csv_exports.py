import csv
import io
import random

import pyarrow.parquet as pq

from sitelink.cli import main
from sitelink.queries.ingestion import read_csv_exports
from sitelink.schemas import AUDITS
from sitelink.sources.csv_exports import (
    parse_csv_files,
    parse_csv_lines,
    filter_well_formed,
    with_quote_state,
)
from sitelink.sources.folders import read_csv_files, csv_lines
from sitelink.sources.warehouse import Warehouse
from tests.support.frames import assert_rows, collect_row_counts

HEADER = ",".join(AUDITS.columns)


def parse_expected_records(files: dict[str, str]) -> list[tuple]:
    """Parse the expected records with the standard library's CSV reader."""
    return [
        (name, *(field or None for field in fields))
        for name, text in files.items()
        for fields in [
            row
            for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
            if row
        ][1:]
        if len(fields) == len(AUDITS.columns)
    ]


def test_parsed_sample_files_match_stdlib_csv_reader(spark, data_root):
    files = pq.read_table(data_root / "sf0.01" / "audit_csv_files.parquet").to_pylist()
    expected = parse_expected_records(
        {file["file_name"]: file["content"] for file in files}
    )
    assert_rows(read_csv_exports(spark, str(data_root / "sf0.01")), expected)


def write_edge_case_files(exports_dir, note_length: int) -> dict[str, str]:
    """302 records, and one among malformed ones, all made up for the test."""
    rng = random.Random(5)
    tokens = ['"', ",", "\n", "\r\n", "\r", "\\", " ", "#", "N/A", "𠮷", "\u2028"]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in AUDITS.columns]
        for _ in range(300)
    ]
    records += [records[0], ['long "note", ' * note_length, *"bcdefgh"]]
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(records)
    files = {
        "awkward + 1%.CSV": f"\ufeff\r\n{HEADER}\r\n{buffer.getvalue()}",
        "ragged.csv": f'{HEADER}\n\na,b\n1,2,3,4,5,6,7,8,9\n"",5" pipe,,,,,,last',
    }
    exports_dir.mkdir()
    for name, content in files.items():
        (exports_dir / name).write_bytes(content.encode())
    return files


def test_load_preserves_edge_case_fields_and_is_idempotent(spark, tmp_path):
    exports_dir = tmp_path / "files"
    root = str(tmp_path / "warehouse")
    files = write_edge_case_files(exports_dir, note_length=5000)
    assert (
        main(["load-csv", "audits", "--exports", str(exports_dir), "--root", root]) == 0
    )
    warehouse = Warehouse(spark, root)
    assert_rows(
        warehouse.read("raw/raw_audits").select("_source_file", *AUDITS.columns),
        parse_expected_records(files),
    )

    assert_rows(
        read_csv_exports(spark, "", root, str(exports_dir)),
        parse_expected_records(files),
    )
    assert warehouse.read("raw/raw_audits").count() == 303
    rejected_df = warehouse.read("rejects/audits_csv_records")
    assert_rows(
        rejected_df, [("ragged.csv", "a,b"), ("ragged.csv", "1,2,3,4,5,6,7,8,9")]
    )


def test_large_file_is_read_in_multiple_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    exports_dir = tmp_path / "files"
    files = write_edge_case_files(exports_dir, note_length=100)
    (exports_dir / "notes.txt").write_text("not\nan,export,,,,,,")

    lines_df = csv_lines(session, str(exports_dir))
    assert lines_df.select("chunk").distinct().count() > 20
    records_df = parse_csv_lines(with_quote_state(lines_df), AUDITS)
    assert_rows(filter_well_formed(records_df), parse_expected_records(files))
    assert collect_row_counts(records_df) == collect_row_counts(
        parse_csv_files(read_csv_files(spark, str(exports_dir)), AUDITS)
    )


def test_large_file_with_unclosed_quote_fails_and_reports_file_name(
    spark, tmp_path, capsys
):
    (tmp_path / "cut.csv").write_text(f'{HEADER}\n1,2,3,4,5,6,7,"Ire\nland')
    assert (
        main(
            [
                "load-csv",
                "audits",
                "--large",
                "--exports",
                str(tmp_path),
                "--root",
                str(tmp_path / "root"),
            ]
        )
        == 1
    )
    assert "cut.csv (unclosed_quote)" in capsys.readouterr().err
