"""Test the daily refresh job end to end through the CLI, using a folder of workbooks."""

import shutil
from datetime import timedelta

import pytest

from sitelink.cli import main
from sitelink.operators.marts import search_activity
from sitelink.plans import build, ingest, refresh
from sitelink.schemas import AUDITS, DOCUMENTS, SITES
from sitelink.sources.warehouse import Warehouse
from tests.support.example import (
    ALDER,
    DOGWOOD,
    ROWS,
    TODAY,
    audit,
    make_document,
)
from tests.support.frames import assert_rows
from tests.support.workbooks import export, write_exports, xlsx

TOMORROW = TODAY + timedelta(days=1)
ROWS_WITH_NEW_REPORT = ROWS | {
    DOCUMENTS: [*ROWS[DOCUMENTS], make_document("C10", "GMPNC", *ALDER, "2024-12-01")]
}


def run(folder, command: str, export_date) -> int:
    return main(
        [
            command,
            "--exports",
            str(folder / "exports"),
            "--root",
            str(folder / "root"),
            "--date",
            str(export_date),
        ]
    )


@pytest.fixture(scope="module")
def first_day(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("first-day")
    write_exports(folder / "exports", TODAY, ROWS)
    assert run(folder, "refresh", TODAY) == 0
    return folder


@pytest.fixture
def folder(first_day, tmp_path):
    """Return a copy of the exports and the warehouse after one successful refresh."""
    return shutil.copytree(first_day, tmp_path / "copy")


@pytest.fixture
def warehouse(spark, folder):
    return Warehouse(spark, str(folder / "root"))


def assert_published(warehouse, export_date, non_compliant: int) -> None:
    sites_df = refresh.read_published_sites(warehouse).filter(
        "compliance_status = 'non_compliant'"
    )
    assert_rows(sites_df.select("export_date"), [(export_date,)] * non_compliant)
    assert {
        warehouse.last_date(build.published_name(mart))
        for mart in build.LAYERS["marts"]
    } == {export_date}


def test_successful_refresh_publishes_tables_for_sql_queries(folder, warehouse, capsys):
    assert_published(warehouse, TODAY, non_compliant=2)
    statement = "SELECT site_name FROM published_site_compliance WHERE document_count + audit_count = 0"
    assert main(["sql", "--root", str(folder / "root"), statement]) == 0
    assert "|Elm Packaging SAS|" in capsys.readouterr().out

    raw_rows = [warehouse.read(f"raw/{source.raw_table}").first() for source in ROWS]
    assert len({(row["_load_batch_id"], row["_loaded_at"]) for row in raw_rows}) == 1
    assert [row["_source_file"] for row in raw_rows] == [
        f"{TODAY}/{source.name}/export.xlsx" for source in ROWS
    ]


def test_search_activity_treats_backslash_as_literal(spark):
    activity_df = spark.createDataFrame(
        [("A\\B",), ("AB",), ("ends\\",)], "site_name string"
    )
    assert_rows(search_activity(activity_df, "%a\\b%"), [("A\\B",)])
    assert_rows(search_activity(activity_df, "%\\"), [("ends\\",)])


def test_failed_check_skips_downstream_tables_and_publishes_nothing(
    folder, warehouse, capsys
):
    write_exports(
        folder / "exports",
        TOMORROW,
        ROWS_WITH_NEW_REPORT | {AUDITS: [*ROWS[AUDITS], audit("A1", *DOGWOOD)]},
    )
    before = warehouse.tables()
    assert run(folder, "refresh", TOMORROW) == 1
    assert "stage_audits failed" in capsys.readouterr().err

    built_counts = {"site_master": 6, "stage_documents": 10, "match_documents": 10}
    outcomes = (
        dict.fromkeys(build.LAYER_OF, "skipped")
        | dict.fromkeys(built_counts, "built")
        | {"stage_audits": "failed"}
    )
    log_df = (
        warehouse.read(refresh.TABLE_LOG)
        .filter(f"export_date = '{TOMORROW}'")
        .drop("export_date")
    )
    assert_rows(
        log_df,
        [
            (table, outcome, built_counts.get(table))
            for table, outcome in outcomes.items()
        ],
    )
    after = warehouse.tables()
    replaced = {
        table
        for table in outcomes
        if before[build.stored_name(table)] != after[build.stored_name(table)]
    }
    assert replaced == set(built_counts)
    assert warehouse.read("withheld/stage_audits").count() == 9
    assert_published(warehouse, TODAY, non_compliant=2)


@pytest.mark.parametrize("command", ["refresh", "load"])
def test_failed_load_reports_all_invalid_files_and_leaves_their_tables_unchanged(
    folder, warehouse, capsys, command
):
    write_exports(folder / "exports", TOMORROW, ROWS_WITH_NEW_REPORT)
    # These synthetic files are intentionally invalid.
    (folder / f"exports/{TOMORROW}/audits/cut.xlsx").write_bytes(b"PK")
    (folder / f"exports/{TOMORROW}/documents/bare.xlsx").write_bytes(
        xlsx([["no header"]])
    )
    assert run(folder, command, TOMORROW) == 1

    message = capsys.readouterr().err
    assert (
        "audits/cut.xlsx (unreadable)" in message
        and "documents/bare.xlsx (no_header)" in message
    )
    load_dates = [
        warehouse.last_date(f"raw/{source.raw_table}")
        for source in (SITES, AUDITS, DOCUMENTS)
    ]
    assert load_dates == [TOMORROW, TODAY, TODAY]
    assert_published(warehouse, TODAY, non_compliant=2)


def test_load_error_lists_invalid_files_without_truncation(spark, tmp_path):
    # These synthetic files are intentionally unreadable.
    columns = (
        "concat('cut', id) AS file_name",
        "'sites' AS source_name",
        f"date '{TODAY}' AS export_date",
    )
    files_df = spark.range(1_200).selectExpr(*columns, "binary('PK') AS content")
    with pytest.raises(ingest.LoadFailed) as exc_info:
        ingest.load_day(files_df, Warehouse(spark, str(tmp_path)), TODAY)
    assert set(str(exc_info.value).splitlines()[1:]) == {
        f"  cut{i} (unreadable)" for i in range(1_200)
    }


def test_no_workbook_is_silently_skipped(folder, warehouse, capsys):
    export_dir = folder / f"exports/{TODAY}"
    content = export(DOCUMENTS, ROWS_WITH_NEW_REPORT[DOCUMENTS][-1:])
    (export_dir / "documents/PART2.XLSX").write_bytes(content)
    assert run(folder, "load", TODAY) == 0
    assert warehouse.read("raw/raw_gmp_documents").count() == 10

    misplaced = ["documents/late/part3.xlsx", "reports/part4.xls", "part5.xlsx"]
    for name in [*misplaced, "documents/_part6.xlsx"]:
        (export_dir / name).parent.mkdir(exist_ok=True)
        (export_dir / name).write_bytes(content)
    assert run(folder, "refresh", TODAY) == 1
    message = capsys.readouterr().err
    assert (
        all(f"{name} (misplaced)" in message for name in misplaced)
        and "_part6.xlsx" in message
    )
    assert_rows(warehouse.read(refresh.RUN_LOG), [(TODAY, "load_failed")])

    assert (
        main(
            [
                "watch",
                "--exports",
                str(folder / "exports"),
                "--root",
                str(folder / "root"),
            ]
        )
        == 0
    )
    log_df = (
        warehouse.read("logs/files").filter("verdict = 'misplaced'").select("file_name")
    )
    assert_rows(log_df, [(f"{TODAY}/{name}",) for name in misplaced])


def test_refresh_fails_when_a_date_or_source_has_no_files(folder, warehouse, capsys):
    assert run(folder, "refresh", TOMORROW) == 1
    assert "no file of documents" in capsys.readouterr().err
    assert_rows(
        warehouse.read(refresh.RUN_LOG),
        [(TODAY, "succeeded"), (TOMORROW, "load_failed")],
    )

    write_exports(folder / "exports", TOMORROW, {AUDITS: ROWS[AUDITS]})
    assert run(folder, "refresh", TOMORROW) == 1
    assert "no file of sites" in capsys.readouterr().err


def test_backfill_does_not_overwrite_newer_published_marts(folder, warehouse):
    yesterday = TODAY - timedelta(days=1)
    write_exports(folder / "exports", yesterday, ROWS_WITH_NEW_REPORT)
    assert run(folder, "refresh", yesterday) == 0
    assert_published(warehouse, TODAY, non_compliant=2)


def test_load_and_build_can_run_separately(spark, folder, warehouse):
    write_exports(folder / "exports", TOMORROW, ROWS_WITH_NEW_REPORT)
    assert run(folder, "load", TOMORROW) == 0
    assert_published(warehouse, TODAY, non_compliant=2)

    report_path = str(folder / "report")
    assert (
        main(
            [
                "build",
                "--root",
                str(folder / "root"),
                "--date",
                str(TOMORROW),
                "--output",
                report_path,
            ]
        )
        == 0
    )
    assert_rows(spark.read.parquet(report_path).select("released"), [(True,)] * 9)
    assert_published(warehouse, TOMORROW, non_compliant=3)


def test_interrupted_run_commits_nothing_and_rerun_overwrites_same_date(
    folder, warehouse, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    write_exports(folder / "exports", TODAY, ROWS_WITH_NEW_REPORT)
    before = warehouse.tables()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(build, "inspect_tables", raise_interrupt)
        run(folder, "refresh", TODAY)
    assert warehouse.tables() == before

    assert run(folder, "refresh", TODAY) == 0
    assert_published(warehouse, TODAY, non_compliant=3)
    assert_rows(warehouse.read(refresh.RUN_LOG), [(TODAY, "succeeded")])
    assert warehouse.read("raw/raw_gmp_documents").count() == 10
