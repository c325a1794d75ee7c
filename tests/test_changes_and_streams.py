"""Tests that streaming late, duplicate and multi-batch changes gives the same result as a single batch run."""

import shutil
import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sitelink.cli import main
from sitelink.queries import streams, streams_sql
from sitelink.schemas import AUDITS, DOCUMENTS, SITES
from sitelink.sources import tables
from sitelink.sources.warehouse import Update, Warehouse
from sitelink.streaming import workbooks
from tests.support.example import (
    ALDER,
    BIRCH,
    DOGWOOD,
    ELM,
    QUINCE,
    ROWS,
    TODAY,
    audit,
    make_change,
    write_change_file,
    make_document,
    site,
    site_id,
    table,
    write_raw_tables,
)
from tests.support.frames import assert_rows, collect_row_counts, run_sql
from tests.support.workbooks import write_exports

NEW_REPORT = make_document("C10", "GMPNC", *DOGWOOD, "2024-12-30")

FIRST_BATCH = {
    DOCUMENTS: [
        make_change(1, 30, NEW_REPORT),
        make_change(
            2,
            30,
            make_document(
                "C9", "GMPC", *BIRCH, "2024-02-02", last_updated_date="2024-12-01"
            ),
        ),
        make_change(3, 30, make_document(None, "GMPNC", *QUINCE, None)),
    ],
    AUDITS: [
        make_change(1, 30, audit("A1", *ALDER)),
        make_change(2, 30, audit("A9", *ELM, auditdate="n/a")),
    ],
    SITES: [
        make_change(1, 30, site(9, *ELM, isdeleted="yes", siteid=f"{{{site_id(9)}}}")),
        make_change(2, 30, site(30, *QUINCE)),
    ],
}

# The second batch replays the first, adds stale versions of its rows, and assigns a document to another site.
SECOND_BATCH = {
    DOCUMENTS: [
        *FIRST_BATCH[DOCUMENTS],
        make_change(4, 60, NEW_REPORT),
        make_change(
            5,
            31,
            make_document(
                "C9", "GMPNC", *BIRCH, "2024-02-02", last_updated_date="2024-11-01"
            ),
        ),
        make_change(6, -9000, make_document("C6", "GMPC", *ELM, "2024-01-15")),
        make_change(
            7,
            60,
            make_document(
                "C2", "GMPNC", *ALDER, "2024-12-01", last_updated_date="pending"
            ),
        ),
    ],
    AUDITS: [
        *FIRST_BATCH[AUDITS],
        make_change(3, 5, audit("A1", *BIRCH)),
        make_change(4, 60, audit("A2", *QUINCE)),
    ],
    SITES: [
        *FIRST_BATCH[SITES],
        make_change(3, 5, site(9, *ELM)),
        make_change(4, 60, site(None, *ALDER)),
    ],
}


@pytest.fixture
def data_dir(tmp_path):
    write_raw_tables(tmp_path)
    write_change_files(tmp_path, FIRST_BATCH)
    return tmp_path


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "warehouse")


def write_change_files(data_dir, batch) -> None:
    for source, rows in batch.items():
        write_change_file(data_dir, source, rows)


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, data_dir, root, monkeypatch
):
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 1)
    write_change_files(data_dir, SECOND_BATCH)
    status_df = streams.stream_site_compliance(spark, str(data_dir), root)
    assert collect_row_counts(status_df) == collect_row_counts(
        run_sql(streams_sql.STREAM_SITE_COMPLIANCE, data_dir)
    )
    assert len(Warehouse(spark, root).tables()["current/site_status"].parts) == 3


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (streams.stream_ncr_alerts, streams_sql.STREAM_NCR_ALERTS),
        (streams.stream_document_upsert, streams_sql.STREAM_DOCUMENT_UPSERT),
        (streams.stream_site_compliance, streams_sql.STREAM_SITE_COMPLIANCE),
        (streams.stream_change_promptness, streams_sql.STREAM_CHANGE_PROMPTNESS),
    ],
    ids=["alerts", "upsert", "status", "promptness"],
)
def test_stream_is_exactly_once_after_post_commit_failure(
    spark, data_dir, root, monkeypatch, query, statement
):
    original_commit = Update.commit

    def commit_then_fail(update):
        original_commit(update)
        if spark.streams.active:
            raise ConnectionError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        patch.setattr(Update, "commit", commit_then_fail)
        query(spark, str(data_dir), root)
    write_change_files(data_dir, SECOND_BATCH)
    assert collect_row_counts(query(spark, str(data_dir), root)) == collect_row_counts(
        run_sql(statement, data_dir)
    )


def test_workbooks_are_ingested_once_despite_checkpoint_loss(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    write_exports(exports_dir, TODAY, {SITES: ROWS[SITES]})
    assert (
        main(
            ["watch", "--exports", str(exports_dir), "--root", str(tmp_path / "first")]
        )
        == 0
    )

    write_exports(exports_dir, TODAY, {AUDITS: ROWS[AUDITS]})
    # Add a deliberately corrupt workbook.
    (exports_dir / f"{TODAY}/audits/cut.xlsx").write_bytes(b"PK")
    root = shutil.copytree(
        tmp_path / "first",
        tmp_path / "second",
        ignore=shutil.ignore_patterns("_streams"),
    )
    assert main(["watch", "--exports", str(exports_dir), "--root", str(root)]) == 0

    warehouse = Warehouse(spark, str(root))
    assert_rows(
        workbooks.read_file_log(warehouse).drop("file_name"),
        [
            ("sites", TODAY, "ok", 12),
            ("audits", TODAY, "ok", 8),
            ("audits", TODAY, "unreadable", 0),
        ],
    )
    assert [
        warehouse.read(workbooks.get_landing_table_name(source)).count()
        for source in (SITES, AUDITS)
    ] == [12, 8]
