"""Tests that successive full exports produce a change feed from which each snapshot can be reconstructed."""

from datetime import timedelta

import pytest

from sitelink.cli import main
from sitelink.operators.differences import record_changes
from sitelink.plans import change_feed
from sitelink.queries.ingestion import export_change_feed
from sitelink.schemas import AUDITS, SITES
from sitelink.sources.warehouse import Warehouse
from tests.support.example import (
    ALDER,
    BIRCH,
    CEDAR,
    ELM,
    TODAY,
    audit,
    create_source_df,
    site,
    site_id,
)
from tests.support.frames import assert_rows
from tests.support.workbooks import write_exports

FIRST, SECOND, THIRD = (TODAY + timedelta(days=offset) for offset in range(3))


def test_change_detection_compares_distinct_rows_per_key_exactly(spark):
    unchanged_rows = [audit("same", *ALDER), audit("same", *BIRCH, standard=None)]
    old_rows = [
        *unchanged_rows,
        audit("gone", *ALDER),
        audit("grown", *ALDER),
        audit("blanked", *ALDER, standard=None),
        audit("shifted", "x", None, None, None),
        audit(None, *ALDER),
    ]
    new_rows = [
        *(row | {"_source_file": "other.xlsx"} for row in unchanged_rows[::-1] * 500),
        audit("GONE", *ALDER),
        *[
            audit("grown", *ALDER, _source_file="new.xlsx"),
            audit("grown", *BIRCH, _source_file="new.xlsx"),
        ]
        * 2,
        audit("blanked", *ALDER, standard=""),
        audit("shifted", None, "x", None, None),
    ]
    changes_df = record_changes(
        create_source_df(spark, AUDITS, old_rows),
        create_source_df(spark, AUDITS, new_rows),
        AUDITS,
    )
    assert_rows(
        changes_df.select("record_id", "change_kind").distinct(),
        [
            ("gone", "removed"),
            ("GONE", "added"),
            ("grown", "changed"),
            ("blanked", "changed"),
            ("shifted", "changed"),
        ],
    )
    multi_row_changes_df = changes_df.filter("record_id = 'grown'")
    assert_rows(
        multi_row_changes_df.selectExpr(
            "old.sitename AS was",
            "old._source_file AS was_in",
            "new.sitename",
            "new._source_file",
        ),
        [
            (ALDER[0], "export.xlsx", ALDER[0], "new.xlsx"),
            (None, None, BIRCH[0], "new.xlsx"),
        ],
    )


def test_change_feed_is_complete_after_failed_interrupted_and_repeated_loads(
    spark, tmp_path, monkeypatch, capsys
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    exports_dir = tmp_path / "exports"
    root = str(tmp_path / "root")
    warehouse = Warehouse(spark, root)
    write_exports(
        exports_dir,
        FIRST,
        {SITES: [site(1, *ALDER), site(2, *BIRCH)], AUDITS: [audit("A1", *ALDER)]},
    )
    write_exports(exports_dir, SECOND, {SITES: [site(1, *ALDER), site(4, *ELM)]})
    assert main(["load-changes", "--exports", str(exports_dir), "--root", root]) == 1
    assert "no file of audits" in capsys.readouterr().err

    corrected_rows = [site(1, *ALDER), site(3, *CEDAR), site(None, *ELM)]
    write_exports(exports_dir, SECOND, {SITES: corrected_rows})
    write_exports(
        exports_dir, THIRD, {SITES: [site(1, *ELM), site(2, *BIRCH), site(3, *CEDAR)]}
    )
    write_exports(exports_dir, THIRD, {AUDITS: [audit("A1", *BIRCH)]})
    tables_before = warehouse.tables()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(change_feed, "record_changes", raise_interrupt)
        export_change_feed(spark, None, root, str(exports_dir))
    assert warehouse.tables() == tables_before

    assert_rows(
        export_change_feed(spark, None, root, str(exports_dir)),
        [
            (FIRST, "sites", site_id(1), "added", None),
            (FIRST, "sites", site_id(2), "added", None),
            (FIRST, "audits", "A1", "added", None),
            (SECOND, "sites", site_id(2), "removed", FIRST),
            (SECOND, "sites", site_id(3), "added", FIRST),
            (THIRD, "sites", site_id(1), "changed", SECOND),
            (THIRD, "sites", site_id(2), "added", SECOND),
            (THIRD, "audits", "A1", "changed", FIRST),
        ],
    )
    feed_table = change_feed.feed_name(SITES)
    assert (
        warehouse.tables()[feed_table].parts[str(FIRST)]
        == tables_before[feed_table].parts[str(FIRST)]
    )
    assert_rows(
        warehouse.read("rejects/sites_feed").select("export_date", "reason"),
        [(SECOND, "missing siteid")],
    )
    for export_date, expected_sites in {
        SECOND: {1: ALDER, 3: CEDAR},
        THIRD: {1: ELM, 2: BIRCH, 3: CEDAR},
    }.items():
        snapshot_df = change_feed.read_records_as_of(
            warehouse, SITES, export_date
        ).select("siteid", "sitename")
        assert_rows(
            snapshot_df,
            [
                (site_id(number), site_fields[0])
                for number, site_fields in expected_sites.items()
            ],
        )
