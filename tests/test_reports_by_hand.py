"""Test reports on the small synthetic dataset against manually computed results."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from sitelink.queries import checks, compliance
from sitelink.schemas import DOCUMENTS, SOURCES
from tests.support.example import (
    ALDER,
    LOADED_AT,
    QUINCE,
    ROWS,
    make_change,
    write_change_file,
    make_document,
    site_id,
    table,
    write_raw_tables,
)
from tests.support.frames import assert_rows

ORGANISATIONS = {"C1": "A", "C2": "A", "C5": "A", "C3": "B", "C4": "B", "C8": "C"}
LOCATIONS = {"C1": "1", "C2": "1", "C5": "2", "C3": "3", "C4": "3"}
DOCUMENTS_WITH_OMS_IDS = [
    row
    | {"oms_organisation_identifier": ORGANISATIONS.get(row["certificate_number"])}
    | {"oms_location_identifier": LOCATIONS.get(row["certificate_number"])}
    for row in ROWS[DOCUMENTS]
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("world")
    write_raw_tables(folder)
    pq.write_table(
        table(DOCUMENTS, DOCUMENTS_WITH_OMS_IDS),
        folder / f"{DOCUMENTS.raw_table}.parquet",
    )
    change_rows = [
        make_document("C10", "GMPC", *ALDER, "2024-12-01"),
        make_document("C11", "GMPC", *ALDER, "2020-01-01"),
        DOCUMENTS_WITH_OMS_IDS[0],
        DOCUMENTS_WITH_OMS_IDS[1] | {"last_updated_date": "2024-04-30"},
        DOCUMENTS_WITH_OMS_IDS[1] | {"document_type": "GMPNC"},
        DOCUMENTS_WITH_OMS_IDS[2] | {"issue_date": "soon"},
    ]
    write_change_file(
        folder, DOCUMENTS, [make_change(i, 1, row) for i, row in enumerate(change_rows)]
    )
    return str(folder)


def test_compliance_periods(spark, data_dir):
    expected = [
        (site_id(1), date(2022, 5, 1), date(2024, 5, 1), "non_compliant", 1),
        (site_id(1), date(2024, 5, 1), None, "compliant", 1),
        (site_id(2), date(2024, 2, 2), None, "non_compliant", 2),
        (site_id(6), date(2021, 1, 10), date(2024, 7, 1), "compliant", 1),
        (site_id(6), date(2024, 7, 1), None, "non_compliant", 1),
        (site_id(10), date(2024, 1, 15), None, "compliant", 1),
    ]
    assert_rows(compliance.compliance_periods(spark, data_dir), expected)


def test_audit_compliance_at_date(spark, data_dir):
    audit_date = date(2024, 6, 1)
    expected = [
        *(
            (audit_id, site_id(7), audit_date, None, None, "unknown")
            for audit_id in ("A1", "A2", "A4")
        ),
        ("A7", site_id(6), audit_date, "GMPC", date(2021, 1, 10), "compliant"),
        ("A8", site_id(2), audit_date, "GMPNC", date(2024, 2, 2), "non_compliant"),
    ]
    assert_rows(compliance.audit_compliance_at_date(spark, data_dir), expected)


def test_company_coverage(spark, data_dir):
    expected = [("A", 2, 1, 1, "partial", 3, 0), ("B", 1, 1, 0, "full", 2, 1)]
    assert_rows(compliance.company_coverage(spark, data_dir), expected)


def test_untracked_locations(spark, data_dir):
    expected = [("A", "2", *QUINCE, "GMPC", date(2024, 1, 15), 1, True)]
    assert_rows(compliance.untracked_locations(spark, data_dir), expected)


@pytest.mark.parametrize(("age", "is_stale"), [(86_400, False), (86_401, True)])
def test_source_freshness(spark, data_dir, age, is_stale):
    freshness_df = checks.source_freshness(
        spark, data_dir, now=LOADED_AT + timedelta(seconds=age)
    )
    assert_rows(
        freshness_df,
        [
            (source.raw_table, LOADED_AT, site_id(0), age, is_stale)
            for source in SOURCES
        ],
    )
