from datetime import date

import pytest
from sitelink.operators.linkage import (
    EXACT,
    FUZZY,
    FUZZY_WITHOUT_CITY,
    MATCH_COLUMNS,
    NO_MATCH,
)
from sitelink.plans.snapshot import Snapshot
from tests.support.example import create_raw_tables, site_id
from tests.support.frames import assert_rows

UNMATCHED = (None, NO_MATCH, None, None)


@pytest.fixture(scope="module")
def tables(spark):
    return Snapshot(create_raw_tables(spark)).all_tables()


def test_documents_are_linked_by_exact_then_fuzzy_match(tables):
    assert_rows(
        tables["match_documents"].select(
            "certificate_number", "site_id", *MATCH_COLUMNS
        ),
        [
            ("C1", site_id(1), EXACT, 1.0, 1.0),
            ("C2", site_id(1), FUZZY, 0.75, 1.0),
            ("C3", site_id(6), EXACT, 1.0, 1.0),
            ("C4", site_id(6), FUZZY_WITHOUT_CITY, 0.6, 0.57),
            ("C5", *UNMATCHED),
            ("C6", site_id(10), FUZZY, 0.3, 1.0),
            ("C7", *UNMATCHED),
            ("C8", site_id(2), EXACT, 1.0, 1.0),
            ("C9", site_id(2), EXACT, 1.0, 1.0),
        ],
    )


def test_audit_matching_uses_city_and_country_as_blocking_keys(tables):
    assert_rows(
        tables["match_audits"].select("audit_id", "site_id", *MATCH_COLUMNS),
        [
            ("A1", site_id(7), EXACT, 1.0, 1.0),
            ("A2", site_id(7), FUZZY_WITHOUT_CITY, 0.86, 1.0),
            ("A3", *UNMATCHED),
            ("A4", site_id(7), FUZZY, 0.86, None),
            ("A5", *UNMATCHED),
            ("A6", *UNMATCHED),
            ("A7", site_id(6), EXACT, 1.0, 1.0),
            ("A8", site_id(2), FUZZY, 1.0, 1.0),
        ],
    )
