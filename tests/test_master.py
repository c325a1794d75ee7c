from sitelink.operators import master, staging
from sitelink.schemas import DOCUMENTS, SITES
from tests.support.example import (
    ALDER,
    ROWS,
    make_document,
    create_source_df,
    site,
    site_id,
)
from tests.support.frames import assert_rows, collect_row_counts

EDGE_CASE_SITES = [
    site(1, *ALDER),
    site(
        7,
        "Dogwood Annex",
        "Havenstraat 5",
        "Utrecht",
        "Netherlands",
        updatedat="2020-01-01",
    ),
    site(None, "Gorse Ltd", "1 Heath Way", None, None),
    site(20, None, None, "Ulm", "Germany"),
    site(21, None, None, "Cork", "Ireland"),
    site(22, "Hazel Oy", "Katu 1", "Oulu", "Finland", updatedat="soon", isdeleted=""),
    site(
        23,
        "Ivy AB",
        "Gatan 2",
        "Lund",
        "Sweden",
        newentityreferenceid=" ",
        createdat="never",
    ),
]


def test_site_master_keeps_one_live_canonical_site_per_name_and_address(spark):
    site_ids_df = master.site_master(create_source_df(spark, SITES)).select("site_id")
    assert_rows(site_ids_df, [(site_id(number),) for number in (1, 2, 6, 7, 9, 10)])


def test_deduplication_assigns_an_outcome_to_every_raw_row(spark):
    dedup = master.Deduplication(
        create_source_df(spark, SITES, ROWS[SITES] + EDGE_CASE_SITES)
    )
    outcomes = [
        *((number, "kept", number) for number in (1, 2, 6, 7, 9, 10, 20)),
        *(
            (number, "duplicate", survivor)
            for number, survivor in [(1, 1), (3, 1), (8, 9), (11, 10), (21, 20)]
        ),
        (4, "pointer", 1),
        (5, "not_live", None),
        (12, "not_live", None),
        (7, "id_conflict", None),
        (None, "id_conflict", None),
        (22, "unreadable", None),
    ]
    expected = [
        (site_id(number), outcome, site_id(survivor))
        for number, outcome, survivor in outcomes
    ]
    assert_rows(
        dedup.fates().select("siteid", "fate", "survivor_id"),
        [*expected, (site_id(23), "pointer", " ")],
    )

    reversed_duplicated_df = create_source_df(
        spark, SITES, 2 * (ROWS[SITES] + EDGE_CASE_SITES)[::-1]
    )
    assert collect_row_counts(dedup.master()) == collect_row_counts(
        master.site_master(reversed_duplicated_df)
    )


def test_find_unparseable_cells_skips_merged_sites(spark):
    cells_df = staging.find_unparseable_cells(
        create_source_df(spark, SITES, EDGE_CASE_SITES), SITES
    )
    assert_rows(
        cells_df,
        [
            ("raw_sites", site_id(22), "isdeleted", ""),
            ("raw_sites", site_id(22), "updatedat", "soon"),
        ],
    )


def test_rejected_rows_list_every_validation_error(spark):
    rows = [
        make_document("sound", "GMPC", *ALDER, None),
        make_document(
            None, "GMPC", *ALDER, "2024-01-01", issue_date="n/a", last_updated_date=" "
        ),
    ]
    raw_df = create_source_df(spark, DOCUMENTS, rows)
    assert_rows(
        staging.stage_documents(raw_df).select("certificate_number"), [("sound",)]
    )
    assert_rows(
        staging.find_rejected_rows(raw_df, DOCUMENTS, needs_id=True).select(
            "issue_date", "reason"
        ),
        [
            (
                "n/a",
                "unreadable issue_date, unreadable last_updated_date, missing certificate_number",
            )
        ],
    )
