"""Tests for the shuffle and write volume of record linkage, measured on synthetic sites and documents."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit
from sitelink.operators.checks import check_relationship
from sitelink.operators.linkage import (
    MASTER_SITE_FIELDS,
    NO_MATCH,
    MATCH_KEYS,
    join_links_to_records,
    with_match_keys,
)
from sitelink.operators.master import site_master
from sitelink.operators.similarity.join import (
    JoinLimits,
    build_blocking_key,
    assign_blocks,
    similarity_join,
)
from sitelink.operators.similarity.minhash import minhash_join
from sitelink.operators.staging import stage_documents
from sitelink.schemas import DOCUMENTS
from sitelink.sources.scratch import materialize
from sitelink.sources.tables import create_local_df
from sitelink.sources.warehouse import Warehouse
from tests.support.events import recorded
from tests.support.example import ALDER, make_document, create_source_df, site_id
from tests.support.frames import assert_rows

ROWS = 1_000
FIELDS = ["address", "site_name"]

# Total size of the trigram hashes: two 64-character fields per site, at eight bytes per trigram.
TRIGRAM_BYTES = ROWS * 2 * 64 * 8


@pytest.fixture(scope="module")
def session(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="module")
def sites(session):
    text_exprs = (
        "sha2(string(id), 256) AS site_name",
        "sha2(string(-1 - id), 256) AS address",
    )
    sites_df = session.range(ROWS).selectExpr(
        "string(id) AS site_id", *text_exprs, "'Ulm' AS city", "'Germany' AS country"
    )
    return materialize(sites_df.coalesce(1), "sites")


def assert_each_site_matches_itself(pairs_df):
    assert_rows(
        pairs_df.toDF("sought", "found"),
        [(str(number), str(number)) for number in range(ROWS)],
    )


@pytest.mark.parametrize(
    "limits", [JoinLimits(), JoinLimits(scan=0)], ids=["scan", "prefix index"]
)
def test_similarity_join_io_is_below_trigram_size_of_both_inputs(
    session, sites, tmp_path, limits
):
    blocked_df = assign_blocks(sites, build_blocking_key("city"))
    with recorded(session, tmp_path / "log") as metrics:
        pairs_df = similarity_join(blocked_df, blocked_df, FIELDS, 0.3, limits=limits)
        assert_each_site_matches_itself(
            pairs_df.select("probe.site_id", "target.site_id")
        )
    assert metrics.bytes_moved().total() < 1.5 * TRIGRAM_BYTES


def generate_documents(session):
    template_df = create_source_df(
        session, DOCUMENTS, [make_document("C", "GMPC", *ALDER, "2024-01-01")]
    )
    certificate_numbers = expr(
        f"explode(transform(sequence(1, {ROWS}), number -> concat('C', number)))"
    )
    return materialize(
        template_df.withColumn("certificate_number", certificate_numbers), "raw"
    )


def get_compression_codecs(df) -> set[str]:
    return {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in df.inputFiles()
    }


def test_warehouse_tables_use_zstd_compression(session, sites, tmp_path):
    assert get_compression_codecs(
        Warehouse(session, str(tmp_path)).replace("sites", sites)
    ) == {"ZSTD"}


def test_intermediate_tables_use_zstd_compression(sites):
    assert get_compression_codecs(sites) == {"ZSTD"}


def test_relationship_check_does_not_shuffle_matched_rows(spark, tmp_path):
    child_df = materialize(
        spark.range(10 * ROWS).selectExpr("id", "if(id = 0, -1, id % 10) AS key"),
        "children",
    )
    with recorded(spark, tmp_path / "log") as metrics:
        parent_df = spark.range(10**7).filter("id < 10").toDF("key")
        assert_rows(check_relationship(child_df, parent_df, "key"), [(-1, 0)])
    assert metrics.rows()["shuffled"] < ROWS


def test_minhash_join_writes_less_than_trigram_size_of_both_inputs(
    session, sites, tmp_path
):
    with recorded(session, tmp_path / "log") as metrics:
        assert_each_site_matches_itself(
            minhash_join(sites, sites, FIELDS, 0.6).select(
                "probe.site_id", "target.site_id"
            )
        )
    assert metrics.bytes_moved()["written"] < TRIGRAM_BYTES


def test_link_join_does_not_shuffle_match_key_strings(session, sites, tmp_path):
    records_df = with_match_keys(sites, MASTER_SITE_FIELDS)
    links_df = records_df.selectExpr(*MATCH_KEYS, "site_id AS match_method")
    with recorded(session, tmp_path / "log") as metrics:
        assert_each_site_matches_itself(
            join_links_to_records(records_df, links_df).select(
                "site_id", "match_method"
            )
        )
    assert metrics.bytes_moved()["shuffled"] < ROWS * 2 * 64


def test_link_join_distinguishes_keys_differing_only_in_nulls_or_field_boundaries(
    session,
):
    key_rows = [
        ("ab", "c", None, ""),
        ("a", "bc", None, ""),
        ("ab", "c", "", None),
        ("ab", None, "c", ""),
    ]
    records_df = create_local_df(
        session, key_rows, ", ".join(f"{key} string" for key in MATCH_KEYS)
    )
    links_df = create_local_df(
        session, key_rows[:1], records_df.schema.toDDL()
    ).withColumn("match_method", lit("own"))
    assert_rows(
        join_links_to_records(records_df, links_df),
        [(*key_rows[0], "own"), *((*keys, NO_MATCH) for keys in key_rows[1:])],
    )
