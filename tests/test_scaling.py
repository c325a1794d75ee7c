"""Use task metrics to verify that batch work does not grow with table size and hot keys are split across tasks."""

import pytest

from sitelink.operators.checks import (
    check_duplicate_links,
    count_invalid_duplicate_links,
)
from sitelink.operators.linkage import with_match_keys
from sitelink.operators.master import site_master
from sitelink.operators.similarity.join import (
    JoinLimits,
    build_blocking_key,
    assign_blocks,
    similarity_join,
    similarity_semi_join,
)
from sitelink.operators.similarity.minhash import minhash_join
from sitelink.sources.scratch import materialize
from tests.support.events import recorded
from tests.support.frames import assert_rows

HOT_KEY_ROWS = 2_000
SHARD_SIZE = 50
FIELDS = ["address", "name"]


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with auto-broadcast disabled and Parquet pages and partitions scaled down to the test data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("parquet.page.row.count.limit", 100)
    return session


@pytest.fixture(scope="module")
def sides(session):
    """Return skewed join inputs: many name variants of one synthetic site as probes, and a single target."""
    columns = (
        "id",
        "concat('Alder Pharmaceuticals GmbH ', id) AS name",
        "'Lindenweg 12' AS address",
        "'Ulm' AS city",
    )
    input_dfs = (
        materialize(session.range(count).selectExpr(*columns), "rows")
        for count in (HOT_KEY_ROWS, 1)
    )
    return [assign_blocks(df, build_blocking_key("city")) for df in input_dfs]


@pytest.mark.parametrize(
    "search",
    [
        lambda *sides: similarity_join(
            *sides, FIELDS, 0.3, limits=JoinLimits(scan=0, shard=SHARD_SIZE)
        ).select("probe.id"),
        lambda *sides: similarity_join(
            *sides, FIELDS, 0.3, limits=JoinLimits(scan=SHARD_SIZE, shard=SHARD_SIZE)
        ).select("probe.id"),
        lambda *sides: similarity_semi_join(
            *sides, ["name"], 0.3, JoinLimits(shard=SHARD_SIZE)
        ).select("id"),
        lambda *sides: minhash_join(*sides, FIELDS, 0.6, shard_rows=SHARD_SIZE).select(
            "probe.id"
        ),
    ],
    ids=["prefix index", "scan", "semi join", "minhash"],
)
def test_skewed_name_variants_are_split_across_tasks(session, sides, tmp_path, search):
    with recorded(session, tmp_path / "log") as metrics:
        assert_rows(search(*sides), zip(range(HOT_KEY_ROWS)))
    assert metrics.largest_share_of_a_join(at_least=HOT_KEY_ROWS) < 0.5


def test_skewed_self_links_are_counted_without_fan_out_and_listed_across_tasks(
    session, tmp_path
):
    raw_sites_df = session.range(400).selectExpr(
        "'s' AS siteid", "'s' AS newentityreferenceid"
    )
    with recorded(session, tmp_path / "counting") as metrics:
        assert_rows(count_invalid_duplicate_links(raw_sites_df), [("s", 160_000)])
    assert metrics.rows()["shuffled"] < 400
    with recorded(session, tmp_path / "listing") as metrics:
        assert_rows(
            check_duplicate_links(raw_sites_df, SHARD_SIZE), [("s", "s", "s")] * 160_000
        )
    assert metrics.largest_share_of_a_join(at_least=160_000) < 0.5
