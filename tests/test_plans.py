"""Test physical plan properties that cannot be verified from query results on small data."""

import re

import pytest
from pyspark.sql.functions import col, lit

from sitelink.operators import marts
from sitelink.operators.linkage import MATCH_KEYS, join_links_to_records
from sitelink.operators.master import site_master
from sitelink.operators.relational import join_aggregate, repartition_if_small
from sitelink.plans.snapshot import Snapshot
from sitelink.records import DOCUMENT
from sitelink.schemas import SITES


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def snapshot(spark, data_root):
    return Snapshot.read(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session with auto-broadcast disabled, where a few thousand rows trigger skew join handling."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def create_skewed_df(session):
    return session.range(0, 50_000, numPartitions=10).selectExpr(
        "id", "string(if(id % 10 = 0, id % 1000, 1)) AS key"
    )


def test_matching_uses_only_equi_joins_and_no_python_udfs(snapshot):
    plan = get_executed_plan(snapshot.decisions())
    assert "SortMergeJoin" in plan
    assert not re.search("CartesianProduct|NestedLoop|Python|Arrow|Pandas", plan)


def test_document_summary_prunes_columns_and_aggregates_before_shuffle(snapshot):
    plan = get_executed_plan(
        marts.summarize_activity({DOCUMENT: snapshot.records(DOCUMENT)}, MATCH_KEYS)
    )
    first_stage = plan.rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage
    assert "duns_number" not in plan


def test_sites_are_partially_deduplicated_before_each_shuffle(snapshot):
    assert (
        len(
            re.findall(
                "WindowGroupLimit.*Partial",
                get_executed_plan(site_master(snapshot.raw[SITES])),
            )
        )
        == 2
    )


def test_join_links_to_records_splits_skewed_partitions(as_if_large):
    records_df = create_skewed_df(as_if_large).withColumns(
        dict.fromkeys(MATCH_KEYS, col("key"))
    )
    links_df = (
        records_df.select(*MATCH_KEYS).distinct().withColumn("match_method", lit("any"))
    )
    joined_df = join_links_to_records(records_df, links_df)
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_join_aggregate_splits_skewed_partitions(as_if_large):
    skewed_df = create_skewed_df(as_if_large)
    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_only_small_inputs_are_repartitioned(spark, data_root):
    assert "Exchange" in get_executed_plan(
        repartition_if_small(Snapshot.read(spark, str(data_root / "sf0.1")).raw[SITES])
    )
    assert "Exchange" not in get_executed_plan(
        repartition_if_small(spark.range(10**12))
    )
