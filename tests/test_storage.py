from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from sitelink.cli import main
from sitelink.concurrency import run_concurrently
from sitelink.sources import scratch
from sitelink.sources.tables import create_local_df
from sitelink.sources.warehouse import (
    ConcurrentUpdateError,
    TableNotFoundError,
    Warehouse,
)
from tests.support.frames import assert_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda **values: create_local_df(
        spark, values.items(), "key string, value int"
    )


def test_update_is_atomic(warehouse, rows):
    warehouse.replace("layer/one", rows(a=1))
    with pytest.raises(KeyboardInterrupt), warehouse.update() as update:
        update.replace_all({"layer/one": rows(a=2), "layer/two": rows(b=2)})
        raise KeyboardInterrupt
    assert_rows(warehouse.read("layer/one"), [("a", 1)])
    with pytest.raises(TableNotFoundError):
        warehouse.read("layer/two")


def test_reader_keeps_snapshot_when_table_is_replaced(warehouse, rows):
    snapshot_df = warehouse.replace("layer/table", rows(a=1))
    warehouse.replace(
        "layer/table", snapshot_df.selectExpr("key", "value + 1 AS value")
    )
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(warehouse.read("layer/table"), [("a", 2)])


def test_put_overwrites_only_matching_partition(warehouse, rows):
    updates = [warehouse.update() for _ in range(3)]
    partitions = [
        ("2025-01-02", rows(a=1)),
        ("2025-01-01", rows(b=2)),
        ("2025-01-02", rows(c=3)),
    ]
    for update, partition in zip(updates, partitions, strict=True):
        update.put("layer/table", *partition)
        update.commit()
    assert_rows(warehouse.read("layer/table"), [("b", 2), ("c", 3)])
    assert warehouse.dates("layer/table") == [date(2025, 1, 1), date(2025, 1, 2)]


def test_compaction_merges_small_parts_and_preserves_rows(warehouse, rows):
    for value in range(6):
        with warehouse.update() as update:
            update.append("layer/table", rows(a=value // 2))
    assert main(["compact", "layer/table", "--root", warehouse.folder.path]) == 0
    assert len(warehouse.tables()["layer/table"].parts) == 1
    assert_rows(
        warehouse.read("layer/table"), [("a", value // 2) for value in range(6)]
    )


def test_commit_rejects_update_based_on_stale_snapshot(warehouse, rows):
    warehouse.replace("layer/table", rows(a=1))
    stale_update = warehouse.update()
    stale_update.append("layer/table", stale_update.read("layer/table"))
    warehouse.replace("layer/table", rows(c=3))
    with pytest.raises(ConcurrentUpdateError, match="layer/table"):
        stale_update.commit()
    assert_rows(warehouse.read("layer/table"), [("c", 3)])


def test_scratch_scope_deletes_only_its_own_tables_from_shared_folder(spark, rows):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_table_dir(scratch.materialize(rows(a=1), "outside"))
    with scratch.scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_table_dir(scratch.materialize(rows(b=2), "inside"))
        )
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_spark)
