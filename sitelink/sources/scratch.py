"""Intermediate tables stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sitelink.session import is_local_mode
from sitelink.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Disable dictionary encoding so that file size better estimates the memory needed for a broadcast.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless running in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the active scratch scope ends (or the application, if there is none)."""
    folder = _scope.get() or _get_application_folder(spark)
    return folder.child(f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to truncate its lineage.

    Unlike a cache, the written table survives executor loss, keeps generated IDs stable,
    and gives the optimizer an accurate size for choosing a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.options(**_WRITE_OPTIONS).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, prefix: str, key: str) -> DataFrame:
    """Materialize a DataFrame bucketed by ``key`` so that a join on that key shuffles only the other side.

    Each task writes one file per bucket it has rows for, so input partitions should hold few keys.
    Spark reads bucketing metadata only from its catalog, so the table is registered there just
    long enough to be opened.
    """
    spark = df.sparkSession
    name = f"sitelink_{uuid.uuid4().hex}"
    writer = df.write.options(**_WRITE_OPTIONS).bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), key
    )
    writer.saveAsTable(
        name, "parquet", path=new_scratch_path(spark, prefix), compression="zstd"
    )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Long-running jobs use one scope per batch."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    parent = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(spark, parent)
        return _application_folders[key]
