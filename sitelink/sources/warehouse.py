"""Named Parquet tables under one root, with atomic updates.

Overwriting a Parquet folder deletes it first, so a job that fails mid-write loses the table.
Instead, every write goes to a new folder, and a small catalog file, written last, maps each
table to its folders. Readers never see a partial update, and stored data is never deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitelink.concurrency import map_concurrently
from sitelink.sources.files import Folder
from sitelink.sources.scratch import new_scratch_path
from sitelink.sources.tables import create_local_df

_UNPARTITIONED_LABEL = "whole"
_DATE_PATTERN = re.compile(r"\d{4}-\d\d-\d\d")


class TableNotFoundError(LookupError):
    """The requested table does not exist in the warehouse."""


class ConcurrentUpdateError(RuntimeError):
    """Another job modified a table that this update depends on. Rerun the job."""


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema and partitions. ``parts`` maps each partition label to its folder."""

    schema: dict
    parts: dict[str, str]

    @property
    def dates(self) -> list[date]:
        """The partition dates in ascending order."""
        return sorted(
            date.fromisoformat(label)
            for label in self.parts
            if _DATE_PATTERN.fullmatch(label)
        )


class Warehouse:
    """A collection of tables stored under ``root`` and named ``<layer>/<table>``.

    Without a root, tables are stored in the scratch folder for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark, "warehouse"))

    def __contains__(self, name: str) -> bool:
        return name in self.tables()

    def tables(self) -> dict[str, TableMetadata]:
        return self.newest_catalog()[1]

    def dates(self, name: str) -> list[date]:
        """Return a table's sorted partition dates, or an empty list if the table does not exist."""
        table = self.tables().get(name)
        return table.dates if table else []

    def last_date(self, name: str) -> date | None:
        return max(self.dates(name), default=None)

    def read(self, name: str, if_missing: str | None = None) -> DataFrame:
        """Read a table. If it does not exist and ``if_missing`` gives a schema, return an empty DataFrame."""
        if table := self.tables().get(name):
            return self.scan(table)
        if if_missing is None:
            raise TableNotFoundError(f"no table {name} under {self.folder.path}")
        return create_local_df(self.spark, [], if_missing)

    def update(self) -> Update:
        """Begin a transaction over any number of tables. Use the result as a context manager."""
        return Update(self)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table and return its stored rows."""
        with self.update() as update:
            return update.replace(name, df)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables atomically and return their stored rows."""
        with self.update() as update:
            return update.replace_all(tables)

    def scan(self, table: TableMetadata) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table.schema))
        return reader.parquet(
            *(self.folder.child(path) for path in table.parts.values())
        )

    def newest_catalog(self) -> tuple[int, dict[str, TableMetadata]]:
        """Return the latest catalog version and its table metadata."""
        latest_file = self.folder.last_name("_catalog/*.json")
        if latest_file is None:
            return 0, {}
        entries = json.loads(self.folder.read_text(f"_catalog/{latest_file}"))
        return int(latest_file.removesuffix(".json")), {
            name: TableMetadata(**entry) for name, entry in entries.items()
        }

    def add_catalog(self, version: int, tables: dict[str, TableMetadata]) -> bool:
        """Publish the tables as catalog ``version``. Return False if another job committed that version first."""
        entries = {name: asdict(table) for name, table in tables.items()}
        return self.folder.create_text(
            f"_catalog/{version:012d}.json", json.dumps(entries)
        )


class Update:
    """A transaction whose writes become visible atomically on :meth:`commit`.

    Returned DataFrames are read back from storage. Different tables may be written
    from different threads.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.updates_before, self._start = warehouse.newest_catalog()
        self._replaced: dict[str, TableMetadata] = {}
        self._added: list[tuple[str, TableMetadata]] = []
        self._built_on: set[str] = set()

    def __enter__(self) -> Update:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None:
            self.commit()

    def __contains__(self, name: str) -> bool:
        """Return whether the table exists. The commit fails if another job creates or modifies it."""
        self._built_on.add(name)
        return name in self._start or name in self._replaced

    def read(self, name: str) -> DataFrame:
        """Read a table's staged replacement, falling back to the snapshot taken when this update began.

        After a snapshot read, the commit fails if another job modifies the table.
        """
        return self._warehouse.scan(self._current(name))

    def replace(
        self, name: str, df: DataFrame, label: str = _UNPARTITIONED_LABEL
    ) -> DataFrame:
        """Replace a table with a single partition containing ``df``."""
        self._replaced[name] = self._write(name, label, df)
        return self._warehouse.scan(self._replaced[name])

    def replace_all(
        self, tables: Mapping[str, DataFrame], label: str = _UNPARTITIONED_LABEL
    ) -> dict[str, DataFrame]:
        """Replace several tables, writing them concurrently."""
        stored = map_concurrently(
            self._warehouse.spark,
            lambda name: self.replace(name, tables[name], label),
            tables,
        )
        return dict(zip(tables, stored, strict=True))

    def put(self, name: str, label: str, df: DataFrame) -> DataFrame:
        """Write one partition, such as a day or a batch, replacing any partition with the same label."""
        partition = self._write(name, label, df)
        self._added.append((name, partition))
        return self._warehouse.scan(partition)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table as a new partition."""
        return self.put(name, uuid.uuid4().hex, df)

    def copy(self, name: str, new_name: str) -> None:
        """Shallow-clone a table's current contents to ``new_name`` without copying data files."""
        self._replaced[new_name] = self._current(name)

    def divert(self, name: str, new_name: str) -> None:
        """Redirect a table's staged replacement to ``new_name``, leaving the original table unchanged."""
        self._replaced[new_name] = self._replaced.pop(name)

    def commit(self) -> None:
        while True:
            version, tables = self._warehouse.newest_catalog()
            conflicts = sorted(
                name
                for name in self._built_on
                if tables.get(name) != self._start.get(name)
            )
            if conflicts:
                raise ConcurrentUpdateError(
                    f"changed by another job: {', '.join(conflicts)}"
                )
            tables |= self._replaced
            for name, partition in self._added:
                table = tables.get(name, partition)
                tables[name] = replace(table, parts=table.parts | partition.parts)
            if self._warehouse.add_catalog(version + 1, tables):
                return

    def _current(self, name: str) -> TableMetadata:
        if name in self._replaced:
            return self._replaced[name]
        if name not in self._start:
            raise TableNotFoundError(
                f"no table {name} under {self._warehouse.folder.path}"
            )
        self._built_on.add(name)
        return self._start[name]

    def _write(self, name: str, label: str, df: DataFrame) -> TableMetadata:
        partition_path = f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(
            self._warehouse.folder.child(partition_path), compression="zstd"
        )
        return TableMetadata(df.schema.jsonValue(), {label: partition_path})
