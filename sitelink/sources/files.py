"""File utilities for any storage that Spark can read, using the Hadoop FileSystem API."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# A rename on local disk overwrites its target, so serialize renames across this application's threads.
_folder_name_lock = threading.Lock()


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob, or None if there is no match."""
        statuses = self._files.globStatus(self._at(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def names(self, pattern: str) -> list[str]:
        """List the paths matching a glob, relative to this folder."""
        statuses = self._files.globStatus(self._at(pattern)) or []
        return [
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._at(name)
        with _folder_name_lock:
            if not self._files.exists(target) and self._files.rename(temp_path, target):
                return True
        self._files.delete(temp_path, False)
        if not self._files.exists(target):
            raise OSError(f"cannot create {self.child(name)}")
        return False

    def _at(self, name: str):
        return self._to_path(self.child(name))


class TemporaryFolder(Folder):
    """A uniquely named temporary folder, deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/sitelink-{uuid.uuid4().hex}")
        self._own_path = self._to_path(self.path)
        self._files.mkdirs(self._own_path)
        self._files.deleteOnExit(self._own_path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._own_path)
        self._files.delete(self._own_path, True)
