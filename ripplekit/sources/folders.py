"""File operations not provided by Spark's readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """An append-only directory that may not exist yet. Entries are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted entry names, skipping those that start with ``_`` or ``.`` as Spark does."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def signature(self) -> list[object]:
        """Return the path, size, file count and modification time, used to detect a replaced table."""
        if not self.exists():
            return [self.path]
        summary = self._files.getContentSummary(self._path)
        modified_at = self._files.getFileStatus(self._path).getModificationTime()
        return [self.path, summary.getLength(), summary.getFileCount(), modified_at]

    def create_once(self, name: str, write: Callable[[str], None]) -> str:
        """Atomically create the subdirectory ``name`` using ``write``, unless it already exists."""
        target = self / name
        if not target.exists():
            staging_dir = UniqueFolder(self, "_draft")
            write(staging_dir.path)
            staging_dir._rename(target)
        return target.path

    def create_many(self, write: Callable[[str], None]) -> None:
        """Call ``write`` on a staging directory, then atomically move each subdirectory into this folder."""
        staging_dir = UniqueFolder(self, "_draft")
        write(staging_dir.path)
        for name in staging_dir.names():
            (staging_dir / name)._rename(self / name)
        staging_dir.remove()

    def read_json(self, name: str) -> dict:
        stream = self._files.open((self / name)._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: dict) -> None:
        """Write a small JSON document atomically."""
        staging_file = UniqueFolder(self, "_draft")
        stream = self._files.create(staging_file._path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        staging_file._rename(self / name)

    def _rename(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"could not create {target.path}; is another job writing there?"
            )

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class UniqueFolder(Folder):
    """A randomly named subdirectory. Unlike other folders, it is safe to delete: it holds only this run's output."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
