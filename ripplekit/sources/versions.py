"""Versioned Parquet tables with atomic multi-table commits.

Data is only ever written to new directories. A small numbered JSON manifest, created last, lists the
directories that make up each table, so a job that fails partway leaves the previous version current.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from ripplekit.session import map_concurrently
from ripplekit.sources.folders import Folder, UniqueFolder

# Once a table has this many parts, the next append or upsert compacts it into one directory.
MAX_PARTS = 8


@dataclass
class Version:
    """A snapshot of tables and metadata. Anything a new version does not modify is inherited.

    ``notes`` holds small metadata records, such as counts and model weights, committed with the tables.
    """

    root: Folder
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)
    written: dict[str, UniqueFolder] = field(default_factory=dict)

    def parts(self, *names: str) -> list[str]:
        """Return the data subdirectories of the given tables. The result changes on any write to them."""
        return [
            part
            for name in names
            if name in self.tables
            for part in self.tables[name]["parts"]
        ]

    def folders(self, name: str) -> list[str]:
        return [(self.root / part).path for part in self.parts(name)]

    def read(self, name: str) -> DataFrame:
        metadata = self.tables[name]
        reader = self.root.spark.read.schema(StructType.fromJson(metadata["schema"]))
        base_df, *deltas = [reader.parquet(folder) for folder in self.folders(name)]
        return (
            apply_upserts(base_df, deltas, metadata["key"])
            if "key" in metadata
            else reduce(DataFrame.union, deltas, base_df)
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "parts": [self._write(name, df)],
        }
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        map_concurrently(
            self.root.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        initial: DataFrame | None = None,
    ) -> None:
        """Upsert rows by a unique, non-null key. Only ``df`` is written, except on creation or compaction.

        A table that does not exist yet is initialized from ``initial``, or empty if that is omitted.
        """
        metadata = self.tables.get(name)
        if metadata is None:
            self.replace(
                name, df if initial is None else apply_upserts(initial, [df], key)
            )
        elif len(metadata["parts"]) >= MAX_PARTS:
            self.replace(name, apply_upserts(self.read(name), [df], key))
        else:
            metadata["parts"].append(self._write(name, df))
            metadata["key"] = list(key)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table that is never upserted. Only ``df`` is written, except on compaction."""
        if name not in self.tables:
            self.replace(name, df)
        elif len(self.parts(name)) >= MAX_PARTS:
            self.replace(name, self.read(name).unionByName(df))
        else:
            self.tables[name]["parts"].append(self._write(name, df))

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self.written[name] = UniqueFolder(
            self.root / name, f"v{self.number:08d}"
        )
        df.write.parquet(folder.path)
        return folder.path.removeprefix(f"{self.root.path}/")


class VersionedTables:
    """A versioned table store in one directory. Supports concurrent readers but only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        root = Folder(spark, path)
        self._log = root / "_versions"
        manifests = self._log.names()
        self.latest = (
            Version(root, **self._log.read_json(manifests[-1]))
            if manifests
            else Version(root)
        )

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        """Yield the next version for writing, and commit it only if the block exits without an error."""
        previous = self.latest
        version = Version(
            previous.root,
            previous.number + 1,
            copy.deepcopy(previous.tables),
            copy.deepcopy(previous.notes),
        )
        yield version
        manifest = {
            "number": version.number,
            "tables": version.tables,
            "notes": version.notes,
        }
        self._log.create_json(f"{version.number:08d}.json", manifest)
        self.latest = version


def apply_upserts(
    base_df: DataFrame, deltas: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Upsert ``deltas`` into ``base_df``, keeping the latest record for each key."""
    latest_df = deltas[0]
    if len(deltas) > 1:
        indexed_deltas = (
            df.withColumn("_part", lit(index)) for index, df in enumerate(deltas)
        )
        recency_rank = row_number().over(
            Window.partitionBy(*key).orderBy(desc("_part"))
        )
        latest_df = reduce(DataFrame.unionByName, indexed_deltas).withColumn(
            "_age", recency_rank
        )
        latest_df = latest_df.filter("_age = 1").drop("_part", "_age")
    return (
        base_df.join(latest_df, list(key), "left_anti")
        .unionByName(latest_df)
        .select(*base_df.columns)
    )
