"""Access to a job's source tables and versioned output."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ripplekit.session import get_shared_folder
from ripplekit.sources.folders import Folder, UniqueFolder
from ripplekit.sources.schemas import SCHEMAS
from ripplekit.sources.versions import Version, VersionedTables


class Workspace:
    """Source tables in ``data_dir``, overlaid with the versions that jobs wrote to ``output_dir``.

    ``data_dir`` holds one ``NAME.parquet`` file or directory per table and is never written to. Without an
    ``output_dir``, output goes to a new subdirectory of the cluster's shared directory.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self._data = Folder(spark, data_dir)
        if output_dir:
            self.output = Folder(spark, output_dir)
        else:
            self.output = UniqueFolder(
                Folder(spark, get_shared_folder(spark)), "output"
            )

    @property
    def version(self) -> Version:
        """The latest committed version."""
        return self._versions.latest

    @property
    def notes(self) -> dict:
        """Counts, models and other metadata that jobs committed with their tables."""
        return self.version.notes

    def delivery(self, name: str) -> Folder:
        """Return the location of a source table."""
        return self._data / f"{name}.parquet"

    def is_stored(self, name: str) -> bool:
        """Return whether a job has written this table to ``output_dir``."""
        return name in self.version.tables

    def table(self, name: str) -> DataFrame:
        """Read a table's latest committed version, falling back to the source table with its declared schema."""
        if self.is_stored(name):
            return self.version.read(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.delivery(name).path)

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def new_version(self) -> AbstractContextManager[Version]:
        """Open the next version, which is committed if its ``with`` block exits without an error."""
        return self._versions.new_version()

    def store(
        self,
        name: str,
        df: DataFrame,
        along_with: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Commit a table and any ``along_with`` tables as a new version, and return the stored table."""
        with self.new_version() as version:
            version.replace_all({name: df, **(along_with or {})})
        return self.table(name)

    def record(self, name: str, value: object) -> None:
        """Commit one metadata entry as a new version."""
        with self.new_version() as version:
            version.notes[name] = value

    def fingerprint(self, table_names: Sequence[str], *options: object) -> str:
        """Return a deterministic hash that identifies a run by its input files and options."""
        inputs = [
            self.version.parts(name) or self.delivery(name).signature()
            for name in table_names
        ]
        return hashlib.sha256(json.dumps([inputs, repr(options)]).encode()).hexdigest()[
            :16
        ]

    def progress_folder(
        self, job_name: str, table_names: Sequence[str], *options: object
    ) -> str:
        """Return a run's checkpoint path, which is reused only by restarts with the same inputs and options."""
        return (
            self.output
            / "_progress"
            / f"{job_name}-{self.fingerprint(table_names, *options)}"
        ).path

    @cached_property
    def _versions(self) -> VersionedTables:
        return VersionedTables(self.spark, self.output.path)
