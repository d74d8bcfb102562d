"""Lineage truncation to keep query plans small and limit recomputation after executor loss.

Intermediate results are written as Parquet tables to the cluster's shared checkpoint folder. This gives Spark
accurate size statistics for join planning and enables column pruning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ripplekit.operators.frames import observe_metrics
from ripplekit.session import get_shared_folder
from ripplekit.sources.folders import Folder, UniqueFolder
from ripplekit.sources.versions import VersionedTables

Arguments = ParamSpec("Arguments")

_scratch_folders: ContextVar[list[UniqueFolder]] = ContextVar("scratch_folders")


@contextmanager
def scratch_space() -> Iterator[None]:
    """Delete the intermediate results written inside the block on exit.

    A job's report may read this data, so consume it inside the block. Persistent tables are never affected.
    """
    folders: list[UniqueFolder] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def tidy(job: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate ``job`` to clean up its intermediate results, except those its returned DataFrame reads."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_folders = _scratch_folders.get([])
        with scratch_space():
            result = job(*args, **kwargs)
            if job_folders := _scratch_folders.get():
                input_dirs = {
                    name
                    for file in result.inputFiles()
                    for name in file.split("/")[:-1]
                }
                outer_folders.extend(
                    folder for folder in job_folders if folder.name in input_dirs
                )
                job_folders[:] = [
                    folder for folder in job_folders if folder.name not in input_dirs
                ]
        return result

    return wrapper


def create_scratch_folder(spark: SparkSession) -> UniqueFolder:
    """Create a folder under the shared folder and register it for cleanup by the enclosing `scratch_space`."""
    folder = UniqueFolder(Folder(spark, get_shared_folder(spark)), "scratch")
    _scratch_folders.get([]).append(folder)
    return folder


def materialize(rows: DataFrame, folder: UniqueFolder | None = None) -> DataFrame:
    """Write ``rows`` to ``folder`` (a new scratch folder by default) and read them back to truncate lineage."""
    folder = folder or create_scratch_folder(rows.sparkSession)
    rows.write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialize_with_count(
    rows: DataFrame, folder: UniqueFolder | None = None
) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count, computed in the same pass."""
    rows, observation = observe_metrics(rows, count("*").alias("n_rows"))
    return materialize(rows, folder), observation.get["n_rows"]


class CheckpointedLoop:
    """Checkpoints the state of an iterative job.

    A new `CheckpointedLoop` on the same ``folder`` resumes from the last checkpoint; without a folder, checkpoints
    are scratch data. Each save deletes the previous state written by this instance, unless ``keep_states`` is set.

    ``step`` is the number of completed steps, and ``history`` holds the metrics recorded with each checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        keep_states: bool = False,
    ):
        self._store = VersionedTables(
            spark, folder or create_scratch_folder(spark).path
        )
        self._keep_states = keep_states
        self._own_state: UniqueFolder | None = None
        self._observations: list[Observation] = []

    @property
    def step(self) -> int:
        return self._store.latest.notes.get("step", 0)

    @property
    def history(self) -> list[dict]:
        return self._store.latest.notes.get("history", [])

    def constant(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize a table that checkpoints depend on, such as vertex IDs, once and reuse it across restarts."""
        if name not in self._store.latest.tables:
            with self._store.new_version() as version:
                version.replace(name, rows)
        return self._store.latest.read(name)

    def constants(self, prefix: str) -> list[DataFrame]:
        """Return the tables stored by `constant` whose names start with ``prefix``, oldest first."""
        return [
            self._store.latest.read(name)
            for name in self._store.latest.tables
            if name.startswith(prefix)
        ]

    def state(self, initial: DataFrame) -> DataFrame:
        """Return the latest checkpointed state, or ``initial`` if no step has completed."""
        return self._store.latest.read("state") if self.step else initial

    def measure(self, rows: DataFrame, *metrics: Column) -> DataFrame:
        """Add named aggregates over ``rows`` to the history entry of the next `save`.

        There must be no shuffle between ``rows`` and the saved state: Spark deduplicates metrics from retried
        tasks only in a job's final stage.
        """
        rows, observation = observe_metrics(rows, *metrics)
        self._observations.append(observation)
        return rows

    def save(self, state: DataFrame, steps: int = 1) -> DataFrame:
        """Checkpoint ``state``, advance the step count by ``steps`` and return the state with truncated lineage."""
        with self._store.new_version() as version:
            state = version.replace("state", state)
            metrics = {
                name: value
                for observation in self._observations
                for name, value in observation.get.items()
            }
            version.notes.update(
                step=self.step + steps, history=[*self.history, metrics]
            )
        if self._own_state and not self._keep_states:
            self._own_state.remove()
        self._own_state, self._observations = version.written["state"], []
        return state
