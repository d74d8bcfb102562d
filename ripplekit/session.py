"""Helpers for SparkSession configuration, partition sizing and running independent jobs concurrently."""

from __future__ import annotations

import gc
import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MIN_ROWS_PER_TASK = "spark.ripplekit.minRowsPerTask"
MAX_ROWS_PER_TASK = "spark.ripplekit.maxRowsPerTask"

_MAX_CONCURRENT_JOBS = 6

# A worker only accumulates this many GC-tracked objects through imported libraries.
_GC_FREEZE_THRESHOLD = 20_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, options: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings are optional; jobs also run on any other session."""
    builder = SparkSession.builder.appName("ripplekit").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            # Capturing the Python call site adds milliseconds to every column expression.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Iterative jobs reuse more generated code than fits in the default codegen cache.
            "spark.sql.codegen.cache.maxEntries": 1000,
            # Tasks in iterative jobs hold several hash tables, and even a small one allocates a full page.
            "spark.buffer.pageSize": "4m",
            **(options or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def sql_settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager[None]:
    """Let AQE use a shuffled hash join when every partition on one side fits the advisory partition size."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return sql_settings(
        spark,
        {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size},
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ripplekit-"))
    return sc.getCheckpointDir()


def min_rows_per_task(spark: SparkSession) -> int:
    """Return the minimum row count that justifies the overhead of an additional task."""
    return int(spark.conf.get(MIN_ROWS_PER_TASK, "20000"))


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a task should be split."""
    return int(spark.conf.get(MAX_ROWS_PER_TASK, "2000000"))


def partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for ``n_rows``: one per core given enough data, or more to limit task size."""
    target_parallelism = min(
        math.ceil(n_rows / min_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    min_partitions = math.ceil(n_rows / max_rows_per_task(spark))
    return max(2, target_parallelism, min_partitions)


def freeze_gc_objects() -> None:
    """Freeze tracked objects: workers run GC after every task, and scanning libraries can outlast a short task."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so concurrent Spark jobs can use otherwise idle cores.

    Threads inherit the caller's job group and tags. The first exception is raised after all calls finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
