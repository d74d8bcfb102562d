"""Pre-partitioned edges, cached or on disk, for iterative algorithms that join them at every step."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ripplekit.operators.frames import union_all
from ripplekit.operators.lineage import (
    materialize_with_count,
    create_scratch_folder,
    scratch_space,
)
from ripplekit.operators.skew import SALT_COLUMN, HotKeys
from ripplekit.session import partitions_for, sql_settings
from ripplekit.sources.buckets import read_buckets, write_buckets
from ripplekit.sources.folders import Folder

# Partitions are sized and hot keys are salted before a loop starts, so adaptive query execution would only
# break co-partitioning. Identical codegen class names let all steps reuse one compiled, JIT-warmed class.
# Shuffle files for a block of iterations are deleted as soon as its result is written.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.constraintPropagation.enabled": False,
    "spark.sql.optimizer.runtime.bloomFilter.enabled": False,
}

# Salting adds a second shuffle to every step, so only sources with enough edges for several tasks are salted.
_SALTING_THRESHOLD_TASKS = 3

_EDGE_SALT = "_edge_salt"


@dataclass(frozen=True)
class Adjacency:
    """Edges partitioned by ``src``, with ``hot`` sources salted across several partitions.

    The edges are never reshuffled. Each step joins one row per source to them and aggregates by ``dst``. The
    result is already partitioned for the next step, so a step costs one shuffle of partially aggregated messages.
    This map-side aggregation handles destination skew. Hot sources add a second shuffle, of the values only.
    """

    edges: DataFrame
    partitions: int
    hot: HotKeys | None

    def looping(self) -> AbstractContextManager[None]:
        """Return a context manager that configures the session for iterating over these edges."""
        settings = {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": self.partitions}
        return sql_settings(self.edges.sparkSession, settings)

    def plus(self, new_edges: DataFrame) -> Adjacency:
        """Return a copy with ``new_edges`` appended. Only the new edges are shuffled."""
        salted, keys = _salt_edges(new_edges, self.hot)
        return replace(
            self,
            edges=union_all(self.edges, salted.repartition(self.partitions, *keys)),
        )

    def join(
        self, values: DataFrame, how: str = "inner", method: str = "shuffle_hash"
    ) -> DataFrame:
        """Join ``values`` to the edges on ``node == src``.

        Keep the values on the left: Spark re-analyses the right side when both sides read the same table.
        """
        on = col("src") == col("node")
        if self.hot:
            values = self.hot.replicate(values, ["node"])
            on = on & (col(_EDGE_SALT) == col(SALT_COLUMN))
        return values.hint(method).join(self.edges, on, how)

    def send(
        self, values: DataFrame, *aggregates: Column, where: Column | None = None
    ) -> DataFrame:
        """Send messages along the edges, optionally filtered by ``where``, and aggregate per destination ``node``."""
        messages = (
            self.join(values) if where is None else self.join(values).filter(where)
        )
        return messages.groupBy(col("dst").alias("node")).agg(*aggregates)


@dataclass(frozen=True)
class CachedAdjacency(Adjacency):
    """Cached edges. A lost cache partition is recomputed from the materialized ``written`` table."""

    written: DataFrame
    n_edges: int
    cleanup: ExitStack

    @classmethod
    def of(
        cls, materialized_edges: DataFrame, n_edges: int, cleanup: ExitStack
    ) -> CachedAdjacency:
        n_partitions, hot_keys = _plan_partitioning(materialized_edges, n_edges)
        salted, keys = _salt_edges(materialized_edges, hot_keys)
        edges = salted.repartition(n_partitions, *keys).sortWithinPartitions("src")
        adjacency = cls(
            edges, n_partitions, hot_keys, materialized_edges, n_edges, cleanup
        )
        cleanup.enter_context(adjacency.looping())
        cleanup.callback(edges.persist().unpersist)
        return adjacency

    def reversed(self) -> CachedAdjacency:
        """Return the adjacency with ``src`` and ``dst`` swapped, using the same partitioning scheme."""
        reversed_edges = self.written.withColumns(
            {"src": col("dst"), "dst": col("src")}
        )
        return self.of(reversed_edges, self.n_edges, self.cleanup)

    def join_many(self, values: DataFrame, most_per_node: int) -> DataFrame:
        """Like `join`, for values with many rows per node. Uses a sort-merge join, as they may not fit in memory.

        For hot nodes, the values are salted and the edges are replicated to match.
        """
        hot_keys = HotKeys.find(values, ["node"], self.partitions, most_per_node)
        if hot_keys is None:
            return self.join(values, method="merge")
        join_keys = ["node"]
        hot_edges = self.written.withColumn("node", col("src")).filter(
            hot_keys.contain(join_keys)
        )
        salted_values = hot_keys.scatter(
            values.filter(hot_keys.contain(join_keys)), join_keys
        )
        joined = salted_values.join(
            hot_keys.replicate(hot_edges, join_keys), [*join_keys, SALT_COLUMN]
        )
        return union_all(
            self.join(values.filter(~hot_keys.contain(join_keys)), method="merge"),
            joined,
        )


@contextmanager
def pinned(edges: DataFrame) -> Iterator[CachedAdjacency]:
    """Partition and cache a (src, dst, ...) table, and configure the session for iterating over it.

    Any DataFrame derived from the adjacency must be materialized before the context exits.
    """
    with ExitStack() as cleanup:
        folder = create_scratch_folder(edges.sparkSession)
        cleanup.callback(folder.remove)
        yield CachedAdjacency.of(*materialize_with_count(edges, folder), cleanup)


def get_or_create_adjacency(
    parent: Folder, name: str, compute_edges: Callable[[], DataFrame]
) -> Adjacency:
    """Load the bucketed edges stored under ``name``, computing and writing them first if they do not exist."""

    def write(path: str) -> None:
        with scratch_space():
            edges, n_edges = materialize_with_count(compute_edges())
            n_partitions, hot_keys = _plan_partitioning(edges, n_edges)
            salted, keys = _salt_edges(edges, hot_keys)
            write_buckets(salted, f"{path}/edges", keys, n_partitions)
        bucket_spec = {
            "schema": ", ".join(map(" ".join, salted.dtypes)),
            "keys": keys,
            "n_buckets": n_partitions,
        }
        salt_spec = hot_keys and {
            "n_buckets": hot_keys.n_buckets,
            "slices": list(hot_keys.slices.items()),
        }
        Folder(parent.spark, path).create_json(
            "layout.json", {"buckets": bucket_spec, "hot": salt_spec}
        )

    folder = Folder(parent.spark, parent.create_once(name, write))
    layout = folder.read_json("layout.json")
    edges = read_buckets(parent.spark, (folder / "edges").path, **layout["buckets"])
    if hot_keys := layout["hot"]:
        hot_keys = HotKeys(
            [edges.schema["src"].dataType],
            hot_keys["n_buckets"],
            dict(hot_keys["slices"]),
        )
    return Adjacency(edges, layout["buckets"]["n_buckets"], hot_keys)


def _plan_partitioning(edges: DataFrame, n_edges: int) -> tuple[int, HotKeys | None]:
    n_partitions = partitions_for(edges.sparkSession, n_edges)
    return n_partitions, HotKeys.find(
        edges, ["src"], n_partitions, n_edges, _SALTING_THRESHOLD_TASKS
    )


def _salt_edges(
    edges: DataFrame, hot_keys: HotKeys | None
) -> tuple[DataFrame, list[str]]:
    """Return the edges, salted if there are hot keys, and their partition keys."""
    if hot_keys is None:
        return edges, ["src"]
    return hot_keys.scatter(edges, ["src"]).withColumnRenamed(
        SALT_COLUMN, _EDGE_SALT
    ), ["src", _EDGE_SALT]
