"""Graph model backed by a vertex DataFrame and an edge DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, monotonically_increasing_id

from ripplekit.operators.lineage import CheckpointedLoop, materialize
from ripplekit.operators.skew import salted_join
from ripplekit.session import prefer_shuffled_hash_join

ENDPOINT_COLUMNS = ("src", "dst")


@dataclass(frozen=True)
class Graph:
    """A directed graph with surrogate vertex keys, since iterative joins are much faster on a single BIGINT.

    ``vertices`` has the caller's columns plus the non-negative key ``node``. ``links`` has one row per pair of
    nodes: ``src``, ``dst``, a positive ``weight``, and any extra columns from the caller. One instance can hold
    several independent graphs; ``within`` then names the columns in both tables that identify each graph.
    """

    vertices: DataFrame
    links: DataFrame
    n_vertices: int
    within: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        vertices: DataFrame,
        edges: DataFrame,
        within: Sequence[str] = (),
        loop: CheckpointedLoop | None = None,
        *,
        receives: Column | None = None,
    ) -> Graph:
        """Build a graph from vertices with a unique ``id`` of any type and edges between those ids.

        Edges with an unknown endpoint are dropped, and parallel edges are merged by summing their other columns.
        Pass ``loop`` for a resumable run to keep the surrogate keys stable. ``receives`` is an optional vertex
        predicate: only edges whose destination satisfies it are kept, which requires no extra join.
        """
        return cls._numbered(
            vertices, merge_parallel_edges(edges, within), edges, within, loop, receives
        )

    @classmethod
    def spanned_by(cls, edges: DataFrame, within: Sequence[str] = ()) -> Graph:
        """Build a graph whose vertices are the distinct endpoints of ``edges``."""
        links = materialize(merge_parallel_edges(edges, within))
        vertices = links.select(
            *within, explode(array(*ENDPOINT_COLUMNS)).alias("id")
        ).distinct()
        return cls._numbered(vertices, links, links, within, None)

    def inbound_sum(self, column: str, output_column: str) -> DataFrame:
        """Sum ``column`` over inbound edges as (node, ``output_column``), omitting nodes that have none."""
        return self.links.groupBy(col("dst").alias("node")).agg(
            F.sum(column).alias(output_column)
        )

    @classmethod
    def _numbered(
        cls,
        vertices: DataFrame,
        links: DataFrame,
        keys_like: DataFrame,
        within: Sequence[str],
        loop: CheckpointedLoop | None,
        receives: Column | None = None,
    ) -> Graph:
        vertices = vertices.withColumn("node", monotonically_increasing_id())
        vertices = (
            loop.constant("vertices", vertices) if loop else materialize(vertices)
        )
        for endpoint in ENDPOINT_COLUMNS:
            eligible_vertices = (
                vertices
                if endpoint == "src" or receives is None
                else vertices.filter(receives)
            )
            node_lookup = eligible_vertices.select(
                *within, col("id").alias(endpoint), "node"
            )
            links = salted_join(
                links, node_lookup, [*within, endpoint], keys_like=keys_like
            )
            links = links.drop(endpoint).withColumnRenamed("node", endpoint)
        with prefer_shuffled_hash_join(links.sparkSession):
            return cls(vertices, materialize(links), vertices.count(), within)


def merge_parallel_edges(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate each graph's edges to one row per (src, dst), summing all other columns."""
    keys = [*within, *ENDPOINT_COLUMNS]
    return edges.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in edges.columns if name not in keys)
    )


def with_probability(links: DataFrame) -> DataFrame:
    """Add the transition ``probability``: each edge's weight divided by its source's total outgoing weight."""
    out_weights = links.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    probability = col("weight") / col("out_weight")
    return salted_join(links, out_weights, "src").select(
        *links.columns, probability.alias("probability")
    )


def join_vertex_values(vertices: DataFrame, values: DataFrame) -> DataFrame:
    """Left join the numeric columns of ``values`` on ``node``, filling in 0 for unmatched vertices."""
    return vertices.join(values, "node", "left").fillna(
        0, [name for name in values.columns if name != "node"]
    )
