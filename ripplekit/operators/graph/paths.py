"""Graph connectivity: multi-source shortest paths and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from ripplekit.operators.graph.adjacency import pinned
from ripplekit.operators.graph.model import ENDPOINT_COLUMNS, Graph
from ripplekit.operators.lineage import (
    CheckpointedLoop,
    materialize,
    materialize_with_count,
)
from ripplekit.operators.skew import salted_join

_HOPS_PER_CHECKPOINT = 5
_HOPS_PER_CONTRACTION = 10


def multi_source_bfs(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from all source vertices at once, with no depth limit.

    ``vertices`` has a unique ``node`` and a ``start`` label, which is null for non-source vertices. The search
    follows distinct (src, dst) edges between these vertices. The result has one row per reachable ``node``,
    with its distance in ``hops`` and the smallest ``start`` at that distance.

    Only frontier vertices send messages to neighbours. The others retain their state through a zero-length self-loop.
    """
    bfs_edges = salted_join(
        edges, vertices.select(col("node").alias("dst")), "dst", "left_semi"
    )
    bfs_edges = bfs_edges.select(*ENDPOINT_COLUMNS, lit(1).alias("length")).union(
        vertices.select("node", "node", lit(0))
    )
    should_send = col("is_new") | (col("length") == 0)
    best = F.min(
        struct((col("best.hops") + col("length")).alias("hops"), "best.start")
    ).alias("best")
    is_new = (F.min("length") == 1).alias("is_new")

    loop = CheckpointedLoop(vertices.sparkSession)
    visited = vertices.filter("start IS NOT NULL").select(
        "node",
        struct(lit(0).alias("hops"), "start").alias("best"),
        lit(True).alias("is_new"),
    )
    with pinned(bfs_edges) as adjacency:
        while not loop.history or loop.history[-1]["n_new"]:
            for _ in range(_HOPS_PER_CHECKPOINT):
                visited = adjacency.send(visited, best, is_new, where=should_send)
            visited = loop.save(
                loop.measure(visited, count_if("is_new").alias("n_new")),
                _HOPS_PER_CHECKPOINT,
            )
    return visited.select("node", "best.*")


def connected_components(graph: Graph) -> DataFrame:
    """Return the graph's vertices with ``component``, the ID of their weakly connected component.

    Connected vertices are contracted into clusters, which become the vertices of a smaller graph, until no edges
    remain. The first round assigns each destination to its smallest source, which cheaply removes most leaves. Later
    rounds assign each vertex to the smallest ID within a few hops. IDs are rehashed every round, so even a
    long chain shrinks by a constant factor. ``xxhash64`` is a bijection on a single BIGINT, so IDs never collide.
    """
    loop = CheckpointedLoop(graph.links.sparkSession)
    clusters = materialize(
        graph.links.groupBy(col("dst").alias("node")).agg(F.min("src").alias("cluster"))
    )
    joined = graph.vertices.select("node").join(clusters, "node", "left")
    labels = joined.select("node", coalesce("cluster", "node").alias("component"))
    edges, n_edges = materialize_with_count(_contract_edges(graph.links, clusters))
    while n_edges:
        clusters = _assign_clusters(edges, min(_HOPS_PER_CONTRACTION, n_edges))
        remapped = salted_join(
            labels, clusters.withColumnRenamed("node", "component"), "component", "left"
        )
        labels = loop.save(
            remapped.select(
                "node", coalesce("cluster", xxhash64("component")).alias("component")
            )
        )
        edges, n_edges = materialize_with_count(_contract_edges(edges, clusters))
    return graph.vertices.join(labels, "node")


def _assign_clusters(edges: DataFrame, hops: int) -> DataFrame:
    """Return (node, cluster): the smallest hashed node ID within ``hops`` of each edge endpoint."""
    endpoint_pairs = array(
        *(
            struct(col(a).alias("src"), col(b).alias("dst"))
            for a in ENDPOINT_COLUMNS
            for b in ENDPOINT_COLUMNS
        )
    )
    min_cluster = F.min("cluster").alias("cluster")
    with pinned(edges.select(inline(endpoint_pairs)).distinct()) as adjacency:
        self_loops = adjacency.edges.filter("src = dst")
        clusters = self_loops.select(
            col("src").alias("node"), xxhash64("src").alias("cluster")
        )
        for _ in range(hops):
            clusters = adjacency.send(clusters, min_cluster)
        return materialize(clusters)


def _contract_edges(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the distinct inter-cluster edges, with src < dst. An unassigned node is its own cluster."""
    remapped = edges.select(*ENDPOINT_COLUMNS)
    for endpoint in ENDPOINT_COLUMNS:
        remapped = salted_join(
            remapped,
            clusters.withColumnRenamed("node", endpoint),
            endpoint,
            "left",
            keys_like=edges,
        )
        remapped = remapped.withColumn(
            f"{endpoint}_cluster", coalesce("cluster", endpoint)
        ).drop("cluster")
    lower, higher = (func("src_cluster", "dst_cluster") for func in (least, greatest))
    return (
        remapped.filter(lower < higher)
        .select(lower.alias("src"), higher.alias("dst"))
        .distinct()
    )
