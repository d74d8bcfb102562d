"""HITS hub and authority scores: good authorities are linked from good hubs, and good hubs link to good authorities.

Hub scores start at 1. Each iteration sums hub scores into authority scores, then sums those back into hub scores,
and both are normalized to sum to 1. Normalization preserves ratios, so it runs only between blocks of iterations,
each of which is one Spark job. Small graphs use a join at every step; large graphs are packed into arrays first.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from ripplekit.functions.numeric import zero_below
from ripplekit.operators.frames import create_small_dataframe, union_all
from ripplekit.operators.graph import packed
from ripplekit.operators.graph.adjacency import CachedAdjacency
from ripplekit.operators.graph.model import ENDPOINT_COLUMNS, Graph, join_vertex_values
from ripplekit.operators.graph.vectors import SCORE_FLOOR, normalize
from ripplekit.operators.lineage import (
    CheckpointedLoop,
    materialize,
    materialize_with_count,
    create_scratch_folder,
)
from ripplekit.session import partitions_for

# ITERATIONS is the default for this module's functions; routine jobs use DEFAULT_ITERATIONS.
ITERATIONS = 100
DEFAULT_ITERATIONS = 50

ROLES = ("authority", "hub")

_ITERATIONS_PER_CHECKPOINT = 5

# With packed links, a checkpoint moves as much data as several iterations, so checkpoint less often.
_PACKED_ITERATIONS_PER_CHECKPOINT = 10


def hits(
    graph: Graph, iterations: int = ITERATIONS, loop: CheckpointedLoop | None = None
) -> DataFrame:
    """Return the vertices with ``authority`` and ``hub`` scores. A vertex scores 0 in a role where it has no links."""
    if iterations == 0:
        return graph.vertices.withColumns({role: lit(1.0) for role in ROLES})
    scores = compute_hits_scores(graph.links, iterations, graph.within, loop)
    role_columns = (
        F.sum(when(col("role") == role, col("score"))).alias(role) for role in ROLES
    )
    return join_vertex_values(graph.vertices, scores.groupBy("node").agg(*role_columns))


def compute_hits_scores(
    links: DataFrame,
    iterations: int = ITERATIONS,
    within: Sequence[str] = (),
    loop: CheckpointedLoop | None = None,
) -> DataFrame:
    """Return (role, node, score) rows, scoring every ``dst`` as an authority and every ``src`` as a hub.

    Sources and destinations may use different id spaces. ``within`` names the link columns that identify separate
    graphs, which must not share nodes. A resumable ``loop`` continues from its last checkpoint.
    """
    if iterations < 1:
        raise ValueError("too few iterations")
    loop = loop or CheckpointedLoop(links.sparkSession)
    # Scale the maximum weight to 1 so that unnormalized scores cannot overflow or underflow within a block.
    links = normalize(
        links.select(*within, "src", "dst", "weight"), "weight", within, norm=F.max
    )
    with ExitStack() as cleanup:
        folder = create_scratch_folder(links.sparkSession)
        cleanup.callback(folder.remove)
        links, n_links = materialize_with_count(links, folder)
        if (
            packed.should_pack_links(links, n_links)
            and "score" not in loop.state(links).columns
        ):
            scores = _compute_scores_packed(
                links, n_links, iterations, within, loop, cleanup
            )
        else:
            scores = _compute_scores_with_joins(
                CachedAdjacency.of(links, n_links, cleanup), iterations, within, loop
            )

    scores = normalize(scores, "score", [*within, "role"])
    return scores.select(*within, "role", "node", zero_below("score", SCORE_FLOOR))


def _compute_scores_with_joins(
    out_edges: CachedAdjacency,
    iterations: int,
    within: Sequence[str],
    loop: CheckpointedLoop,
) -> DataFrame:
    """Compute unnormalized scores with one join and aggregation per half-iteration."""
    weighted_sum = F.sum(col("weight") * col("score")).alias("score")
    graph_columns = [F.max(name).alias(name) for name in within]
    in_edges = out_edges.reversed()
    initial_hubs = out_edges.edges.select(
        col("src").alias("node"), lit(1.0).alias("score")
    ).distinct()
    hubs = (
        _normalize_hubs(loop.state(initial_hubs), loop, within)
        if loop.step
        else initial_hubs
    )
    while steps := min(_ITERATIONS_PER_CHECKPOINT, iterations - 1 - loop.step):
        for _ in range(steps - 1):
            hubs = in_edges.send(out_edges.send(hubs, weighted_sum), weighted_sum)
        hubs = in_edges.send(
            out_edges.send(hubs, weighted_sum), weighted_sum, *graph_columns
        )
        hubs = _normalize_hubs(
            loop.save(loop.measure(hubs, F.sum("score").alias("total")), steps),
            loop,
            within,
        )
    authorities = out_edges.send(hubs, weighted_sum, *graph_columns)
    hubs = in_edges.send(authorities.drop(*within), weighted_sum, *graph_columns)
    return _union_scores_by_role(authorities, hubs)


def _compute_scores_packed(
    links: DataFrame,
    n_links: int,
    iterations: int,
    within: Sequence[str],
    loop: CheckpointedLoop,
    cleanup: ExitStack,
) -> DataFrame:
    """Compute unnormalized scores over packed links. Checkpoints depend on the shard layout, so restarts reuse it."""
    spark = links.sparkSession
    layout = packed.choose_shard_count(spark, n_links), packed.is_dense(links, n_links)
    layout = (
        loop.constant(
            "layout",
            create_small_dataframe(spark, [layout], "n_shards INT, is_dense BOOLEAN"),
        )
        .first()
        .asDict()
    )
    n_shards = layout["n_shards"]
    is_dense = layout.get("is_dense")
    if is_dense:
        links_to_pack, sources, targets = links, *(
            links.select(name, *within).distinct() for name in ENDPOINT_COLUMNS
        )
    else:
        links_to_pack, sources, targets = packed.keep_together(links, n_shards, within)
    matrix = packed.PackedLinks.of(links_to_pack, n_shards, cleanup)
    normalize_vector = matrix.scaled_by_total
    if within:
        # Hash collisions are harmless: colliding graphs only share a scale factor until the final normalization.
        membership = sources.withColumns(
            {"dst": xxhash64(lit(0), *within), "weight": lit(1.0)}
        )
        normalize_vector = packed.PackedLinks.of(
            membership, n_shards, cleanup
        ).scaled_by_target

    def load_hubs() -> packed.LazyVector:
        return (
            normalize_vector(matrix.from_state(loop.state(links)))
            if loop.step
            else matrix.ones()
        )

    while steps := min(_PACKED_ITERATIONS_PER_CHECKPOINT, iterations - 1 - loop.step):
        with ExitStack() as block_cleanup:
            hubs, message_cleanup = load_hubs(), None if is_dense else block_cleanup
            for _ in range(steps):
                hubs = matrix.backwards(
                    matrix.forwards(hubs, message_cleanup), message_cleanup
                )
            loop.save(matrix.to_state(hubs), steps)
    message_cleanup = None if is_dense else cleanup
    authorities = matrix.forwards(load_hubs(), message_cleanup)
    hubs = matrix.to_rows(score=matrix.backwards(authorities, message_cleanup))
    authorities = matrix.to_rows(score=authorities)
    if within:
        authorities = authorities.join(
            targets.select(col("dst").alias("node"), *within), "node"
        )
        hubs = hubs.join(sources.select(col("src").alias("node"), *within), "node")
    return _union_scores_by_role(authorities, hubs)


def _union_scores_by_role(*scores: DataFrame) -> DataFrame:
    return materialize(
        union_all(
            *(df.withColumn("role", lit(role)) for role, df in zip(ROLES, scores))
        )
    )


def _normalize_hubs(
    hubs: DataFrame, loop: CheckpointedLoop, within: Sequence[str]
) -> DataFrame:
    """Normalize the hub scores from the latest ``loop`` checkpoint to sum to 1 in each graph."""
    if within:
        return normalize(hubs, "score", within).select("node", "score")
    return hubs.select(
        "node", (col("score") / (loop.history[-1]["total"] or 1.0)).alias("score")
    )
