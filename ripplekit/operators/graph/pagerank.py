"""PageRank, for a fixed number of iterations or to convergence.

Each iteration propagates the damped fraction of every rank along the edges. The remaining *teleport mass* is
redistributed, either uniformly or according to a restart vector.

The teleport mass is a global aggregate, and collecting it would end the Spark job at every iteration.
Instead, a virtual *teleport node* (the ``pool`` column) holds it. It has an edge to each vertex, weighted by
the restart probability, and each vertex has an edge back, weighted by the fraction of its rank that will
teleport in the following iteration (``leak``). An iteration is then one join and one weighted sum, and a block
of iterations is one Spark job with one stage per iteration.

In a large graph the teleport node would be a hot join key. In that case it looks one more iteration ahead and fans
out through about sqrt(N) *relay nodes*, which leaves the ranks unchanged and keeps one shuffle per iteration. Large
edge sets are packed into arrays, which compute the same sums without the join. A single packed graph needs neither
the virtual nodes nor their edges, because its shards exchange their teleport mass directly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ripplekit.operators.frames import create_small_dataframe
from ripplekit.operators.graph import packed
from ripplekit.operators.graph.adjacency import Adjacency, CachedAdjacency
from ripplekit.operators.graph.model import (
    ENDPOINT_COLUMNS,
    Graph,
    join_vertex_values,
    with_probability,
)
from ripplekit.operators.lineage import (
    CheckpointedLoop,
    materialize,
    materialize_with_count,
    create_scratch_folder,
)
from ripplekit.operators.skew import salted_join

# Default damping factor (the fraction of rank propagated along edges) and number of iterations.
DAMPING = 0.85
ITERATIONS = 100

# Relative error tolerance and iteration limit when running to convergence.
TOLERANCE = 1e-8
MAX_ITERATIONS = 1000

# Above this vertex count, the teleport node fans out through relay nodes.
MAX_POOL_LINKS = 20_000

_ITERATIONS_PER_CHECKPOINT = 10
_ITERATIONS_PER_TRACE = 5

# A multiple of 1, 2, 3, 4 and 6, so rank oscillating in cycles of those lengths is in phase at every check.
_ITERATIONS_PER_CONVERGENCE_CHECK = 12

# Residuals have their own rounding error, so tighter tolerances require plain power iteration.
_MIN_REFINED_TOLERANCE = 1e-13


@dataclass(frozen=True)
class PageRankResult:
    """Result of a PageRank run. ``ranks`` holds the graph's vertices with a ``rank`` column."""

    ranks: DataFrame
    iterations: int
    converged: bool

    def checked(self) -> PageRankResult:
        """Return this result, or raise ``ArithmeticError`` if it has not converged."""
        if not self.converged:
            raise ArithmeticError(
                f"PageRank has not converged after {self.iterations} iterations"
            )
        return self


def run_iterations(
    graph: Graph,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    *,
    restart: Column | None = None,
    start: Column | None = None,
    recycle_dead_ends: bool = False,
    loop: CheckpointedLoop | None = None,
) -> DataFrame:
    """Return the graph's vertices with their ``rank`` after exactly ``iterations`` iterations.

    ``restart`` and ``start`` are expressions over the vertices that each sum to 1. ``restart`` defaults to uniform,
    and ``start`` defaults to ``restart``. The damped rank of a dangling vertex (one without outgoing edges) is lost
    unless ``recycle_dead_ends`` redistributes it. A resumable ``loop`` continues from its last checkpoint.
    """
    _validate_parameters(damping, iterations)
    loop = loop or CheckpointedLoop(graph.links.sparkSession)
    with _iteration_context(graph, damping, restart, start, recycle_dead_ends) as (
        advance,
        initial_ranks,
    ):
        ranks = loop.state(initial_ranks)
        while steps := min(_ITERATIONS_PER_CHECKPOINT, iterations - loop.step):
            ranks = loop.save(advance(ranks, rank=steps), steps)
    return join_vertex_values(graph.vertices, ranks)


def trace_convergence(
    graph: Graph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return the total rank, maximum rank share and L1 change in shares for each iteration of `run_iterations`.

    The rank vectors of a block are co-partitioned. They are joined, aggregated into these metrics, and
    replaced by those of the next block.
    """
    _validate_parameters(damping, iterations)
    spark = graph.links.sparkSession
    loop, rows, totals = CheckpointedLoop(spark), [], [1.0]
    with _iteration_context(graph, damping) as (advance, ranks):
        while graph.n_vertices and (
            steps := min(_ITERATIONS_PER_TRACE, iterations - loop.step)
        ):
            rank_cols = [f"rank_{step}" for step in range(steps + 1)]
            block = advance(
                ranks, **{name: step for step, name in enumerate(rank_cols)}
            )
            block = loop.save(
                loop.measure(
                    block, *(_precise_sum(name, totals[-1]) for name in rank_cols[1:])
                ),
                steps,
            )
            totals = [totals[-1], *(loop.history[-1][name] for name in rank_cols[1:])]
            shares = [
                try_divide(name, lit(total)) for name, total in zip(rank_cols, totals)
            ]
            metric_exprs = (
                struct(F.max(share), F.sum(F.abs(share - prev)))
                for prev, share in pairwise(shares)
            )
            for total, metrics in zip(
                totals[1:], block.filter("node >= 0").agg(*metric_exprs).first()
            ):
                rows.append((len(rows) + 1, total, *metrics))
            ranks = block.select("node", col(rank_cols[-1]).alias("rank"))
    return create_small_dataframe(
        spark,
        rows,
        "iteration INT, total_rank DOUBLE, max_share DOUBLE, share_change DOUBLE",
    )


def solve(
    graph: Graph,
    damping: float = DAMPING,
    *,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    start: Column | None = None,
    leaders: int | None = None,
) -> PageRankResult:
    """Compute the stationary ranks, redistributing dangling rank uniformly so that they sum to 1 on any graph.

    Stops when the maximum relative rank change over the last block, extrapolated as a geometric series,
    is within ``tolerance``. If only the top ``leaders`` ranks matter, stops once the L1 error of all ranks is provably
    within ``tolerance`` relative to the lowest of those. ``start`` can warm-start from previous ranks of any scale.
    """
    _validate_parameters(damping, max_iterations - 1)
    loop = CheckpointedLoop(graph.links.sparkSession)
    rank = col("rank")
    change = col("rank") - col("earlier")
    is_vertex = col("node") >= 0
    metric_exprs = [
        F.sum(when(is_vertex, rank)).alias("total"),
        F.sum(when(is_vertex, F.abs(change))).alias("total_change"),
        F.max(F.abs(try_divide(change, rank))).alias("greatest_change"),
    ]
    converged, prev_change = False, None
    # Undamped ranks can decay to zero, where rounding error in their updates would dominate them.
    refine = damping < 1 and tolerance >= _MIN_REFINED_TOLERANCE
    with _iteration_context(
        graph, damping, start=start, recycle_dead_ends=True, refine=refine
    ) as (advance, ranks):
        while not converged and (
            steps := min(_ITERATIONS_PER_CONVERGENCE_CHECK, max_iterations - loop.step)
        ):
            block = loop.save(
                loop.measure(advance(ranks, earlier=0, rank=steps), *metric_exprs),
                steps,
            )
            metrics, decay = loop.history[-1], damping**steps
            converged = _estimate_remaining_error(
                block, metrics, decay, leaders
            ) <= tolerance / (1 + tolerance)
            aitken_factor = _aitken_extrapolation_factor(
                metrics["total_change"], prev_change, decay
            )
            ranks = block.select("node", (rank + aitken_factor * change).alias("rank"))
            prev_change = None if aitken_factor else metrics["total_change"]
    ranks = block.select("node", (rank / (metrics["total"] or 1)).alias("rank"))
    return PageRankResult(
        join_vertex_values(graph.vertices, ranks), loop.step, converged
    )


def run_single_iteration(
    graph: Graph, start: Column, damping: float = DAMPING
) -> DataFrame:
    """Return the vertices with undamped ``inflow`` and ``rank`` after one iteration from a ``start`` that sums to 1."""
    _validate_parameters(damping, 1)
    sources = graph.vertices.select(
        col("node").alias("src"), start.alias("source_rank")
    )
    contributions = salted_join(
        with_probability(graph.links), sources, "src", keys_like=graph.links
    )
    inflow = F.sum(col("probability") * col("source_rank")).alias("inflow")
    with_inflow = join_vertex_values(
        graph.vertices, contributions.groupBy(col("dst").alias("node")).agg(inflow)
    )
    return with_inflow.withColumn(
        "rank", damping * col("inflow") + (1 - damping) * uniform_rank(graph)
    )


def uniform_rank(graph: Graph) -> Column:
    """Return the uniform rank 1/N as a literal column."""
    return lit(1 / max(graph.n_vertices, 1))


def _validate_parameters(damping: float, iterations: int) -> None:
    if not 0 <= damping <= 1:
        raise ValueError("damping must lie between 0 and 1")
    if iterations < 0:
        raise ValueError("too few iterations")


@contextmanager
def _iteration_context(
    graph: Graph,
    damping: float,
    restart: Column | None = None,
    start: Column | None = None,
    recycle_dead_ends: bool = False,
    refine: bool = False,
) -> Iterator[tuple[Callable[..., DataFrame], DataFrame]]:
    """Prepare the graph for iteration, and yield the update function and the initial ranks.

    The function takes a (node, rank) DataFrame and increasing step counts as keyword arguments, and returns one rank
    column per keyword. A run to convergence can set ``refine`` to reduce shuffling when the edges are packed.
    """
    spark = graph.links.sparkSession
    with ExitStack() as cleanup:
        if not graph.within and packed.should_pack_links(
            graph.links, size := graph.links.count() + graph.n_vertices
        ):
            restart = uniform_rank(graph) if restart is None else restart
            restart_probs = graph.vertices.select(
                "node", when(restart > 0, restart).otherwise(0.0).alias("share")
            )
            ranks = graph.vertices.select(
                "node", (restart if start is None else start).alias("rank")
            )
            links = graph.links.select(*ENDPOINT_COLUMNS, "weight")
            links = packed.PackedLinks.of(
                links, packed.choose_shard_count(spark, size), cleanup, as_shares=True
            )
            links = links.with_pool(
                links.from_rows(restart_probs, "share"),
                damping,
                recycle_dead_ends,
                cleanup,
            )
            block = cleanup.enter_context(ExitStack())
            yield (
                partial(_advance_refined, links, block)
                if refine
                else partial(_advance_packed, links)
            ), ranks
            return
        edges, ranks = _add_teleport_nodes(
            graph, damping, restart, start, recycle_dead_ends
        )
        scratch_folder = create_scratch_folder(spark)
        cleanup.callback(scratch_folder.remove)
        edges, n_edges = materialize_with_count(edges, scratch_folder)
        if packed.should_pack_links(edges, n_edges):
            links = packed.PackedLinks.of(
                edges, packed.choose_shard_count(spark, n_edges), cleanup
            )
            yield partial(_advance_packed, links), ranks
        else:
            yield partial(
                _advance_with_joins, CachedAdjacency.of(edges, n_edges, cleanup)
            ), ranks


def _advance_with_joins(
    adjacency: Adjacency, ranks: DataFrame, **steps: int
) -> DataFrame:
    inflow = F.sum(col("weight") * col("rank")).alias("rank")
    vectors = [ranks]
    for _ in range(max(steps.values())):
        vectors.append(adjacency.send(vectors[-1], inflow))
    return _combine_rank_vectors(
        [vectors[step] for step in steps.values()], list(steps)
    )


def _advance_packed(
    links: packed.PackedLinks, ranks: DataFrame, **steps: int
) -> DataFrame:
    vectors = [links.from_rows(ranks.filter("rank IS NOT NULL"), "rank")]
    for _ in range(max(steps.values())):
        vectors.append(links.forwards(vectors[-1]))
    return links.to_rows(
        **{name: vectors[step] for name, step in reversed(steps.items())}
    )


def _advance_refined(
    links: packed.PackedLinks, block: ExitStack, ranks: DataFrame, **steps: int
) -> DataFrame:
    """Advance by iterative refinement. Checkpoint the previous result first, as its cache in ``block`` is released."""
    block.close()
    start = links.from_rows(ranks.filter("rank IS NOT NULL"), "rank")
    vectors = {
        name: links.refined(start, step, block) if step else start
        for name, step in reversed(steps.items())
    }
    return links.to_rows(**vectors)


def _combine_rank_vectors(vectors: list[DataFrame], names: list[str]) -> DataFrame:
    """Left-join the earlier rank vectors onto the last one, using ``names`` for the rank columns."""
    *previous, joined = (
        vector.withColumnRenamed("rank", name)
        for vector, name in zip(vectors, names, strict=True)
    )
    for vector in previous:
        joined = joined.join(vector.hint("shuffle_hash"), "node", "left")
    return joined


def _precise_sum(column: str, upper_bound: float) -> Column:
    """Sum the vertex ranks at full precision; a naive sum's rounding error would look like a change in shares.

    Ranks rounded to the precision of a larger number sum exactly, and the remaining residuals are tiny.
    """
    rank = when(col("node") >= 0, col(column))
    rounded = rank + 2 * upper_bound - 2 * upper_bound
    return (F.sum(rounded) + F.sum(rank - rounded)).alias(column)


def _add_teleport_nodes(
    graph: Graph,
    damping: float,
    restart: Column | None = None,
    start: Column | None = None,
    recycle_dead_ends: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the weighted edges and initial ranks, including teleport and relay nodes, which have negative IDs."""
    if graph.within:
        teleport_id = (-1 - 2 * F.min("node")).alias("pool")
        teleport_nodes = graph.vertices.groupBy(*graph.within).agg(
            teleport_id, count("*").alias("size")
        )
        vertices = salted_join(graph.vertices, teleport_nodes, graph.within)
        uniform_prob = 1 / col("size")
    else:
        vertices = graph.vertices.withColumn("pool", lit(-1).cast("bigint"))
        uniform_prob = uniform_rank(graph)
    if recycle_dead_ends:
        non_dangling = (
            graph.links.select(col("src").alias("node"))
            .distinct()
            .withColumn("leak", lit(1.0 - damping))
        )
        vertices = vertices.join(non_dangling, "node", "left").fillna({"leak": 1.0})
    else:
        vertices = vertices.withColumn("leak", lit(1.0 - damping))
    restart = uniform_prob if restart is None else restart
    start = restart if start is None else start
    has_relays = graph.n_vertices > MAX_POOL_LINKS
    columns = {
        "giver": _relay_node_id(uniform_prob) if has_relays else col("pool"),
        "restart": restart,
        "rank": start,
    }
    vertices = materialize(
        vertices.withColumns(columns).select("node", "pool", "leak", *columns)
    )

    links = with_probability(graph.links).select(
        "src", "dst", (damping * col("probability")).alias("weight")
    )
    edges = links.union(
        vertices.filter("restart > 0").select("giver", "node", "restart")
    )
    ranks = vertices.select("node", "rank")
    leaks = vertices.select("node", "pool", "leak")
    teleport_mass = _sum_leaked_rank(vertices)
    if has_relays:
        relays = materialize(
            vertices.select("pool", "giver").distinct().join(teleport_mass, "pool")
        )
        leaks = materialize(_compute_next_step_leaks(graph, edges, leaks))
        edges = edges.union(relays.select("pool", "giver", lit(1.0)))
        ranks = ranks.union(relays.select("giver", "rank"))
        teleport_mass = _sum_leaked_rank(ranks.join(leaks, "node"))
    return edges.union(_compute_next_step_leaks(graph, edges, leaks)), ranks.union(
        teleport_mass
    )


def _relay_node_id(uniform_prob: Column) -> Column:
    """Return a vertex's relay node ID, given 1/N for its graph. Teleport node IDs are odd and relay IDs are even."""
    bucket = pmod(xxhash64("node"), ceil(sqrt(1 / uniform_prob)))
    return -2 - 2 * F.min("node").over(Window.partitionBy("pool", bucket))


def _sum_leaked_rank(nodes: DataFrame) -> DataFrame:
    """Return (pool, rank): the total rank that ``nodes`` leak to each teleport node."""
    return nodes.groupBy("pool").agg(F.sum(col("rank") * col("leak")).alias("rank"))


def _compute_next_step_leaks(
    graph: Graph, edges: DataFrame, leaks: DataFrame
) -> DataFrame:
    """Return (node, pool, leak): the fraction of each node's rank lost to ``leaks`` after one step along the edges."""
    edge_leaks = salted_join(
        edges, leaks.withColumnRenamed("node", "dst"), "dst", keys_like=graph.links
    )
    return (
        edge_leaks.groupBy("src", "pool")
        .agg(F.sum(col("weight") * col("leak")))
        .toDF(*leaks.columns)
    )


def _estimate_remaining_error(
    block: DataFrame, metrics: dict, decay: float, leaders: int | None
) -> float:
    """Estimate the relative error after a block, given that each block scales the L1 error by at most ``decay``."""
    if not metrics["total_change"]:
        return 0.0
    geometric_tail = decay / (1 - decay) if decay < 1 else math.inf
    if leaders is None:
        return metrics["greatest_change"] * geometric_tail
    min_top_rank = (
        block.filter("node >= 0")
        .orderBy(desc("rank"))
        .limit(leaders)
        .agg(F.min("rank"))
        .first()[0]
    )
    return (
        metrics["total_change"] * geometric_tail / min_top_rank
        if min_top_rank > 0
        else math.inf
    )


def _aitken_extrapolation_factor(
    change: float | None, prev_change: float | None, decay: float
) -> float:
    """Return the multiple of the last block's change to add for Aitken extrapolation (Kamvar et al., 2003).

    When the change shrinks about as slowly as damping allows, one slowly decaying error component dominates, and its
    geometric series can be summed. With ``decay`` below 0.5, the error still decreases after a bad extrapolation.
    """
    if not change or not prev_change or decay >= 0.5:
        return 0.0
    ratio = min(change / prev_change, decay)
    return ratio / (1 - ratio) if ratio > decay / 2 else 0.0
