"""PageRank and HITS on the wallet's transfers and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, trunc, when

from ripplekit.functions.numeric import zero_below
from ripplekit.operators.graph import hits, pagerank
from ripplekit.operators.graph.model import Graph, join_vertex_values
from ripplekit.operators.graph.pagerank import DAMPING, ITERATIONS
from ripplekit.operators.graph.vectors import SCORE_FLOOR
from ripplekit.operators.lineage import tidy
from ripplekit.operators.ordering import top_k
from ripplekit.operators.risk.edges import TRANSFERS, kind_and_id
from ripplekit.operators.risk.labels import get_current_labels, with_is_label
from ripplekit.operators.risk.rules import is_whitelisted
from ripplekit.plans.wallet.structure import build_payment_graph
from ripplekit.sources.workspace import Workspace


@tidy
def transfer_pagerank(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    damping: float = DAMPING,
    max_iterations: int = pagerank.MAX_ITERATIONS,
) -> DataFrame:
    """Rank users by running PageRank to convergence over transfers weighted by amount.

    Raises an error if it does not converge within ``max_iterations``.
    """
    users, transfers = Workspace(spark, data_dir, output_dir).tables(
        "wallet_users", "transfers"
    )
    edges = transfers.select(
        "src", "dst", explode("transactions.amount").alias("weight")
    ).filter("weight > 0")
    graph = Graph.of(users.select(col("user_id").alias("id")), edges)
    solution = pagerank.solve(graph, damping, max_iterations=max_iterations).checked()
    ranks = join_vertex_values(solution.ranks, graph.inbound_sum("weight", "amount_in"))
    return ranks.select(col("id").alias("user_id"), "amount_in", "rank")


@tidy
def label_anchored_pagerank(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Score proximity to labeled users with personalized PageRank, a threshold-free form of risk propagation.

    Like risk, rank propagates from receiver to sender and never to a whitelisted user.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    users, transfers, reports = workspace.tables(
        "wallet_users", "transfers", "post_mortem"
    )
    vertices = with_is_label(
        users.select("user_id", "is_whitelist"), get_current_labels(reports), "full"
    )
    reversed_edges = (
        TRANSFERS.non_empty(transfers)
        .select("dst", "src", "n_entries")
        .toDF("src", "dst", "weight")
    )
    graph = Graph.of(
        vertices.withColumnRenamed("user_id", "id"),
        reversed_edges,
        receives=~is_whitelisted(),
    )
    n_labels = graph.vertices.filter("is_label").count()
    restart = when(col("is_label"), 1 / max(n_labels, 1)).otherwise(0.0)
    ranks = pagerank.run_iterations(
        graph, iterations, damping, restart=restart, recycle_dead_ends=True
    )
    return ranks.select(
        col("id").alias("user_id"), "is_label", zero_below("rank", SCORE_FLOOR)
    )


@tidy
def user_device_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = hits.DEFAULT_ITERATIONS,
) -> DataFrame:
    """Run HITS on the payment graph, scoring devices as authorities and users as hubs."""
    scores = hits.hits(
        build_payment_graph(Workspace(spark, data_dir, output_dir)), iterations
    )
    return scores.select(
        *kind_and_id("id"), greatest("authority", "hub").alias("score")
    )


@tidy
def monthly_transfer_leaders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = hits.DEFAULT_ITERATIONS,
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` transfer receivers (authorities) and senders (hubs) for each month.

    All months are processed together as disjoint subgraphs of one graph.
    """
    transfers = Workspace(spark, data_dir, output_dir).table("transfers")
    transactions = transfers.select(
        "src", "dst", explode("transactions.tx_at").alias("tx_at")
    ).filter("tx_at IS NOT NULL")
    month_start = trunc(col("tx_at").cast("date"), "month").alias("month_start")
    graph = Graph.spanned_by(
        transactions.select(month_start, "src", "dst", lit(1).alias("weight")),
        ["month_start"],
    )
    rounded_score = F.round("score", 12)
    scores = hits.compute_hits_scores(graph.links, iterations, graph.within).filter(
        rounded_score > 0
    )
    scores = scores.join(
        graph.vertices.select("node", col("id").alias("user_id")), "node"
    )
    top_users = top_k(
        scores, k, [rounded_score.desc(), "user_id"], within=["month_start", "role"]
    )
    return top_users.select("month_start", "role", "place", "user_id", "score")
