"""PageRank and HITS on customer-to-supplier graphs built from order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ripplekit.operators.frames import union_all
from ripplekit.operators.graph import hits, pagerank
from ripplekit.operators.graph.model import (
    Graph,
    join_vertex_values,
    merge_parallel_edges,
)
from ripplekit.operators.graph.pagerank import DAMPING, ITERATIONS
from ripplekit.operators.lineage import materialize, tidy
from ripplekit.operators.skew import HotKeys, salted_join
from ripplekit.session import prefer_shuffled_hash_join
from ripplekit.sources.workspace import Workspace


@tidy
def trade_graph_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = hits.DEFAULT_ITERATIONS,
) -> DataFrame:
    """Score suppliers as authorities and customers as hubs, weighting each edge by its order line count."""
    purchases = _build_purchase_edges(Workspace(spark, data_dir, output_dir))
    n_lines = F.sum("weight").alias("n_lines")
    line_counts = union_all(
        purchases.groupBy(col("src").alias("node")).agg(
            n_lines, lit("hub").alias("role")
        ),
        purchases.groupBy(col("dst").alias("node")).agg(
            n_lines, lit("authority").alias("role")
        ),
    )
    kind = when(col("role") == "hub", "customer").otherwise("supplier")
    scores = hits.compute_hits_scores(purchases, iterations).join(
        line_counts, ["role", "node"]
    )
    return scores.select(
        kind.alias("kind"), col("node").alias("id"), "n_lines", "score"
    )


@tidy
def nation_trade_pagerank(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Rank nations by PageRank, treating each order line as an edge from the customer's nation to the supplier's."""
    workspace = Workspace(spark, data_dir, output_dir)
    trade_edges = purchases = _build_purchase_edges(workspace)
    for endpoint, table_name in {"src": "customer", "dst": "supplier"}.items():
        edges_with_nation = salted_join(
            trade_edges,
            workspace.table(table_name).toDF(endpoint, "nation"),
            endpoint,
            keys_like=purchases,
        )
        trade_edges = merge_parallel_edges(
            edges_with_nation.drop(endpoint).withColumnRenamed("nation", endpoint)
        )

    graph = Graph.of(
        workspace.table("nation").withColumn("id", col("n_nationkey")), trade_edges
    )
    ranks = join_vertex_values(
        pagerank.run_iterations(graph, iterations, damping),
        graph.inbound_sum("weight", "lines_sold"),
    )
    return ranks.select("n_nationkey", "n_name", "lines_sold", "rank")


def _build_purchase_edges(workspace: Workspace) -> DataFrame:
    """Build customer-to-supplier edges weighted by order line count."""
    orders, line_items = (
        table.dropna() for table in workspace.tables("orders", "lineitem")
    )
    orders = orders.withColumnRenamed("o_orderkey", "l_orderkey")
    if HotKeys.find(line_items, ["l_orderkey"]):
        # Pre-aggregating duplicates shuffles all line items, and only the salted join needs it.
        purchases = salted_join(
            line_items.groupBy("l_orderkey", "l_suppkey").count(),
            orders,
            "l_orderkey",
            keys_like=line_items,
        )
    else:
        purchases = line_items.join(orders, "l_orderkey").withColumn("count", lit(1))
    with prefer_shuffled_hash_join(workspace.spark):
        return materialize(
            merge_parallel_edges(
                purchases.select("o_custkey", "l_suppkey", "count").toDF(
                    "src", "dst", "weight"
                )
            )
        )
