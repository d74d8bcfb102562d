"""Wallet graph analysis: degrees, dangling references, hop distances, connected components and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from ripplekit.operators.frames import union_all
from ripplekit.operators.graph import paths, sketches
from ripplekit.operators.graph.model import Graph
from ripplekit.operators.lineage import materialize, tidy
from ripplekit.operators.risk import profiles
from ripplekit.operators.risk.edges import (
    EDGE_KINDS,
    PAYMENTS,
    TRANSFERS,
    device_node,
    id_of,
    is_user,
    kind_and_id,
    build_risk_routes,
    user_node,
)
from ripplekit.operators.risk.labels import get_current_labels, with_is_label
from ripplekit.operators.risk.rules import is_whitelisted
from ripplekit.operators.skew import salted_join
from ripplekit.sources.workspace import Workspace


@tidy
def user_degrees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each user's transactions, payments and counterparties: the denominators for risk shares."""
    workspace = Workspace(spark, data_dir, output_dir)
    return profiles.build_user_profiles(
        *workspace.tables("wallet_users", "transfers", "device_payments")
    )


@tidy
def device_degrees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each device's payments, users and labeled users to identify shared and abuse-linked devices."""
    workspace = Workspace(spark, data_dir, output_dir)
    labels = get_current_labels(workspace.table("post_mortem"))
    return profiles.build_device_profiles(
        *workspace.tables("devices", "device_payments"), labels
    )


@tidy
def dangling_edge_ends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find edges that reference nonexistent users or devices, where propagated risk would be lost."""
    workspace = Workspace(spark, data_dir, output_dir)
    return profiles.find_dangling_references(
        *workspace.tables("wallet_users", "devices", "transfers", "device_payments")
    )


@tidy
def hops_from_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every user and device that risk can reach, with its hop count and nearest labeled user."""
    workspace = Workspace(spark, data_dir, output_dir)
    users, devices, reports = workspace.tables("wallet_users", "devices", "post_mortem")
    is_label = col("is_label")
    eligible_users = with_is_label(users, get_current_labels(reports), "full").filter(
        is_label | ~is_whitelisted()
    )
    vertices = union_all(
        eligible_users.select(
            user_node().alias("node"), when(is_label, col("user_id")).alias("start")
        ),
        devices.select(device_node().alias("node")),
    )
    routes = build_risk_routes(
        *(kind.non_empty(workspace.table(kind.table)) for kind in EDGE_KINDS)
    )
    reachable = paths.multi_source_bfs(
        materialize(vertices), materialize(routes.select("src", "dst").dropna())
    )
    return reachable.select(*kind_and_id(), "hops", col("start").alias("nearest_label"))


@tidy
def shared_device_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each user's connected component in the user-device graph, with its user, device and label counts."""
    workspace = Workspace(spark, data_dir, output_dir)
    labels = get_current_labels(workspace.table("post_mortem")).select(
        user_node().alias("id"), lit(1).alias("label")
    )
    members = paths.connected_components(build_payment_graph(workspace)).join(
        labels, "id", "left"
    )
    members = materialize(
        members.select(
            when(is_user("id"), id_of("id")).alias("user_id"), "label", "component"
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("user_id").alias("n_users"),
        count_if(isnull("user_id")).alias("n_devices"),
        count("label").alias("n_labels"),
    )
    return salted_join(
        members.filter("user_id IS NOT NULL"), component_stats, "component"
    ).drop("component", "label")


@tidy
def approx_device_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many accounts share a device with each user (including the user) without enumerating pairs."""
    payments = PAYMENTS.non_empty(
        Workspace(spark, data_dir, output_dir).table("device_payments")
    )
    return sketches.neighbours(payments, "user_id", "device_id").withColumnRenamed(
        "n_groups", "n_devices"
    )


@tidy
def approx_label_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, steps: int = 3
) -> DataFrame:
    """Estimate how many accounts each label's risk can reach within ``steps`` transfer hops, including its own."""
    transfers, reports = Workspace(spark, data_dir, output_dir).tables(
        "transfers", "post_mortem"
    )
    reversed_edges = (
        TRANSFERS.non_empty(transfers).select("dst", "src").toDF("src", "dst")
    )
    return sketches.estimate_reach(
        get_current_labels(reports).toDF("id"), reversed_edges, steps
    ).withColumnRenamed("id", "user_id")


@tidy
def approx_heavy_vertices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_share: float = 0.004,
) -> DataFrame:
    """Find whitelist candidates: receivers and devices with a large share of all transactions.

    The per-ID sum uses partial aggregation before its single shuffle, so exact counts are as cheap as an estimate.
    """
    edge_tables = Workspace(spark, data_dir, output_dir).tables(
        "transfers", "device_payments"
    )
    return profiles.find_heavy_hitters(*edge_tables, min_share).withColumnRenamed(
        "n_entries", "est_count"
    )


def build_payment_graph(workspace: Workspace) -> Graph:
    """Build the bipartite graph of all users and devices, with user-to-device edges weighted by payment count."""
    users, devices, payments = workspace.tables(
        "wallet_users", "devices", "device_payments"
    )
    return Graph.of(
        users.select(user_node().alias("id")).union(devices.select(device_node())),
        PAYMENTS.non_empty(payments)
        .select(user_node(), device_node(), "n_entries")
        .toDF("src", "dst", "weight"),
    )
