"""Profile users and devices from the edge tables, and find dangling edge references."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, try_divide, when

from ripplekit.operators.frames import union_all
from ripplekit.operators.risk.edges import (
    PAYMENTS,
    TRANSFERS,
    EdgeKind,
    device_node,
    id_of,
    user_node,
)
from ripplekit.operators.skew import salted_join


def build_user_profiles(
    users: DataFrame, transfers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count each user's inbound and outbound transactions, payments, distinct senders and distinct devices."""
    endpoints = _count_entries_by_pair(TRANSFERS, transfers).unpivot(
        "n_entries", ["src", "dst"], "role", "user_id"
    )
    payers = _count_entries_by_pair(PAYMENTS, payments).select(
        "n_entries", lit("payer").alias("role"), "user_id"
    )
    received, sent, paid = (
        when(col("role") == role, col("n_entries")) for role in ("dst", "src", "payer")
    )
    counts = (
        union_all(endpoints, payers)
        .groupBy("user_id")
        .agg(
            F.sum(received).alias("in_transactions"),
            F.sum(sent).alias("out_transactions"),
            F.sum(paid).alias("n_payments"),
            count(received).alias("n_senders"),
            count(paid).alias("n_devices"),
        )
    )
    return users.select("user_id").join(counts, "user_id", "left").fillna(0)


def build_device_profiles(
    devices: DataFrame, payments: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count each device's payments, distinct users and labelled users."""
    label_flags = labels.withColumn("is_label", lit(True))
    pairs = salted_join(
        _count_entries_by_pair(PAYMENTS, payments),
        label_flags,
        "user_id",
        "left",
        keys_like=payments,
    )
    counts = pairs.groupBy("device_id").agg(
        F.sum("n_entries").alias("n_payments"),
        count("*").alias("n_users"),
        count("is_label").alias("n_labels"),
    )
    profiles = devices.select("device_id").join(counts, "device_id", "left").fillna(0)
    return profiles.withColumn("label_share", try_divide("n_labels", "n_users"))


def find_heavy_hitters(
    transfers: DataFrame, payments: DataFrame, min_share: float
) -> DataFrame:
    """Return (kind, id, n_entries, kind_total) for receivers and devices with at least ``min_share`` of their kind's entries."""
    targets = (
        kind.non_empty(edges).select(
            lit(name).alias("kind"), col(kind.target).alias("id"), "n_entries"
        )
        for name, kind, edges in [
            ("receiver", TRANSFERS, transfers),
            ("device", PAYMENTS, payments),
        ]
    )
    counts = (
        union_all(*targets)
        .groupBy("kind", "id")
        .agg(F.sum("n_entries").alias("n_entries"))
    )
    kind_totals = broadcast(
        counts.groupBy("kind").agg(F.sum("n_entries").alias("kind_total"))
    )
    return counts.join(kind_totals, "kind").filter(
        col("n_entries") >= min_share * col("kind_total")
    )


def find_dangling_references(
    users: DataFrame, devices: DataFrame, transfers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per edge endpoint that references a nonexistent user or device."""

    def unpivot_endpoints(
        kind: EdgeKind, edges: DataFrame, target_node: Column
    ) -> DataFrame:
        nodes = [
            user_node(kind.payer).alias(kind.payer),
            target_node.alias(kind.target),
        ]
        unpivoted = kind.counted(edges).unpivot(
            ["edge_id", "n_entries"], nodes, "edge_end", "node"
        )
        return unpivoted.withColumn("edge_table", lit(kind.table))

    endpoints = union_all(
        unpivot_endpoints(TRANSFERS, transfers, user_node("dst")),
        unpivot_endpoints(PAYMENTS, payments, device_node()),
    )
    known_nodes = users.select(user_node().alias("node")).union(
        devices.select(device_node())
    )
    unmatched = salted_join(endpoints, known_nodes, "node", "left_anti")
    return unmatched.select(
        "edge_table", "edge_id", "edge_end", id_of().alias("missing_id"), "n_entries"
    )


def _count_entries_by_pair(kind: EdgeKind, edges: DataFrame) -> DataFrame:
    return (
        kind.non_empty(edges)
        .groupBy(kind.payer, kind.target)
        .agg(F.sum("n_entries").alias("n_entries"))
    )
