"""Read the two edge tables: user-to-user transfers and user-to-device payments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    inline,
    lit,
    struct,
    substr,
    when,
)

from ripplekit.functions.numeric import or_zero
from ripplekit.operators.frames import union_all


@dataclass(frozen=True)
class EdgeKind:
    """Schema mapping for an edge type: its ledger feed ``kind``, table name and column names."""

    kind: str
    table: str
    payer: str
    target: str
    entries: str

    def counted(self, edges: DataFrame) -> DataFrame:
        """Replace each edge's entry array with its size, ``n_entries``. A null array counts as 0.

        Taking the size of a single nested field lets the Parquet reader prune the other fields.
        """
        n_entries = or_zero(array_size(f"{self.entries}.amount")).cast("bigint")
        return edges.select(
            "edge_id", self.payer, self.target, n_entries.alias("n_entries")
        )

    def non_empty(self, edges: DataFrame) -> DataFrame:
        """Return the output of `counted`, excluding edges whose entry array is null or empty."""
        return self.counted(edges).filter("n_entries > 0")


TRANSFERS = EdgeKind("transfer", "transfers", "src", "dst", "transactions")
PAYMENTS = EdgeKind("payment", "device_payments", "user_id", "device_id", "payments")
EDGE_KINDS = (TRANSFERS, PAYMENTS)


def user_node(user_id_col: str = "user_id") -> Column:
    """Build a user's node ID. The prefix prevents collisions with device IDs in the same graph."""
    return concat(lit("u"), user_id_col)


def device_node(device_id_col: str = "device_id") -> Column:
    return concat(lit("d"), device_id_col)


def is_user(node_col: str = "node") -> Column:
    return col(node_col).startswith("u")


def id_of(node_col: str = "node") -> Column:
    """Strip the node prefix to get the original user or device ID."""
    return substr(node_col, lit(2))


def kind_and_id(node_col: str = "node") -> list[Column]:
    """Split a node ID into the ``kind`` and ``id`` report columns."""
    return [
        when(is_user(node_col), "user").otherwise("device").alias("kind"),
        id_of(node_col).alias("id"),
    ]


def build_risk_routes(transfers: DataFrame, payments: DataFrame) -> DataFrame:
    """Build risk propagation routes from counted edges, with one row per (src, dst) node pair.

    Risk flows from a transfer's receiver back to its sender, weighted by ``transfer_entries`` (which may be 0), and
    both ways between a user and a device they have paid with, weighted by ``device_entries``. The other count is null.
    Each source also has a totals row with a null ``dst``.
    """
    transfer_routes = transfers.select(
        user_node("dst"), user_node("src"), "n_entries"
    ).toDF("src", "dst", "transfer_entries")
    user, device = user_node(), device_node()
    directions = array(
        *(
            struct(src.alias("src"), dst.alias("dst"))
            for src, dst in [(user, device), (device, user)]
        )
    )
    device_routes = payments.filter("n_entries > 0").select(
        inline(directions), col("n_entries").alias("device_entries")
    )
    return (
        union_all(transfer_routes, device_routes)
        .groupingSets([["src", "dst"], ["src"]], "src", "dst")
        .agg(*_entry_sums())
    )


def build_transaction_routes(transactions: DataFrame) -> DataFrame:
    """Build routes from deduplicated ledger transactions using `build_risk_routes`."""
    pair_counts = transactions.groupBy("kind", "user_id", "target_id").count()
    edges = (
        pair_counts.filter(col("kind") == kind.kind)
        .drop("kind")
        .toDF(kind.payer, kind.target, "n_entries")
        for kind in EDGE_KINDS
    )
    return build_risk_routes(*edges)


def compute_divisors(routes: DataFrame) -> DataFrame:
    """Return (node, transfer_entries, device_entries): the transaction counts each source divides its risk by."""
    return (
        routes.filter("dst IS NULL")
        .groupBy(col("src").alias("node"))
        .agg(*_entry_sums())
    )


def channel_entry_count() -> Column:
    """Select the route's entry count that matches the joined row's ``channel``."""
    return when(col("channel") == "transfer", col("transfer_entries")).otherwise(
        col("device_entries")
    )


def _entry_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("transfer_entries", "device_entries")]
