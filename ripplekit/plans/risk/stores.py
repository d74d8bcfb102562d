"""Persisted routes, indexes and history that let incremental risk runs avoid a full scan of the edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ripplekit.operators.frames import union_all
from ripplekit.operators.graph.adjacency import Adjacency, get_or_create_adjacency
from ripplekit.operators.lineage import materialize
from ripplekit.operators.risk import feed
from ripplekit.operators.risk.edges import (
    EDGE_KINDS,
    build_risk_routes,
    build_transaction_routes,
)
from ripplekit.operators.risk.history import HISTORY_SCHEMA
from ripplekit.sources.workspace import Workspace

STATE_TABLES = ("wallet_users", "devices")
EDGE_TABLES = ("transfers", "device_payments")
HISTORY_TABLE = "risk_history"
UNMERGED_TABLE = "unmerged_transactions"


def build_wallet_routes(workspace: Workspace) -> DataFrame:
    """Build the risk propagation routes from the workspace's two edge tables."""
    return build_risk_routes(
        *(kind.counted(workspace.table(kind.table)) for kind in EDGE_KINDS)
    )


def load_stored_routes(workspace: Workspace) -> Adjacency:
    """Load the output of `build_wallet_routes`, computed and partitioned once per version of the edge tables."""
    fingerprint = workspace.fingerprint(EDGE_TABLES)
    return get_or_create_adjacency(
        workspace.output / "_routes",
        fingerprint,
        lambda: build_wallet_routes(workspace),
    )


def filter_new_transactions(workspace: Workspace, transactions: DataFrame) -> DataFrame:
    """Return transactions not yet in the edge tables, using an index built once per version of those tables."""

    def build_existing_keys() -> DataFrame:
        existing = union_all(
            *(
                feed.get_edge_transactions(workspace.table(kind.table), kind)
                for kind in EDGE_KINDS
            )
        )
        return existing.select(feed.transaction_key().alias("src"))

    index = get_or_create_adjacency(
        workspace.output / "_held",
        workspace.fingerprint(EDGE_TABLES),
        build_existing_keys,
    )
    return transactions.join(
        index.edges, feed.transaction_key() == col("src"), "left_anti"
    )


def edges_changed_since_stream_write(workspace: Workspace) -> bool:
    """Return whether the edge tables changed after the unmerged transactions were stored, so the two may overlap."""
    return workspace.notes.get(UNMERGED_TABLE) not in (
        None,
        workspace.fingerprint(EDGE_TABLES),
    )


def load_live_routes(workspace: Workspace) -> Adjacency:
    """Combine `load_stored_routes` with the routes of streamed transactions not yet merged into the edge tables."""
    if not workspace.is_stored(UNMERGED_TABLE):
        return load_stored_routes(workspace)
    unmerged = workspace.table(UNMERGED_TABLE)
    if edges_changed_since_stream_write(workspace):
        unmerged = filter_new_transactions(workspace, unmerged)
    return load_stored_routes(workspace).plus(
        materialize(build_transaction_routes(unmerged))
    )


def load_history(workspace: Workspace) -> DataFrame:
    """Load the workspace's run history, or an empty DataFrame before the first run."""
    if workspace.is_stored(HISTORY_TABLE):
        return workspace.table(HISTORY_TABLE)
    return workspace.spark.createDataFrame([], HISTORY_SCHEMA).limit(0)
