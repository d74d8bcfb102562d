"""Rebalance previously propagated risk when a sender gains new transactions.

A sender that propagated ``p`` over ``n`` transactions sent ``p / (n + 1)`` along each. Adding transactions lowers that
share: new ones get the new share and existing ones are reduced by the difference, so the total stays below ``p``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from ripplekit.functions.numeric import or_zero
from ripplekit.operators.frames import union_all
from ripplekit.operators.graph.adjacency import Adjacency
from ripplekit.operators.lineage import materialize
from ripplekit.operators.risk import history
from ripplekit.operators.risk.edges import device_node, channel_entry_count, user_node
from ripplekit.operators.risk.history import SLOT_COLUMNS
from ripplekit.operators.risk.rules import is_whitelisted, share_of
from ripplekit.operators.risk.scoring import (
    DEVICE_CHANNELS,
    USER_CHANNELS,
    Channel,
    stored,
    update_scoring,
)


@dataclass(frozen=True)
class RebalanceResult:
    """The changed user and device rows, with deltas applied to score and pending risk, plus new history rows."""

    users: DataFrame
    devices: DataFrame
    history: DataFrame


def rebalance(
    users: DataFrame, devices: DataFrame, routes: Adjacency, history_df: DataFrame
) -> RebalanceResult:
    """Compute and apply the risk deltas caused by the routes marked ``is_new``.

    The amount a sender has propagated is read from the history, or derived from its stored share if not recorded.
    Flagged senders are about to send over all routes anyway. A whitelisted label never divides its risk, so its
    share stays fixed.
    """
    entry_counts = [col(f"{name}_entries").alias(name) for name in USER_CHANNELS]
    new_counts = routes.edges.filter("is_new AND dst IS NULL").unpivot(
        col("src").alias("node"), entry_counts, "channel", "n_new"
    )
    senders = union_all(
        _slots(users, user_node(), USER_CHANNELS),
        _slots(devices, device_node(), DEVICE_CHANNELS),
    )
    senders = materialize(
        senders.join(new_counts.filter("n_new > 0"), list(SLOT_COLUMNS))
    )

    by_sender = routes.join(senders).filter("dst IS NULL").groupBy(*senders.columns)
    current_counts = by_sender.agg(F.sum(channel_entry_count()).alias("n_now"))
    recorded_totals = (
        history_df.join(senders, list(SLOT_COLUMNS), "left_semi")
        .groupBy(*SLOT_COLUMNS)
        .agg(F.sum("passed").alias("recorded"))
    )
    n_before = col("n_now") - col("n_new")
    propagated = greatest(
        coalesce("recorded", col("divided_share") * (n_before + 1)), lit(0.0)
    )
    shares = current_counts.join(recorded_totals, list(SLOT_COLUMNS), "left").select(
        *SLOT_COLUMNS,
        "recorded",
        propagated.alias("passed"),
        (col("fixed_share") + share_of(propagated, n_before)).alias("before"),
        (col("fixed_share") + share_of(propagated, "n_now")).alias("now"),
    )
    shares = materialize(shares.filter("now > 0"))

    edge_delta = (
        col("now") - when(col("is_new"), 0).otherwise(col("before"))
    ) * channel_entry_count()
    channel_sums = (
        F.sum(when(col("channel") == name, edge_delta)).alias(f"{name}_added")
        for name in USER_CHANNELS
    )
    deltas = materialize(
        routes.send(shares, *channel_sums, where=isnotnull("dst") & (edge_delta != 0))
    )
    return RebalanceResult(
        _apply_risk_deltas(
            users.filter(~is_whitelisted()), user_node(), USER_CHANNELS, deltas
        ),
        _apply_risk_deltas(devices, device_node(), DEVICE_CHANNELS, deltas),
        history.build_correction_rows(shares.filter("recorded IS NULL")),
    )


def _slots(
    table: DataFrame, node: Column, channels: Mapping[str, Channel]
) -> DataFrame:
    """Return one row per node and channel, with the share already sent as ``divided_share`` or ``fixed_share``."""

    def build_slot(name: str, channel: Channel) -> Column:
        sent_share = when(~stored(channel.flag).eqNullSafe(1), stored(channel.share))
        fixed_share = when(
            channel.is_exempt() & (stored("abuse_score") > 0), sent_share
        )
        divided_share = when(~channel.is_exempt(), sent_share)
        return struct(
            lit(name).alias("channel"),
            or_zero(fixed_share).alias("fixed_share"),
            divided_share.alias("divided_share"),
        )

    return table.select(
        node.alias("node"), inline(array(*map(build_slot, channels, channels.values())))
    )


def _apply_risk_deltas(
    table: DataFrame, node: Column, channels: Mapping[str, Channel], deltas: DataFrame
) -> DataFrame:
    updates = {
        field: coalesce(or_zero(stored(field)) + col(f"{name}_added"), stored(field))
        for name, channel in channels.items()
        for field in (channel.score, channel.pending)
    }
    return update_scoring(
        table.join(deltas, node == col("node")), lit(True), updates
    ).select(*table.columns)
