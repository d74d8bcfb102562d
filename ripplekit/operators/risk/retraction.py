"""Retract the risk contributed by withdrawn labels from the stored scores.

Thresholds apply only to totals, so the run `history` determines which received amounts each node forwarded. With that
fixed, each label's contribution propagates linearly, and all withdrawn labels are traced together as a single source.
Only the nodes that their risk reached send messages, and only those rows are updated.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, isnull, lit, when

from ripplekit.functions.numeric import or_zero
from ripplekit.operators.frames import union_all
from ripplekit.operators.graph.adjacency import Adjacency
from ripplekit.operators.lineage import materialize, materialize_with_count
from ripplekit.operators.risk import history
from ripplekit.operators.risk.edges import (
    device_node,
    compute_divisors,
    channel_entry_count,
    user_node,
)
from ripplekit.operators.risk.history import NEVER, SLOT_COLUMNS
from ripplekit.operators.risk.rules import is_whitelisted, share_of
from ripplekit.operators.risk.scoring import (
    DEVICE_CHANNELS,
    USER_CHANNELS,
    Channel,
    stored,
    update_scoring,
)

# A remainder this small after subtraction is treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class RetractionResult:
    """The changed user and device rows, with ``is_withdrawn``, ``risk_before`` and ``risk_after``, plus new history."""

    users: DataFrame
    devices: DataFrame
    history: DataFrame


def retract(
    users: DataFrame,
    devices: DataFrame,
    routes: Adjacency,
    history_df: DataFrame,
    withdrawn_labels: DataFrame,
) -> RetractionResult:
    """Unmark the users in ``withdrawn_labels`` and subtract their contribution from every score and pending risk.

    The other labels' contributions remain. These can exceed what a rerun would produce, since some of that risk passed
    a threshold only in combination with the withdrawn risk. Scores are floored at 0, or at 1 for remaining abusers.
    """
    source_nodes = withdrawn_labels.select(user_node().alias("node"))
    imports = history.imports(history_df)
    with routes.looping():
        contributions = _trace_imported_risk(
            imports.join(source_nodes, "node", "left_semi"),
            history.get_send_intervals(history_df),
            routes,
        )
    # An import overwrites the score, so ignore contributions received before it.
    retained = contributions.join(
        imports.toDF(*SLOT_COLUMNS, "imported_at"), list(SLOT_COLUMNS), "left"
    )
    retained = retained.filter(
        isnull("imported_at") | (col("time") >= col("imported_at"))
    )

    def sum_contributions(channel: str, condition: Column | bool = True) -> Column:
        return F.sum(when((col("channel") == channel) & condition, col("amount")))

    by_node = union_all(
        retained, source_nodes.withColumn("is_withdrawn", lit(True))
    ).groupBy("node")
    node_totals = by_node.agg(
        (count("is_withdrawn") > 0).alias("is_withdrawn"),
        *(sum_contributions(name).alias(f"{name}_in_score") for name in USER_CHANNELS),
        *(
            sum_contributions(name, col("until") == NEVER).alias(f"{name}_in_pending")
            for name in USER_CHANNELS
        ),
    )
    is_withdrawn = col("is_withdrawn")
    affected_users = users.join(node_totals, user_node() == col("node")).filter(
        is_withdrawn | ~is_whitelisted()
    )
    updated_users = update_scoring(
        affected_users, is_withdrawn, {"abuse_score": lit(0)}
    )
    reversals = (
        contributions.filter("divided")
        .groupBy(*SLOT_COLUMNS)
        .agg((-F.sum("amount")).alias("passed"))
    )
    return RetractionResult(
        _subtract_contributions(
            updated_users,
            USER_CHANNELS,
            floor=when(stored("abuse_score") > 0, 1.0).otherwise(0.0),
        ),
        _subtract_contributions(
            devices.join(node_totals, device_node() == col("node")),
            DEVICE_CHANNELS,
            floor=lit(0.0),
        ),
        history.build_correction_rows(reversals),
    )


def _trace_imported_risk(
    imports: DataFrame, send_intervals: DataFrame, routes: Adjacency
) -> DataFrame:
    """Trace imported risk hop by hop, returning (channel, node, time, amount, until, divided) per amount received.

    Time advances with each hop, so the traversal stops at the end of the history. Amounts are divided over the
    current routes.
    """
    with_divisors = send_intervals.join(compute_divisors(routes.edges), "node", "left")
    send_intervals = materialize(
        with_divisors.select(
            *send_intervals.columns, channel_entry_count().alias("divisor")
        )
    )
    renamed_intervals = send_intervals.withColumnsRenamed(
        {name: f"from_{name}" for name in SLOT_COLUMNS}
    )
    join_conditions = [col(name) == col(f"from_{name}") for name in SLOT_COLUMNS]
    join_conditions += [col("since") <= col("time"), col("time") < col("until")]
    share = when(col("divided"), share_of("amount", "divisor")).otherwise(col("amount"))

    hops = []
    frontier = imports.withColumn("amount", lit(1.0))
    while True:
        with_intervals = frontier.join(
            renamed_intervals, join_conditions, "left"
        ).withColumn("share", share)
        received, n_received = materialize_with_count(
            with_intervals.select(
                *SLOT_COLUMNS, "time", "amount", "until", "divided", "share"
            )
        )
        hops.append(received)
        if not n_received:
            return union_all(*hops)
        messages = routes.join(received.filter(col("until") < NEVER))
        frontier = (
            messages.filter(isnotnull("dst") & (channel_entry_count() > 0))
            .groupBy("channel", col("dst").alias("node"), col("until").alias("time"))
            .agg(F.sum(col("share") * channel_entry_count()).alias("amount"))
        )


def _subtract_contributions(
    affected: DataFrame, channels: Mapping[str, Channel], floor: Column
) -> DataFrame:
    """Subtract contributions from ``scoring``, clamping scores at ``floor``, and return the changed rows."""
    is_withdrawn = col("is_withdrawn")
    zero = lit(0)

    def subtract_and_clamp(
        field: str, contribution_col: str, lower_bound: Column
    ) -> Column:
        remainder = stored(field) - or_zero(contribution_col)
        return (
            when(remainder > lower_bound + _ROUNDING_TOLERANCE, remainder)
            .when(stored(field) > lower_bound, lower_bound)
            .otherwise(stored(field))
        )

    updates = {}
    for name, channel in channels.items():
        affected = affected.withColumn(
            f"{name}_in_score",
            greatest(f"{name}_in_score", is_withdrawn.cast("double")),
        )
        updates[channel.score] = subtract_and_clamp(
            channel.score, f"{name}_in_score", floor
        )
        pending = subtract_and_clamp(channel.pending, f"{name}_in_pending", zero)
        updates[channel.pending] = when(is_withdrawn, zero).otherwise(pending)
        for field in (channel.share, channel.flag):
            updates[field] = when(is_withdrawn, zero).otherwise(stored(field))
    risk = sum(or_zero(stored(channel.score)) for channel in channels.values())
    updated = update_scoring(
        affected.withColumn("risk_before", risk), lit(True), updates
    ).withColumn("risk_after", risk)
    return materialize(updated.filter("is_withdrawn OR risk_after < risk_before"))
