"""Individual propagation steps on the stored user and device tables.

Each step returns the table with its stored schema plus a status column recording what happened to each row.
Unaffected rows keep all their values, including nulls.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from ripplekit.functions.numeric import or_zero
from ripplekit.operators.risk.edges import PAYMENTS, TRANSFERS, EdgeKind
from ripplekit.operators.risk.labels import with_is_label
from ripplekit.operators.risk.rules import (
    PropagationRules,
    exceeds,
    is_whitelisted,
    share_of,
)
from ripplekit.operators.risk.scoring import (
    DEVICE,
    USER_DEVICE,
    USER_TRANSFER,
    Channel,
    stored,
    update_scoring,
)
from ripplekit.operators.skew import salted_join
from ripplekit.sources.schemas import DEVICE_SCORING_FIELDS, USER_SCORING_FIELDS

# A label import sets all of these to 1; avg_abuse_score is owned by another system.
_IMPORTED_FIELDS = [name for name in USER_SCORING_FIELDS if name != "avg_abuse_score"]


@dataclass(frozen=True)
class PropagationDirection:
    """A direction over an edge table, from the sender's ``source`` channel to the recipient's ``target`` channel."""

    edges: EdgeKind
    sender: str
    source: Channel
    recipient: str
    target: Channel
    empty_edges_send: bool = False


RECEIVERS_TO_SENDERS = PropagationDirection(
    TRANSFERS, "dst", USER_TRANSFER, "src", USER_TRANSFER, empty_edges_send=True
)
DEVICES_TO_USERS = PropagationDirection(
    PAYMENTS, "device_id", DEVICE, "user_id", USER_DEVICE
)
USERS_TO_DEVICES = PropagationDirection(
    PAYMENTS, "user_id", USER_DEVICE, "device_id", DEVICE
)
DIRECTIONS = (RECEIVERS_TO_SENDERS, DEVICES_TO_USERS, USERS_TO_DEVICES)


def reset_users(users: DataFrame, everyone: bool = False) -> DataFrame:
    """Zero the scoring fields of marked abusers, or of all users if ``everyone`` is set; adds ``was_reset``.

    By default, users who have only propagated risk are not reset.
    """
    return _update_and_mark(
        users,
        "was_reset",
        _is_marked_abuser() | everyone,
        dict.fromkeys(USER_SCORING_FIELDS, lit(0)),
    )


def reset_devices(devices: DataFrame, everyone: bool = False) -> DataFrame:
    """Zero the scoring fields of flagged or risky devices, or of all if ``everyone`` is set; adds ``was_reset``."""
    is_risky = (stored("flag") == 1) | (stored("abuse_score") > 0)
    return _update_and_mark(
        devices,
        "was_reset",
        is_risky | everyone,
        dict.fromkeys(DEVICE_SCORING_FIELDS, lit(0)),
    )


def import_labels(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Upsert distinct labels into ``users`` as abusers, regardless of the whitelist; adds ``action``."""
    merged = with_is_label(users.withColumn("existed", lit(True)), labels, "full")
    action = (
        when(~col("is_label"), "unchanged")
        .when(col("existed"), "updated")
        .otherwise("inserted")
    )
    marked = update_scoring(
        merged, col("is_label"), dict.fromkeys(_IMPORTED_FIELDS, lit(1))
    )
    return marked.select(*users.columns, action.alias("action"))


def compute_user_shares(
    users: DataFrame,
    transfers: DataFrame,
    payments: DataFrame,
    rules: PropagationRules = PropagationRules(),
) -> DataFrame:
    """Convert pending risk into shares on both channels if either exceeds the threshold; adds ``active``."""
    edges_by_direction = {RECEIVERS_TO_SENDERS: transfers, USERS_TO_DEVICES: payments}
    return _share(users, _has_risk_to_share(rules), edges_by_direction, rules)


def compute_device_shares(
    devices: DataFrame,
    payments: DataFrame,
    rules: PropagationRules = PropagationRules(),
) -> DataFrame:
    """Convert each device's pending risk into shares if it exceeds the threshold; adds ``active``."""
    return _share(
        devices,
        stored("pending") > rules.pending_threshold,
        {DEVICES_TO_USERS: payments},
        rules,
    )


def send(
    direction: PropagationDirection, senders: DataFrame, counted_edges: DataFrame
) -> DataFrame:
    """Compute ``added`` for each recipient: the sum of ``share * n_entries`` over its edges from flagged senders."""
    source = direction.source
    flagged_senders = senders.filter(stored(source.flag) == 1)
    shares = flagged_senders.select(source.key, or_zero(stored(source.share))).toDF(
        direction.sender, "share"
    )
    edges = (
        counted_edges
        if direction.empty_edges_send
        else counted_edges.filter("n_entries > 0")
    )
    return (
        salted_join(edges, shares, direction.sender)
        .groupBy(col(direction.recipient).alias(direction.target.key))
        .agg(F.sum(col("share") * col("n_entries")).alias("added"))
    )


def receive(table: DataFrame, incoming_risk: DataFrame, channel: Channel) -> DataFrame:
    """Return the recipient rows with the incoming risk added to the score and set as the pending risk.

    Adds ``added`` and ``status``. Only rows with status ``applied`` are updated; ``whitelisted`` and
    ``unknown`` recipients are included for auditing.
    """
    status = (
        when(isnull("known"), "unknown")
        .when(channel.is_exempt(), "whitelisted")
        .otherwise("applied")
    )
    recipients = incoming_risk.join(
        table.withColumn("known", lit(True)), channel.key, "left"
    )
    with_status = recipients.select(*table.columns, "added", status.alias("status"))
    return update_scoring(
        with_status, col("status") == "applied", _received_risk_updates(channel)
    )


def apply_received_risk(
    table: DataFrame, incoming_risk: DataFrame, channel: Channel
) -> DataFrame:
    """Apply the same updates as `receive`, but return the full table."""
    joined = table.join(incoming_risk, channel.key, "left")
    return update_scoring(
        joined,
        isnotnull("added") & ~channel.is_exempt(),
        _received_risk_updates(channel),
    ).drop("added")


def clear_user_flags(users: DataFrame) -> DataFrame:
    """Clear both flags for users who have either one set; adds ``cleared``."""
    return _update_and_mark(
        users,
        "cleared",
        _has_flag_set(),
        {"transfer_flag": lit(0), "device_flag": lit(0)},
    )


def clear_device_flags(devices: DataFrame) -> DataFrame:
    """Clear the flag on devices that have it set; adds ``cleared``."""
    return _update_and_mark(devices, "cleared", stored("flag") == 1, {"flag": lit(0)})


def audit_users(
    users: DataFrame, labels: DataFrame, rules: PropagationRules = PropagationRules()
) -> DataFrame:
    """Return (user_id, finding) for each issue in a user's stored state that would distort the next run."""
    is_label = col("is_label")
    is_known = isnotnull("known")
    is_abuser = or_zero(stored("abuse_score")) > 0
    has_risk = greatest(stored("transfer_score"), stored("device_score")) > 0
    checks = {
        "survives_reset": has_risk & ~_is_marked_abuser().eqNullSafe(True),
        "flag_left": _has_flag_set(),
        "pending_left": _has_risk_to_share(rules),
        "whitelisted_label": is_label & is_whitelisted(),
        "marked_without_label": is_abuser & ~is_label,
        "label_not_marked": is_label & is_known & ~is_abuser,
        "label_unknown": ~is_known,
    }
    findings = array(*(when(condition, name) for name, condition in checks.items()))
    user_state = with_is_label(users.withColumn("known", lit(True)), labels, "full")
    return user_state.select("user_id", explode(findings).alias("finding")).filter(
        "finding IS NOT NULL"
    )


def is_freshly_imported() -> Column:
    """Return whether a user is marked as an abuser and has not yet propagated the imported risk."""
    is_fresh = (
        (stored("abuse_score") > 0)
        & (stored("transfer_flag") == 1)
        & (stored("transfer_pending") == 1)
    )
    return is_fresh.eqNullSafe(True)


def _received_risk_updates(channel: Channel) -> dict[str, Column]:
    return {
        channel.score: or_zero(stored(channel.score)) + col("added"),
        channel.pending: col("added"),
    }


def _is_marked_abuser() -> Column:
    return greatest(stored("abuse_score"), stored("avg_abuse_score")) > 0


def _has_flag_set() -> Column:
    return (stored("transfer_flag") == 1) | (stored("device_flag") == 1)


def _has_risk_to_share(rules: PropagationRules) -> Column:
    pending = greatest(stored("transfer_pending"), stored("device_pending"))
    return ~is_whitelisted() & (pending > rules.pending_threshold)


def _share(
    table: DataFrame,
    is_active: Column,
    edges_by_direction: Mapping[PropagationDirection, DataFrame],
    rules: PropagationRules,
) -> DataFrame:
    """Divide the pending risk of each direction's source channel over the entries of its edge table."""
    with_counts, updates = table, {}
    for direction, edges in edges_by_direction.items():
        channel = direction.source
        divisor_col = f"{direction.edges.kind}_entries"
        by_sender = direction.edges.counted(edges).groupBy(
            col(direction.sender).alias(channel.key)
        )
        with_counts = with_counts.join(
            by_sender.agg(F.sum("n_entries").alias(divisor_col)), channel.key, "left"
        )
        share = share_of(stored(channel.pending), divisor_col)
        flag = exceeds(share, rules.share_threshold)
        updates |= {channel.share: share, channel.flag: flag, channel.pending: lit(0)}
    return _update_and_mark(with_counts, "active", is_active, updates).select(
        *table.columns, "active"
    )


def _update_and_mark(
    table: DataFrame, marker_col: str, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    return update_scoring(
        table.withColumn(marker_col, condition.eqNullSafe(True)),
        col(marker_col),
        updates,
    )
