"""Standalone jobs for each step of a risk run, used to repair or inspect the stored state.

Each job commits the tables it modifies as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ripplekit.operators.frames import union_all
from ripplekit.operators.lineage import materialize, materialize_with_count, tidy
from ripplekit.operators.risk import steps
from ripplekit.operators.risk.rules import (
    PENDING_THRESHOLD,
    SHARE_THRESHOLD,
    PropagationRules,
)
from ripplekit.operators.risk.scoring import USER_CHANNELS, stored
from ripplekit.sources.workspace import Workspace


@tidy
def reset_user_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    everyone: bool = False,
) -> DataFrame:
    """Reset scoring fields for users marked as abusers, or for all users, before labels are reimported."""
    workspace = Workspace(spark, data_dir, output_dir)
    users = steps.reset_users(workspace.table("wallet_users"), everyone)
    workspace.store("wallet_users", users.drop("was_reset"))
    return users.select("user_id", "was_reset", "is_whitelist", "scoring.*")


@tidy
def reset_device_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    everyone: bool = False,
) -> DataFrame:
    """Reset scoring fields for devices that are flagged or have risk, or for all devices, before a full run."""
    workspace = Workspace(spark, data_dir, output_dir)
    devices = steps.reset_devices(workspace.table("devices"), everyone)
    workspace.store("devices", devices.drop("was_reset"))
    return devices.select("device_id", "was_reset", "scoring.*")


@tidy
def set_user_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pending_threshold: float = PENDING_THRESHOLD,
    share_threshold: float = SHARE_THRESHOLD,
) -> DataFrame:
    """Convert each active user's pending risk to a per-transaction share and flag users that will propagate it."""
    workspace = Workspace(spark, data_dir, output_dir)
    tables = workspace.tables("wallet_users", "transfers", "device_payments")
    users = materialize(
        steps.compute_user_shares(
            *tables, PropagationRules(pending_threshold, share_threshold)
        )
    )
    workspace.store("wallet_users", users.drop("active"))
    fields = [
        field
        for channel in USER_CHANNELS.values()
        for field in (channel.share, channel.pending, channel.flag)
    ]
    return users.select("user_id", "active", *map(stored, fields))


@tidy
def set_device_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pending_threshold: float = PENDING_THRESHOLD,
    share_threshold: float = SHARE_THRESHOLD,
) -> DataFrame:
    """Convert each active device's pending risk to a per-payment share and flag devices that will propagate it."""
    workspace = Workspace(spark, data_dir, output_dir)
    tables = workspace.tables("devices", "device_payments")
    devices = materialize(
        steps.compute_device_shares(
            *tables, PropagationRules(pending_threshold, share_threshold)
        )
    )
    workspace.store("devices", devices.drop("active"))
    return devices.select("device_id", "active", "scoring.*")


@tidy
def spread_over_transfers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate risk from flagged payees back to the users who sent them money. Returns the risk recipients."""
    return _run_propagation_step(
        Workspace(spark, data_dir, output_dir),
        "spread_over_transfers",
        steps.RECEIVERS_TO_SENDERS,
    )


@tidy
def spread_devices_to_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate risk from flagged devices to the users who paid with them. Returns the risk recipients."""
    return _run_propagation_step(
        Workspace(spark, data_dir, output_dir),
        "spread_devices_to_users",
        steps.DEVICES_TO_USERS,
    )


@tidy
def spread_users_to_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate risk from flagged users to the devices they paid with. Returns the risk recipients."""
    return _run_propagation_step(
        Workspace(spark, data_dir, output_dir),
        "spread_users_to_devices",
        steps.USERS_TO_DEVICES,
    )


@tidy
def clear_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clear the propagation flags on users and devices without changing their scores."""
    workspace = Workspace(spark, data_dir, output_dir)
    users = steps.clear_user_flags(workspace.table("wallet_users"))
    devices = steps.clear_device_flags(workspace.table("devices"))
    with workspace.new_version() as version:
        version.replace_all(
            {"wallet_users": users.drop("cleared"), "devices": devices.drop("cleared")}
        )
    user_flags = users.select(
        lit("user"),
        "user_id",
        "cleared",
        "scoring.transfer_flag",
        "scoring.device_flag",
    )
    device_flags = devices.select(lit("device"), "device_id", "cleared", "scoring.flag")
    return union_all(
        user_flags.toDF("kind", "id", "cleared", "transfer_flag", "device_flag"),
        device_flags.toDF("kind", "id", "cleared", "device_flag"),
    )


def _run_propagation_step(
    workspace: Workspace, job_name: str, direction: steps.PropagationDirection
) -> DataFrame:
    channel = direction.target
    senders, edges, targets = workspace.tables(
        direction.source.table, direction.edges.table, channel.table
    )
    messages = steps.send(direction, senders, direction.edges.counted(edges))
    recipients, n_recipients = materialize_with_count(
        steps.receive(targets, messages, channel)
    )
    updates = recipients.filter("status = 'applied'").select(*targets.columns)
    with workspace.new_version() as version:
        version.upsert(channel.table, updates, [channel.key], initial=targets)
        version.notes[job_name] = {"n_recipients": n_recipients}
    return recipients.select(
        channel.key, "status", "added", stored(channel.score), stored(channel.pending)
    )
