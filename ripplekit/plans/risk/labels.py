"""Jobs that import labels into the user table and track label snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_date,
    expr,
    lit,
    substring_index,
)

from ripplekit.operators.frames import observe_metrics
from ripplekit.operators.lineage import materialize, tidy
from ripplekit.operators.risk import steps
from ripplekit.operators.risk.labels import (
    compare_snapshots,
    compare_with_snapshot,
    get_current_labels,
    is_within_max_depth,
    get_latest_snapshot,
    without,
)
from ripplekit.sources.snapshots import SnapshotStore
from ripplekit.sources.versions import Version
from ripplekit.sources.workspace import Workspace

_SNAPSHOT_METADATA_KEY = "label_snapshot"


@tidy
def label_import_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all current labels into the user table and save a label snapshot.

    Returns all users after the import, with the ``action`` taken for each.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    labels = get_current_labels(workspace.table("post_mortem"))
    return _import_labels(workspace, to_mark=labels, to_save=labels)


@tidy
def label_import_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert only the labels missing from the last snapshot, and snapshot the current labels for the next run.

    Returns the newly labeled users. Existing labels are never removed from the user table.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    labels = get_current_labels(workspace.table("post_mortem"))
    users = _import_labels(
        workspace, to_mark=without(labels, load_saved_labels(workspace)), to_save=labels
    )
    return users.filter("action <> 'unchanged'")


@tidy
def label_status_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preview an import: list new, retained and withdrawn labels, and whether each is marked in the user table."""
    workspace = Workspace(spark, data_dir, output_dir)
    reports, users = workspace.tables("post_mortem", "wallet_users")
    marked_users = users.filter("scoring.abuse_score > 0").select(
        "user_id", lit(True).alias("is_marked")
    )
    statuses = compare_with_snapshot(reports, load_saved_labels(workspace))
    return statuses.join(marked_users, "user_id", "left").fillna({"is_marked": False})


@tidy
def label_snapshot_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the input snapshots and the current labels, and report the changes between consecutive snapshots.

    The current snapshot is timestamped one day after the latest input snapshot, which makes the job idempotent.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    input_snapshots, reports = workspace.tables("label_snapshots", "post_mortem")
    next_day = coalesce(
        F.max("snapshot_ts") + expr("INTERVAL 1 DAY"),
        current_date().cast("timestamp_ntz"),
    )
    current_snapshot = reports.filter(is_within_max_depth()).select(
        input_snapshots.agg(next_day).scalar().alias("snapshot_ts"), "user_id"
    )
    snapshot_store = get_snapshot_store(workspace)
    snapshot_store.add(input_snapshots)
    snapshot_store.add(current_snapshot)
    truncated_name = substring_index("snapshot", ".", 1).alias("snapshot_name")
    changes = compare_snapshots(snapshot_store.read(), snapshot_store.names())
    return changes.select(
        "snapshot_ts", truncated_name, "n_rows", "n_users", "n_added", "n_dropped"
    )


def get_snapshot_store(workspace: Workspace) -> SnapshotStore:
    """Return the workspace's store of saved label snapshots."""
    return SnapshotStore(workspace.output / "snapshots")


def load_saved_labels(workspace: Workspace) -> DataFrame:
    """Load the label snapshot committed with the user table, falling back to the latest input snapshot.

    Returns an empty DataFrame if neither exists.
    """
    snapshot_name = workspace.notes.get(_SNAPSHOT_METADATA_KEY)
    if snapshot_name is None and workspace.delivery("label_snapshots").exists():
        return get_latest_snapshot(workspace.table("label_snapshots"))
    return (
        get_snapshot_store(workspace)
        .read()
        .filter(col("snapshot") == snapshot_name)
        .select("user_id")
    )


def save_labels(workspace: Workspace, version: Version, labels: DataFrame) -> None:
    """Save a timestamped snapshot that is atomically recorded as imported when ``version`` commits.

    A job interrupted between the write and the commit therefore neither loses a label nor imports one twice.
    """
    version.notes[_SNAPSHOT_METADATA_KEY] = get_snapshot_store(workspace).add_current(
        labels
    )


def _import_labels(
    workspace: Workspace, to_mark: DataFrame, to_save: DataFrame
) -> DataFrame:
    users, observation = observe_metrics(
        steps.import_labels(workspace.table("wallet_users"), to_mark),
        count_if(col("action") != "unchanged").alias("n_imported"),
        count_if(col("action") == "inserted").alias("n_inserted"),
    )
    users = materialize(users)
    with workspace.new_version() as version:
        version.replace("wallet_users", users.drop("action"))
        save_labels(workspace, version, to_save)
        version.notes["label_import"] = observation.get
    return users.select("user_id", "action", "is_whitelist", "scoring.*")
