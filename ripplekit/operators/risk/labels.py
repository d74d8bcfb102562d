"""Labels: users that an investigation has linked to abuse."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, when

from ripplekit.operators.frames import create_small_dataframe, union_all
from ripplekit.operators.skew import salted_join

# A report labels its user if it is at most this many hops from the confirmed case.
MAX_DEPTH = 1


def is_within_max_depth() -> Column:
    """Check whether a report is within `MAX_DEPTH` of the confirmed case. Null if ``depth`` is null."""
    return col("depth") <= MAX_DEPTH


def filter_labelling_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that label a user: those within `MAX_DEPTH` with a non-null ``user_id``."""
    return reports.filter(is_within_max_depth()).filter("user_id IS NOT NULL")


def get_current_labels(reports: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values of all labelled users."""
    return filter_labelling_reports(reports).select("user_id").distinct()


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values in the snapshot with the latest ``snapshot_ts``."""
    latest_snapshot = snapshots.filter(
        col("snapshot_ts") == snapshots.agg(F.max("snapshot_ts")).scalar()
    )
    return latest_snapshot.filter("user_id IS NOT NULL").select("user_id").distinct()


def without(users: DataFrame, excluded_users: DataFrame) -> DataFrame:
    """Anti-join a table with one row per user against ``excluded_users``."""
    return users.join(excluded_users, "user_id", "left_anti")


def with_is_label(users: DataFrame, labels: DataFrame, how: str = "left") -> DataFrame:
    """Add ``is_label`` to a table with one row per user; ``how="full"`` also adds any missing labelled users."""
    label_flags = labels.select("user_id", lit(True).alias("is_label"))
    return users.join(label_flags, "user_id", how).fillna({"is_label": False})


def compare_with_snapshot(reports: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the ``status``, report count and minimum report depth for each current or former label."""
    combined = union_all(
        filter_labelling_reports(reports).select("user_id", "depth"), snapshot
    )
    n_reports = count("depth")
    status = (
        when(n_reports == 0, "withdrawn")
        .when(n_reports == count("*"), "new")
        .otherwise("kept")
    )
    return combined.groupBy("user_id").agg(
        status.alias("status"),
        n_reports.alias("n_reports"),
        F.min("depth").alias("min_depth"),
    )


def compare_snapshots(snapshots: DataFrame, snapshot_names: Sequence[str]) -> DataFrame:
    """Return each snapshot's size and counts of IDs added and dropped since its predecessor in ``snapshot_names``."""
    successors = create_small_dataframe(
        snapshots.sparkSession,
        pairwise(snapshot_names),
        "snapshot STRING, successor STRING",
    )
    previous_members = salted_join(snapshots, successors, "snapshot").select(
        col("successor").alias("snapshot"), "user_id"
    )
    members = (
        union_all(snapshots, previous_members)
        .groupBy("snapshot", "user_id")
        .agg(
            F.max("snapshot_ts").alias("snapshot_ts"),
            count("snapshot_ts").alias("n_rows"),
            bool_or(isnull("snapshot_ts")).alias("was_listed"),
        )
    )
    user_id = col("user_id")
    is_listed = col("n_rows") > 0
    changes = members.groupBy("snapshot").agg(
        F.max("snapshot_ts").alias("snapshot_ts"),
        F.sum("n_rows").alias("n_rows"),
        count(when(is_listed, user_id)).alias("n_users"),
        count(when(~col("was_listed"), user_id)).alias("n_added"),
        count(when(~is_listed, user_id)).alias("n_dropped"),
    )
    return changes.filter("n_rows > 0")
