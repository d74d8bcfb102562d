"""Helpers for the nested ``scoring`` column of users and devices.

A *channel* is a group of four scoring fields: score (accumulated risk), pending (most recently received risk),
share (risk propagated per transaction) and flag (ready to send). A user has a transfer channel and a device
channel; a device has a single channel.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from ripplekit.functions.numeric import or_zero
from ripplekit.operators.frames import union_all
from ripplekit.operators.risk.rules import is_whitelisted

USER_SCORES = ("abuse_score", "transfer_score", "device_score")


@dataclass(frozen=True)
class Channel:
    """The table, key column and scoring field names of one channel."""

    table: str
    key: str
    score: str
    share: str
    pending: str
    flag: str

    def is_exempt(self) -> Column:
        """Return whether a row is exempt from receiving risk on this channel. Devices have no whitelist."""
        return is_whitelisted() if self.table == "wallet_users" else lit(False)


USER_TRANSFER = Channel(
    "wallet_users",
    "user_id",
    "transfer_score",
    "transfer_share",
    "transfer_pending",
    "transfer_flag",
)
USER_DEVICE = Channel(
    "wallet_users",
    "user_id",
    "device_score",
    "device_share",
    "device_pending",
    "device_flag",
)
DEVICE = Channel("devices", "device_id", "abuse_score", "share", "pending", "flag")

# Each table's channels, keyed by the graph they propagate over.
USER_CHANNELS = {"transfer": USER_TRANSFER, "device": USER_DEVICE}
DEVICE_CHANNELS = {"device": DEVICE}


def stored(field: str) -> Column:
    """Return a field of the ``scoring`` struct, or null if the struct is null."""
    return col(f"scoring.{field}")


def update_scoring(
    table: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Update scoring fields on rows matching ``condition``, creating ``scoring`` where it is null."""
    scoring_type = table.schema["scoring"].dataType
    updated = struct(
        *(updates.get(name, f"scoring.{name}") for name in scoring_type.names)
    ).cast(scoring_type.simpleString())
    return table.withColumn(
        "scoring", when(condition, updated).otherwise(col("scoring"))
    )


def user_scores(users: DataFrame) -> DataFrame:
    """Return each user's three scores (0 if null), ``is_whitelisted`` and ``risk``, the sum of both channels."""
    scores = (or_zero(f"scoring.{name}").alias(name) for name in USER_SCORES)
    flattened = users.select(
        "user_id", is_whitelisted().alias("is_whitelisted"), *scores
    )
    return flattened.withColumn("risk", col("transfer_score") + col("device_score"))


def all_scores(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Return one row per user and device, keyed by ``kind`` and ``id``, with missing scores filled with 0."""
    fields = (f"scoring.{name}" for name in USER_SCORES)
    return union_all(
        users.select(lit("user").alias("kind"), col("user_id").alias("id"), *fields),
        devices.select(
            lit("device").alias("kind"),
            col("device_id").alias("id"),
            "scoring.abuse_score",
        ),
    ).fillna(0.0)


def get_total_risk(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Return (kind, id, risk) for each user and device, where risk is the sum of its channel scores."""
    user_risk = col("transfer_score") + col("device_score")
    risk = when(col("kind") == "user", user_risk).otherwise(col("abuse_score"))
    return all_scores(users, devices).select("kind", "id", risk.alias("risk"))
