"""Streaming jobs on the ledger feed, which has at-least-once delivery and may contain very late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, hour, lit, when

from ripplekit.functions.numeric import or_zero
from ripplekit.operators.lineage import materialize, tidy
from ripplekit.operators.risk import feed
from ripplekit.operators.risk.edges import PAYMENTS, TRANSFERS
from ripplekit.operators.risk.labels import get_current_labels
from ripplekit.operators.risk.rules import is_whitelisted
from ripplekit.operators.skew import salted_join
from ripplekit.sources.workspace import Workspace
from ripplekit.streaming.landing import LandingZone
from ripplekit.streaming.sinks import append_batches, upsert_batches


@tidy
def stream_edge_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Incrementally update ``edge_counts`` with each edge's transaction count, total amount and time range."""
    landing = LandingZone.of(
        Workspace(spark, data_dir, output_dir), "wallet_feed", landing_dir
    )
    edge_key = ["kind", "user_id", "target_id"]
    counts_df = (
        read_transaction_stream(landing)
        .dropDuplicates(["tx_id"])
        .groupBy(*edge_key)
        .agg(
            count("*").alias("n_transactions"),
            F.sum("amount").alias("total_amount"),
            F.min("tx_at").alias("first_at"),
            F.max("tx_at").alias("last_at"),
        )
    )
    return upsert_batches(landing, "edge_counts", counts_df, edge_key)


@tidy
def stream_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    cutoff: float = 0.5,
) -> DataFrame:
    """Append to ``alerts`` each transaction whose receiver or device has a stored score of ``cutoff`` or more.

    Transactions from or to whitelisted users are excluded. Deduplication state is kept only for alerts.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    landing = LandingZone.of(workspace, "wallet_feed", landing_dir)
    users_df, devices_df = workspace.tables("wallet_users", "devices")
    receivers_df = users_df.filter(~is_whitelisted()).select(
        lit(TRANSFERS.kind), "user_id", "scoring.transfer_score"
    )
    targets_df = receivers_df.union(
        devices_df.select(lit(PAYMENTS.kind), "device_id", "scoring.abuse_score")
    )
    high_risk_df = materialize(
        targets_df.toDF("kind", "target_id", "target_score").filter(
            col("target_score") >= cutoff
        )
    )
    whitelist_df = materialize(users_df.filter(is_whitelisted()).select("user_id"))

    sample_df = landing.typical_batch()
    alerts_df = salted_join(
        read_transaction_stream(landing),
        high_risk_df,
        ["kind", "target_id"],
        keys_like=sample_df,
    )
    alerts_df = salted_join(
        alerts_df, whitelist_df, "user_id", "left_anti", keys_like=sample_df
    ).dropDuplicates(["tx_id"])
    columns = [
        "tx_id",
        "kind",
        "user_id",
        "target_id",
        "amount",
        "tx_at",
        "target_score",
    ]
    return append_batches(landing, "alerts", alerts_df.select(*columns))


@tidy
def stream_hourly_label_inflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Aggregate transfers to labelled users into ``hourly_label_inflow``. Late rows update their event-time hour."""
    workspace = Workspace(spark, data_dir, output_dir)
    landing = LandingZone.of(workspace, "wallet_feed", landing_dir)
    labels_df = (
        get_current_labels(workspace.table("post_mortem"))
        .select("user_id", lit(True))
        .toDF("target_id", "to_label")
    )
    transfers_df = (
        read_transaction_stream(landing)
        .filter(col("kind") == TRANSFERS.kind)
        .filter("tx_at IS NOT NULL")
    )
    transfers_df = salted_join(
        transfers_df,
        materialize(labels_df),
        "target_id",
        "left",
        keys_like=landing.typical_batch(),
    )

    # Streaming does not support distinct counts, so each transfer to a labelled user also emits a sender row.
    # A single step deduplicates both transfer and sender rows per hour, after which plain counts suffice.
    to_label = col("to_label")
    one_hour = expr("INTERVAL 1 HOUR")
    hour_start = (
        col("tx_at").cast("date").cast("timestamp_ntz") + hour("tx_at") * one_hour
    )
    is_late = col("logged_at") > col("tx_at") + one_hour
    facts_df = transfers_df.unpivot(
        [
            hour_start.alias("hour_start"),
            is_late.alias("is_late"),
            "to_label",
            "amount",
        ],
        [
            col("tx_id").alias("transfer"),
            when(to_label, col("user_id")).alias("sender"),
        ],
        "fact",
        "subject",
    )
    is_transfer = col("fact") == "transfer"
    hourly_df = (
        facts_df.filter("subject IS NOT NULL")
        .dropDuplicates(["hour_start", "fact", "subject"])
        .groupBy("hour_start")
        .agg(
            count_if(is_transfer).alias("n_transfers"),
            count_if(is_transfer & col("is_late")).alias("n_late"),
            count_if(is_transfer & to_label).alias("n_to_labels"),
            count_if(~is_transfer).alias("n_senders"),
            or_zero(F.sum(when(is_transfer & to_label, col("amount")))).alias(
                "amount_to_labels"
            ),
        )
    )
    return upsert_batches(landing, "hourly_label_inflow", hourly_df, ["hour_start"])


def read_transaction_stream(landing: LandingZone) -> DataFrame:
    """Stream transfers and payments that have both a source and a target. The result may contain duplicates."""
    return feed.filter_valid_transactions(landing.stream(repeats_by="tx_id"))
