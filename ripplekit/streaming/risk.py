"""Incremental updates to labels and risk scores from the report and transaction streams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from ripplekit.operators.frames import union_all
from ripplekit.operators.graph.adjacency import Adjacency
from ripplekit.operators.lineage import (
    materialize,
    materialize_with_count,
    create_scratch_folder,
    tidy,
)
from ripplekit.operators.risk import history, steps
from ripplekit.operators.risk.edges import build_transaction_routes
from ripplekit.operators.risk.labels import filter_labelling_reports, without
from ripplekit.operators.risk.propagation import propagate
from ripplekit.operators.risk.rebalancing import rebalance
from ripplekit.operators.risk.rules import (
    MAX_ROUNDS,
    PENDING_THRESHOLD,
    SHARE_THRESHOLD,
    PropagationRules,
)
from ripplekit.operators.risk.scoring import (
    DEVICE_CHANNELS,
    USER_CHANNELS,
    Channel,
    all_scores,
    stored,
    update_scoring,
)
from ripplekit.plans.risk import stores
from ripplekit.plans.risk.labels import save_labels, load_saved_labels
from ripplekit.session import map_concurrently
from ripplekit.sources.versions import Version, apply_upserts
from ripplekit.sources.workspace import Workspace
from ripplekit.streaming.landing import LandingZone
from ripplekit.streaming.ledger import read_transaction_stream
from ripplekit.streaming.sinks import _run_available_batches, stored_or_empty

# The ``kind`` value that identifies reports in the combined report and transaction stream.
_LABEL = "label"


@tidy
def stream_label_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Label users in ``wallet_users`` on their first labelling report, skipping those in the saved label list.

    Returns ``streamed_labels``: each such user, whether they had to be inserted, and a summary of their reports.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    landing = LandingZone.of(workspace, "post_mortem", landing_dir)
    saved_labels_df = materialize(load_saved_labels(workspace))
    aggregations = {
        "n_reports": count("*"),
        "min_depth": F.min("depth"),
        "first_reported_at": F.min("reported_at"),
    }
    reports_by_user = filter_labelling_reports(landing.stream()).groupBy("user_id")
    summary_df = reports_by_user.agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    template_df = summary_df.select("user_id", lit("").alias("action"), *aggregations)

    def upsert_labels(version: Version, batch_df: DataFrame) -> None:
        users_df = workspace.table("wallet_users")
        existing_df = stored_or_empty(workspace, "streamed_labels", template_df).select(
            "user_id", "action"
        )
        changed_df = materialize(
            without(batch_df, saved_labels_df).join(existing_df, "user_id", "left")
        )
        new_labels_df = changed_df.filter("action IS NULL").select("user_id")
        imported_df = materialize(
            steps.import_labels(
                users_df.join(new_labels_df, "user_id", "left_semi"), new_labels_df
            )
        )
        version.upsert(
            "wallet_users", imported_df.drop("action"), ["user_id"], initial=users_df
        )
        labels_df = changed_df.join(
            imported_df.select("user_id", col("action").alias("first_action")),
            "user_id",
            "left",
        )
        labels_df = labels_df.select(
            "user_id", coalesce("action", "first_action").alias("action"), *aggregations
        )
        version.upsert("streamed_labels", labels_df, ["user_id"])

    _run_available_batches(landing, "label_import", summary_df, "update", upsert_labels)
    return stored_or_empty(workspace, "streamed_labels", template_df)


@tidy
def stream_risk_propagation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    reports_dir: str | None = None,
    feed_dir: str | None = None,
    pending_threshold: float = PENDING_THRESHOLD,
    share_threshold: float = SHARE_THRESHOLD,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Propagate risk as reports and transactions arrive, and return the scores of all users and devices.

    A transaction missing from the edge tables becomes an extra edge, kept in ``unmerged_transactions`` until it is
    merged. Risk that its counterparty has already propagated is redistributed, so transacting with a known abuser
    affects scores immediately without adding to the total risk. Unlabelled reported users are imported and added to
    the saved label list. Both kinds of change then propagate as in the daily update, whether positive or negative;
    deltas below the thresholds are not propagated. A batch shuffles no edge table and writes only changed rows.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    reports_landing = LandingZone.of(workspace, "post_mortem", reports_dir)
    feed_landing = LandingZone.of(workspace, "wallet_feed", feed_dir)
    transactions_df = (
        read_transaction_stream(feed_landing)
        .select("kind", "user_id", "target_id", "tx_id")
        .dropDuplicates(["tx_id"])
    )
    labels_df = filter_labelling_reports(reports_landing.stream()).select(
        lit(_LABEL).alias("kind"), "user_id"
    )
    rules = PropagationRules(
        pending_threshold, share_threshold, max_rounds, signed=True
    )

    def propagate_batch(version: Version, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df, create_scratch_folder(spark))
        is_label = col("kind") == _LABEL
        reported_df = batch_df.filter(is_label).select("user_id").distinct()
        new_labels_df, n_new_labels = materialize_with_count(
            without(reported_df, load_saved_labels(workspace))
        )
        if n_new_labels:
            save_labels(
                workspace, version, load_saved_labels(workspace).union(new_labels_df)
            )
        _update_scores(
            workspace,
            version,
            _store_and_add_routes(workspace, version, batch_df.filter(~is_label)),
            reported_df,
            rules,
        )

    _run_available_batches(
        feed_landing,
        "risk_propagation",
        union_all(transactions_df, labels_df),
        "append",
        propagate_batch,
    )
    return all_scores(*workspace.tables(*stores.STATE_TABLES))


def _store_and_add_routes(
    workspace: Workspace, version: Version, transactions_df: DataFrame
) -> Adjacency:
    """Store transactions not yet in any edge, and return the live routes plus their routes, flagged ``is_new``."""
    table_name = stores.UNMERGED_TABLE
    new_transactions_df = materialize(
        stores.filter_new_transactions(workspace, transactions_df)
    )
    if stores.edges_changed_since_stream_write(workspace):
        version.replace(
            table_name,
            stores.filter_new_transactions(workspace, workspace.table(table_name)),
        )
    version.append(table_name, new_transactions_df)
    version.notes[table_name] = workspace.fingerprint(stores.EDGE_TABLES)
    return stores.load_live_routes(workspace).plus(
        materialize(
            build_transaction_routes(new_transactions_df).withColumn(
                "is_new", lit(True)
            )
        )
    )


def _update_scores(
    workspace: Workspace,
    version: Version,
    routes: Adjacency,
    labels_df: DataFrame,
    rules: PropagationRules,
) -> None:
    users_df, devices_df = workspace.tables(*stores.STATE_TABLES)
    rebalanced = rebalance(users_df, devices_df, routes, stores.load_history(workspace))
    new_labels_df = without(labels_df, users_df.filter(stored("abuse_score") > 0))
    imported_df = steps.import_labels(
        users_df.join(new_labels_df, "user_id", "left_semi"), new_labels_df
    ).drop("action")
    initial_updates = [
        apply_upserts(rebalanced.users, [materialize(imported_df)], ["user_id"]),
        rebalanced.devices,
    ]
    user_updates_df, device_updates_df = map_concurrently(
        workspace.spark, materialize, initial_updates
    )

    initial_state = apply_upserts(
        users_df, [user_updates_df], ["user_id"]
    ), apply_upserts(devices_df, [device_updates_df], ["device_id"])
    result = propagate(*initial_state, routes, rules)
    _upsert(
        version,
        users_df,
        user_updates_df,
        result.users(changed_only=True),
        USER_CHANNELS,
    )
    _upsert(
        version,
        devices_df,
        device_updates_df,
        result.devices(changed_only=True),
        DEVICE_CHANNELS,
    )
    version.append(
        stores.HISTORY_TABLE,
        rebalanced.history.union(history.record(result, version.number)),
    )
    version.notes["stream_risk_propagation"] = {"n_rounds": result.n_rounds}


def _upsert(
    version: Version,
    base_df: DataFrame,
    initial_updates_df: DataFrame,
    propagated_df: DataFrame,
    channels: Mapping[str, Channel],
) -> None:
    """Upsert changed rows, clamping scores at zero because a deduction can exceed a score computed elsewhere."""
    [(table_name, key)] = {
        (channel.table, channel.key) for channel in channels.values()
    }
    clamped_scores = {
        channel.score: greatest(stored(channel.score), lit(0.0))
        for channel in channels.values()
    }
    version.upsert(
        table_name,
        update_scoring(
            apply_upserts(initial_updates_df, [propagated_df], [key]),
            lit(True),
            clamped_scores,
        ),
        [key],
        base_df,
    )
