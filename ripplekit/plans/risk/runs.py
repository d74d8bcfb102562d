"""Risk scoring jobs that update the persisted scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from ripplekit.operators.frames import union_all
from ripplekit.operators.lineage import (
    CheckpointedLoop,
    materialize,
    materialize_with_count,
    tidy,
)
from ripplekit.operators.risk import history, steps
from ripplekit.operators.risk.edges import id_of
from ripplekit.operators.risk.labels import get_current_labels, with_is_label, without
from ripplekit.operators.risk.profiles import find_dangling_references
from ripplekit.operators.risk.propagation import ROUNDS_PER_SAVE, propagate
from ripplekit.operators.risk.retraction import retract
from ripplekit.operators.risk.rules import (
    THRESHOLD_EPSILON,
    MAX_ROUNDS,
    PENDING_THRESHOLD,
    SHARE_THRESHOLD,
    PropagationRules,
)
from ripplekit.operators.risk.scoring import (
    DEVICE,
    USER_DEVICE,
    USER_SCORES,
    USER_TRANSFER,
    all_scores,
    stored,
    user_scores,
)
from ripplekit.plans.risk.labels import save_labels, load_saved_labels
from ripplekit.plans.risk.stores import (
    EDGE_TABLES,
    HISTORY_TABLE,
    STATE_TABLES,
    load_live_routes,
    load_history,
    load_stored_routes,
)
from ripplekit.session import prefer_shuffled_hash_join, map_concurrently
from ripplekit.sources.collections import DocumentCollection
from ripplekit.sources.workspace import Workspace

_INPUT_TABLES = (*EDGE_TABLES, "post_mortem")
_RUN_METADATA_KEY = "risk_run"
_RECIPIENT_COUNTS = ("transfer_recipients", "payment_recipients", "device_recipients")


@tidy
def risk_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    reset: bool = True,
    pending_threshold: float = PENDING_THRESHOLD,
    share_threshold: float = SHARE_THRESHOLD,
    max_rounds: int = MAX_ROUNDS,
    rounds_per_save: int = 1,
) -> DataFrame:
    """Rescore the wallet graph: reset previous abusers, import all labels, and propagate risk to convergence.

    The updated users and devices, label snapshot, ``unknown_edge_ends`` and counts for each checkpointed round
    are committed as one version. An interrupted run resumes from its last checkpoint. With ``reset=False``, this
    runs the daily incremental update instead. Returns the scores of all users and devices.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    _rescore(
        workspace,
        reset,
        PropagationRules(pending_threshold, share_threshold, max_rounds),
        rounds_per_save,
    )
    return all_scores(*workspace.tables(*STATE_TABLES))


@tidy
def risk_incremental_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pending_threshold: float = PENDING_THRESHOLD,
    share_threshold: float = SHARE_THRESHOLD,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Run the daily update: propagate risk from labels added since the last snapshot onto the stored scores.

    Changed rows are upserted in the same version as the label snapshot, so a restart neither loses labels nor
    double-counts risk. Edge tables are read only if they have changed since the last run. Returns the scores
    of all users and devices.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    _rescore(
        workspace,
        False,
        PropagationRules(pending_threshold, share_threshold, max_rounds),
        ROUNDS_PER_SAVE,
    )
    return all_scores(*workspace.tables(*STATE_TABLES))


@tidy
def risk_score_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pending_threshold: float = PENDING_THRESHOLD,
    share_threshold: float = SHARE_THRESHOLD,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Run the daily update if needed, then publish the affected users' scores as documents.

    Affected users are those newly labeled or reached over transfer edges. Each run has one write-once directory
    under ``published_scores``. Returns the documents read back from that directory.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    _rescore(
        workspace,
        False,
        PropagationRules(pending_threshold, share_threshold, max_rounds),
        ROUNDS_PER_SAVE,
    )
    affected_users, users = workspace.tables("touched_users", "wallet_users")
    handle = concat(lit("wallet_users/"), "user_id").alias("handle")
    documents = affected_users.join(user_scores(users), "user_id").select(
        "user_id", handle, "is_new_label", *USER_SCORES
    )
    location = (workspace.output / "published_scores").create_once(
        f"v{workspace.notes[_RUN_METADATA_KEY]['version']:08d}",
        lambda staging_path: DocumentCollection(staging_path).save(documents),
    )
    return DocumentCollection(location).load(spark, documents.schema)


@tidy
def risk_single_round(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pending_threshold: float = PENDING_THRESHOLD,
    share_threshold: float = SHARE_THRESHOLD,
) -> DataFrame:
    """Advance the stored state by one full propagation round, e.g. to continue a run that stopped early.

    Both state tables are updated in one version. Returns the updated state of every channel.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    rules = PropagationRules(pending_threshold + THRESHOLD_EPSILON, share_threshold)
    users, devices, transfers, payments = workspace.tables(*STATE_TABLES, *EDGE_TABLES)
    share_dfs = steps.compute_user_shares(
        users, transfers, payments, rules
    ), steps.compute_device_shares(devices, payments, rules)
    senders = dict(zip(STATE_TABLES, map_concurrently(spark, materialize, share_dfs)))
    state = {name: table.drop("active") for name, table in senders.items()}

    def send_messages(direction: steps.PropagationDirection) -> tuple[DataFrame, int]:
        edges = direction.edges.counted(workspace.table(direction.edges.table))
        return materialize_with_count(
            steps.send(direction, senders[direction.source.table], edges)
        )

    message_dfs, n_recipients = zip(
        *map_concurrently(spark, send_messages, steps.DIRECTIONS)
    )
    for direction, messages in zip(steps.DIRECTIONS, message_dfs):
        state[direction.target.table] = steps.apply_received_risk(
            state[direction.target.table], messages, direction.target
        )
    users = steps.clear_user_flags(state["wallet_users"])
    devices = steps.clear_device_flags(state["devices"])
    with workspace.new_version() as version:
        version.replace_all(
            {"wallet_users": users.drop("cleared"), "devices": devices.drop("cleared")}
        )
        version.notes["risk_single_round"] = dict(zip(_RECIPIENT_COUNTS, n_recipients))
    channel_dfs = (
        workspace.table(channel.table)
        .select(
            lit(name),
            channel.key,
            stored(channel.score),
            stored(channel.share),
            stored(channel.pending),
        )
        .toDF("channel", "id", "score", "share", "pending")
        for name, channel in {
            "user_transfer": USER_TRANSFER,
            "user_device": USER_DEVICE,
            "device": DEVICE,
        }.items()
    )
    return union_all(*channel_dfs).fillna(0.0)


@tidy
def risk_label_retraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pending_threshold: float = PENDING_THRESHOLD,
    share_threshold: float = SHARE_THRESHOLD,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Retract labels withdrawn since the last snapshot and subtract their contribution from all stored scores.

    Contributions are traced through the run history in ``output_dir``. For scores supplied without history,
    it is reconstructed once using the given thresholds and persisted for later retractions.

    Run this before the daily import, which replaces that snapshot. Withdrawn labels are removed from the saved
    list, so a later report imports them again. Returns the users and devices that changed.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    users, devices = workspace.tables(*STATE_TABLES)
    saved_labels = load_saved_labels(workspace)
    withdrawn, n_withdrawn = materialize_with_count(
        without(saved_labels, get_current_labels(workspace.table("post_mortem")))
    )
    labels_to_retract = materialize(
        withdrawn.join(users.filter(stored("abuse_score") > 0), "user_id", "left_semi")
    )
    missing_history = _reconstruct_missing_history(
        workspace,
        labels_to_retract,
        PropagationRules(pending_threshold, share_threshold, max_rounds),
    )
    changes = retract(
        users,
        devices,
        load_live_routes(workspace),
        load_history(workspace).union(missing_history),
        labels_to_retract,
    )
    with workspace.new_version() as version:
        version.append(HISTORY_TABLE, missing_history.union(changes.history))
        version.upsert(
            "wallet_users",
            changes.users.select(*users.columns),
            ["user_id"],
            initial=users,
        )
        version.upsert(
            "devices",
            changes.devices.select(*devices.columns),
            ["device_id"],
            initial=devices,
        )
        save_labels(workspace, version, without(saved_labels, withdrawn))
        version.notes["risk_label_retraction"] = {"n_withdrawn": n_withdrawn}
    risk_removed = (col("risk_before") - col("risk_after")).alias("risk_removed")
    report_columns = ["is_withdrawn", "risk_before", risk_removed, "risk_after"]
    return union_all(
        changes.users.select(
            lit("user").alias("kind"), col("user_id").alias("id"), *report_columns
        ),
        changes.devices.select(
            lit("device").alias("kind"), col("device_id").alias("id"), *report_columns
        ),
    )


def build_initial_state(
    workspace: Workspace, labels: DataFrame, reset: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the initial users and devices for a run, optionally resetting scores before importing ``labels``."""
    users, devices = workspace.tables(*STATE_TABLES)
    if reset:
        users = steps.reset_users(users).drop("was_reset")
        devices = steps.reset_devices(devices).drop("was_reset")
    return steps.import_labels(users, labels).drop("action"), devices


def _reconstruct_missing_history(
    workspace: Workspace, required_labels: DataFrame, rules: PropagationRules
) -> DataFrame:
    """Replay saved labels with no recorded import from zero scores, if any of them is in ``required_labels``."""
    users, devices = workspace.tables(*STATE_TABLES)
    existing_history = load_history(workspace)
    propagated_users = users.filter(
        (stored("abuse_score") > 0) & ~steps.is_freshly_imported()
    )
    labels = load_saved_labels(workspace).join(propagated_users, "user_id", "left_semi")
    labels = materialize(
        without(
            labels, history.imports(existing_history).select(id_of().alias("user_id"))
        )
    )
    if labels.join(required_labels, "user_id", "left_semi").isEmpty():
        return existing_history.limit(0)
    initial_users = materialize(
        steps.import_labels(steps.reset_users(users, everyone=True), labels)
    )
    result = propagate(
        initial_users,
        steps.reset_devices(devices, everyone=True),
        load_stored_routes(workspace),
        rules,
    )
    return materialize(history.record(result, run_number=-1 - workspace.version.number))


def _rescore(
    workspace: Workspace, reset: bool, rules: PropagationRules, rounds_per_save: int
) -> None:
    """Compute and commit scores, unless the stored state came from a run with the same inputs and parameters."""
    run_id = workspace.fingerprint(_INPUT_TABLES, reset, rules)
    last_run = workspace.notes.get(_RUN_METADATA_KEY, {})
    if last_run.get("id") == run_id and last_run["left"] == workspace.version.parts(
        *STATE_TABLES
    ):
        return

    labels, n_labels = materialize_with_count(
        get_current_labels(workspace.table("post_mortem"))
    )
    imported_labels, n_imported = labels, n_labels
    if not reset:
        imported_labels, n_imported = materialize_with_count(
            without(labels, load_saved_labels(workspace))
        )
    users, devices = build_initial_state(workspace, imported_labels, reset)
    users = materialize(users)
    dependencies = [
        *STATE_TABLES,
        *_INPUT_TABLES,
        *([] if reset else ["label_snapshots"]),
    ]
    loop = CheckpointedLoop(
        workspace.spark, workspace.progress_folder("risk", dependencies, reset, rules)
    )
    result = propagate(
        users, devices, load_stored_routes(workspace), rules, loop, rounds_per_save
    )

    affected_users = with_is_label(
        result.reached_over_transfers(), imported_labels, "full"
    )
    tables_to_replace = {
        "touched_users": affected_users.withColumnRenamed("is_label", "is_new_label")
    }
    if reset:
        tables_to_replace["unknown_edge_ends"] = find_dangling_references(
            users, devices, *workspace.tables(*EDGE_TABLES)
        )
    with prefer_shuffled_hash_join(workspace.spark), workspace.new_version() as version:
        if reset or not all(map(workspace.is_stored, STATE_TABLES)):
            tables_to_replace |= {
                "wallet_users": result.users(),
                "devices": result.devices(),
            }
        else:
            version.upsert("wallet_users", result.users(changed_only=True), ["user_id"])
            version.upsert("devices", result.devices(changed_only=True), ["device_id"])
        if reset or not workspace.is_stored(HISTORY_TABLE):
            tables_to_replace[HISTORY_TABLE] = history.record(result, version.number)
        else:
            version.append(HISTORY_TABLE, history.record(result, version.number))
        version.replace_all(tables_to_replace)
        save_labels(workspace, version, labels)
        version.notes[_RUN_METADATA_KEY] = {
            "id": run_id,
            "left": version.parts(*STATE_TABLES),
            "version": version.number,
            "n_labels": n_labels,
            "n_imported": n_imported,
            "rounds": result.counts,
        }
