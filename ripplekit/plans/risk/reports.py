"""Read-only reports on stored risk scores and on dry runs of full risk propagation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from ripplekit.operators.frames import create_small_dataframe, union_all
from ripplekit.operators.lineage import materialize, tidy
from ripplekit.operators.ordering import top_k
from ripplekit.operators.risk import steps
from ripplekit.operators.risk.attribution import (
    attribute_risk,
    compute_direct_contributions,
)
from ripplekit.operators.risk.labels import get_current_labels, with_is_label, without
from ripplekit.operators.risk.propagation import (
    PropagationResult,
    propagate,
    risk_graph,
)
from ripplekit.operators.risk.rules import PropagationRules
from ripplekit.operators.risk.scoring import (
    USER_CHANNELS,
    get_total_risk,
    stored,
    user_scores,
)
from ripplekit.plans.risk.labels import load_saved_labels
from ripplekit.plans.risk.runs import build_initial_state
from ripplekit.plans.risk.stores import STATE_TABLES, build_wallet_routes
from ripplekit.session import map_concurrently
from ripplekit.sources.workspace import Workspace

_ROUND_COUNTS = {
    "users_sharing": "BIGINT",
    "devices_sharing": "BIGINT",
    "transfer_recipients": "BIGINT",
    "payment_recipients": "BIGINT",
    "device_recipients": "BIGINT",
    "score_added": "DOUBLE",
    "is_quiet": "BOOLEAN",
}

# Risk scores within this tolerance are considered equal.
_RISK_TOLERANCE = 1e-9


@tidy
def risk_review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    length: int = 100,
) -> DataFrame:
    """Return the highest-risk users who are neither labeled nor whitelisted, with their main risk channel."""
    workspace = Workspace(spark, data_dir, output_dir)
    scores = user_scores(propagate(*_load_full_run_input(workspace)).users())
    candidates = without(
        scores.filter("risk > 0 AND NOT is_whitelisted"), _load_labels(workspace)
    )
    main_channel = when(
        col("device_score") - col("transfer_score") > _RISK_TOLERANCE, "device"
    ).otherwise("transfer")
    return top_k(candidates, length, [F.round("risk", 9).desc(), "user_id"]).select(
        "place",
        "user_id",
        "risk",
        "transfer_score",
        "device_score",
        main_channel.alias("main_channel"),
    )


@tidy
def risk_rescore_preview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_change: float = _RISK_TOLERANCE,
) -> DataFrame:
    """Preview the users and devices whose risk would change by more than ``min_change`` in a full run."""
    workspace = Workspace(spark, data_dir, output_dir)
    result = propagate(*_load_full_run_input(workspace))
    before = get_total_risk(*workspace.tables(*STATE_TABLES)).withColumnRenamed(
        "risk", "risk_before"
    )
    after = get_total_risk(result.users(), result.devices()).withColumnRenamed(
        "risk", "risk_after"
    )
    comparison = before.join(after, ["kind", "id"], "right").fillna(0.0)
    return comparison.filter(F.abs(col("risk_after") - col("risk_before")) > min_change)


@tidy
def risk_round_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the users and devices that send and receive risk in each propagation round of a full run."""
    result = propagate(
        *_load_full_run_input(Workspace(spark, data_dir, output_dir)), rounds_per_save=1
    )
    rows = [
        (round_no, *(counts[name] for name in _ROUND_COUNTS))
        for round_no, counts in enumerate(result.counts, 1)
    ]
    return create_small_dataframe(
        spark, rows, ", ".join(["round_no INT", *map(" ".join, _ROUND_COUNTS.items())])
    )


@tidy
def risk_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    thresholds: Sequence[float] = (0.05, 0.1, 0.2),
) -> DataFrame:
    """Summarize a full run for each pending threshold: round count, users and devices scored, and total risk."""
    variants = [
        PropagationRules(pending_threshold=threshold) for threshold in thresholds
    ]
    results = _run_rule_variants(Workspace(spark, data_dir, output_dir), variants)
    user_risk, device_risk = (
        when(col("kind") == kind, col("risk")) for kind in ("user", "device")
    )
    agg_exprs = [
        count_if(user_risk > 0).alias("users_scored"),
        count_if(device_risk > 0).alias("devices_scored"),
        F.sum(user_risk).alias("user_total"),
        F.sum(device_risk).alias("device_total"),
    ]
    summaries = (
        get_total_risk(result.users(), result.devices()).agg(
            lit(float(threshold)).alias("threshold"),
            lit(result.n_rounds).alias("n_rounds"),
            *agg_exprs,
        )
        for threshold, result in zip(thresholds, results)
    )
    return union_all(*summaries).fillna(0)


@tidy
def whitelist_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each user's risk after a full run with and without the whitelist, to measure its impact."""
    results = _run_rule_variants(
        Workspace(spark, data_dir, output_dir),
        [PropagationRules(), PropagationRules(honour_whitelist=False)],
    )
    with_whitelist, without_whitelist = (
        user_scores(result.users()) for result in results
    )
    baseline = with_whitelist.select(
        "user_id", "is_whitelisted", col("risk").alias("risk_with")
    )
    return baseline.join(
        without_whitelist.select("user_id", col("risk").alias("risk_without")),
        "user_id",
    )


@tidy
def risk_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[float] = (0, 0.01, 0.1, 0.25, 0.5, 1),
) -> DataFrame:
    """Measure how well risk propagated from the last label snapshot predicts the labels reported since.

    Starts from reset scores and returns the precision (``hit_rate``) and recall at each cutoff.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    unscored_users = steps.reset_users(workspace.table("wallet_users"), everyone=True)
    users = steps.import_labels(unscored_users, load_saved_labels(workspace))
    devices = steps.reset_devices(workspace.table("devices"), everyone=True)
    scores = user_scores(
        propagate(users, devices, build_wallet_routes(workspace)).users()
    )
    candidates = with_is_label(
        scores.filter("abuse_score = 0 AND NOT is_whitelisted"), _load_labels(workspace)
    )

    def build_cutoff_counts(cutoff: float) -> Column:
        is_flagged = col("risk") - cutoff > _RISK_TOLERANCE
        return struct(
            lit(float(cutoff)).alias("cutoff"),
            count_if(is_flagged).alias("n_flagged"),
            count_if(is_flagged & col("is_label")).alias("n_hits"),
            count_if("is_label").alias("n_positives"),
        )

    counts = candidates.agg(
        array(*map(build_cutoff_counts, cutoffs)).alias("counts")
    ).select(inline("counts"))
    rates = {
        "hit_rate": try_divide("n_hits", "n_flagged"),
        "recall": try_divide("n_hits", "n_positives"),
    }
    return counts.withColumns(rates)


@tidy
def risk_direct_contributors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    per_user: int = 3,
) -> DataFrame:
    """For each user, return the labeled users who contribute the most direct (one-hop) transfer risk."""
    workspace = Workspace(spark, data_dir, output_dir)
    contributions = materialize(
        compute_direct_contributions(
            *workspace.tables("wallet_users", "transfers"), _load_labels(workspace)
        )
    )
    top_contributors = top_k(
        contributions,
        per_user,
        [F.round("contribution", 12).desc(), "label_id"],
        within=["user_id"],
    )
    totals = contributions.groupBy("user_id").agg(
        F.sum("contribution").alias("total_contribution")
    )
    return top_contributors.join(totals, "user_id").select(
        "user_id",
        "place",
        "label_id",
        "n_transactions",
        "contribution",
        "total_contribution",
    )


@tidy
def risk_origin_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_amount: float = 0.05,
    tolerance: float = 0.01,
) -> DataFrame:
    """Attribute each user's risk in a full run to its main source labels, over any number of hops on both graphs.

    Includes every label that contributes at least ``min_amount`` to a user. Amounts are accurate to within
    ``tolerance``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    return attribute_risk(
        *_load_full_run_input(workspace),
        _load_labels(workspace),
        min_amount=min_amount,
        tolerance=tolerance,
    )


@tidy
def risk_state_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find users whose stored state would distort a run: stale scores or flags, and missing or inconsistent labels."""
    workspace = Workspace(spark, data_dir, output_dir)
    return steps.audit_users(workspace.table("wallet_users"), _load_labels(workspace))


@tidy
def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    levels: Sequence[float] = (0.5, 0.9, 0.95, 0.99, 0.999),
    accuracy: int = 20_000,
) -> DataFrame:
    """Estimate quantiles of each channel's positive stored scores, for setting alert cutoffs.

    The relative rank error is at most ``1 / accuracy``.
    """
    users, devices = Workspace(spark, data_dir, output_dir).tables(
        "wallet_users", "devices"
    )
    user_channel_scores = users.select(
        *(
            stored(channel.score).alias(f"user_{name}")
            for name, channel in USER_CHANNELS.items()
        )
    )
    device_scores = devices.select(lit("device"), "scoring.abuse_score")
    scores = user_channel_scores.unpivot([], None, "channel", "score").union(
        device_scores
    )
    levels_col = lit([float(level) for level in levels])
    quantiles = (
        scores.filter("score > 0")
        .groupBy("channel")
        .agg(
            count("*").alias("n_scores"),
            percentile_approx("score", levels_col, accuracy).alias("estimates"),
        )
    )
    exploded_estimates = explode(map_from_arrays(levels_col, "estimates")).alias(
        "level", "est_score"
    )
    return quantiles.select("channel", "n_scores", exploded_estimates).select(
        "channel", "level", "n_scores", "est_score"
    )


def _load_labels(workspace: Workspace) -> DataFrame:
    return get_current_labels(workspace.table("post_mortem"))


def _load_full_run_input(
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the initial users, devices and routes for a full run."""
    return *build_initial_state(
        workspace, _load_labels(workspace)
    ), build_wallet_routes(workspace)


def _run_rule_variants(
    workspace: Workspace, variants: Sequence[PropagationRules]
) -> list[PropagationResult]:
    """Run full propagation for each rule set concurrently, sharing one persisted graph."""
    with risk_graph(*_load_full_run_input(workspace)) as graph:
        return map_concurrently(workspace.spark, graph.run, variants)
