"""Training, evaluation and inference jobs for two-layer sigmoid networks.

An example is *usable* if it has exactly ``width`` finite features and a target of 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, substring

from ripplekit.operators.frames import observe_metrics, create_small_dataframe
from ripplekit.operators.learning.backprop import TrainingSet, training_set
from ripplekit.operators.learning.classifier import CountClassifier, fit_network
from ripplekit.operators.learning.descent import descend
from ripplekit.operators.learning.examples import ExampleSpec
from ripplekit.operators.learning.network import HIDDEN_UNITS, Network
from ripplekit.operators.lineage import materialize, tidy
from ripplekit.operators.risk.labels import get_current_labels, with_is_label
from ripplekit.operators.risk.profiles import build_user_profiles
from ripplekit.sources.versions import VersionedTables
from ripplekit.sources.workspace import Workspace

# Default feature count and number of training steps.
WIDTH = 5
STEPS = 1500

# Default weights for the forward pass and single-step backpropagation jobs.
W1 = tuple(
    tuple(0.1 * (i + 1) + 0.05 * j for j in range(HIDDEN_UNITS)) for i in range(WIDTH)
)
W2 = (0.2, -0.1, 0.3, -0.4)

ACTIVITY_COUNTS = ("in_transactions", "out_transactions", "n_payments", "n_devices")

_EXAMPLES_TABLE = "network_examples"
_TRAINING_METADATA_KEY = "network_training"


@tidy
def network_training_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 42,
    hidden_units: int = HIDDEN_UNITS,
    steps: int = STEPS,
    width: int = WIDTH,
    steps_per_save: int = 100,
    stalled_above: float = 0.05,
    max_starts: int = 5,
) -> DataFrame:
    """Train with full-batch backpropagation from random weights and return the output for every usable example.

    If the final mean squared error exceeds ``stalled_above``, training restarts from new random weights and the best
    attempt is kept. Unusable rows are written to ``rejected_network_examples``. Weights are checkpointed so that an
    interrupted run can resume, and the final weights are saved for `load_network`.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    raw_examples = workspace.table(_EXAMPLES_TABLE)
    spec = ExampleSpec(width, binary=True)
    run_id = workspace.fingerprint([_EXAMPLES_TABLE], seed, hidden_units, steps, width)
    if workspace.notes.get(_TRAINING_METADATA_KEY, {}).get("id") != run_id:
        with workspace.new_version() as version:
            version.replace("rejected_network_examples", spec.rejected(raw_examples))
            version.notes[_TRAINING_METADATA_KEY] = {"id": run_id, "starts": {}}

    examples, results = spec.usable(raw_examples), []
    with training_set(examples, width) as training_data:
        for attempt in range(max_starts):
            initial_network = Network.random(
                width, hidden_units, np.random.default_rng([seed, attempt])
            )
            network = _train_with_checkpoints(
                workspace,
                str(attempt),
                training_data,
                initial_network,
                steps,
                steps_per_save,
            )
            loss = training_data.mean_loss(network.vector) or 0.0
            results.append({"mean_squared_error": loss, "weights": asdict(network)})
            if loss <= stalled_above:
                break
    workspace.record(
        "network", min(results, key=lambda result: result["mean_squared_error"])
    )
    return (
        load_network(spark, workspace.output.path)
        .score(examples)
        .select("example_id", "y", "output")
    )


def load_network(spark: SparkSession, output_dir: str) -> Network:
    """Load the network from the last completed `network_training_run` in ``output_dir``."""
    return Network(
        **VersionedTables(spark, output_dir).latest.notes["network"]["weights"]
    )


@tidy
def network_forward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    w1: Sequence[Sequence[float]] = W1,
    w2: Sequence[float] = W2,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each example's hidden activations and output to ``network_outputs``, with nulls for unusable features.

    Uses the trained network in ``model_dir`` if given, otherwise ``w1`` and ``w2``, which may be of any size.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    network = load_network(spark, model_dir) if model_dir else Network(w1, w2)
    hidden_cols = (col("hidden")[j].alias(f"h{j}") for j in range(network.n_hidden))
    scored = network.score(workspace.table(_EXAMPLES_TABLE))
    return workspace.store(
        "network_outputs", scored.select("example_id", *hidden_cols, "output")
    )


@tidy
def network_backprop_step(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    w1: Sequence[Sequence[float]] = W1,
    w2: Sequence[float] = W2,
) -> DataFrame:
    """Run one backpropagation step, summing the gradient over all examples, and report each weight's update."""
    network = Network(w1, w2)
    examples = ExampleSpec(network.n_inputs, binary=True).usable(
        Workspace(spark, data_dir, output_dir).table(_EXAMPLES_TABLE)
    )
    with training_set(examples, network.n_inputs) as training_data:
        _, [gradient] = training_data.evaluate(network.vector)
    weights = network.vector
    return _build_weight_report(
        spark,
        network,
        weight_before=weights,
        delta=0 - gradient,
        weight_after=weights - gradient,
    )


@tidy
def network_wide_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    label: int = 0,
    steps: int = 25,
    width: int = 64,
) -> DataFrame:
    """Train a one-vs-rest classifier for ``label`` on embeddings, using fixed initial weights for reproducibility."""
    embeddings = Workspace(spark, data_dir, output_dir).table("embeddings")
    features = col("embedding").cast("array<double>")
    target = (col("label") == label).cast("double")
    examples = ExampleSpec(width, binary=True).usable(
        embeddings.select(features.alias("features"), target.alias("y"))
    )
    initial_network = Network(
        [
            [(1 + (7 * i + 3 * j) % 11) / 12 for j in range(HIDDEN_UNITS)]
            for i in range(width)
        ],
        [(j + 1) / 5 for j in range(HIDDEN_UNITS)],
    )
    with training_set(examples, width) as training_data:
        *_, (_, trained) = descend(training_data, initial_network, steps)
    return _build_weight_report(
        spark,
        trained,
        weight=trained.vector,
        moved=trained.vector - initial_network.vector,
    )


@tidy
def network_holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 42,
    hidden_units: int = HIDDEN_UNITS,
    width: int = WIDTH,
) -> DataFrame:
    """Train and evaluate on an 80/20 split, holding out the examples whose ids are divisible by 5.

    Writes ``holdout_predictions`` and records their accuracy and mean squared error.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    examples = ExampleSpec(width, binary=True).usable(workspace.table(_EXAMPLES_TABLE))
    is_holdout = col("example_id") % 5 == 0
    network = fit_network(examples.filter(~is_holdout), width, hidden_units, seed)
    y, output = col("y"), col("output")
    scored = network.score(examples.filter(is_holdout))
    predictions, metrics = observe_metrics(
        scored.select(
            "example_id", y, output, (output >= 0.5).cast("int").alias("predicted")
        ),
        count("*").alias("n_examples"),
        avg((col("predicted") == y).cast("double")).alias("accuracy"),
        avg((y - output) ** 2).alias("mean_squared_error"),
    )
    with workspace.new_version() as version:
        predictions = version.replace("holdout_predictions", predictions)
        version.notes["network_holdout_evaluation"] = {
            **metrics.get,
            "weights": asdict(network),
        }
    return predictions


@tidy
def abuse_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 42,
    hidden_units: int = HIDDEN_UNITS,
) -> DataFrame:
    """Train a classifier to predict abuse labels from activity counts alone, and score the holdout users.

    Users whose id ends in 0 or 5 are held out. Weights and feature scaling are saved for `load_abuse_classifier`.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    profiles = build_user_profiles(
        *workspace.tables("wallet_users", "transfers", "device_payments")
    )
    users = materialize(
        with_is_label(profiles, get_current_labels(workspace.table("post_mortem")))
    )
    is_holdout = substring("user_id", -1, 1).isin("0", "5")
    classifier = CountClassifier.fit(
        users.filter(~is_holdout), ACTIVITY_COUNTS, "is_label", hidden_units, seed
    )
    workspace.record("abuse_classifier", asdict(classifier))
    return classifier.score(users.filter(is_holdout)).select(
        "user_id", "is_label", "score"
    )


def load_abuse_classifier(spark: SparkSession, output_dir: str) -> CountClassifier:
    """Load the classifier last saved by `abuse_classifier` in ``output_dir``; it scores ``user_degrees`` output."""
    saved = VersionedTables(spark, output_dir).latest.notes["abuse_classifier"]
    return CountClassifier(saved["scaling"], Network(**saved["network"]))


def _train_with_checkpoints(
    workspace: Workspace,
    checkpoint_key: str,
    examples: TrainingSet,
    start: Network,
    steps: int,
    steps_per_save: int,
) -> Network:
    """Train ``start`` for a total of ``steps`` steps, resuming from any checkpoint saved under ``checkpoint_key``."""
    checkpoint = workspace.notes[_TRAINING_METADATA_KEY]["starts"].get(
        checkpoint_key, {"step": 0, "weights": asdict(start)}
    )
    resume_step = checkpoint["step"]
    for steps_taken, network in descend(
        examples, Network(**checkpoint["weights"]), steps - resume_step
    ):
        if steps_taken and resume_step + steps_taken >= min(
            checkpoint["step"] + steps_per_save, steps
        ):
            checkpoint = {"step": resume_step + steps_taken, "weights": asdict(network)}
            with workspace.new_version() as version:
                version.notes[_TRAINING_METADATA_KEY]["starts"][
                    checkpoint_key
                ] = checkpoint
    return network


def _build_weight_report(
    spark: SparkSession, network: Network, **vectors: np.ndarray
) -> DataFrame:
    rows = (
        (*weight_index, *values)
        for weight_index, *values in zip(network.addresses(), *vectors.values())
    )
    schema = ", ".join(
        [
            "layer INT, from_unit INT, to_unit INT",
            *(f"{name} DOUBLE" for name in vectors),
        ]
    )
    return create_small_dataframe(spark, rows, schema)
