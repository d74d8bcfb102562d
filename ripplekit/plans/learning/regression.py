"""Training, evaluation and scoring jobs for linear models on the regression examples.

An example is *valid* if it has exactly ``width`` finite features and a finite target. Its loss is half its
squared error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ripplekit.functions.numeric import zero_below
from ripplekit.operators.frames import create_small_dataframe, union_all
from ripplekit.operators.learning import linear, sgd
from ripplekit.operators.learning.examples import (
    ExampleSpec,
    assign_batches,
    shuffle,
    generate_examples,
)
from ripplekit.operators.learning.factors import Factors, compute_group_factors
from ripplekit.operators.learning.linear import (
    LinearModel,
    compute_global_factor,
    mean_loss,
)
from ripplekit.operators.learning.sgd import BATCH_SIZE, EPOCHS, LEARNING_RATE, Schedule
from ripplekit.operators.lineage import tidy
from ripplekit.operators.ordering import add_ordered_index
from ripplekit.sources.versions import VersionedTables
from ripplekit.sources.workspace import Workspace

# The default number of features.
WIDTH = 8

# Minimum number of examples required to fit a model for a group.
MIN_EXAMPLES = 30

# Default model parameters for scoring jobs.
WEIGHTS = (1.5, -2.0, 0.5, 0.25, 1.0, -0.5, -1.0, 3.0)
BIAS = 0.75

# Ground-truth weights, bias and noise standard deviation for synthetic examples.
TRUE_WEIGHTS = (2.0, -3.4)
TRUE_BIAS = 4.2
NOISE = 0.01

# Results smaller than this are reported as 0.
_ROUNDING_TOLERANCE = 1e-12

_EXAMPLES_TABLE = "regression_examples"
_TRAINING_METADATA_KEY = "linear_training"


@tidy
def linreg_training_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 42,
    batch_size: int = BATCH_SIZE,
    learning_rate: float = LEARNING_RATE,
    epochs: int = EPOCHS,
    width: int = WIDTH,
) -> DataFrame:
    """Train with mini-batch SGD, reshuffling every epoch, and return the model and loss per epoch.

    Invalid rows are written to ``rejected_regression_examples``. The model is checkpointed after every epoch, so
    `load_linear_model` can load it and an interrupted run can resume from its last completed epoch.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    raw_examples = workspace.table(_EXAMPLES_TABLE)
    schedule = Schedule(learning_rate, batch_size)
    run_id = workspace.fingerprint([_EXAMPLES_TABLE], seed, schedule, epochs, width)
    checkpoint = workspace.notes.get(_TRAINING_METADATA_KEY, {})
    models = (
        [LinearModel(**params) for params in checkpoint["epochs"]]
        if checkpoint.get("id") == run_id
        else []
    )
    if not models:
        workspace.store(
            "rejected_regression_examples", ExampleSpec(width).rejected(raw_examples)
        )

    examples = ExampleSpec(width).usable(raw_examples)
    factor = compute_global_factor(examples, width)
    initial_model = models[-1] if models else sgd.init_random_model(width, seed)
    remaining_epochs = range(len(models) + 1, epochs + 1)
    for model in sgd.train_shuffled(
        examples, factor.n_examples, initial_model, schedule, seed, remaining_epochs
    ):
        models.append(model)
        workspace.record(
            _TRAINING_METADATA_KEY,
            {"id": run_id, "epochs": [asdict(m) for m in models]},
        )
    return _build_epoch_report(
        spark, factor, models, "n_examples", [factor.n_examples] * epochs
    )


def load_linear_model(spark: SparkSession, output_dir: str) -> LinearModel:
    """Load the latest model that `linreg_training_run` saved in ``output_dir``."""
    return LinearModel(
        **VersionedTables(spark, output_dir).latest.notes[_TRAINING_METADATA_KEY][
            "epochs"
        ][-1]
    )


@tidy
def linreg_synthetic_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Sequence[float] = TRUE_WEIGHTS,
    bias: float = TRUE_BIAS,
    seed: int = 42,
    batch_size: int = BATCH_SIZE,
    learning_rate: float = LEARNING_RATE,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Train on synthetic data the size of the example table to check whether a schedule recovers known weights."""
    examples = generate_examples(
        Workspace(spark, data_dir, output_dir).table(_EXAMPLES_TABLE),
        weights,
        bias,
        NOISE,
        seed,
    )
    factor = compute_global_factor(examples, len(weights))
    initial_model = sgd.init_random_model(len(weights), seed)
    schedule = Schedule(learning_rate, batch_size)
    models = list(
        sgd.train_shuffled(
            examples,
            factor.n_examples,
            initial_model,
            schedule,
            seed,
            range(1, epochs + 1),
        )
    )
    return _build_epoch_report(
        spark, factor, models, "n_examples", [factor.n_examples] * epochs
    )


@tidy
def regression_synthetic_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Sequence[float] = TRUE_WEIGHTS,
    bias: float = TRUE_BIAS,
    noise: float = NOISE,
    seed: int = 42,
) -> DataFrame:
    """Generate a reproducible dataset from known weights plus noise, with one row per example id."""
    examples = generate_examples(
        Workspace(spark, data_dir, output_dir).table(_EXAMPLES_TABLE),
        weights,
        bias,
        noise,
        seed,
    )
    return examples.select(
        "example_id",
        *(col("features")[i].alias(f"x{i}") for i in range(len(weights))),
        "y",
    )


@tidy
def minibatch_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 42,
    batch_size: int = BATCH_SIZE,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Return each example's shuffled position and mini-batch for every epoch."""
    example_ids = (
        Workspace(spark, data_dir, output_dir)
        .table(_EXAMPLES_TABLE)
        .select("example_id")
    )
    n_examples = example_ids.count()
    permutations = (
        shuffle(example_ids, n_examples, seed, epoch).select(
            lit(epoch).alias("epoch"), "example_id", "place"
        )
        for epoch in range(1, epochs + 1)
    )
    return assign_batches(union_all(*permutations), n_examples, batch_size)


@tidy
def linreg_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Sequence[float] = WEIGHTS,
    bias: float = BIAS,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each example's prediction and loss to ``predictions``, with nulls for invalid rows.

    Uses the trained model in ``model_dir`` if given, otherwise ``weights`` (of any length) and ``bias``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    model = (
        load_linear_model(spark, model_dir) if model_dir else LinearModel(weights, bias)
    )
    output_cols = (
        zero_below(name, _ROUNDING_TOLERANCE) for name in ("prediction", "loss")
    )
    return workspace.store(
        "predictions",
        model.score(workspace.table(_EXAMPLES_TABLE)).select(
            "example_id", *output_cols
        ),
    )


@tidy
def linreg_batch_gradients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Sequence[float] = WEIGHTS,
    bias: float = BIAS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Sum a fixed model's loss and gradient per mini-batch, batching in id order, to find problematic batches."""
    model = LinearModel(weights, bias)
    examples = _load_valid_examples(
        Workspace(spark, data_dir, output_dir), len(weights)
    )
    n_examples = examples.count()
    batched = assign_batches(
        add_ordered_index(examples, "example_id", n_examples), n_examples, batch_size
    )
    sum_exprs = model.gradient_sums()
    batch_totals = (
        model.score(batched)
        .groupBy("batch_id")
        .agg(
            F.min("example_id").alias("first_example_id"),
            F.count("*").alias("n_examples"),
            *(expr.alias(name) for name, expr in sum_exprs.items()),
        )
    )
    return batch_totals.withColumns(
        {name: zero_below(name, _ROUNDING_TOLERANCE) for name in sum_exprs}
    )


@tidy
def linreg_sgd_ordered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
    learning_rate: float = LEARNING_RATE,
    scale_short_batch: bool = False,
    epochs: int = EPOCHS,
    width: int = WIDTH,
) -> DataFrame:
    """Train a zero-initialized model in id order, matching sequential SGD. All epochs share one pass over the data."""
    examples = _load_valid_examples(Workspace(spark, data_dir, output_dir), width)
    factor = compute_global_factor(examples, width)
    schedule = Schedule(learning_rate, batch_size, scale_short_batch)
    [models] = sgd.train_in_order(
        examples, factor.n_examples, LinearModel([0.0] * width), [schedule], epochs
    )
    n_updates = [
        epoch * schedule.n_batches(factor.n_examples) for epoch in range(1, epochs + 1)
    ]
    return _build_epoch_report(spark, factor, models, "n_updates", n_updates)


@tidy
def linreg_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learning_rates: Sequence[float] = (0.003, 0.03, 0.1),
    batch_sizes: Sequence[int] = (10, 100, 1000),
    epochs: int = EPOCHS,
    width: int = WIDTH,
) -> DataFrame:
    """Grid search learning rates and batch sizes in a single id-ordered pass, and flag the lowest loss.

    Ties are broken by lower learning rate, then by smaller batch size.
    """
    examples = _load_valid_examples(Workspace(spark, data_dir, output_dir), width)
    factor = compute_global_factor(examples, width)
    grid = [
        Schedule(float(rate), size)
        for rate in sorted(learning_rates)
        for size in sorted(batch_sizes)
    ]
    runs = sgd.train_in_order(
        examples, factor.n_examples, LinearModel([0.0] * width), grid, epochs
    )
    losses = {
        schedule: mean_loss(factor, models[-1]) for schedule, models in zip(grid, runs)
    }
    best = min(
        grid,
        key=lambda schedule: (
            math.inf if losses[schedule] is None else round(losses[schedule], 9)
        ),
    )
    rows = [
        (
            schedule.learning_rate,
            schedule.batch_size,
            epochs * schedule.n_batches(factor.n_examples),
            loss,
            schedule == best,
        )
        for schedule, loss in losses.items()
    ]
    schema = "learning_rate DOUBLE, batch_size INT, n_updates BIGINT, mean_loss DOUBLE, is_best BOOLEAN"
    return create_small_dataframe(spark, rows, schema)


@tidy
def linreg_least_squares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    width: int = WIDTH,
) -> DataFrame:
    """Fit the optimal least-squares model as a baseline for gradient descent."""
    return linear.fit_all(
        _load_valid_examples(Workspace(spark, data_dir, output_dir), width), width
    )


@tidy
def linreg_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folds: int = 5,
    width: int = WIDTH,
) -> DataFrame:
    """Cross-validate least squares, comparing it on each fold with a baseline that predicts the mean."""
    return linear.cross_validate(
        _load_valid_examples(Workspace(spark, data_dir, output_dir), width),
        width,
        folds,
    )


@tidy
def linreg_per_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_examples: int = MIN_EXAMPLES,
    width: int = WIDTH,
) -> DataFrame:
    """Write ``cohort_models``: a least-squares model for each cohort with at least ``min_examples`` examples.

    Each cohort is reduced to one small matrix before fitting, regardless of its size.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    examples = _load_valid_examples(workspace, width).filter("cohort_id IS NOT NULL")
    models = linear.fit_groups(
        compute_group_factors(examples, col("cohort_id"), width), width, min_examples
    )
    return workspace.store(
        "cohort_models", models.withColumnRenamed("group", "cohort_id")
    )


def _load_valid_examples(workspace: Workspace, width: int) -> DataFrame:
    return ExampleSpec(width).usable(workspace.table(_EXAMPLES_TABLE))


def _build_epoch_report(
    spark: SparkSession,
    factor: Factors,
    models: Sequence[LinearModel],
    count_col: str,
    counts: Sequence[int],
) -> DataFrame:
    rows = [
        (epoch, count, *model.weights, model.bias, mean_loss(factor, model))
        for epoch, (count, model) in enumerate(zip(counts, models, strict=True), 1)
    ]
    value_fields = [
        f"{name} DOUBLE"
        for name in (*linear.parameter_names(len(factor.matrix) - 2), "mean_loss")
    ]
    return create_small_dataframe(
        spark, rows, ", ".join(["epoch INT", f"{count_col} BIGINT", *value_fields])
    )
