"""Streaming training and scoring of linear regression models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from ripplekit.operators.learning.examples import ExampleSpec
from ripplekit.operators.learning.factors import (
    compute_group_factors,
    merge_factors,
    compute_cumulative_factors,
)
from ripplekit.operators.learning.linear import LinearModel, fit_groups
from ripplekit.operators.lineage import tidy
from ripplekit.plans.learning.regression import BIAS, MIN_EXAMPLES, WEIGHTS, WIDTH
from ripplekit.sources.versions import Version
from ripplekit.sources.workspace import Workspace
from ripplekit.streaming.landing import LandingZone
from ripplekit.streaming.sinks import (
    append_batches,
    _run_available_batches,
    stored_or_empty,
    upsert_batches,
)


@tidy
def stream_linreg_daily_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    min_examples: int = MIN_EXAMPLES,
    width: int = WIDTH,
) -> DataFrame:
    """Update ``daily_models`` with one least-squares fit per day, using all examples observed up to that day.

    ``daily_factors`` stores one small matrix per calendar day, so a late example updates every subsequent
    model without rereading earlier examples.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    landing = LandingZone.of(workspace, "regression_examples", landing_dir)
    examples_df = (
        ExampleSpec(width).usable(landing.stream()).filter("observed_at IS NOT NULL")
    )
    empty_factors_df = compute_group_factors(
        spark.createDataFrame([], examples_df.schema), _observed_date(), width
    )

    def fit_daily_models(factors_df: DataFrame) -> DataFrame:
        return fit_groups(
            compute_cumulative_factors(factors_df, width), width, min_examples
        ).withColumnRenamed("group", "observed_day")

    def refit_models(version: Version, batch_df: DataFrame) -> None:
        factors_df = compute_group_factors(batch_df, _observed_date(), width).union(
            stored_or_empty(workspace, "daily_factors", like=empty_factors_df)
        )
        version.replace(
            "daily_models",
            fit_daily_models(
                version.replace("daily_factors", merge_factors(factors_df, width))
            ),
        )

    _run_available_batches(landing, "daily_models", examples_df, "append", refit_models)
    return stored_or_empty(
        workspace, "daily_models", like=fit_daily_models(empty_factors_df)
    )


@tidy
def stream_linreg_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    weights: Sequence[float] = WEIGHTS,
    bias: float = BIAS,
) -> DataFrame:
    """Append each valid example's prediction to ``streamed_predictions`` and incrementally update ``daily_loss``."""
    landing = LandingZone.of(
        Workspace(spark, data_dir, output_dir), "regression_examples", landing_dir
    )
    scored_df = LinearModel(weights, bias).score(landing.stream())
    predictions_df = scored_df.filter("prediction IS NOT NULL").select(
        "example_id", "observed_at", "prediction"
    )
    append_batches(landing, "streamed_predictions", predictions_df)
    daily_loss_df = (
        scored_df.filter("observed_at IS NOT NULL")
        .groupBy(_observed_date().alias("observed_day"))
        .agg(
            count("*").alias("n_rows"),
            count("prediction").alias("n_scored"),
            count("error").alias("n_judged"),
            avg("error").alias("mean_error"),
            avg("loss").alias("mean_loss"),
        )
    )
    return upsert_batches(landing, "daily_loss", daily_loss_df, ["observed_day"])


def _observed_date() -> Column:
    return col("observed_at").cast("date")
