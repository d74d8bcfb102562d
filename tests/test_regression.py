"""Test linear models against sequential mini-batch SGD and NumPy least-squares reference implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from ripplekit.operators.learning import factors, sgd
from ripplekit.operators.learning.examples import ExampleSpec, shuffle
from ripplekit.operators.learning.linear import LinearModel
from ripplekit.operators.ordering import add_ordered_index
from ripplekit.plans.learning import regression
from ripplekit.session import sql_settings
from ripplekit.sources.workspace import Workspace
from ripplekit.streaming.regression import stream_linreg_daily_refit
from tests.brute_force import models
from tests.odd_rows import JULY
from tests.support import (
    Tables,
    with_job_result,
    assert_same_rows,
    collect_dicts,
    stopped_at,
    spy_on,
)


def usable(tables):
    return models.usable(tables["regression_examples"], 8)


def load_valid_examples(spark, tables):
    return ExampleSpec(8).usable(
        Workspace(spark, tables.path).table("regression_examples")
    )


@pytest.mark.parametrize(
    ("scale_short_batch", "second_epoch"),
    [
        (False, (0.66997109, -0.29841163, 0.44282121, 10.12961467)),
        (True, (0.71185762, -0.25698451, 0.52903565, 9.84017029)),
    ],
)
def test_sgd_matches_hand_computed_values(
    spark, tmp_path, scale_short_batch, second_epoch
):
    points = [(1.0, 2.0), (0.0, 1.0), (-1.0, 0.5), (2.0, -1.0), (0.5, 0.5)]
    rows = [
        (i, None, [a, b], 2 * a - 3.4 * b + 4.2, None)
        for i, (a, b) in enumerate(points)
    ]
    tables = Tables.write(tmp_path, regression_examples=rows)
    options = {"batch_size": 2, "width": 2, "scale_short_batch": scale_short_batch}
    report = regression.linreg_sgd_ordered(spark, tables.path, **options)
    assert_same_rows(report.filter("epoch = 2"), [(2, 6, *second_epoch)], absolute=1e-8)


@with_job_result(regression.linreg_sgd_ordered)
def test_ordered_training(case):
    rows = usable(case.tables)
    parameters = np.zeros(9)
    expected = []
    for epoch in (1, 2, 3):
        parameters = models.epoch(parameters, rows)
        expected.append(
            (
                epoch,
                epoch * math.ceil(len(rows) / 10),
                *parameters,
                models.mean_loss(parameters, rows),
            )
        )
    assert_same_rows(case.rows, expected)


def test_epoch_is_independent_of_chunk_boundaries_and_staged_merges(
    spark, odd, as_if_large
):
    rows = usable(odd)
    schedules = [
        sgd.Schedule(0.01, size, scale)
        for size in (1, 7, 50, 1000)
        for scale in (False, True)
    ]
    indexed_df = add_ordered_index(
        load_valid_examples(spark, odd), "example_id", len(rows)
    )
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        epochs = sgd.plan_epochs(indexed_df, len(rows), 8, schedules, rows_per_merge=1)
    for schedule, epoch in zip(schedules, epochs):
        expected = models.epoch(np.ones(9), rows, **vars(schedule))
        assert epoch.apply(LinearModel([1.0] * 8, 1.0)).vector[:-1] == pytest.approx(
            expected, rel=1e-10
        )


@with_job_result(regression.linreg_parameter_sweep)
def test_parameter_sweep(case):
    rows, losses = usable(case.tables), {}
    for rate in (0.003, 0.03, 0.1):
        for size in (10, 100, 1000):
            parameters = np.zeros(9)
            for _ in range(3):
                parameters = models.epoch(parameters, rows, rate, size)
            losses[rate, size] = models.mean_loss(parameters, rows)
    best = min(losses, key=lambda trial: round(losses[trial], 9))
    expected = [
        (*trial, 3 * math.ceil(len(rows) / trial[1]), loss, trial == best)
        for trial, loss in losses.items()
    ]
    assert_same_rows(case.rows, expected)


def test_diverged_model_has_null_loss_and_is_not_selected(spark, odd):
    report = regression.linreg_parameter_sweep(
        spark, odd.path, learning_rates=(1e6, 0.01), batch_sizes=(1,)
    )
    assert [(row.mean_loss is None, row.is_best) for row in report.collect()] == [
        (False, True),
        (True, False),
    ]


def test_shuffled_training_approaches_least_squares_loss(spark, sample):
    rows = usable(sample)
    last_epoch = (
        regression.linreg_training_run(spark, sample.path).filter("epoch = 3").first()
    )
    assert last_epoch.n_examples == len(rows)
    assert last_epoch.mean_loss == pytest.approx(
        models.mean_loss(last_epoch[2:-1], rows), rel=1e-9
    )
    assert (
        last_epoch.mean_loss
        <= (1.15 if len(rows) >= 2000 else 6) * models.fit_least_squares(rows)[-1]
    )


def test_interrupted_training_resumes_with_seeded_shuffle_order(spark, odd, output):
    options = {"seed": 5, "batch_size": 7, "learning_rate": 0.02}
    with stopped_at(sgd, "plan_epochs", call=3):
        regression.linreg_training_run(spark, odd.path, output, **options)
    with spy_on(sgd, "plan_epochs") as plan_epochs_spy:
        report = regression.linreg_training_run(spark, odd.path, output, **options)
    assert plan_epochs_spy.call_count == 1

    n_examples = len(usable(odd))
    parameters = sgd.init_random_model(8, 5).vector[:-1]
    expected = []
    for epoch in (1, 2, 3):
        shuffled_rows = collect_dicts(
            shuffle(load_valid_examples(spark, odd), n_examples, 5, epoch).orderBy(
                "place"
            )
        )
        parameters = models.epoch(parameters, shuffled_rows, 0.02, 7)
        expected.append(
            (
                epoch,
                n_examples,
                *parameters,
                models.mean_loss(parameters, shuffled_rows),
            )
        )
    assert_same_rows(report, expected)

    predictions_df = regression.linreg_predict(spark, odd.path, model_dir=output)
    assert predictions_df.groupBy().avg("loss").first()[0] == pytest.approx(
        expected[-1][-1]
    )
    rejected_df = Workspace(spark, odd.path, output).table(
        "rejected_regression_examples"
    )
    assert Counter(row.reason for row in rejected_df.collect()) == {
        "missing_features": 1,
        "wrong_width": 3,
        "feature_not_finite": 4,
        "missing_target": 1,
        "invalid_target": 2,
    }


def test_training_on_synthetic_data_recovers_true_weights(spark, tmp_path):
    tables = Tables.write(
        tmp_path,
        regression_examples=[(3 * i, None, None, None, None) for i in range(1000)],
    )
    last_epoch = (
        regression.linreg_synthetic_run(spark, tables.path).filter("epoch = 3").first()
    )
    assert (last_epoch.w0, last_epoch.w1, last_epoch.bias) == pytest.approx(
        (2, -3.4, 4.2), abs=0.01
    )
    assert 0.00003 < last_epoch.mean_loss < 0.0001


def test_synthetic_examples_are_independent_normal_draws(spark, sample):
    options = {"weights": (1.0, 0.5, -2.0), "bias": -7.0, "noise": 0.1}
    values = np.array(
        regression.regression_synthetic_data(spark, sample.path, **options)
        .drop("example_id")
        .collect()
    )
    draws = np.column_stack(
        [values[:, :3], (values[:, 3] - values[:, :3] @ options["weights"] + 7) / 0.1]
    )
    tolerance = 5 / math.sqrt(len(draws))
    assert len(draws) == len(sample["regression_examples"])
    assert draws.mean(axis=0) == pytest.approx(0, abs=tolerance)
    assert draws.std(axis=0) == pytest.approx(1, abs=tolerance)
    assert (np.abs(draws) < 1).mean(axis=0) == pytest.approx(0.6827, abs=tolerance / 2)
    assert np.corrcoef(draws.T) == pytest.approx(np.eye(4), abs=tolerance)


@pytest.mark.parametrize(
    "job", [regression.regression_synthetic_data, regression.minibatch_assignment]
)
def test_random_output_depends_on_seed_not_row_order_or_task_size(
    spark, odd, tmp_path, request, job
):
    seed_1_rows, seed_2_rows = (
        sorted(job(spark, odd.path, seed=seed).collect()) for seed in (1, 2)
    )
    request.getfixturevalue("as_if_large")
    reversed_tables = Tables.write(
        tmp_path, regression_examples=odd["regression_examples"][::-1]
    )
    assert (
        sorted(job(spark, reversed_tables.path, seed=1).collect())
        == seed_1_rows
        != seed_2_rows
    )


@with_job_result(regression.minibatch_assignment)
def test_minibatch_assignment(case):
    ids = sorted(row["example_id"] for row in case.tables["regression_examples"])
    rows = sorted(case.rows)
    assert [row[:2] for row in rows] == [
        (epoch, example_id) for epoch in (1, 2, 3) for example_id in ids
    ]
    sizes = Counter((row.epoch, row.batch_id) for row in rows)
    assert all(
        row.batch_id == row.place // 10
        and row.batch_size == sizes[row.epoch, row.batch_id]
        for row in rows
    )
    positions = np.reshape([row.place for row in rows], (3, -1))
    assert (np.sort(positions) == np.arange(len(ids))).all()
    assert np.corrcoef([range(len(ids)), *positions]) == pytest.approx(
        np.eye(4), abs=5 / math.sqrt(len(ids))
    )


def test_predict_supports_any_feature_count(spark, tmp_path):
    rows = [
        (1, None, [float(i) for i in range(100)], 0.0, None),
        (2, None, [1.0] * 8, 0.0, None),
    ]
    tables = Tables.write(tmp_path, regression_examples=rows)
    report = regression.linreg_predict(spark, tables.path, weights=[2] * 100, bias=1)
    assert_same_rows(report, [(1, 9901.0, 9901.0**2 / 2), (2, None, None)])


@with_job_result(regression.linreg_least_squares)
def test_least_squares(case):
    rows = usable(case.tables)
    fitted = models.fit_least_squares(rows)
    r_squared = 1 - 2 * fitted[-1] / models.to_arrays(rows)[1].var()
    assert_same_rows(case.rows, [(*fitted, r_squared)])


def test_rank_deficient_fit_returns_minimum_norm_solution(spark, tmp_path):
    rows = [
        (i, None, [float(i), 2.0 * i, 0.0, 1.0, 100.0, i * i / 7, 0.5, -3.0], 0.1, None)
        for i in range(4)
    ]
    tables = Tables.write(tmp_path, regression_examples=rows)
    expected = [(*models.fit_least_squares(usable(tables), min_examples=1), None)]
    assert_same_rows(
        regression.linreg_least_squares(spark, tables.path), expected, absolute=1e-13
    )


@with_job_result(regression.linreg_cross_validation)
def test_cross_validation(case):
    expected = []
    for fold in range(5):
        test = [row for row in usable(case.tables) if row["example_id"] % 5 == fold]
        train = [row for row in usable(case.tables) if row["example_id"] % 5 != fold]
        parameters = models.least_squares(train)
        mean_baseline = [0] * 8 + [models.to_arrays(train)[1].mean()]
        losses = models.mean_loss(parameters, train), models.mean_loss(parameters, test)
        expected.append(
            (
                fold,
                len(train),
                len(test),
                *losses,
                models.mean_loss(mean_baseline, test),
            )
        )
    assert_same_rows(case.rows, expected)


@with_job_result(regression.linreg_per_cohort)
def test_models_per_cohort(case):
    cohorts = defaultdict(list)
    for row in usable(case.tables):
        cohorts[row["cohort_id"]].append(row)
    expected = [
        (cohort, *models.fit_least_squares(rows))
        for cohort, rows in cohorts.items()
        if cohort is not None
    ]
    assert_same_rows(case.rows, expected, absolute=1e-11)


def test_groups_are_merged_across_arrow_batches_and_tasks(spark, odd, monkeypatch):
    expected = regression.linreg_per_cohort(spark, odd.path).collect()
    monkeypatch.setattr(factors, "_GROUPS_PER_TASK", 1)
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        assert_same_rows(
            regression.linreg_per_cohort(spark, odd.path), expected, absolute=1e-11
        )


@pytest.mark.parametrize("trouble", ["offset", "outlier"])
def test_least_squares_matches_qr_solution_on_ill_conditioned_data(
    spark, tmp_path, trouble
):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1000, 8))
    if trouble == "offset":
        x[:, 0] += 1e6
    else:
        x[500] *= 1e9
    y = x @ regression.WEIGHTS + regression.BIAS + 0.1 * rng.normal(size=1000)
    tables = Tables.write(
        tmp_path,
        regression_examples=[(i, 7, list(x[i]), y[i], JULY) for i in range(1000)],
    )

    def fit_qr(rows):
        inputs, targets = models.to_arrays(rows)
        q, r = np.linalg.qr(inputs)
        parameters = np.linalg.solve(r, q.T @ targets)
        return len(rows), *parameters.tolist(), models.mean_loss(parameters, rows)

    expected = fit_qr(usable(tables))
    assert expected[1] == pytest.approx(1.5, abs=0.02) and expected[
        -1
    ] == pytest.approx(0.005, abs=0.001)
    assert_same_rows(
        regression.linreg_least_squares(spark, tables.path).drop("r_squared"),
        [expected],
        1e-5,
    )
    assert_same_rows(
        regression.linreg_per_cohort(spark, tables.path), [(7, *expected)], 1e-5
    )
    assert_same_rows(
        stream_linreg_daily_refit(spark, tables.path), [(JULY.date(), *expected)], 1e-5
    )
    losses = [
        (
            fold,
            fit_qr([row for row in usable(tables) if row["example_id"] % 5 != fold])[
                -1
            ],
        )
        for fold in range(5)
    ]
    assert_same_rows(
        regression.linreg_cross_validation(spark, tables.path).select(
            "fold", "train_loss"
        ),
        losses,
        1e-5,
    )
