"""Test that every job handles empty input tables."""

from ripplekit.catalog import discover_jobs, get_job_options
from tests.support import JobCase, with_cases

# These jobs return a fixed number of rows; all others return an empty result.
EXPECTED_ROW_COUNTS = {
    "linreg_cross_validation": 5,
    "linreg_least_squares": 1,
    "linreg_parameter_sweep": 9,
    "linreg_sgd_ordered": 3,
    "linreg_synthetic_run": 3,
    "linreg_training_run": 3,
    "network_backprop_step": 24,
    "network_wide_training": 260,
    "risk_backtest": 6,
    "risk_round_metrics": 1,
    "risk_threshold_sweep": 3,
}

EXPECTED_FIRST_ROWS = {
    "linreg_cross_validation": (0, 0, 0, None, None, None),
    "linreg_least_squares": (0, *[None] * 11),
    "linreg_parameter_sweep": (0.003, 10, 0, None, True),
    "linreg_sgd_ordered": (1, 0, *[0.0] * 9, None),
    "network_backprop_step": (1, 0, 0, 0.1, 0.0, 0.1),
    "network_wide_training": (1, 0, 0, 1 / 12, 0.0),
    "risk_backtest": (0.0, 0, 0, 0, None, None),
    "risk_round_metrics": (1, 0, 0, 0, 0, 0, 0.0, True),
    "risk_threshold_sweep": (0.05, 1, 0, 0, 0.0, 0.0),
}


def few_iterations(job):
    return {
        option.name: 2 for option in get_job_options(job) if option.name == "iterations"
    }


@with_cases(
    [JobCase(job, "empty", few_iterations(job)) for job in discover_jobs().values()]
)
def test_job_handles_empty_tables(case):
    name = case.job.__name__
    assert len(case.rows) == EXPECTED_ROW_COUNTS.get(name, 0)
    if name in EXPECTED_FIRST_ROWS:
        assert case.rows[0] == EXPECTED_FIRST_ROWS[name]
