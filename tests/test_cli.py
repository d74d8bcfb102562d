"""Tests for the command-line interface."""

import inspect

import pytest

from ripplekit import cli
from ripplekit.catalog import discover_jobs
from ripplekit.plans.learning.regression import linreg_predict
from tests.support import assert_same_rows


def test_every_job_has_documented_subcommand_with_matching_defaults():
    parser = cli.build_parser()
    for name, job in discover_jobs().items():
        options = vars(parser.parse_args([name, "in", "out"]))
        defaults = inspect.signature(job).bind(None, "in", "out")
        defaults.apply_defaults()
        assert options == {
            "job": job,
            "report": None,
            "data_dir": "in",
            "output_dir": "out",
            **defaults.kwargs,
        }
        assert name in parser.format_help()


def test_option_types_are_inferred_from_defaults():
    options = cli.build_parser().parse_args(
        ["risk_full_run", "in", "out", "--no-reset", "--pending-threshold", "0.2"]
    )
    assert (options.reset, options.pending_threshold) == (False, 0.2)
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["risk_full_run", "in", "out", "--max-rounds", "many"]
        )


def test_job_writes_report(spark, odd, tmp_path, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    report_path = str(tmp_path / "report")
    cli.main(
        [
            "linreg_predict",
            odd.path,
            output,
            "--weights",
            "[1, 2, 3, 4, 5, 6, 7]",
            "--report",
            report_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(report_path),
        linreg_predict(spark, odd.path, weights=range(1, 8)),
    )
