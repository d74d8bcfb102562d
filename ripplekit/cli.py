"""Command-line interface. Each job is a subcommand, with its keyword arguments exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence

from ripplekit.catalog import Job, discover_jobs, get_job_options
from ripplekit.operators.lineage import scratch_space
from ripplekit.session import build_session


def build_parser(available: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ripplekit")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (available or discover_jobs()).items():
        description = inspect.getdoc(job).replace("`", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", help="folder with one NAME.parquet per input table"
        )
        command.add_argument(
            "output_dir", help="folder for table versions, models and progress"
        )
        command.add_argument(
            "--report",
            help="write the job's report to this new Parquet folder instead of showing it",
        )
        for option in get_job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            command.add_argument(
                flag,
                default=option.default,
                help="default: %(default)s",
                **_get_argparse_kwargs(option.default),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments and run one of the ``available`` jobs, which default to the job catalog."""
    options = vars(build_parser(available).parse_args(argv))
    job = options.pop("job")
    report_dir = options.pop("report")
    with scratch_space():
        report_df = job(build_session(), **options)
        if report_dir:
            report_df.write.parquet(report_dir)
        else:
            report_df.show(truncate=False)


def _get_argparse_kwargs(default: object) -> dict:
    """Infer argparse settings from a default value. Booleans become --x/--no-x flags; tuples are parsed as JSON."""
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": str if default is None else type(default)}
