"""Command-line entry point: ``python -m stratafit JOB INPUT_FOLDER OUTPUT_FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence

from stratafit.catalog import JOBS, Job
from stratafit.execution import scratch_scope
from stratafit.session import build_session
from stratafit.sources.tables import write_table
from stratafit.streaming.files import TriggerConfig


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stratafit", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_params = inspect.signature(job).parameters
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "output_dir", help="the folder for `result` and any other tables"
        )
        subparser.add_argument(
            "--master", help="a Spark master, if not under spark-submit"
        )
        if "with_sweeps" in job_params:
            subparser.add_argument(
                "--with-sweeps", action="store_true", help="also run all sweeps"
            )
        if "pace" in job_params:
            subparser.add_argument(
                "--every",
                dest="pace",
                type=lambda interval: TriggerConfig(interval=interval),
                default=TriggerConfig(),
                help="keep watching for files at this interval, such as '1 minute'",
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    args = build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in job_params
    }
    with scratch_scope():
        result_df = job(build_session(args.master), **job_kwargs)
        write_table(result_df, f"{args.output_dir}/result").show()


if __name__ == "__main__":
    main()
