"""Command-line entry point: ``python -m stratafit.llm JOB INPUT_FOLDER OUTPUT_FOLDER``."""

from __future__ import annotations

from collections.abc import Sequence

from stratafit import __main__ as command_line
from stratafit.catalog import discover_jobs
from stratafit.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    command_line.main(argv, discover_jobs(jobs))


if __name__ == "__main__":
    main()
