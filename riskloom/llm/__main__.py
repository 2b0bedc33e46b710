"""Command-line entry point for the corpus jobs: ``python -m riskloom.llm JOB DATA_DIR``."""

from __future__ import annotations

from collections.abc import Sequence

from riskloom import cli
from riskloom.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, cli.discover_jobs(jobs))


if __name__ == "__main__":
    main()
