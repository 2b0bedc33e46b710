"""Command-line interface for running any job in ``riskloom.plans`` by name."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from riskloom.plans import (
    features,
    graph,
    ingest,
    monitoring,
    nightly,
    scoring,
    store,
    streams,
    training,
)
from riskloom.policy import Period
from riskloom.session import build_session

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(
    ingest, features, graph, store, training, scoring, monitoring, streams, nightly
)


def parse_job_arguments(job: Job, settings: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` pairs into the job's keyword arguments. Non-string parameters are parsed as TOML."""
    hints = typing.get_type_hints(job)
    param_names = list(inspect.signature(job).parameters)[2:]
    job_kwargs = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in param_names:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it takes: {', '.join(param_names) or 'none'}"
            )
        param_types = (
            hints[name],
            *(
                typing.get_args(hints[name])
                if type(None) in typing.get_args(hints[name])
                else ()
            ),
        )
        value = (
            raw_value
            if str in param_types
            else tomllib.loads(f"value = {raw_value}")["value"]
        )
        if Period in param_types:
            value = Period(*value)
        elif is_dataclass(hints[name]):
            value = hints[name](**value)
        job_kwargs[name] = value
    return job_kwargs


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:28} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="riskloom",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds the input tables"
    )
    parser.add_argument(
        "settings",
        nargs="*",
        metavar="NAME=VALUE",
        help="parameters of the job, such as output_dir",
    )
    parser.add_argument(
        "--result",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job named on the command line, then show its result or write it as Parquet."""
    parser = _build_parser(jobs)
    args = parser.parse_intermixed_args(argv)
    job = jobs[args.job]
    try:
        job_kwargs = parse_job_arguments(job, args.settings)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    result = job(build_session(), args.data_dir, **job_kwargs)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()
