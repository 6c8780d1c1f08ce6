"""Run a job from the command line: ``python -m claimspark run JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from claimspark import plans, streaming
from claimspark.session import build_session
from claimspark.sources.outputs import publish

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return public functions defined in ``module`` that take ``(spark, data_dir, ...)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def find_jobs() -> dict[str, Job]:
    """Discover all batch and streaming claims jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def run_job(
    job: Job, data_dir: str, output_dir: str | None, master: str | None
) -> DataFrame:
    """Run a job and return its result.

    If ``output_dir`` is set and the job does not accept it, publish the output as ``result``.
    """
    spark = build_session(master)
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir=output_dir)
    if output_dir is None:
        return job(spark, data_dir)
    with publish(spark, output_dir) as output:
        return output.write("result", job(spark, data_dir))


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """List the jobs, or run one and show the first rows of its result."""
    jobs = jobs or find_jobs()
    parser = argparse.ArgumentParser(
        prog="claimspark", description="Claims analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", help="a name from the list")
    run_parser.add_argument("data_dir", help="the folder of source tables")
    run_parser.add_argument(
        "--output-dir", help="where to keep the results; without it nothing is kept"
    )
    run_parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="how many rows to print (default 20)"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    elif args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'claimspark list'")
    else:
        result_df = run_job(jobs[args.job], args.data_dir, args.output_dir, args.master)
        result_df.show(args.show, truncate=40)
