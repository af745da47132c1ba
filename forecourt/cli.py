"""Run any job from the command line: ``python -m forecourt run model_leaderboard SOURCE``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from forecourt import plans, reporting, sources, streaming
from forecourt.session import build_session
from forecourt.storage import write_json

Jobs = dict[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return a module's public functions whose first parameters are ``(spark, source)``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def find_jobs() -> Jobs:
    """Discover the advert jobs in the ``sources``, ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (sources, plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """List the jobs, or run one and show or write its result and reports. Defaults to the advert jobs."""
    jobs = jobs or find_jobs()
    parser = argparse.ArgumentParser(
        prog="forecourt", description="List the jobs, or run one of them."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", help="the job's name")
    run_parser.add_argument(
        "source", help="a folder of input tables or files, or catalog:<database>"
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--work-dir",
        help="where a stream or search keeps its progress; give it again to resume",
    )
    options = parser.parse_args(argv)

    if options.command == "list":
        print(
            "\n".join(
                f"{name:33}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
    elif options.job not in jobs:
        run_parser.error(f"there is no job {options.job}; see 'forecourt list'")
    elif (
        options.work_dir
        and "work_dir" not in inspect.signature(jobs[options.job]).parameters
    ):
        run_parser.error(f"{options.job} keeps no progress, so it takes no --work-dir")
    else:
        _run_job(jobs[options.job], options)


def _run_job(job: Callable[..., DataFrame], options: argparse.Namespace) -> None:
    logging.basicConfig(format="%(message)s")
    reporting.logger.setLevel(logging.INFO)
    spark = build_session()
    with reporting.capture_reports() as reports:
        result = job(
            spark,
            options.source,
            **({"work_dir": options.work_dir} if options.work_dir else {}),
        )
    if options.output:
        result.write.parquet(options.output)
        write_json(spark, f"{options.output}/_reports.json", reports)
    else:
        result.show(truncate=60)
