"""Run a job by name: `python -m parkcast similarity_report --data tables --out results`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from parkcast.errors import InputError
from parkcast.jobs import Job, discover_jobs
from parkcast.operators.tolerance import Tolerance
from parkcast.session import build_session
from parkcast.sinks.workspace import Workspace
from parkcast.streaming.runner import TriggerConfig


def tolerance(text: str) -> Tolerance:
    """Parse three comma-separated integers, such as '5,5,22', into a `Tolerance`."""
    return Tolerance(*map(int, text.split(",")))


# Maps each optional job parameter to its CLI flag and argparse settings.
OPTIONS = {
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail instead of quarantining"},
    ),
    "tolerance": ("--tolerance", {"type": tolerance, "help": "Fahrenheit,mph,degrees"}),
    "dedupe_weather": (
        "--dedupe-weather",
        {"action": "store_true", "help": "count games once"},
    ),
    "as_of": (
        "--as-of",
        {"type": datetime.fromisoformat, "help": "time stamp of the documents"},
    ),
    "limit": ("--limit", {"type": int, "help": "length of the ranking"}),
    "namespaces": (
        "--namespaces",
        {"nargs": "+", "help": "catalog namespaces to look in"},
    ),
    "reuse_forecasts": (
        "--reuse-forecasts",
        {"action": "store_true", "help": "skip stage one"},
    ),
    "reuse_summary": (
        "--reuse-summary",
        {"action": "store_true", "help": "read no games"},
    ),
    "reuse_history": (
        "--reuse-history",
        {"action": "store_true", "help": "skip the merges"},
    ),
    "seasons_per_commit": (
        "--seasons-per-commit",
        {"type": int, "help": "size of each step"},
    ),
    "pace": (
        "--every",
        {
            "type": lambda text: TriggerConfig(interval=text),
            "help": "keep running, like '1 minute'",
        },
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, print the first rows and optionally write the full result."""
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(prog="parkcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        summary = job.__doc__.splitlines()[0]
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=job.__doc__), job
        )
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("parkcast").setLevel(logging.INFO)
    spark = build_session()
    job = jobs[args["job"]]
    job_params = inspect.signature(job).parameters
    try:
        result = job(
            spark, **{name: value for name, value in args.items() if name in job_params}
        )
    except InputError as error:
        parser.exit(1, f"parkcast: {error}\n")
    if args["out_dir"] and "out_dir" not in job_params:
        result = Workspace(spark, args["out_dir"]).table(args["job"]).replace(result)
    result.show(args["show"], truncate=40)


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    job_params = inspect.signature(job).parameters
    parser.add_argument(
        "--data",
        dest="data_dir",
        required=True,
        nargs="+",
        help="folders of inputs, best first",
    )
    parser.add_argument(
        "--out",
        dest="out_dir",
        required="out_dir" in job_params,
        help="folder for the outputs",
    )
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    for name, (flag, kwargs) in OPTIONS.items():
        if name in job_params:
            parser.add_argument(flag, dest=name, default=argparse.SUPPRESS, **kwargs)
