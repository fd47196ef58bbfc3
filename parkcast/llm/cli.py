"""Run a text job by name: `python -m parkcast.llm near_duplicates --data corpus --out groups`."""

import argparse
from collections.abc import Sequence

from parkcast.llm import jobs
from parkcast.session import build_session

JOBS = (
    jobs.benchmark_overlap,
    jobs.language_model_scores,
    jobs.license_scan,
    jobs.near_duplicates,
    jobs.page_texts,
    jobs.personal_data_spans,
    jobs.quality_scores,
    jobs.token_round_trip,
    jobs.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet. Fail if the output directory already exists."""
    parser = argparse.ArgumentParser(prog="parkcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        job_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--out", required=True, help="new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.out)
