"""Command-line interface: ``python -m peerworth <job> <data_dir> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from peerworth.jobs import JOBS
from peerworth.plans.reports.stored import REPORTS
from peerworth.scratch import scratch_scope
from peerworth.session import build_session
from peerworth.sources.json_files import to_json_records
from peerworth.streaming.runner import TriggerConfig

# Optional job parameters. Each subcommand exposes only the flags that appear in its job's signature.
_CLI_OPTIONS = {
    "output_dir": {
        "help": "folder for the tables that the job stores; without it they are discarded"
    },
    "ticker": {"help": "report on this company only"},
    "report": {"choices": REPORTS, "help": "the report to serve"},
    "sector": {"help": "keep this exact sector only"},
    "text": {"help": "keep the companies whose ticker or name contains this text"},
    "years": {"type": int, "nargs": "+", "help": "rebuild these fiscal years"},
    "seed": {"type": int, "help": "seed of the random draws"},
    "delivery_id": {"type": int, "help": "number of the delivery; greater is newer"},
    "query": {"required": True, "help": "Spark SQL over the folder's tables"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="peerworth", description="Company fundamentals and peer valuation."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder with the job's input")
        parameters = inspect.signature(job).parameters
        for option, settings in _CLI_OPTIONS.items():
            if option in parameters:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **settings,
                )
        if "pace" in parameters:
            subparser.add_argument(
                "--files-per-batch", type=int, help="most new files to take per batch"
            )
            subparser.add_argument(
                "--interval", help="keep running, with a batch every e.g. '5 minutes'"
            )
        subparser.add_argument(
            "--result", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "json"),
            default="parquet",
            help="of --result",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --result"
        )
    return parser


def _build_job_kwargs(
    job: Callable[..., DataFrame], args: argparse.Namespace
) -> dict[str, object]:
    kwargs = {name: value for name, value in vars(args).items() if name in _CLI_OPTIONS}
    if "pace" in inspect.signature(job).parameters:
        kwargs["pace"] = TriggerConfig(args.files_per_batch, args.interval)
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print or write its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("peerworth").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    job = JOBS[args.job]
    with scratch_scope():
        result_df = job(spark, args.data_dir, **_build_job_kwargs(job, args))
        if args.result is None:
            result_df.show(args.show, truncate=40)
        elif args.format == "json":
            to_json_records(result_df).write.text(args.result)
        else:
            result_df.write.parquet(args.result)
