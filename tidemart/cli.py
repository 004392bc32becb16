"""Command-line interface for listing jobs, running them and inspecting their output."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tidemart.plans.registry import JOBS, STREAM_STARTERS
from tidemart.session import build_session
from tidemart.sinks.table import read_table, save_table
from tidemart.streaming.job import Job
from tidemart.views import register_views


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemart", description="A streaming warehouse for an online shop."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")

    run_parser = subparsers.add_parser(
        "run", help="run a job over what has arrived, and stop"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="for models: the first day that is held out",
    )
    run_parser.add_argument(
        "--load-dt",
        type=date.fromisoformat,
        help="for daily loads: the arrival day to load",
    )
    run_parser.set_defaults(action=_run_batch_job)

    stream_parser = subparsers.add_parser(
        "stream", help="run streaming jobs batch by batch"
    )
    stream_parser.add_argument(
        "jobs", nargs="+", choices=STREAM_STARTERS, metavar="JOB"
    )
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    batch_limits = stream_parser.add_mutually_exclusive_group()
    batch_limits.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    batch_limits.add_argument(
        "--bytes-per-batch",
        type=int,
        help="or in batches of files with at most this many bytes",
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        help="into how many parts Spark's state store is split",
    )
    stream_parser.add_argument(
        "--wall-clock-dates",
        action="store_true",
        help="file windows under the day of writing",
    )
    stream_parser.set_defaults(action=_run_streaming_jobs)

    for subparser in (run_parser, stream_parser):
        subparser.add_argument(
            "--input", required=True, help="the folder of topics and stored tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for tables and topics"
        )
        subparser.add_argument(
            "--restart",
            help="the folder for offsets and state (default: OUTPUT/restart)",
        )

    sql_parser = subparsers.add_parser(
        "sql", help="print the answer to a SQL query on the parsed inputs"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--input", required=True, help="the folder of topics and stored tables"
    )
    sql_parser.set_defaults(action=_run_sql)

    show_parser = subparsers.add_parser("show", help="print the first rows of a table")
    show_parser.add_argument("table", help="the table's folder")
    show_parser.set_defaults(action=_show_table)
    return parser


def _run_batch_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    cli_options = {
        "restart_dir": args.restart,
        "cutoff": args.cutoff,
        "load_dt": args.load_dt,
    }
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := options.keys() - job_params:
        raise SystemExit(f"{args.job} takes no {' or '.join(sorted(unsupported))}.")
    if "output_dir" in job_params:
        job(spark, args.input, args.output, **options)
    else:
        save_table(job(spark, args.input, **options), args.output, args.job)


def _run_streaming_jobs(spark: SparkSession, args: argparse.Namespace) -> None:
    restart_dir = args.restart or f"{args.output}/restart"
    options = (
        args.files_per_batch,
        args.state_partitions,
        args.wall_clock_dates,
        args.bytes_per_batch,
    )
    job = Job(spark, args.input, args.output, restart_dir, args.every, *options)
    job.run([STREAM_STARTERS[name] for name in args.jobs])


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    register_views(spark, args.input)
    spark.sql(args.statement).show(truncate=40)


def _show_table(spark: SparkSession, args: argparse.Namespace) -> None:
    read_table(spark, args.table).show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig()
    logging.getLogger("tidemart").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
