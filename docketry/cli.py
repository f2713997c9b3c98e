"""Run a job on a folder of landed tables, or keep a stream running."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import SparkSession

from docketry.jobs import JOBS, STREAMS
from docketry.session import build_session
from docketry.sources.landing import Landing
from docketry.workspace import scratch_space

# Maps a job parameter's type annotation to argparse options. Parameters of other types are not exposed in the CLI.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a ``watch`` subcommand and one subcommand per job, exposing its parameters as options."""
    parser = argparse.ArgumentParser(prog="docketry", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument("data_dir", help="the folder to read")
        job_parser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        job_parser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print the first rows of the result",
        )
        for param in _get_cli_parameters(job):
            # Without save_folder, a job writes to scratch space, which is unusable after the command exits.
            required = param.default is param.empty or param.name == "save_folder"
            job_parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=required,
                default=param.default,
                help=None if required else "default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[param.annotation],
            )

    watch_parser = subparsers.add_parser(
        "watch", help="Keep a stream's table current as files arrive in its inbox."
    )
    watch_parser.add_argument("stream", choices=STREAMS)
    watch_parser.add_argument("data_dir", help="the folder that holds listing_runs")
    watch_parser.add_argument(
        "--save-folder",
        required=True,
        help="the folder of the stream's table and checkpoint",
    )
    watch_parser.add_argument(
        "--inbox", help="the folder to watch; default: inbox in the save folder"
    )
    watch_parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="without it, stop once the inbox is used up",
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute a parsed command. Rows may contain personal data, so they are printed only with ``--show``."""
    if args.command == "watch":
        stream = STREAMS[args.stream](
            Landing(spark, args.data_dir), args.save_folder, args.inbox
        )
        stream.watch(args.every)
        return
    job = JOBS[args.command]
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_cli_parameters(job)
    }
    with scratch_space(spark):
        result = job(spark, args.data_dir, **job_kwargs)
        if args.output:
            result.write.parquet(args.output)
            result = spark.read.parquet(args.output)
        if args.show:
            result.show(args.show, truncate=False)
        else:
            print(f"{args.command}: {result.count()} rows")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``docketry`` CLI."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("docketry").setLevel(logging.INFO)
    with build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    ) as spark:
        run(spark, args)


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    params = list(inspect.signature(job).parameters.values())[2:]
    return [param for param in params if param.annotation in _ARGPARSE_KWARGS_BY_TYPE]
