"""Command line: run one job over a data folder and store its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barflow.plans import runs
from barflow.plans.catalogue import Job, discover_jobs
from barflow.session import build_session
from barflow.sources.payloads import DECODERS, DEFAULT_SOURCE
from barflow.sources.store import Store, publish


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each of the two end-to-end runs and for every job."""
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    io_parser.add_argument(
        "--output", required=True, help="folder for the result tables"
    )

    parser = argparse.ArgumentParser(prog="barflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, summary: str, job: Job, **defaults: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[io_parser],
            help=summary.replace("%", "%%"),
            description=summary,
        )
        subparser.set_defaults(job=job, **defaults)
        return subparser

    backtest = add_command(
        "backtest", "Do a whole backtest run.", runs.run, mode="backtest"
    )
    backtest.add_argument(
        "source",
        nargs="?",
        type=str.lower,
        choices=list(DECODERS),
        default=DEFAULT_SOURCE,
    )
    sentiment = add_command(
        "sentiment", "Do a whole sentiment run.", runs.run, mode="sentiment"
    )
    sentiment.add_argument(
        "source", nargs="?", help="ignored; this run always reads quotes"
    )
    for run_parser in (backtest, sentiment):
        run_parser.add_argument("--symbols", nargs="+", help="default: every symbol")
        run_parser.add_argument(
            "--bar-limit", type=int, help="latest bars to use; default: all"
        )
    _add_options(backtest, runs.run)

    for name, job in discover_jobs().items():
        _add_options(add_command(name, job.__doc__.splitlines()[0], job), job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter that has a default other than ``None``."""
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        if default is parameter.empty or default is None:
            continue
        is_list = isinstance(default, tuple)
        kwargs = (
            {"nargs": "+", "type": type(default[0])}
            if is_list
            else {"type": type(default)}
        )
        option = f"--{name.replace('_', '-')}"
        parser.add_argument(
            option, default=default, help="default: %(default)s", **kwargs
        )


def parse_arguments(argv: Sequence[str]) -> argparse.Namespace:
    """Parse command-line arguments. The subcommand is case-insensitive."""
    return build_parser().parse_args([arg.lower() for arg in argv[:1]] + list(argv[1:]))


def execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it takes no ``output``, publish its result under the job name."""
    options = dict(vars(args))
    job = options.pop("job")
    data_dir = options.pop("data")
    output = options.pop("output")
    if "output" in inspect.signature(job).parameters:
        return job(spark, data_dir, output=output, **options)
    return publish(job(spark, data_dir, **options), job.__name__, output)


def main(argv: Sequence[str]) -> None:
    """Run a command, show the first rows of its result and list the output tables."""
    args = parse_arguments(argv)
    spark = build_session()
    execute(spark, args).show(truncate=False)
    print(
        f"Tables in {args.output}: {', '.join(Store(spark, args.output).table_names)}"
    )
