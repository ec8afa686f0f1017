"""Workforce and store analytics on Spark. Directories can be any URI that Spark can access."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake.dataset import Dataset
from rosterlake.errors import RosterlakeError
from rosterlake.plans import refresh
from rosterlake.plans.catalog import ANALYTICS_TABLES
from rosterlake.plans.erasure import erase_people
from rosterlake.registry import discover_batch_queries
from rosterlake.session import build_session
from rosterlake.sources.layer import Layer
from rosterlake.sources.layouts import EXPORTS
from rosterlake.sources.workspace import checkpoint
from rosterlake.streaming.jobs import STREAM_JOBS

_REFRESH_JOBS = {
    "refresh": (refresh.full_refresh, ("raw_dir", "staging_dir", "analytics_dir")),
    "refresh-staging": (refresh.refresh_staging, ("raw_dir", "staging_dir")),
    "refresh-analytics": (refresh.refresh_analytics, ("staging_dir", "analytics_dir")),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if needed."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rosterlake").setLevel(logging.INFO)
    try:
        arguments.handler(spark or build_session(dict(arguments.conf)), arguments)
    except RosterlakeError as error:
        parser.exit(1, f"rosterlake: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterlake", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the queries and the streams.")

    for name, (job, dir_args) in _REFRESH_JOBS.items():
        subparser = subparsers.add_parser(name, help=_get_docstring_summary(job))
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg)
        if "raw_dir" in dir_args:
            subparser.add_argument(
                "--as-of", type=date.fromisoformat, help="default: today"
            )
            subparser.add_argument(
                "--single-line",
                nargs="+",
                choices=EXPORTS,
                metavar="TABLE",
                help="exports without line breaks in their values, so that files can be split",
            )
        subparser.add_argument(
            "--resume", action="store_true", help="keep tables that are current"
        )
        subparser.set_defaults(handler=_run_refresh)

    erase_parser = subparsers.add_parser(
        "erase", help=_get_docstring_summary(erase_people)
    )
    erase_parser.add_argument("data_dir", help="holds the change log")
    erase_parser.add_argument("staging_dir")
    erase_parser.add_argument("analytics_dir")
    erase_parser.set_defaults(handler=_run_erase)

    query_parser = subparsers.add_parser(
        "query", help="Run one query over a folder of raw tables."
    )
    query_parser.add_argument("name", choices=discover_batch_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output-dir", help="where the job keeps its tables, findings and models"
    )
    query_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the day of the export"
    )
    query_parser.add_argument("--seed", type=int)
    query_parser.set_defaults(handler=_run_query)

    stream_parser = subparsers.add_parser(
        "stream", help="Keep a table current as Parquet files land."
    )
    stream_parser.add_argument("name", choices=STREAM_JOBS, metavar="name")
    stream_parser.add_argument(
        "data_dir", help="the fixed tables that the stream looks up"
    )
    stream_parser.add_argument("landing_dir", help="holds one folder per feed")
    stream_parser.add_argument("table_dir")
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; default: stop when caught up"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.set_defaults(handler=_run_stream)

    for subparser in (query_parser, stream_parser):
        subparser.add_argument(
            "--publish", metavar="DIR", help="write the result as Parquet and CSV"
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return name, value


def _list_jobs() -> None:
    for name, query in discover_batch_queries().items():
        print(f"query  {name:<34} {_get_docstring_summary(query)}")
    for name, job in STREAM_JOBS.items():
        print(f"stream {name:<34} Follows {' and '.join(job.feeds)}.")


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job, dir_args = _REFRESH_JOBS[arguments.command]
    for result in job(
        spark,
        **_get_provided_options(arguments, *dir_args, "as_of", "resume", "single_line"),
    ):
        status = "rebuilt" if result.rebuilt else "kept"
        print(
            f"{result.layer:<10} {result.table_name:<30} {result.row_count:>15,} rows  {status}"
        )


def _run_erase(spark: SparkSession, arguments: argparse.Namespace) -> None:
    changes_df = Dataset(spark, arguments.data_dir).changes
    erase_people(spark, changes_df, arguments.staging_dir, arguments.analytics_dir)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = discover_batch_queries()[arguments.name]
    options = _get_provided_options(arguments, "output_dir", "as_of", "seed")
    if unsupported := sorted(
        options.keys() - inspect.signature(query).parameters.keys()
    ):
        raise RosterlakeError(
            f"{arguments.name} takes no --{unsupported[0].replace('_', '-')}"
        )
    _output_result(query(spark, arguments.data_dir, **options), arguments)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = STREAM_JOBS[arguments.name]
    table = job.open(Dataset(spark, arguments.data_dir), arguments.table_dir)
    trigger_options = _get_provided_options(arguments, "every", "files_per_batch")
    job.follow(table, arguments.landing_dir, **trigger_options).awaitTermination()
    _output_result(table.read(), arguments)


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.publish:
        sort_orders = {
            name.removeprefix("v_"): table.order
            for name, table in ANALYTICS_TABLES.items()
        }
        layer = Layer(result_df.sparkSession, arguments.publish)
        # Checkpoint first: the result may read from the files that publishing overwrites.
        layer.publish(
            arguments.name, checkpoint(result_df), sort_orders.get(arguments.name, ())
        )
    else:
        result_df.show(truncate=False)


def _get_provided_options(
    arguments: argparse.Namespace, *names: str
) -> dict[str, object]:
    values = {name: getattr(arguments, name, None) for name in names}
    return {name: value for name, value in values.items() if value is not None}


def _get_docstring_summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
