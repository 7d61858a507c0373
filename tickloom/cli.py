"""Launch a streaming program, or run a ready-made query on stored tables."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.decode import DecodingMode
from tickloom.operators.launches import ARGUMENTS, Launch
from tickloom.operators.programs import PROGRAMS
from tickloom.plans.catalog import QUERIES
from tickloom.session import session_builder
from tickloom.sources import broker
from tickloom.sources.streams import ReplaySource, StreamSource
from tickloom.sources.tables import MESSAGES
from tickloom.streaming.jobs import run_job

# Maps the type annotation of an optional query parameter to its add_argument() kwargs.
_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "str": {"type": str},
    "date": {"type": date.fromisoformat},
    "Sequence[str]": {"type": lambda text: text.split(",")},
}


def _add_launch_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--replay",
        metavar="DATA_DIR",
        help="read the message log stored there, not the brokers",
    )
    parser.add_argument(
        "--show",
        action="store_true",
        help="print the first ticks and results of every batch",
    )
    parser.add_argument(
        "--event-time",
        type=int,
        metavar="WAIT",
        help="go by the ticks' own times, waiting so many minutes for each",
    )
    parser.add_argument(
        "--decoding",
        choices=list(DecodingMode),
        default=DecodingMode.STANDARD,
        help="lenient also accepts numbers in quotes; strict stops at the first invalid message",
    )
    parser.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="for the Kafka source",
    )
    parser.add_argument(
        "arguments", nargs=argparse.REMAINDER, help=" ".join(ARGUMENTS).upper()
    )
    parser.set_defaults(command=_run_launch)


def _get_optional_parameters(
    query: Callable[..., DataFrame],
) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(query).parameters.values()
        if p.default is not inspect.Parameter.empty
    ]


def _add_query_arguments(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds the tables"
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    for parameter in _get_optional_parameters(query):
        argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE[
            parameter.annotation.removesuffix(" | None")
        ]
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag,
            default=parameter.default,
            help="default: %(default)s",
            **argparse_kwargs,
        )
    parser.set_defaults(command=_run_query, query=query)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    _add_launch_arguments(
        subparsers.add_parser(
            "launch", help="run sma, profit or volume against a broker until stopped"
        )
    )
    run_parser = subparsers.add_parser(
        "run", help="run a query on a folder of tables and print its first rows"
    )
    query_subparsers = run_parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        _add_query_arguments(
            query_subparsers.add_parser(name, description=inspect.getdoc(query)), query
        )
    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )
    return parser


def _report_error(reason: object) -> int:
    print(f"tickloom: {reason}", file=sys.stderr)
    return 2


def _source(
    spark: SparkSession, launch: Launch, options: argparse.Namespace
) -> StreamSource:
    if options.replay:
        return ReplaySource(spark, MESSAGES, options.replay, launch.folder)
    messages_df = broker.subscribe(
        spark, launch.brokers, launch.topics, dict(options.option)
    )
    return broker.create_live_source(messages_df, wall_clock=options.event_time is None)


def _run_launch(options: argparse.Namespace) -> int:
    spark = session_builder().getOrCreate()
    job_kwargs = {
        "wait_minutes": options.event_time,
        "decoding": options.decoding,
        "show": options.show,
    }
    try:
        launch = Launch.parse(spark, options.arguments)
        source = _source(spark, launch, options)
        run_job(
            source,
            PROGRAMS[launch.program],
            launch.windows,
            launch.folder,
            launch.topics,
            **job_kwargs,
        )
    except ValueError as error:
        return _report_error(error)
    return 0


def _run_query(options: argparse.Namespace) -> int:
    query_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_optional_parameters(options.query)
    }
    result_df = options.query(
        session_builder().getOrCreate(), options.data_dir, **query_kwargs
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()
    return 0


def _list_queries(options: argparse.Namespace) -> int:
    for name, query in QUERIES.items():
        print(f"{name:27}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return its exit code."""
    options, unknown = _build_parser().parse_known_args(argv)
    return (
        _report_error(f"this command does not take {' '.join(unknown)}")
        if unknown
        else options.command(options)
    )
