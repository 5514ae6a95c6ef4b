"""Command-line interface with one subcommand per job and options generated from the job function's parameters."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import NoneType, UnionType
from typing import Annotated, Any, Literal, get_args, get_origin

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession

from rillway.functions.privacy import Secret
from rillway.jobs.commands import COMMANDS
from rillway.operators.metrics import Outcome
from rillway.session import build_session
from rillway.sources.catalog import CatalogTable
from rillway.sources.database import Database
from rillway.sources.tables import read_table, write_table
from rillway.streaming.feeds import replay, watch_folder, drop_heartbeats
from rillway.streaming.flows import Flow
from rillway.streaming.output import LiveResult, StreamOutput


def parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``5min`` or ``2h``."""
    return pd.Timedelta(text).to_pytimedelta()


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Maps each parameter type to its argparse converter and metavar.
_OPTION_TYPES: dict[Any, tuple[Callable[[str], Any], str]] = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (parse_timestamp, "ISO_TIME"),
    timedelta: (parse_duration, "DURATION"),
    DataFrame: (str, "PATH_OR_TABLE"),
    CatalogTable: (lambda text: CatalogTable(*text.split("=", 1)), "NAME[=LOCATION]"),
    Database: (Database, "JDBC_URL"),
    Secret: (lambda path: Path(path).read_text().rstrip("\n"), "FILE"),
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> None:
    """Parse the arguments and run the selected job, creating a SparkSession if ``spark`` is not given."""
    args = (parser or build_parser()).parse_args(argv)
    spark = spark or build_session(
        f"rillway {args.command}", args.master, dict(args.conf)
    )
    job = args.function
    job_kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is SparkSession:
            job_kwargs[name] = spark
        elif parameter.annotation is StreamOutput:
            job_kwargs[name] = StreamOutput(args.output, args.every)
        elif parameter.annotation is DataFrame:
            job_kwargs[name] = _load_table(spark, getattr(args, name))
        elif get_origin(parameter.annotation) is Annotated:
            job_kwargs[name] = _load_batch_or_stream(spark, parameter, args)
        elif name in args:
            job_kwargs[name] = getattr(args, name)
    _output_result(job(**job_kwargs), args)


def build_parser(
    jobs: Mapping[str, Callable] = COMMANDS,
    program: str = "rillway",
    description: str = "Event-time analytics for tables and streams.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` may include custom type-annotated functions."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", metavar="URL", help="where Spark runs, such as local[8] or yarn"
    )
    parser.add_argument(
        "--conf",
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job).replace("``", "")
        signature = inspect.signature(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(function=job)
        for parameter in signature.parameters.values():
            _add_option(subparser, parameter)
        _add_output_options(subparser, signature)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add the option for a job parameter. Parameters of unsupported types, such as callables, keep their defaults."""
    param_type, flag = parameter.annotation, f"--{parameter.name.replace('_', '-')}"
    if get_origin(param_type) in (UnionType, Annotated):
        param_type = next(
            type_arg for type_arg in get_args(param_type) if type_arg is not NoneType
        )
    if parameter.default is parameter.empty:
        option_kwargs = {"required": True}
    else:
        option_kwargs = {
            "default": parameter.default,
            "help": "default: %(default).60s",
        }
    if param_type is bool:
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **option_kwargs
        )
    elif get_origin(param_type) is Literal:
        subparser.add_argument(flag, choices=get_args(param_type), **option_kwargs)
    elif param_type == Sequence[str]:
        subparser.add_argument(flag, nargs="+", metavar="TEXT", **option_kwargs)
    elif param_type in _OPTION_TYPES:
        converter, metavar = _OPTION_TYPES[param_type]
        subparser.add_argument(flag, type=converter, metavar=metavar, **option_kwargs)


def _add_output_options(
    subparser: argparse.ArgumentParser, signature: inspect.Signature
) -> None:
    param_types = [parameter.annotation for parameter in signature.parameters.values()]
    if signature.return_annotation is Flow:
        subparser.add_argument(
            "--mode",
            choices=("batch", "stream"),
            default="stream",
            help="default: stream",
        )
    if signature.return_annotation is Flow or StreamOutput in param_types:
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="use the same one again to resume",
        )
        subparser.add_argument(
            "--every",
            type=parse_duration,
            metavar="DURATION",
            help="keep running at this interval",
        )
        subparser.add_argument(
            "--copy-to",
            dest="result_path",
            metavar="PATH",
            help="copy the last result as Parquet",
        )
    elif (
        "output" not in signature.parameters
        and CatalogTable not in param_types
        and Database not in param_types
    ):
        subparser.add_argument(
            "--output",
            dest="result_path",
            metavar="PATH",
            help="write Parquet instead of printing",
        )
    if any(
        get_origin(param_type) is Annotated and get_args(param_type)[1].order
        for param_type in param_types
    ):
        subparser.add_argument(
            "--replay",
            action="store_true",
            help="the input is a stored table, not files in order",
        )


def _load_table(spark: SparkSession, location: str) -> DataFrame:
    return (
        read_table(spark, location)
        if "/" in location or location.endswith(".parquet")
        else spark.table(location)
    )


def _load_batch_or_stream(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
) -> DataFrame:
    location = getattr(args, parameter.name)
    order = get_args(parameter.annotation)[1].order
    is_streaming = getattr(args, "mode", "stream") == "stream"
    if is_streaming and order and args.replay:
        return replay(
            _load_table(spark, location),
            order,
            folder=f"{args.output}/replay_{parameter.name}",
        )
    df = watch_folder(spark, location) if is_streaming else _load_table(spark, location)
    return df if order else drop_heartbeats(df)


def _output_result(result: Any, args: argparse.Namespace) -> None:
    if isinstance(result, Flow):
        output = StreamOutput(args.output, args.every)
        result = (
            result.store(output) if args.mode == "batch" else result.publish(output)
        )
    if isinstance(result, LiveResult):
        live_result, result = result, result.wait()
        print(json.dumps(live_result.counters()))
    if isinstance(result, Outcome):
        print(
            json.dumps(
                {
                    name: m.asDict() if isinstance(m, Row) else m
                    for name, m in result.metrics.items()
                }
            )
        )
    elif getattr(args, "result_path", None):
        write_table(result, args.result_path)
    elif "result_path" in args and "output" not in args:
        result.show(truncate=40)
