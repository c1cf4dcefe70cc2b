"""Command-line interface: ``shelfwright JOB --data-dir ...`` and ``shelfwright table COMMAND PATH ...``.

Options and help text are generated from each job's signature and docstring, so they stay in sync with the code.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfwright.functions.versions import parse_version
from shelfwright.plans import (
    corrections,
    delivery,
    diagnostics,
    estimates,
    exports,
    facets,
    holdings,
    indexing,
    inspection,
    intake,
    lifecycle,
    logs,
    maintenance,
    models,
    participants,
    recovery,
    releases,
    table_commands,
)
from shelfwright.session import build_session
from shelfwright.sinks.bulk_client import BulkClient, HttpTransport
from shelfwright.sources.database import Database
from shelfwright.storage.scratch import scratch_scope
from shelfwright.streaming import documents, monitors, payloads
from shelfwright.streaming.batches import Pace

JOB_MODULES = (
    intake,
    indexing,
    exports,
    delivery,
    recovery,
    maintenance,
    lifecycle,
    corrections,
    logs,
    inspection,
    diagnostics,
    releases,
    participants,
    holdings,
    facets,
    estimates,
    models,
    documents,
    payloads,
    monitors,
)

# These parameters control what a run publishes or deletes, so the CLI never assumes a value for them.
_ALWAYS_REQUIRED = ("version", "public_ids")

_HELP = {
    "data_dir": "folder that holds the tables as NAME.parquet",
    "work_dir": "folder for stored tables and exports; give it again to resume or to build on earlier runs",
    "payload_dir": "folder that change_set_export wrote",
    "index_dir": "stored index to report on, in place of the data folder's",
}


def discover_commands(*modules: Any) -> dict[str, Callable[..., Any]]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser(modules: Sequence[Any] = JOB_MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and the table commands nested under ``table``."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE", help="Spark setting"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows of the result to print"
    )
    common_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )

    parser = argparse.ArgumentParser(
        prog="shelfwright", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    _add_commands(subparsers, discover_commands(*modules), common_parser)
    table = subparsers.add_parser("table", help=_get_docstring_summary(table_commands))
    _add_commands(
        table.add_subparsers(required=True, metavar="COMMAND"),
        discover_commands(table_commands),
        common_parser,
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected command and save or print its result."""
    kwargs = {
        name: _get_argument_value(name, args)
        for name in _get_command_parameters(args.command)
    }
    with scratch_scope():
        result = args.command(spark, **kwargs)
        if not isinstance(result, DataFrame):
            print(result)
        elif args.save:
            result.write.parquet(args.save)
        elif args.show:
            result.show(args.show)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[Any] = JOB_MODULES
) -> None:
    """Run the CLI, parsing the arguments before starting a Spark session."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfwright").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    with build_session(f"shelfwright {args.command.__name__}", spark_conf) as spark:
        run(spark, args)


def _add_commands(
    subparsers: Any, commands: dict[str, Callable[..., Any]], common_parser: Any
) -> None:
    for name, command in commands.items():
        parser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=inspect.getdoc(command),
            parents=[common_parser],
        )
        parser.set_defaults(command=command)
        for parameter in _get_command_parameters(command).values():
            _add_option(parser, parameter)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, default = parameter.name, parameter.default
    if name == "pace":
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--interval",
            help='keep running and look for new files this often: "1 minute"',
        )
    elif name == "client":
        parser.add_argument(
            "--url", required=True, help="address of the search cluster"
        )
        parser.add_argument(
            "--headers-file",
            type=_json_file,
            default={},
            help="JSON object of HTTP headers",
        )
        parser.add_argument(
            "--connections",
            type=int,
            default=BulkClient.connections,
            help="tasks that send at once",
        )
    elif name == "database":
        parser.add_argument(
            "--database-file",
            type=_json_file,
            required=True,
            help="JSON object with the fields of Database",
        )
    elif name == "path":
        parser.add_argument("path", help="folder of the stored table")
    else:
        converters = {"version": _version, "selection": json.loads}
        parser.add_argument(
            "--" + name.replace("_", "-"),
            type=converters.get(
                name, type(default) if isinstance(default, int | float) else str
            ),
            nargs="+" if name == "public_ids" else None,
            required=default is parameter.empty
            or (name in _ALWAYS_REQUIRED and default is not None),
            default=default,
            help=_HELP.get(name),
        )


def _get_argument_value(name: str, args: argparse.Namespace) -> Any:
    if name == "pace":
        return Pace(args.files_per_batch, args.interval)
    if name == "client":
        return BulkClient(HttpTransport(args.url, args.headers_file), args.connections)
    if name == "database":
        return Database(**args.database_file)
    return getattr(args, name)


def _get_command_parameters(
    command: Callable[..., Any],
) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(command).parameters.items())[1:])


def _get_docstring_summary(obj: Any) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _version(text: str) -> str:
    try:
        parse_version(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _json_file(path: str) -> dict[str, Any]:
    """Load a JSON file. Reading secrets from a file keeps them out of the process list and shell history."""
    return json.loads(Path(path).read_text(encoding="utf-8"))
