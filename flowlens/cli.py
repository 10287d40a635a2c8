"""The command line. A bad argument exits with status 2, and any failed step with status 1."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from itertools import groupby
from pathlib import Path

from flowlens.arguments import ArgumentError, TimeWindow, parse_ticket, parse_zone
from flowlens.catalog import Query, find_queries
from flowlens.jobs.database_import import (
    LOOKUPS,
    Database,
    import_flows,
    import_lookups,
    report_from_database,
)
from flowlens.jobs.reports import report_to_ticket
from flowlens.session import build_session
from flowlens.sources.database import DEFAULT_READERS
from flowlens.sources.tables import Tables
from flowlens.sources.text_files import read_reports

_DATABASE_TABLES = ("flow_agg", *LOOKUPS)
_OPTION_TYPES = {"int": int, "int | None": int, "float": float}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except ArgumentError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "flowlens", description="Failure analytics for gateway flows."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    report = commands.add_parser(
        "report", help="save the on-call report and queue it for a ticket"
    )
    _add_report_arguments(report)
    report.add_argument("--data-dir", required=True, help="folder of the input tables")
    report.add_argument(
        "--flow-table", help="a loading job's output to take the flows from"
    )
    report.set_defaults(command=_report)

    load = commands.add_parser(
        "import", help="copy a window of flow rows out of a SQL database"
    )
    _add_database_arguments(load, tables=())
    load.add_argument(
        "flow_agg", metavar="table", help="table that holds the flow rows"
    )
    _add_window_arguments(load)
    load.set_defaults(command=_import)

    lookups = commands.add_parser(
        "import-lookups", help="copy the lookups out of a SQL database"
    )
    _add_database_arguments(lookups, tables=LOOKUPS)
    lookups.set_defaults(command=_import_lookups)

    both = commands.add_parser(
        "database-report", help="import from a SQL database, then report"
    )
    _add_database_arguments(both, tables=_DATABASE_TABLES)
    _add_report_arguments(both)
    both.set_defaults(command=_database_report)

    for command in (load, both):
        command.add_argument(
            "--readers", type=int, default=DEFAULT_READERS, help="connections"
        )
    for command in (report, load, lookups, both):
        command.add_argument(
            "--output-dir", required=True, help="folder for all that is written"
        )

    commands.add_parser("list", help="list the queries and jobs").set_defaults(
        command=_list
    )

    run = commands.add_parser("run", help="run a query or job by name")
    queries = run.add_subparsers(required=True, metavar="QUERY")
    for name, query in find_queries().items():
        _add_query_options(
            queries.add_parser(name, description=inspect.getdoc(query)), query
        )
    return parser


def _add_window_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("start", help="start of the window in epoch seconds, included")
    parser.add_argument("end", help="end of the window in epoch seconds, included")


def _add_report_arguments(parser: argparse.ArgumentParser) -> None:
    _add_window_arguments(parser)
    parser.add_argument("ticket", help="the ticket to comment on")
    parser.add_argument(
        "--zone", help="IANA time zone of the report's header (default: UTC)"
    )


def _add_database_arguments(
    parser: argparse.ArgumentParser, tables: Sequence[str]
) -> None:
    parser.add_argument("url", help="JDBC address")
    parser.add_argument(
        "--options-file", type=Path, help="JSON file of JDBC options and the login"
    )
    for name in tables:
        option = f"--{name.replace('_', '-')}-table"
        parser.add_argument(
            option, dest=name, default=name, help="default: %(default)s"
        )


def _add_query_options(parser: argparse.ArgumentParser, query: Query) -> None:
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument(
        "--save-to", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print unless it is saved"
    )
    for option in _get_query_options(query):
        name = "--" + option.name.replace("_", "-")
        if option.annotation == "bool":
            parser.add_argument(name, action="store_true")
        else:
            kind = _OPTION_TYPES.get(option.annotation, str)
            default = {"default": option.default, "help": "default: %(default)s"}
            parser.add_argument(name, type=kind, **default)
    parser.set_defaults(command=_run, query=query)


def _get_query_options(query: Query) -> list[inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _report(arguments: argparse.Namespace) -> None:
    run = _parse_report_arguments(arguments)
    tables = Tables(build_session(), arguments.data_dir, arguments.flow_table)
    report_to_ticket(tables, *run, arguments.output_dir)
    _print_report(arguments.output_dir)


def _database_report(arguments: argparse.Namespace) -> None:
    run = _parse_report_arguments(arguments)
    database = _build_database(arguments)
    report_from_database(
        build_session(), database, *run, arguments.readers, arguments.output_dir
    )
    _print_report(arguments.output_dir)


def _import(arguments: argparse.Namespace) -> None:
    window = TimeWindow.parse(arguments.start, arguments.end)
    source = _build_database(arguments).table("flow_agg")
    rows = import_flows(
        build_session(), source, window, arguments.readers, arguments.output_dir
    )
    print(f"imported {rows.count()} rows")


def _import_lookups(arguments: argparse.Namespace) -> None:
    folder = import_lookups(
        build_session(), _build_database(arguments), arguments.output_dir
    )
    print(f"imported the lookups into {folder}")


def _parse_report_arguments(arguments: argparse.Namespace) -> tuple[int, int, str, str]:
    """Start, end, ticket and zone, checked before a session is started."""
    window = TimeWindow.parse(arguments.start, arguments.end)
    return (
        window.start,
        window.end,
        parse_ticket(arguments.ticket),
        parse_zone(arguments.zone),
    )


def _print_report(folder: str) -> None:
    print(read_reports(build_session(), f"{folder}/report").first().report, end="")


def _build_database(arguments: argparse.Namespace) -> Database:
    options = (
        json.loads(arguments.options_file.read_text()) if arguments.options_file else {}
    )
    names = {name: getattr(arguments, name, name) for name in _DATABASE_TABLES}
    return Database(arguments.url, names, options)


def _list(_: argparse.Namespace) -> None:
    def package(query: Query) -> str:
        return query.__module__.rpartition(".")[0]

    lines = []
    for name, queries in groupby(find_queries().values(), package):
        lines.append(name)
        lines += (
            f"  {query.__name__:34}{query.__doc__.splitlines()[0]}" for query in queries
        )
    print("\n".join(lines))


def _run(arguments: argparse.Namespace) -> None:
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_query_options(arguments.query)
    }
    result = arguments.query(build_session(), arguments.data_dir, **options)
    if arguments.save_to:
        result.write.parquet(arguments.save_to)
    else:
        result.show(arguments.show, truncate=False)
