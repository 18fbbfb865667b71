"""CLI that exposes each ``commands`` function as a subcommand, with its parameters as options."""

import inspect
import json
import signal
import sys
from argparse import SUPPRESS, ArgumentParser, ArgumentTypeError
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

from cartflow.catalog import all_queries, get_query_summary
from cartflow.commands import COMMANDS, STREAMS
from cartflow.rules import ScoringRules
from cartflow.session import build_session
from cartflow.sources.topic import open_topic
from cartflow.streaming.runner import AVAILABLE_NOW


def _count(text: str, least: int = 0) -> int:
    if not text.isdecimal() or int(text) < least:
        raise ArgumentTypeError(f"it must be a whole number of at least {least}")
    return int(text)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _load_scoring_rules(path: str) -> ScoringRules:
    return ScoringRules(**json.loads(Path(path).read_text(encoding="utf-8")))


_OPTIONS = {
    "clicks": {"help": "CSV click files: a file, a folder or a pattern"},
    "topic": {"type": open_topic, "help": "kafka://host:port/name or a folder"},
    "exports": {"help": "the scorer's export folder"},
    "export_folders": {"nargs": "+", "help": "one or more export folders"},
    "table": {"help": "a Parquet table of scored carts"},
    "data": {"help": "the folder of recorded tables"},
    "model": {"help": "the JSON file of the weights"},
    "output": {"help": "the folder to write to"},
    "checkpoint": {"help": "the folder for a stream's progress and state"},
    "health_log": {"help": "a folder that gets one row per batch"},
    "trigger": {
        "help": f"the time between batches, or {AVAILABLE_NOW} to catch up and stop"
    },
    "rules": {
        "type": _load_scoring_rules,
        "help": "a JSON file of changed scoring rules",
    },
    "window_seconds": {
        "type": partial(_count, least=1),
        "help": "the length of a cart's window",
    },
    "lateness_seconds": {"type": _count, "help": "how long to wait for late events"},
    "row_cap": {"type": _count, "help": "the most records to publish; 0 for all"},
    "journal": {
        "help": "a folder that records what was sent, so that the next run goes on there"
    },
    "report": {"help": "the folder of a saved report"},
    "files": {
        "type": _count,
        "help": "how many of the newest files to read; 0 for all",
    },
    "now": {
        "type": _parse_timestamp,
        "help": "the ISO time at which to measure latency",
    },
    "before": {"type": _parse_timestamp, "help": "the ISO time at which history ends"},
    "since": {
        "type": _parse_timestamp,
        "help": "the ISO time from which the topic still has all events",
    },
    "delivery": {
        "help": "a name for these files; a name that was added before is skipped"
    },
    "job": {"choices": STREAMS, "help": "the stream to run"},
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "as 'cartflow queries' lists it",
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cartflow", description="Abandoned-cart analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    queries_parser = subparsers.add_parser(
        "queries", help="List the ready-made queries, or describe one."
    )
    queries_parser.add_argument("--name", **_OPTIONS["name"])
    return parser


def _add_option(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    option = dict(
        _OPTIONS[parameter.name], required=parameter.default is parameter.empty
    )
    if isinstance(parameter.default, int | str):
        option["help"] += f" (default: {parameter.default})"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", default=SUPPRESS, **option
    )


def _get_command_description(name: str | None) -> str:
    queries = all_queries()
    if name:
        return inspect.getdoc(queries[name])
    return "\n".join(
        f"{query_name:32}{get_query_summary(queries[query_name])}"
        for query_name in sorted(queries)
    )


def _run_command(command: str, master: str | None, **options: object) -> None:
    if command == "queries":
        print(_get_command_description(**options))
        return
    summary = COMMANDS[command](build_session(master), **options)
    if isinstance(summary, str):
        print(summary)
    elif summary is not None:
        summary.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    try:
        _run_command(**vars(_build_parser().parse_args(argv)))
    except (FileNotFoundError, FileExistsError) as error:
        print(f"cartflow: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 128 + signal.SIGINT
    return 0
