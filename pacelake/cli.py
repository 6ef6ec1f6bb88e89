"""CLI that exposes each public function in :mod:`pacelake.commands` as a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pacelake import commands
from pacelake.catalog import (
    get_public_functions,
    get_docstring_summary,
    discover_queries,
)
from pacelake.models.boosting import BoostingSettings
from pacelake.session import build_session
from pacelake.sinks.serving import open_table
from pacelake.sources.logs import open_log
from pacelake.workspace import scratch_tables

_LOG_HELP = "a folder, or kafka://SERVERS/TOPIC"
_TABLE_HELP = (
    "a folder, jdbc:URL#TABLE, or format=NAME&OPTION=VALUE for any Spark data source"
)
_SERVICE_HELP = "MODULE:NAME of a TextService"
_STREAM_DEFAULTS = {"start": "earliest", "intake_cap": None}


def boosting_settings(text: str) -> BoostingSettings:
    return BoostingSettings(**json.loads(text))


_OPTIONS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of the queries in 'list'",
    },
    "data": {"help": "folder of the raw tables"},
    "files": {"help": "folder of the input files"},
    "output": {"help": "folder for the results"},
    "root": {"help": "folder for the job's outputs and progress"},
    "rejects": {"help": "folder for rows that break the rules"},
    "source": {"help": f"the log to read: {_LOG_HELP}"},
    "start": {
        "help": "where a first run starts to read: earliest, latest or an offset"
    },
    "intake_cap": {
        "type": int,
        "help": "the most messages (Kafka) or files (folder) in one batch",
    },
    "every": {
        "help": "keep polling at this interval, such as '10 seconds'; else stop at the end of the log"
    },
    "topic": {"help": "the name under which the log is stored"},
    "publish_to": {"type": open_log, "help": f"the log to write: {_LOG_HELP}"},
    "target": {"type": open_table, "help": f"the table to replace: {_TABLE_HELP}"},
    "copy_to": {
        "type": open_table,
        "help": f"a table to append each batch to as well: {_TABLE_HELP}",
    },
    "averages": {
        "type": open_table,
        "help": f"the stored finish averages: {_TABLE_HELP}",
    },
    "season": {"type": int, "help": "the year"},
    "first_season": {"type": int, "help": "the first year to load"},
    "last_season": {"type": int, "help": "the last year to load"},
    "as_of": {
        "type": date.fromisoformat,
        "help": "sessions after this day, YYYY-MM-DD, are still to come",
    },
    "seasons": {"type": int, "nargs": "+", "help": "only these years; else all"},
    "archive_season": {"type": int, "help": "the year that the post archive covers"},
    "first_day": {
        "type": date.fromisoformat,
        "help": "the first UTC day to replay, YYYY-MM-DD",
    },
    "last_day": {
        "type": date.fromisoformat,
        "help": "the last UTC day to replay, YYYY-MM-DD",
    },
    "lake_root": {"help": "the root that keep-raw writes to"},
    "count": {"type": int, "help": "how many messages to show"},
    "train": {"help": "CSV files of the train rows with their label"},
    "test": {"help": "CSV files of the test rows without it"},
    "labels": {"help": "CSV files of the test labels"},
    "events": {"nargs": "+", "help": "only the events with these names"},
    "model": {"help": "folder of the lap time model"},
    "settings": {
        "type": boosting_settings,
        "help": 'boosting settings to change, as JSON: {"max_rounds": 200}',
    },
    "trial_rounds": {
        "type": int,
        "help": "the most rounds for a candidate; else it runs until it stops",
    },
    "strict": {
        "action": "store_true",
        "help": "fail if the test rows hold a name that the train rows lack",
    },
    "raw_export": {"action": "store_true", "help": "the files have no row numbers"},
    "profile": {"help": "folder of the language profile"},
    "language_model": {
        "help": "folder of a learned language model, to use instead of a profile"
    },
    "polarities": {
        "help": "Parquet table of token and polarity, to use instead of the built-in words"
    },
    "sentiment_model": {
        "help": "folder of a learned sentiment model, to use instead of a word table"
    },
    "hosted_model": {
        "type": pkgutil.resolve_name,
        "help": f"{_SERVICE_HELP} that judges sentiment instead",
    },
    "translator": {
        "type": pkgutil.resolve_name,
        "help": f"{_SERVICE_HELP} that translates into English",
    },
    "circuits": {"help": "the circuit list, a JSON array file"},
    "circuit": {"help": "only this place; else all"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pacelake", description="Spark jobs for motor-racing data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name the ready-made queries.").set_defaults(
        command=None
    )
    for name, command in get_public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=get_docstring_summary(command),
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for option, default in _get_option_defaults(command).items():
            required_or_default = (
                {"required": True}
                if default is inspect.Parameter.empty
                else {"default": default}
            )
            subparser.add_argument(
                "--" + option.replace("_", "-"),
                **required_or_default,
                **_OPTIONS[option],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query in discover_queries().items():
            print(f"{name:30}{get_docstring_summary(query)}")
        return
    if "source" in options:
        stream_options = {
            name: options.pop(name) for name in _STREAM_DEFAULTS if name in options
        }
        options["source"] = open_log(options["source"], **stream_options)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pacelake").setLevel(logging.INFO)
    spark = build_session(f"pacelake {command.__name__}")
    with scratch_tables(spark):
        command(spark, **options)


def _get_option_defaults(command: Callable) -> dict[str, object]:
    """Map a command's options to their defaults. Streaming commands also get ``start`` and ``intake_cap``."""
    _, *parameters = inspect.signature(command).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    return defaults | _STREAM_DEFAULTS if "every" in defaults else defaults
