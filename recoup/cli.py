"""CLI with one subcommand per named query, plus input and output maintenance commands."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from recoup import catalog
from recoup.plans.extract import extract_tables
from recoup.session import session_builder
from recoup.settings import Rules, as_of_day
from recoup.sinks.formats import WRITE_OPTIONS
from recoup.sinks.store import Store
from recoup.sources.database import Database
from recoup.sources.folders import read_folder
from recoup.sources.sync import sync_workbooks
from recoup.workspace import staging_scope

_CORRECTION_FLAGS = (
    "every_label",
    "missing_slot_as_zero",
    "every_history_file",
    "month_to_date",
)
_PARSERS = {
    str: str,
    date: date.fromisoformat,
    int: int,
    float: float,
    Decimal: Decimal,
}
_HELP = {
    "data_dir": "the folder of the input tables",
    "workbook_dir": "a folder tree of workbooks, read instead of the table workbook_files",
    "extract_dir": "the output of the extract command, read instead of the database tables",
    "decoded_dir": "where decoded workbooks are kept from run to run",
    "output_dir": "where to publish the outputs",
    "connection": "a JSON file with the database's url and properties",
}


def extract(spark: SparkSession, connection: str, output_dir: str) -> DataFrame:
    """Extract the platform's database tables using connection settings from a JSON file."""
    database = Database(**json.loads(Path(connection).read_text(encoding="utf-8")))
    return extract_tables(Store(spark, output_dir), database)


def sync(spark: SparkSession, workbook_dir: str, decoded_dir: str) -> DataFrame:
    """Incrementally sync a workbook directory tree to the store, decoding only changed files."""
    return sync_workbooks(Store(spark, decoded_dir), read_folder(spark, workbook_dir))


def unused_folders(spark: SparkSession, output_dir: str) -> DataFrame:
    """List store folders that the latest release no longer references, for a retention job."""
    return spark.createDataFrame(
        Store(spark, output_dir).unused_folders(), "string"
    ).toDF("folder")


def main(
    argv: Sequence[str] | None = None, functions: Mapping[str, Callable] | None = None
) -> None:
    """Run one command, and print its result or save it as a new Parquet folder."""
    options = vars(build_parser(date.today(), functions).parse_args(argv))
    command = options.pop("command")
    save_as = options.pop("save_as")
    if corrections := options.pop("corrections", None):
        options["rules"] = Rules(**dict.fromkeys(corrections, True))
    spark = session_builder().getOrCreate()
    with staging_scope(spark):
        result = command(spark, **options)
        if save_as:
            result.write.parquet(save_as)
        else:
            result.show(truncate=False)


def build_parser(
    today: date, functions: Mapping[str, Callable] | None = None
) -> argparse.ArgumentParser:
    """Build a parser that exposes each function as a subcommand and its parameters as options.

    ``functions`` defaults to the revenue library's queries and maintenance commands. Default run
    and as-of dates are derived from ``today``.
    """
    parser = argparse.ArgumentParser(
        prog="recoup", description="Revenue and payback reporting."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    date_defaults = {
        "run_date": today,
        "as_of": as_of_day(today),
        "last_day": as_of_day(today),
    }
    maintenance_commands = {
        command.__name__: command for command in (extract, sync, unused_folders)
    }
    for name, command in (
        functions or catalog.queries() | maintenance_commands
    ).items():
        summary = inspect.getdoc(command).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        _add_parameters(subparser, command, date_defaults)
        subparser.add_argument(
            "--save-as", help="write the result to this new Parquet folder"
        )
    return parser


def _add_parameters(
    parser: argparse.ArgumentParser, command: Callable, date_defaults: dict[str, date]
) -> None:
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        default = date_defaults.get(parameter.name, parameter.default)
        if default is parameter.empty:
            parser.add_argument(flag, required=True, help=_HELP.get(parameter.name))
        elif default is None:
            parser.add_argument(flag, help=_HELP.get(parameter.name))
        elif isinstance(default, Rules):
            help_text = f"any of {', '.join(_CORRECTION_FLAGS)}"
            parser.add_argument(
                "--corrections",
                nargs="+",
                choices=_CORRECTION_FLAGS,
                metavar="NAME",
                help=help_text,
            )
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="*", type=_PARSERS[type(default[0])], default=default
            )
        elif type(default) in _PARSERS:
            parser.add_argument(
                flag,
                type=_PARSERS[type(default)],
                choices=WRITE_OPTIONS if parameter.name == "file_format" else None,
                default=default,
                help="default: %(default)s",
            )
