"""Command-line interface with one subcommand per job and one option per keyword argument."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date
from enum import Enum
from pathlib import Path
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from punctua.jobs import JOBS
from punctua.periods import Month
from punctua.plans.loading.stores import LoadWindow
from punctua.rules import ClubRule, Edition
from punctua.session import build_session
from punctua.sources.database import Database, DatabaseWarehouse
from punctua.sources.schemas import SchemaError
from punctua.sources.warehouse import Warehouse
from punctua.streaming.runner import TriggerConfig

# Arguments of these dataclass types are expanded into one option per field.
_OPTION_GROUPS = (ClubRule, Edition, TriggerConfig)


@dataclass(frozen=True)
class _Option:
    """A CLI option for a job's keyword argument or one of its dataclass fields."""

    name: str
    kind: Any
    default: Any

    def _parts(self) -> list[_Option]:
        type_hints = get_type_hints(self.kind)
        return [
            _Option(
                field.name, type_hints[field.name], getattr(self.default, field.name)
            )
            for field in fields(self.kind)
        ]

    def add_to(self, parser: argparse.ArgumentParser) -> None:
        if self.kind in _OPTION_GROUPS:
            for option in self._parts():
                option.add_to(parser)
            return
        type_, *other_types = get_args(self.kind) or [self.kind]
        kwargs = {
            "default": self.default,
            "help": f"default: {_format_value(self.default)}",
        }
        if self.default is None and NoneType not in other_types:
            kwargs = {"required": True}
        if get_origin(self.kind) is Sequence:
            kwargs["nargs"] = "+"
        if type_ is bool:
            kwargs["action"] = argparse.BooleanOptionalAction
        elif issubclass(type_, Enum):
            kwargs.update(
                type=type_, metavar="|".join(member.value for member in type_)
            )
        else:
            kwargs["type"] = (
                date.fromisoformat if type_ is date else getattr(type_, "parse", type_)
            )
        parser.add_argument(f"--{self.name.replace('_', '-')}", **kwargs)

    def value(self, args: argparse.Namespace) -> Any:
        if self.kind in _OPTION_GROUPS:
            return self.kind(
                **{option.name: option.value(args) for option in self._parts()}
            )
        return getattr(args, self.name)


def _format_value(value: Any) -> str:
    """Format a value as it would be entered on the command line."""
    if isinstance(value, (list, tuple)):
        return " ".join(map(_format_value, value))
    return str(value.value if isinstance(value, Enum) else value)


def _get_job_options(job: Callable, today: date) -> list[_Option]:
    """Build options for a job's keyword-only arguments, deriving date defaults from ``today``."""
    last_month = Month.before(today)
    default_overrides = {
        "run_date": today,
        "month": last_month,
        "last_month": last_month,
        "year": last_month.start.year,
        "score_from": last_month.start,
        "batches": [LoadWindow()],
        "label": None,
    }
    type_hints = get_type_hints(job)
    return [
        _Option(name, type_hints[name], default_overrides.get(name, parameter.default))
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "source", help="a folder of Parquet tables, catalog:<database> or a JDBC URL"
    )
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="DEFAULT=ACTUAL",
        help="what the source calls a table; may be repeated",
    )
    parser.add_argument(
        "--connection",
        type=Path,
        metavar="FILE",
        help="a JSON file of JDBC properties, which keeps credentials off the command line",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print if it is not saved",
    )


def parse_arguments(
    argv: Sequence[str] | None, today: date
) -> tuple[argparse.Namespace, dict]:
    """Parse the command line and return the namespace and the selected job's keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="punctua", description="Run a schedule-adherence job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_common_options(subparser)
        for option in _get_job_options(job, today):
            option.add_to(subparser)
    args = parser.parse_args(argv)
    return args, {
        option.name: option.value(args)
        for option in _get_job_options(JOBS[args.job], today)
    }


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    table_names = dict(pair.split("=", 1) for pair in args.table)
    if not args.source.startswith("jdbc:"):
        return Warehouse.open(spark, args.source, table_names)
    properties = json.loads(args.connection.read_text()) if args.connection else {}
    return DatabaseWarehouse(spark, Database(args.source, properties), table_names)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named on the command line and return the exit status."""
    args, job_kwargs = parse_arguments(argv, date.today())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("punctua").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result_df = JOBS[args.job](spark, _open_source(spark, args), **job_kwargs)
    except SchemaError as error:
        print(f"punctua: {error}", file=sys.stderr)
        return 1
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)
    return 0
