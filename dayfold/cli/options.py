"""Shared CLI options and helpers that build objects from the parsed arguments."""

from __future__ import annotations

import os
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from dayfold.database import Database
from dayfold.functions.instants import UTC
from dayfold.functions.records import LOG_FORMAT, RecordFormat
from dayfold.functions.temperatures import ALARM_THRESHOLD
from dayfold.sinks.console import Console
from dayfold.sinks.quarantine import Quarantine
from dayfold.sources.catalog import HiveCatalog
from dayfold.sources.feeds import Feed

Runner = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Option:
    flag: str
    settings: dict[str, Any]


@dataclass(frozen=True)
class Command:
    name: str
    summary: str
    options: list[Option]
    run: Runner


class CommandRegistry:
    """Registry of subcommands. Each is named after its function and uses the docstring as its help text."""

    def __init__(self) -> None:
        self._commands: list[Command] = []

    def __iter__(self) -> Iterator[Command]:
        return iter(self._commands)

    def add(self, *option_groups: list[Option]) -> Callable[[Runner], Runner]:
        def register(handler: Runner) -> Runner:
            options = [option for group in option_groups for option in group]
            self._commands.append(
                Command(
                    handler.__name__.replace("_", "-"),
                    handler.__doc__,
                    options,
                    handler,
                )
            )
            return handler

        return register


def required(flag: str, help_text: str, **kwargs: Any) -> list[Option]:
    return [Option(flag, {"help": help_text, "required": True, **kwargs})]


def optional(
    flag: str, help_text: str, default: Any = None, **kwargs: Any
) -> list[Option]:
    help_text = (
        f"{help_text} (default: %(default)r)"
        if default or type(default) is int
        else help_text
    )
    return [Option(flag, {"help": help_text, "default": default, **kwargs})]


def switch(flag: str, help_text: str) -> list[Option]:
    return optional(flag, help_text, False, action="store_true")


def key_value_pairs(flag: str, help_text: str) -> list[Option]:
    return optional(
        flag,
        f"{help_text}; may be repeated",
        [],
        action="append",
        type=_pair,
        metavar="KEY=VALUE",
    )


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _row_limit(text: str) -> int | None:
    return None if text == "all" else int(text)


SESSION = [
    *key_value_pairs("--conf", "a Spark setting"),
    *switch("--hive", "attach the Hive metastore that Spark's own configuration names"),
    *optional(
        "--hive-conf-dir",
        "attach the Hive metastore that hive-site.xml in this folder names",
    ),
    *optional(
        "--hive-version", "the metastore's version, if it is not Spark's built-in one"
    ),
    *optional("--hive-jars", "the client jars for that version"),
]
SOURCE = [
    *required("--source", "kafka://host:port/topic, or a folder"),
    *optional("--source-format", "the format of a folder's files", "parquet"),
    *key_value_pairs("--source-option", "an option of Spark's reader"),
]
TARGET = required("--target", "the folder of the table to write")
STATE = required("--state", "a folder for what the job remembers between batches")
CATALOG_TABLE = optional(
    "--catalog-table", "the table's name in the catalog, which is kept in step"
)
QUARANTINE = [
    *required("--quarantine", "the folder for rejected rows"),
    *switch("--strict", "fail on a rejected row instead"),
]
ZONE = optional("--zone", "the time zone whose days name the folders", UTC)
THRESHOLD = optional(
    "--threshold",
    "readings above this temperature are hot",
    ALARM_THRESHOLD,
    type=float,
)
DAY_COLUMN = optional("--day-column", "the key in the names of the day folders", "dt")
SHOW = optional(
    "--show", "how many rows to print at a time, as a preview", "all", type=_row_limit
)
RESULT = optional("--target", "a folder to keep the whole result in, as Parquet")
RECORD_FORMAT = [
    *optional(
        "--separator", "the character between a record's fields", LOG_FORMAT.separator
    ),
    *optional("--quote", "the character that encloses a field", LOG_FORMAT.quote),
    *optional("--columns", "the names of the fields", LOG_FORMAT.columns, nargs="+"),
]
ALLOWLIST = optional(
    "--allowlist", "the database table of id and time_name", "filter_id"
)
ALLOWLIST_LOADS = required(
    "--loads",
    "the Parquet table of loaded_ms and id to which each load of the allow-list is added",
)
DATABASE = [
    *required("--jdbc-url", "the database"),
    *key_value_pairs("--jdbc-property", "a connection property, such as the user"),
    *optional(
        "--password-variable", "the environment variable that holds the password"
    ),
    *optional("--connections", "the most connections to open at once", 8, type=int),
]


def session_settings(args: Namespace) -> dict[str, str]:
    catalog = HiveCatalog(args.hive_conf_dir, args.hive_version, args.hive_jars)
    return {
        **(catalog.session_settings() if args.hive or args.hive_conf_dir else {}),
        **dict(args.conf),
    }


def build_source(args: Namespace) -> Feed:
    return Feed(args.source, args.source_format, dict(args.source_option))


def quarantine(spark: SparkSession, args: Namespace) -> Quarantine:
    return Quarantine(spark, args.quarantine, strict=args.strict)


def console(args: Namespace) -> Console:
    return Console(args.show)


def build_result_console(args: Namespace) -> Console:
    """Build the console sink for a query. A row limit is allowed only if ``--target`` stores the full result."""
    if args.show is not None and not args.target:
        raise SystemExit(
            "--show would lose rows of the result; name a --target for all of it"
        )
    return console(args)


def record_format(args: Namespace) -> RecordFormat:
    return RecordFormat(args.separator, args.quote, tuple(args.columns))


def database(spark: SparkSession, args: Namespace) -> Database:
    properties = dict(args.jdbc_property)
    if args.password_variable:
        properties["password"] = os.environ[args.password_variable]
    return Database(spark, args.jdbc_url, properties, connections=args.connections)
