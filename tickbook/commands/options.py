"""Helpers for declaring subcommands and their options.

Omitted options are not passed to the handler, so the library defaults apply.
"""

import argparse
from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from typing import Any
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

import pandas as pd

from tickbook.tables import LAYOUTS, TICKS

Option = tuple[str, dict[str, Any]]
Handler = Callable[..., object]


class CommandRegistry(dict[str, tuple[Handler, tuple[Option, ...]]]):
    """Mapping from command name to its handler and options."""

    def add(self, name: str, *options: Option) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a command handler.

        The handler receives the opened store if ``options`` includes ``STORE``, and the
        SparkSession otherwise.
        """

        def register(handler: Handler) -> Handler:
            self[name] = handler, options
            return handler

        return register


def day(text: str) -> date:
    return date.fromisoformat(text)


def moment(text: str) -> datetime:
    return datetime.fromisoformat(text)


def clock(text: str) -> str:
    return time.fromisoformat(text).isoformat("seconds")


def duration(text: str) -> timedelta:
    return pd.Timedelta(text).to_pytimedelta()


def seconds(text: str) -> int:
    whole_seconds, remainder = divmod(duration(text), timedelta(seconds=1))
    if remainder or whole_seconds < 1:
        raise ValueError(text)
    return whole_seconds


def zone(text: str) -> str:
    try:
        return ZoneInfo(text).key
    except ZoneInfoNotFoundError as exc:
        raise ValueError(text) from exc


def required(flag: str, parse: Callable[[str], Any] = str, **kwargs: Any) -> Option:
    return flag, {"type": parse, "required": True, **kwargs}


def optional(flag: str, parse: Callable[[str], Any] = str, **kwargs: Any) -> Option:
    return flag, {"type": parse, "default": argparse.SUPPRESS, **kwargs}


def boolean_flag(flag: str, help_text: str) -> Option:
    return flag, {"action": "store_true", "help": help_text}


def key_value_option(
    flag: str, parse: Callable[[str], Any] = str, dest: str = "values"
) -> Option:
    """Declare a repeatable ``NAME=VALUE`` option that appends each parsed pair to ``dest``."""

    def named_value(text: str) -> tuple[str, Any]:
        name, value = text.split("=", 1)
        return name, parse(value)

    return optional(flag, named_value, dest=dest, action="append", metavar="NAME=VALUE")


STORE = required("--store", help="the folder of the store")
FUND = required("--fund")
TABLE = optional("--table", choices=LAYOUTS, default=TICKS.name)
DATE_RANGE = (required("--start", day), required("--end", day))
OPTIONAL_DATE_RANGE = (
    optional("--start", day),
    optional("--end", day, help="the first day left out"),
)
OPTIONAL_TIME_RANGE = (optional("--start", moment), optional("--end", moment))
SQL_QUERY_OPTIONS = (
    required("--query", help="SQL text with :name markers"),
    key_value_option("--text"),
    key_value_option("--integer", int),
    key_value_option("--number", float),
    key_value_option("--date", day),
    key_value_option("--time", moment),
)
