"""Commands that transfer ticks between a store and a SQL database."""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickbook.commands.options import (
    DATE_RANGE,
    SQL_QUERY_OPTIONS,
    STORE,
    CommandRegistry,
    key_value_option,
    optional,
    required,
    boolean_flag,
)
from tickbook.plans.loading import append_once
from tickbook.sources.database import NativeTickTable, TickDatabase
from tickbook.sources.jdbc import Database
from tickbook.store import TickStore

COMMANDS = CommandRegistry()

DATABASE_OPTIONS = (
    required("--url", help="a JDBC URL"),
    key_value_option("--property", dest="properties"),
    optional("--table"),
    optional("--connections", int),
)
LOAD_ID = required(
    "--load-id", help="names the copy; running it again only finishes it"
)


def _connect[D: Database](
    kind: type[D], spark: SparkSession, properties: Sequence = (), **options: Any
) -> D:
    return kind(spark, properties=dict(properties), **options)


@COMMANDS.add("load-from-database", STORE, *DATABASE_OPTIONS, LOAD_ID, *DATE_RANGE)
def _load(
    store: TickStore, load_id: str, start: date, end: date, **options: Any
) -> str:
    """Load the UTC date range [start, end) from a database's native tick table."""
    history = _connect(NativeTickTable, store.spark, **options).read(start, end)
    return f"loaded {len(append_once(store.ticks, history, load_id))} days"


@COMMANDS.add(
    "copy-to-database",
    STORE,
    *DATABASE_OPTIONS,
    LOAD_ID,
    boolean_flag("--native", "append to the database's own, existing tick table"),
    boolean_flag("--create", "first create the tables that copying needs"),
)
def _copy(
    store: TickStore, load_id: str, native: bool, create: bool, **options: Any
) -> str:
    """Copy ticks to a SQL database, committing one day at a time."""
    database = _connect(
        NativeTickTable if native else TickDatabase, store.spark, **options
    )
    if create:
        database.create()
    return f"copied {len(database.copy(store.ticks, load_id))} days"


@COMMANDS.add("database-sql", *DATABASE_OPTIONS, *SQL_QUERY_OPTIONS)
def _sql(
    spark: SparkSession, query: str, values: Sequence = (), **options: Any
) -> DataFrame:
    """Run a parameterized SQL query on a database."""
    return _connect(Database, spark, **options).query(query, dict(values))
