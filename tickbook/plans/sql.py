"""Run SQL on ``raw_pricing``, ``daily_ohlc``, ``daily_open_data`` and ``expiry_pricing``."""

from collections.abc import Mapping
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.clock import as_utc, in_range
from tickbook.plans.views import (
    EXPIRY_VALUES_SQL,
    EXPIRY_VIEW,
    register_view,
    register_store_views,
)
from tickbook.schema import TICK_COLUMNS
from tickbook.session import session_settings
from tickbook.store import TickStore
from tickbook.tables import MAINTAINED_ROLLUPS, TICKS

Parameter = str | int | float | date | datetime | time | None


def register_tick_file_views(spark: SparkSession, path: str) -> None:
    """Register ``raw_pricing`` and ``expiry_pricing`` over the files in ``path`` at query time."""
    escaped_path = path.replace("`", "``")
    register_view(
        spark,
        TICKS.name,
        f"SELECT {', '.join(TICK_COLUMNS)} FROM parquet.`{escaped_path}`",
    )
    register_view(spark, EXPIRY_VIEW, EXPIRY_VALUES_SQL)


def register_views(
    source: TickStore | DataFrame, start: date | None = None, end: date | None = None
) -> SparkSession:
    """Register all four temporary views and return their session.

    Views over a store reflect its latest commits; see ``register_store_views``. ``start`` and
    ``end`` restrict all four views to a half-open range of UTC days.
    """
    if isinstance(source, TickStore):
        day_filter = f"chunk_day >= DATE '{start or date.min}' AND chunk_day < DATE '{end or date.max}'"
        register_store_views(source, day_filter)
        return source.spark
    ticks = source.where(in_range("time", start, end))
    ticks.createOrReplaceTempView(TICKS.name)
    register_view(ticks.sparkSession, EXPIRY_VIEW, EXPIRY_VALUES_SQL)
    for rollup in MAINTAINED_ROLLUPS:
        rollup.build(ticks).createOrReplaceTempView(rollup.name)
    return ticks.sparkSession


def _to_sql_parameter(value: Parameter, time_zone: str) -> Parameter:
    if isinstance(value, datetime):
        return as_utc(value, time_zone)
    return value.isoformat("seconds") if isinstance(value, time) else value


def run_sql(
    source: TickStore | DataFrame,
    text: str,
    parameters: Mapping[str, Parameter] | None = None,
    time_zone: str = "UTC",
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Run SQL with ``:name`` parameter markers against the source's current data.

    ``start`` and ``end`` optionally restrict the days queried. Parameters are bound as values,
    never interpolated into the SQL. Naive datetimes are interpreted in ``time_zone``, and a
    ``time`` becomes an ``HH:mm:ss`` string to match ``expiry_time``. The SQL itself is parsed in
    UTC, because in a time zone with DST Spark would bind the ambiguous hour incorrectly.
    """
    spark = register_views(source, start, end)
    values = {
        name: _to_sql_parameter(value, time_zone)
        for name, value in (parameters or {}).items()
    }
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        return spark.sql(text, args=values)
