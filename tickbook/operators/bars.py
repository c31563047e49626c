"""Open, high, low and close (OHLC) bar aggregations.

Rows of the same tick may have different values, so the open is the minimum at the earliest time
and the close is the maximum at the latest. This makes partial bars mergeable however the input is
split, which incremental refresh, streaming and weekly bars rely on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.functions.clock import MINUTE, day_bucket, time_bucket, week_bucket
from tickbook.schema import OPTION_KEY, TICK_KEY

WIDTHS_MINUTES = (15, 60, 240)


def _tick_ranges(ticks: DataFrame) -> DataFrame:
    """Aggregate to one row per tick. Without ties, bars need only hash aggregates and no sort."""
    return ticks.groupBy(*TICK_KEY).agg(
        F.count("*").alias("observations"),
        F.max("base_price").alias("high"),
        F.min("base_price").alias("low"),
    )


def _aggregate_tick_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    return ranges.groupBy(*keys).agg(
        F.min("time").alias("open_time"),
        F.min_by("low", "time").alias("open"),
        F.max("time").alias("close_time"),
        F.max_by("high", "time").alias("close"),
        F.sum("observations").alias("observations"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    )


def _open_close_columns(
    open_cols: tuple[str, str], close_cols: tuple[str, str]
) -> list[Column]:
    """Build the open and close aggregates from their (time, value) column names."""
    first = F.min(F.struct(*open_cols))
    last = F.max(F.struct(*close_cols))
    return [
        first[open_cols[0]].alias("open_time"),
        first[open_cols[1]].alias("open"),
        last[close_cols[0]].alias("close_time"),
        last[close_cols[1]].alias("close"),
    ]


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Build one base price bar per fund and UTC day. ``observations`` counts rows, not ticks."""
    return _aggregate_tick_ranges(
        _tick_ranges(ticks).withColumn("bucket", day_bucket()), "fund", "bucket"
    )


def intraday_bars(
    ticks: DataFrame, widths_minutes: Sequence[int] = WIDTHS_MINUTES
) -> DataFrame:
    """Build base price bars for several bucket widths in a single pass over the ticks."""
    widths = F.explode(F.lit(list(widths_minutes)))
    bucket = time_bucket("time", F.col("width_minutes").cast("long") * MINUTE)
    ranges = (
        _tick_ranges(ticks)
        .withColumn("width_minutes", widths)
        .withColumn("bucket", bucket)
    )
    return _aggregate_tick_ranges(ranges, "width_minutes", "fund", "bucket")


def merge_bars(bars: DataFrame, *extra: Column) -> DataFrame:
    """Merge bars of the same fund and bucket that were built from different rows."""
    return bars.groupBy("fund", "bucket").agg(
        *_open_close_columns(("open_time", "open"), ("close_time", "close")),
        F.sum("observations").alias("observations"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        *extra,
    )


def weekly_bars(daily: DataFrame) -> DataFrame:
    """Roll up daily bars into weeks starting Monday 00:00 UTC, counting the days with a bar."""
    by_week = daily.withColumn("bucket", week_bucket("bucket"))
    return merge_bars(by_week, F.count("*").alias("day_count"))


def bar_columns(measure: str) -> list[Column]:
    """Return the aggregate expressions that compute a measure's bar directly from tick rows."""
    return [
        *_open_close_columns(("time", measure), ("time", measure)),
        F.count("*").alias("observations"),
        F.max(measure).alias("high"),
        F.min(measure).alias("low"),
    ]


def option_bars(ticks: DataFrame, measure: str = "price") -> DataFrame:
    """Build one bar of ``measure`` per option and UTC day."""
    return ticks.groupBy(day_bucket().alias("bucket"), *OPTION_KEY).agg(
        *bar_columns(measure)
    )
