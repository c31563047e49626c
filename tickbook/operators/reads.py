"""Point and range reads of the tick table.

Rows are returned unchanged with all columns, including duplicates. Naive datetimes are
interpreted in ``zone``; dates are UTC days unless a zone is given.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.conventions import EXCHANGE_ZONE
from tickbook.functions.clock import (
    ONE_DAY,
    ONE_MICROSECOND,
    as_utc,
    timestamp_lit,
    whole_seconds_between,
)
from tickbook.functions.numeric import double
from tickbook.operators.joins import broadcast_if_small
from tickbook.operators.picks import filter_boundary_ticks, last_rows
from tickbook.operators.rollups import latest_ticks, opening_rows
from tickbook.schema import MEASURES, OPTION_KEY, TICK_COLUMNS, TICK_KEY
from tickbook.sources.scans import TickSource, scan, scan_from_edge, scan_near
from tickbook.sources.scratch import materialize

DIRECTIONS = {"desc": F.max, "asc": F.min}

# Default time bounds for a strike series.
SERIES_START = as_utc(date(1970, 1, 1))
SERIES_END = as_utc(date(3000, 1, 1))


def _read_newest_first(
    source: TickSource,
    fund: str | None,
    start: datetime | None = None,
    end: datetime | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read the matching rows in descending time order.

    The secondary sort keys let Spark split a skewed tick across tasks, even if its rows are equal.
    """
    df = scan(source, fund, start, end, positions=True)
    if where is not None:
        # A sort reads its input twice. Shuffle first so it rereads only the matches, not the table.
        df = df.where(where).hint("rebalance")
    return df.orderBy(F.desc("time"), *OPTION_KEY, "position").drop("position")


def time_range(
    source: TickSource,
    start: datetime | None = None,
    end: datetime | None = None,
    zone: str = EXCHANGE_ZONE,
) -> DataFrame:
    """Return the rows of all funds with ``start <= time < end``, newest first."""
    start = start and as_utc(start, zone)
    end = end and as_utc(end, zone)
    return _read_newest_first(source, None, start, end)


def day_data(source: TickSource, fund: str, day: date, zone: str = "UTC") -> DataFrame:
    """Return a fund's rows for one day, newest first."""
    return _read_newest_first(
        source, fund, as_utc(day, zone), as_utc(day + ONE_DAY, zone)
    )


def open_data_daily(
    source: TickSource, fund: str, start: date, end: date, zone: str = "UTC"
) -> DataFrame:
    """Return a fund's opening row per option and UTC day.

    The range runs from midnight on ``start`` to midnight on ``end``, inclusive, so only a tick
    exactly at midnight counts on the end date. For UTC dates, the stored opening-row rollup can
    be used as a much smaller ``source`` than the tick table.
    """
    start_utc = as_utc(start, zone)
    end_utc = as_utc(end, zone)
    return opening_rows(scan(source, fund, start_utc, end_utc + ONE_MICROSECOND))


def snapshot(
    source: TickSource,
    fund: str,
    start: datetime,
    end: datetime,
    direction: str = "desc",
    zone: str = EXCHANGE_ZONE,
) -> DataFrame:
    """Return a fund's chain at its last (``desc``) or first (``asc``) tick in ``[start, end)``.

    The tick is found by reading two columns, then pushed down into the full-row scan. A stored
    table is searched from that end of the range, so a long range costs no more than a short one.
    """
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    start = as_utc(start, zone)
    end = as_utc(end, zone)
    df = scan_from_edge(source, fund, start, end, newest=direction == "desc")
    return df.where(F.col("time") == df.select(DIRECTIONS[direction]("time")).scalar())


def exact_snapshot(
    source: TickSource, fund: str, time: datetime, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Return a fund's chain at an exact timestamp, with no fallback to a nearby tick."""
    time_utc = as_utc(time, zone)
    return scan(source, fund, time_utc, time_utc + ONE_MICROSECOND)


def one_strike_series(
    source: TickSource,
    fund: str,
    expiry: date,
    strike: float,
    start: datetime = SERIES_START,
    end: datetime = SERIES_END,
    zone: str = EXCHANGE_ZONE,
    nearest_float: bool = False,
) -> DataFrame:
    """Return the call and put history for one strike and expiry date, newest first.

    Stored strikes are 32-bit and must equal ``strike`` exactly, so 100.1 matches nothing unless
    ``nearest_float`` narrows it to 32 bits first.
    """
    strike64 = F.lit(float(strike))
    strike32 = strike64.cast("float")
    # Compare as floats so that the predicate is pushed down to the Parquet scan.
    strike_matches = (F.col("strike") == strike32) & (
        F.lit(nearest_float) | (strike32 == strike64)
    )
    predicate = (F.col("expiry_date") == expiry) & strike_matches
    return _read_newest_first(
        source, fund, as_utc(start, zone), as_utc(end, zone), predicate
    )


def expiry_history(source: TickSource, fund: str, expiry: date) -> DataFrame:
    """Return a fund's full history for one expiry date, all strikes and kinds, newest first."""
    return _read_newest_first(source, fund, where=F.col("expiry_date") == expiry)


def surface_slice(
    source: TickSource,
    fund: str,
    moneyness: tuple[float, float],
    years: tuple[float, float],
) -> DataFrame:
    """Return a fund's history in one region of the volatility surface, newest first.

    The ranges are inclusive and apply to ``basevol_moneyness`` and ``vola_time_to_expiry``.
    """
    in_moneyness_range = double("basevol_moneyness").between(*map(float, moneyness))
    in_tenor_range = double("vola_time_to_expiry").between(*map(float, years))
    return _read_newest_first(source, fund, where=in_moneyness_range & in_tenor_range)


def chains_at(source: TickSource, ticks: DataFrame) -> DataFrame:
    """Return the rows of the given ticks, ignoring duplicate keys in ``ticks``.

    The keys are materialized first so a small set can be broadcast, which avoids shuffling the
    wide rows.
    """
    keys_df = materialize(ticks.select(*TICK_KEY).distinct(), "wanted-ticks")
    df = scan_near(source, keys_df).join(
        broadcast_if_small(keys_df), list(TICK_KEY), "left_semi"
    )
    return df.select(*TICK_COLUMNS)


def market_snapshot(
    source: TickSource, start: datetime, end: datetime, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Return each fund's chain at its own latest tick in ``[start, end)``."""
    ticks_in_range = scan(source, None, as_utc(start, zone), as_utc(end, zone))
    return chains_at(source, latest_ticks(ticks_in_range))


def chain_as_of(
    source: TickSource, time: datetime, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Return the last known row of every unexpired option, however old, with its ``age_seconds``.

    Unlike a snapshot, this forward-fills options that are missing from an incomplete tick.
    """
    time_utc = as_utc(time, zone)
    df = scan(source, end=time_utc + ONE_MICROSECOND).where(
        F.col("expiry_date") >= time_utc.date()
    )
    age = whole_seconds_between("time", timestamp_lit(time_utc)).alias("age_seconds")
    latest = last_rows(
        filter_boundary_ticks(df, OPTION_KEY, F.max), OPTION_KEY, ("time", *MEASURES)
    )
    return latest.select(*TICK_COLUMNS, age)
