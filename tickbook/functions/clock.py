"""UTC time bucketing and exchange wall-clock conversions.

All calculations use microseconds since the Unix epoch, so results are independent of the session
time zone. A *wall-clock value* is a local date and time encoded as microseconds since 1970-01-01.
"""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbook.conventions import EXCHANGE_ZONE
from tickbook.functions.numeric import ColumnOrName, column, floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
FIRST_MONDAY = 4 * DAY
ONE_DAY = timedelta(days=1)
ONE_MICROSECOND = timedelta(microseconds=1)


def as_utc(value: date | datetime, zone: str = "UTC") -> datetime:
    """Convert to a UTC datetime. Dates mean midnight; naive values are interpreted in ``zone``."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    if value.tzinfo is None:
        value = value.replace(tzinfo=ZoneInfo(zone))
    return value.astimezone(UTC)


def timestamp_lit(value: date | datetime) -> Column:
    """Create a timestamp literal, treating dates and naive datetimes as UTC."""
    return F.timestamp_micros(F.lit((as_utc(value) - EPOCH) // ONE_MICROSECOND))


def in_range(timestamp: ColumnOrName, start: date | None, end: date | None) -> Column:
    """Return whether ``start <= timestamp < end``. A bound of ``None`` is ignored."""
    condition = F.lit(True)
    if start is not None:
        condition &= column(timestamp) >= timestamp_lit(start)
    if end is not None:
        condition &= column(timestamp) < timestamp_lit(end)
    return condition


def time_bucket(
    timestamp: ColumnOrName, width: Column | int, origin: int = 0
) -> Column:
    """Truncate a timestamp to the start of its bucket of ``width`` microseconds."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros - origin, F.lit(width)))


def day_bucket(timestamp: ColumnOrName = "time") -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return time_bucket(timestamp, DAY)


def week_bucket(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its week (Monday 00:00 UTC)."""
    return time_bucket(timestamp, WEEK, FIRST_MONDAY)


def wall_clock_to_date(micros: Column) -> Column:
    """Extract the date from a wall-clock value."""
    return F.date_from_unix_date(floor_div(micros, DAY).cast("int"))


def utc_day(timestamp: ColumnOrName = "time") -> Column:
    """Return the UTC date of a timestamp."""
    return wall_clock_to_date(F.unix_micros(timestamp))


def midnight(day: ColumnOrName) -> Column:
    """Return the wall-clock value at the start of a date."""
    return F.unix_date(day).cast("long") * DAY


def to_wall_clock(
    timestamp: ColumnOrName, zone: Column | str = EXCHANGE_ZONE
) -> Column:
    """Convert a timestamp to a wall-clock value in ``zone``."""
    return F.unix_micros(F.from_utc_timestamp(timestamp, zone))


def local_day(
    timestamp: ColumnOrName = "time", zone: Column | str = EXCHANGE_ZONE
) -> Column:
    """Return the local date of a timestamp in ``zone``."""
    return wall_clock_to_date(to_wall_clock(timestamp, zone))


def from_wall_clock(wall_clock: Column, zone: Column | str = EXCHANGE_ZONE) -> Column:
    """Convert a wall-clock value to UTC. DST gaps and overlaps use the pre-transition offset."""
    return F.to_utc_timestamp(F.timestamp_micros(wall_clock), zone)


def time_of_day(text: ColumnOrName) -> Column:
    """Parse an ``HH:mm:ss`` string into microseconds since midnight."""
    hours, minutes, seconds = (
        F.substring(text, pos, 2).cast("long") for pos in (1, 4, 7)
    )
    return hours * HOUR + minutes * MINUTE + seconds * SECOND


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / SECOND


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds, rounded down to an integer."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), SECOND)
