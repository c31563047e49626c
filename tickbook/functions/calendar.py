"""Trading calendar implemented as date expressions, avoiding joins to a holiday table."""

from calendar import FRIDAY, MONDAY, SATURDAY, THURSDAY
from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbook.functions.numeric import ColumnOrName, column, floor_div

NO_START_YEAR = 0

# US federal holidays on a fixed date: month, day, first year.
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, NO_START_YEAR),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, NO_START_YEAR),
    "Veterans Day": (11, 11, NO_START_YEAR),
    "Christmas Day": (12, 25, NO_START_YEAR),
}

# US federal holidays on a weekday: month, weekday, earliest day of the month, first year.
WEEKDAY_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, MONDAY, 15, 1986),
    "Washington's Birthday": (2, MONDAY, 15, NO_START_YEAR),
    "Memorial Day": (5, MONDAY, 25, NO_START_YEAR),
    "Labor Day": (9, MONDAY, 1, NO_START_YEAR),
    "Columbus Day": (10, MONDAY, 8, NO_START_YEAR),
    "Thanksgiving Day": (11, THURSDAY, 22, NO_START_YEAR),
}

WEEKS_PER_YEAR = 52


def _observances() -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (month, day, weekday, shift, first_year) for every possible holiday observance.

    Saturday holidays are observed on the preceding Friday, Sunday holidays on the next Monday.
    """
    for month, day, first_year in FIXED_HOLIDAYS.values():
        unshifted = ((weekday, 0) for weekday in range(MONDAY, SATURDAY))
        for weekday, shift in (*unshifted, (FRIDAY, -1), (MONDAY, 1)):
            observed = date(2001, month, day) + timedelta(days=shift)
            yield observed.month, observed.day, weekday, shift, first_year
    for month, weekday, earliest_day, first_year in WEEKDAY_HOLIDAYS.values():
        for day in range(earliest_day, earliest_day + 7):
            yield month, day, weekday, 0, first_year


def _day_code[N: (int, Column)](month: N, day: N, weekday: N) -> N:
    return month * 1000 + day * 10 + weekday


_OBSERVANCES = ", ".join(
    f"{_day_code(month, day, weekday)}, struct({shift} AS shift, {first_year} AS first_year)"
    for month, day, weekday, shift, first_year in _observances()
)


def _lookup_observance(day: ColumnOrName) -> Column:
    lookup_key = _day_code(F.month(day), F.dayofmonth(day), F.weekday(day))
    return F.try_element_at(F.expr(f"map({_OBSERVANCES})"), lookup_key)


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.weekday(day) >= int(SATURDAY)


def is_holiday(day: ColumnOrName) -> Column:
    """Return whether a US federal holiday is observed on the date."""
    return F.coalesce(
        F.year(day) >= _lookup_observance(day)["first_year"], F.lit(False)
    )


def nominal_holiday(day: ColumnOrName) -> Column:
    """Return an observed holiday's date before any weekend shift, or null for a non-holiday."""
    return F.when(is_holiday(day), F.date_sub(day, _lookup_observance(day)["shift"]))


def is_trading_day(day: ColumnOrName) -> Column:
    """Return whether the market is open on the date."""
    return ~is_weekend(day) & ~is_holiday(day)


def dates_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of the dates in the inclusive range, or null if ``start > end``."""
    return F.when(column(start) <= column(end), F.sequence(start, end))


def trading_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of the trading days in the inclusive range, or null if ``start > end``."""
    return F.filter(dates_between(start, end), is_trading_day)


def weekly_expiries(
    day: ColumnOrName, count: ColumnOrName, horizon: ColumnOrName
) -> Column:
    """Return an array of the first ``count`` Fridays after a date.

    Holiday Fridays on or before ``horizon`` are skipped, not rescheduled; later ones are kept.
    """
    count = F.greatest(count, F.lit(0))
    # Each fixed holiday is observed on at most one of 52 consecutive Fridays.
    max_closures = len(FIXED_HOLIDAYS)
    buffer_weeks = max_closures * (floor_div(count, WEEKS_PER_YEAR - max_closures) + 1)
    first_friday = F.next_day(day, "Fri")
    last_friday = F.date_add(first_friday, (7 * (count + buffer_weeks)).cast("int"))
    fridays = F.sequence(first_friday, last_friday, F.expr("INTERVAL 7 DAYS"))
    expiries = F.filter(
        fridays, lambda friday: (friday > column(horizon)) | ~is_holiday(friday)
    )
    return F.slice(expiries, 1, count)
