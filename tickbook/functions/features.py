"""Columns derived during ingestion: forward price, times to expiry and moneyness.

All are computed in double precision and are null where the formula is undefined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbook.conventions import (
    CALENDAR_YEAR_SECONDS,
    FORWARD_STEP,
    MIN_VOLA_YEARS,
    TRADING_YEAR_SECONDS,
)
from tickbook.functions.clock import DAY, SECOND, midnight, time_of_day
from tickbook.functions.numeric import ColumnOrName, double


def seconds_to_expiry(
    wall_clock: Column, expiry_date: ColumnOrName, expiry_time: ColumnOrName
) -> Column:
    """Return the seconds to expiry, ignoring DST transitions. Negative after expiry."""
    return (midnight(expiry_date) + time_of_day(expiry_time) - wall_clock) / SECOND


def forward_price(base_price: ColumnOrName, expiry_index: ColumnOrName) -> Column:
    """Return the base price plus a fixed-rate premium for each expiry after the nearest."""
    return double(base_price) * (1 + FORWARD_STEP * double(expiry_index))


def calendar_years(seconds: Column) -> Column:
    """Convert seconds to expiry into 365-day years."""
    return seconds / CALENDAR_YEAR_SECONDS


def volatility_years(
    seconds: Column, vol_clock: ColumnOrName, include_days: bool = False
) -> Column:
    """Convert seconds to expiry into 252-day years, scaled by the ``vol_clock`` rate.

    By the table's convention, only the intraday remainder counts unless ``include_days`` is set.
    """
    effective_seconds = (
        seconds if include_days else F.pmod(F.floor(seconds), F.lit(DAY // SECOND))
    )
    return double(vol_clock) * effective_seconds / TRADING_YEAR_SECONDS


def strike_moneyness(
    forward: ColumnOrName, strike: ColumnOrName, vola_years: ColumnOrName
) -> Column:
    """Return ``ln(forward / strike) / sqrt(vola_years)``, flooring time at ``MIN_VOLA_YEARS``."""
    years = double(vola_years)
    clamped_years = F.when(years < MIN_VOLA_YEARS, MIN_VOLA_YEARS).otherwise(years)
    return F.ln(F.try_divide(double(forward), double(strike))) / F.sqrt(clamped_years)


def basevol_moneyness(moneyness: ColumnOrName, base_volatility: ColumnOrName) -> Column:
    """Normalize strike moneyness by at-the-money volatility."""
    return F.try_divide(double(moneyness), double(base_volatility))
