"""Underlying fund price analytics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickbook.operators import bars, prices
from tickbook.operators.correlations import closest_peers
from tickbook.sources.inputs import read_ticks


def intraday_bars(
    spark: SparkSession,
    data_dir: str,
    widths_minutes: Sequence[int] = bars.WIDTHS_MINUTES,
) -> DataFrame:
    """Compute intraday OHLC bars of each fund's base price at the given bar widths."""
    return bars.intraday_bars(read_ticks(spark, data_dir), widths_minutes)


def gap_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each fund's price to the five-minute session grid, forward-filling gaps."""
    return prices.gap_filled(read_ticks(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overnight and close-to-close returns, a moving average and drawdown per fund."""
    return prices.daily_returns(read_ticks(spark, data_dir))


def realized_vs_implied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fund's realized intraday volatility with its implied volatility at the open."""
    return prices.realized_vs_implied(read_ticks(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's EWMA volatility from tick-to-tick returns over its full history."""
    return prices.ewma_volatility(read_ticks(spark, data_dir))


def fund_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's top five peers by correlation of daily returns."""
    return closest_peers(read_ticks(spark, data_dir))
