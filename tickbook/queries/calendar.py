"""Trading calendar and grid queries derived from load requests."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.operators import grid
from tickbook.sources.inputs import read_input

SESSION_KEY = ("request_id", "trade_date")


def federal_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed US federal holidays in the overall date range of the load requests."""
    return grid.holidays(read_input(spark, data_dir, "load_requests"))


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading days of each load request, indexed from 0."""
    days = grid.trading_days(read_input(spark, data_dir, "load_requests"))
    return days.select(*SESSION_KEY, "fund", "day_index")


def expiry_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly expiries quoted on each trading day of each load request."""
    ladder = grid.expiry_ladder(read_input(spark, data_dir, "load_requests"))
    return ladder.select(*SESSION_KEY, "expiry_index", "fund", "expiry_date")


def tick_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick timestamps for every trading session of each load request."""
    ticks = grid.with_ticks(grid.sessions(read_input(spark, data_dir, "load_requests")))
    return ticks.select(*SESSION_KEY, "tick_index", "fund", "time")


def contract_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (tick, expiry, strike, option kind) expected in a full load of each request."""
    options = grid.contract_grid(read_input(spark, data_dir, "load_requests"))
    return options.select(
        *SESSION_KEY,
        "tick_index",
        "expiry_date",
        "strike",
        "option_kind",
        "fund",
        "time"
    )
