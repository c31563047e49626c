"""Tick read queries for single and batched requests. Default arguments are example values."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickbook.operators import batch_reads, reads
from tickbook.plans import exports
from tickbook.plans.sql import run_sql
from tickbook.queries.rollups import daily_open_data
from tickbook.queries.workspace import create_store_with_copied_history
from tickbook.sources.inputs import read_input, read_ticks
from tickbook.sources.scratch import new_scratch_path

FUND = "QVZ1"
EXPIRY = date(2023, 11, 17)
MARKET_TIME = datetime(2023, 11, 16, 18, tzinfo=UTC)
# Exchange local time; the range spans a daylight saving time transition.
SNAPSHOT_START = datetime(2023, 11, 3, 15)
SNAPSHOT_END = datetime(2023, 11, 6, 18)

CLOSING_EXPIRY_VALUES = """
SELECT e.fund, e.time, e.expiry_date, e.expiry_time, bar.bucket, e.forward, e.base_volatility,
       bar.observations
FROM expiry_pricing e
JOIN daily_ohlc bar ON bar.fund = e.fund AND bar.close_time = e.time
WHERE e.expiry_cycle = :cycle AND e.time >= :start AND e.time < :end
"""


def day_data(
    spark: SparkSession, data_dir: str, fund: str = FUND, day: date = date(2023, 11, 6)
) -> DataFrame:
    """Return all rows for a fund and UTC day, newest first."""
    return reads.day_data(read_ticks(spark, data_dir), fund, day)


def open_data_daily(
    spark: SparkSession,
    data_dir: str,
    fund: str = FUND,
    start: date = date(2023, 11, 1),
    end: date = date(2023, 11, 7),
) -> DataFrame:
    """Return a fund's opening row per option and day in a date range, computed from raw ticks."""
    return reads.open_data_daily(read_ticks(spark, data_dir), fund, start, end)


def snapshot_latest(
    spark: SparkSession,
    data_dir: str,
    fund: str = FUND,
    start: datetime = SNAPSHOT_START,
    end: datetime = SNAPSHOT_END,
) -> DataFrame:
    """Return a fund's full option chain at its latest tick in a time range."""
    return reads.snapshot(read_ticks(spark, data_dir), fund, start, end, "desc")


def snapshot_earliest(
    spark: SparkSession,
    data_dir: str,
    fund: str = FUND,
    start: datetime = SNAPSHOT_START,
    end: datetime = SNAPSHOT_END,
) -> DataFrame:
    """Return a fund's full option chain at its earliest tick in a time range."""
    return reads.snapshot(read_ticks(spark, data_dir), fund, start, end, "asc")


def exact_snapshot(
    spark: SparkSession,
    data_dir: str,
    fund: str = FUND,
    time: datetime = datetime(2023, 11, 6, 8, 30),
) -> DataFrame:
    """Return a fund's full option chain at an exact timestamp."""
    return reads.exact_snapshot(read_ticks(spark, data_dir), fund, time)


def one_strike_series(
    spark: SparkSession,
    data_dir: str,
    fund: str = FUND,
    expiry: date = EXPIRY,
    strike: float = 3200.0,
) -> DataFrame:
    """Return the call and put history for a fund, expiry date and strike, newest first."""
    return reads.one_strike_series(read_ticks(spark, data_dir), fund, expiry, strike)


def expiry_history(
    spark: SparkSession, data_dir: str, fund: str = FUND, expiry: date = EXPIRY
) -> DataFrame:
    """Return the full history for a fund and expiry date, newest first."""
    return reads.expiry_history(read_ticks(spark, data_dir), fund, expiry)


def surface_slice(
    spark: SparkSession,
    data_dir: str,
    fund: str = FUND,
    moneyness: tuple[float, float] = (-0.01, 0.01),
    years: tuple[float, float] = (0.02, 0.1),
) -> DataFrame:
    """Return a fund's history for a region of the volatility surface, newest first."""
    return reads.surface_slice(read_ticks(spark, data_dir), fund, moneyness, years)


def time_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = datetime(2023, 11, 3, 12),
    end: datetime | None = datetime(2023, 11, 6, 19),
) -> DataFrame:
    """Return all funds' rows in a time range, newest first, using partition pruning by day."""
    return reads.time_range(
        create_store_with_copied_history(spark, data_dir).ticks, start, end
    )


def snapshot_all_funds(
    spark: SparkSession,
    data_dir: str,
    start: datetime = reads.SERIES_START,
    end: datetime = MARKET_TIME,
) -> DataFrame:
    """Return each fund's option chain at that fund's latest tick before a given time."""
    return reads.market_snapshot(read_ticks(spark, data_dir), start, end)


def chain_as_of(
    spark: SparkSession, data_dir: str, time: datetime = MARKET_TIME
) -> DataFrame:
    """Return the latest row for each unexpired option as of a given time."""
    return reads.chain_as_of(read_ticks(spark, data_dir), time)


def bound_sql_read(
    spark: SparkSession,
    data_dir: str,
    cycle: str = "WEEKLY",
    start: datetime = reads.SERIES_START,
    end: datetime = reads.SERIES_END,
) -> DataFrame:
    """Return each fund's expiry-level values at its daily close, using parameterized SQL."""
    parameters = {"cycle": cycle, "start": start, "end": end}
    return run_sql(read_ticks(spark, data_dir), CLOSING_EXPIRY_VALUES, parameters)


def batch_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all snapshot requests in one batch, exporting each matched option chain once."""
    requests = read_input(spark, data_dir, "read_requests")
    output_dir = new_scratch_path(spark, "snapshots")
    return exports.export_snapshots(
        read_ticks(spark, data_dir), requests, output_dir
    ).drop("fund")


def batch_strike_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all single-strike history requests in one batch."""
    requests = read_input(spark, data_dir, "read_requests")
    return batch_reads.strike_series(requests, read_ticks(spark, data_dir))


def batch_open_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all opening-row requests from the stored rollup, summarized per request and day."""
    requests = read_input(spark, data_dir, "read_requests")
    return batch_reads.opening_summaries(requests, daily_open_data(spark, data_dir))


def export_requested_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each requested (fund, day) once, and return the manifest."""
    requests = read_input(spark, data_dir, "read_requests")
    output_dir = new_scratch_path(spark, "exported-days")
    return exports.export_days(read_ticks(spark, data_dir), requests, output_dir).drop(
        "fund_key"
    )
