"""Queries that build, refresh and read the daily rollups."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickbook.operators import bars, sketches
from tickbook.plans import refresh, sql
from tickbook.plans.loading import load_valid_rows
from tickbook.plans.maintenance import run_maintenance
from tickbook.plans.views import EXPIRY_VIEW
from tickbook.queries.workspace import (
    read_raw_feed,
    create_store_with_external_history,
    create_store_with_copied_history,
    create_store_with_rollup,
    read_valid_feed,
)
from tickbook.sources.inputs import input_path, read_ticks
from tickbook.store import TickStore
from tickbook.tables import (
    DAILY_OHLC,
    DAILY_OPEN_DATA,
    DAILY_OPTION_SKETCHES,
    MAINTENANCE_INTERVAL,
    TICKS,
    Rollup,
)

BACKFILL_TIME = datetime(2023, 11, 25, 6, tzinfo=UTC)
FIRST_UPKEEP_TIME = datetime(2023, 11, 29, 6, tzinfo=UTC)
REFRESH_TIME = datetime(2023, 12, 1, 6, tzinfo=UTC)


def _create_backfilled_store(
    spark: SparkSession, data_dir: str, rollup: Rollup, as_of: datetime | None = None
) -> TickStore:
    """Create a store and backfill the rollup, up to its policy cutoff if ``as_of`` is given."""
    store = create_store_with_external_history(spark, data_dir)
    refresh.refresh(store, rollup, end=as_of and as_of - rollup.policy.end_offset)
    return store


def _build_and_read_rollup(
    spark: SparkSession, data_dir: str, rollup: Rollup
) -> DataFrame:
    return create_store_with_rollup(spark, data_dir, rollup).table(rollup.layout).read()


def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the daily open, high, low and close of each fund's base price."""
    return _build_and_read_rollup(spark, data_dir, DAILY_OHLC)


def daily_open_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the daily opening row of every option."""
    return _build_and_read_rollup(spark, data_dir, DAILY_OPEN_DATA)


def expiry_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view with one row per tick and expiry."""
    sql.register_tick_file_views(spark, input_path(data_dir, TICKS.name))
    return spark.table(EXPIRY_VIEW)


def weekly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored daily OHLC bars into weekly bars."""
    return bars.weekly_bars(_build_and_read_rollup(spark, data_dir, DAILY_OHLC))


def approx_distinct_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fund's weekly and overall distinct option counts from stored daily sketches."""
    return sketches.distinct_options(
        _build_and_read_rollup(spark, data_dir, DAILY_OPTION_SKETCHES)
    )


def ohlc_refresh_full(
    spark: SparkSession, data_dir: str, as_of: datetime = BACKFILL_TIME
) -> DataFrame:
    """Backfill the empty OHLC rollup with all complete days up to one day before ``as_of``."""
    return (
        _create_backfilled_store(spark, data_dir, DAILY_OHLC, as_of)
        .table(DAILY_OHLC.layout)
        .read()
    )


def ohlc_refresh_window(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_TIME
) -> DataFrame:
    """Load the feed and refresh the OHLC bars from 14 days to 1 day before ``as_of``."""
    store = _create_backfilled_store(spark, data_dir, DAILY_OHLC)
    load_valid_rows(store, read_raw_feed(spark, data_dir))
    refresh.apply_policy(store, DAILY_OHLC, as_of)
    return store.table(DAILY_OHLC.layout).read()


def open_data_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_TIME
) -> DataFrame:
    """Load the feed and merge it into opening rows of any age, up to 1 day before ``as_of``."""
    store = _create_backfilled_store(spark, data_dir, DAILY_OPEN_DATA, BACKFILL_TIME)
    load_valid_rows(store, read_raw_feed(spark, data_dir))
    refresh.apply_policy(store, DAILY_OPEN_DATA, as_of)
    return store.table(DAILY_OPEN_DATA.layout).read()


def ohlc_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed without refreshing; return stored OHLC bars and newer ones computed on read."""
    store = _create_backfilled_store(spark, data_dir, DAILY_OHLC, BACKFILL_TIME)
    load_valid_rows(store, read_raw_feed(spark, data_dir))
    return refresh.read_realtime(store, DAILY_OHLC)


def changed_buckets(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_TIME
) -> DataFrame:
    """Return the fund-day buckets invalidated by the feed, with each rollup's policy action."""
    ticks = read_ticks(spark, data_dir)
    return refresh.changed_buckets(ticks, read_valid_feed(spark, data_dir), as_of)


def repair_rollup_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_TIME
) -> DataFrame:
    """Load the feed, then repair and return bars with late data older than the refresh window."""
    store = _create_backfilled_store(spark, data_dir, DAILY_OHLC)
    load_valid_rows(store, read_raw_feed(spark, data_dir))
    return refresh.repair_drift(store, as_of)


def scheduled_maintenance(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = FIRST_UPKEEP_TIME,
    last_run: datetime = REFRESH_TIME,
) -> DataFrame:
    """Run maintenance at 12-hour intervals over a time range and return the resulting OHLC bars."""
    store = create_store_with_copied_history(spark, data_dir)
    feed = read_raw_feed(spark, data_dir)
    refresh.refresh(store, DAILY_OHLC)
    for run_index in range((last_run - first_run) // MAINTENANCE_INTERVAL + 1):
        run_maintenance(store, feed, first_run + run_index * MAINTENANCE_INTERVAL)
    return store.table(DAILY_OHLC.layout).read()
