"""Queries for table partitioning, compaction and storage statistics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickbook.functions.clock import utc_day
from tickbook.operators import storage
from tickbook.plans.compaction import compact, cutoff_day, read_with_compaction_status
from tickbook.plans.inventory import daily_inventory, day_report
from tickbook.plans.loading import load_rows
from tickbook.plans.parallel import run_concurrently
from tickbook.plans.refresh import refresh
from tickbook.queries.workspace import (
    read_raw_feed,
    create_store_with_external_history,
    create_store_with_copied_history,
    create_store_with_rollup,
)
from tickbook.sources.inputs import read_input
from tickbook.tables import DAILY_OHLC, DAILY_OPEN_DATA, TICKS

COMPACTION_TIME = datetime(2023, 11, 25, 6, tzinfo=UTC)
ADOPTION_TIME = datetime(2023, 12, 1, 6, tzinfo=UTC)


def create_tick_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ticks partitioned by UTC day and 16 fund slots, and report the row distribution."""
    ticks = create_store_with_copied_history(spark, data_dir).ticks.partitioned()
    return storage.row_profile(ticks, "chunk_day", "fund", "fund_slot").drop(
        "price_sum"
    )


def compact_tick_table(
    spark: SparkSession, data_dir: str, as_of: datetime = COMPACTION_TIME
) -> DataFrame:
    """Compact the tick chunks older than seven days, and profile the table by fund and expiry."""
    table = create_store_with_copied_history(spark, data_dir).ticks
    compact(table, as_of)
    group_keys = (utc_day().alias("chunk_day"), "fund", "expiry_date", "compacted")
    return storage.row_profile(read_with_compaction_status(table), *group_keys)


def adopt_tick_history(
    spark: SparkSession, data_dir: str, as_of: datetime = ADOPTION_TIME
) -> DataFrame:
    """Register external tick history, load the feed, compact old days and return a daily report."""
    store = create_store_with_external_history(spark, data_dir)
    load_rows(store, read_raw_feed(spark, data_dir))
    compact(store.ticks, as_of)
    return day_report(store.ticks)


def compact_ohlc_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = COMPACTION_TIME
) -> DataFrame:
    """Compact daily OHLC bars older than seven days and return all bars with compaction status."""
    table = create_store_with_rollup(spark, data_dir, DAILY_OHLC).table(
        DAILY_OHLC.layout
    )
    compact(table, as_of, DAILY_OHLC.compact_after)
    return read_with_compaction_status(table)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ticks and both rollups, and report their row, file and byte counts per day."""
    store = create_store_with_copied_history(spark, data_dir)
    run_concurrently(
        spark,
        lambda: refresh(store, DAILY_OHLC),
        lambda: refresh(store, DAILY_OPEN_DATA),
    )
    return daily_inventory(store)


def tick_table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick table's size from the file listing, in bytes and in human-readable form."""
    return storage.table_size(read_input(spark, data_dir, "storage_files"), TICKS.name)


def compression_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compression status and ratio of each tick chunk in the file listing."""
    return storage.compression_stats(
        read_input(spark, data_dir, "storage_files"), TICKS.name
    )


def rollup_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage size of each registered rollup in the file listing."""
    listing = read_input(spark, data_dir, "storage_files")
    return storage.rollup_sizes(listing, read_input(spark, data_dir, "rollup_views"))


def upkeep_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = COMPACTION_TIME
) -> DataFrame:
    """Report tick chunks due for compaction and orphaned files in the file listing."""
    listing = read_input(spark, data_dir, "storage_files")
    views = read_input(spark, data_dir, "rollup_views")
    return storage.maintenance_backlog(listing, views, TICKS.name, cutoff_day(as_of))
