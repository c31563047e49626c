"""Streaming queries that process all files in a data directory and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from tickbook.queries.workspace import (
    create_empty_store,
    create_store_with_external_history,
    create_store_with_rollup,
)
from tickbook.sources.inputs import read_ticks, stream_input
from tickbook.streaming import closed_days, ingest, live, marks, rollups
from tickbook.tables import (
    DAILY_OHLC,
    DAILY_OPEN_DATA,
    LIVE_CHAINS,
    LIVE_EXPIRIES,
    MAINTAINED_ROLLUPS,
    MATCHED_MARKS,
    TICK_SESSIONS,
)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "pricing_feed")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed stream to the tick table exactly once, quarantining invalid rows."""
    store = create_empty_store(spark)
    ingest.ingest(store, _read_feed_stream(spark, data_dir)).awaitTermination()
    return store.ticks.read()


def stream_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, refresh both rollups after each micro-batch and return the OHLC bars."""
    store = create_store_with_external_history(spark, data_dir)
    ingest.ingest(
        store, _read_feed_stream(spark, data_dir), rollups=MAINTAINED_ROLLUPS
    ).awaitTermination()
    return store.table(DAILY_OHLC.layout).read()


def stream_daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily OHLC bars from the feed stream, accepting rows up to 14 days late."""
    store = create_store_with_rollup(spark, data_dir, DAILY_OHLC)
    rollups.follow_daily_bars(
        store, _read_feed_stream(spark, data_dir)
    ).awaitTermination()
    return store.table(DAILY_OHLC.layout).read()


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each daily OHLC bar once, when the 14-day watermark finalizes it."""
    store = create_empty_store(spark)
    closed_days.replay_history(store, read_ticks(spark, data_dir))
    return closed_days.read_closed_bars(store)


def stream_open_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each option's opening row, replacing it when an earlier row arrives."""
    store = create_empty_store(spark)
    rollups.follow_opening_rows(
        store, _read_feed_stream(spark, data_dir)
    ).awaitTermination()
    return store.table(DAILY_OPEN_DATA.layout).read()


def stream_expiry_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each tick's expiry-level values as option rows arrive."""
    store = create_empty_store(spark)
    rollups.follow_expiries(
        store, _read_feed_stream(spark, data_dir)
    ).awaitTermination()
    return store.table(LIVE_EXPIRIES).read()


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of each fund's option chain at its latest tick."""
    store = create_empty_store(spark)
    live.follow_chains(store, _read_feed_stream(spark, data_dir)).awaitTermination()
    return store.table(LIVE_CHAINS).read()


def stream_tick_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each fund's ticks to expose outages and late-arriving data."""
    store = create_empty_store(spark)
    live.follow_sessions(store, _read_feed_stream(spark, data_dir)).awaitTermination()
    return store.table(TICK_SESSIONS).read()


def stream_join_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the option mark stream with the underlying price stream."""
    store = create_empty_store(spark)
    mark_streams = (
        stream_input(spark, data_dir, name)
        for name in ("option_marks", "underlying_marks")
    )
    marks.match_marks(store, *mark_streams).awaitTermination()
    return store.table(MATCHED_MARKS).read()
