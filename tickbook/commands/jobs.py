"""Commands that modify a store."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickbook.commands.options import (
    OPTIONAL_TIME_RANGE,
    FUND,
    OPTIONAL_DATE_RANGE,
    STORE,
    TABLE,
    CommandRegistry,
    clock,
    day,
    duration,
    moment,
    optional,
    required,
    seconds,
    boolean_flag,
    zone,
)
from tickbook.operators.feed import filter_valid_rows
from tickbook.operators.grid import LoadRequest
from tickbook.plans import compaction, corrections, loading, maintenance, refresh
from tickbook.sources.history import register_history
from tickbook.sources.inputs import read_feed, read_files, stream_files
from tickbook.store import TickStore
from tickbook.streaming import ingest, live, rollups
from tickbook.tables import LAYOUTS, MAINTAINED_ROLLUPS, ROLLUPS

COMMANDS = CommandRegistry()

FEED_STREAMS = {
    "ingest": ingest.ingest,
    "ingest-and-refresh": partial(ingest.ingest, rollups=MAINTAINED_ROLLUPS),
    "daily_ohlc": rollups.follow_daily_bars,
    "daily_open_data": rollups.follow_opening_rows,
    "live_expiries": rollups.follow_expiries,
    "live_chains": live.follow_chains,
    "tick_sessions": live.follow_sessions,
}

FEED = required("--feed", help="Parquet files of feed rows")
AS_OF = required(
    "--as-of", moment, help="the time of the run; UTC unless it has an offset"
)
ROLLUP = required("--rollup", choices=ROLLUPS)


@COMMANDS.add("create", required("--store", dest="path"), optional("--history"))
def _create(spark: SparkSession, **options: str) -> None:
    """Create an empty store, or one backed by existing Parquet history."""
    TickStore.create(spark, **options)


@COMMANDS.add(
    "adopt", STORE, required("--history", help="Parquet files of earlier ticks")
)
def _adopt(store: TickStore, history: str) -> None:
    """Validate existing tick files and register them with the store without modifying them."""
    register_history(store.ticks, history)


@COMMANDS.add(
    "ingest",
    STORE,
    required("--option-marks"),
    required("--underlying-marks"),
    FUND,
    required("--start", day, dest="start_date"),
    required("--end", day, dest="end_date"),
    optional("--open", clock, dest="open_time"),
    optional("--close", clock, dest="close_time"),
    optional(
        "--freq",
        seconds,
        dest="freq_seconds",
        help="the step between ticks, such as 5min",
    ),
    optional("--tz", zone),
    optional("--num-expiries", int),
    optional("--num-strikes", int),
    boolean_flag("--whole-days", "count whole days in the volatility time too"),
    optional(
        "--holiday-horizon",
        day,
        default=None,
        help="skip holiday Fridays up to this date",
    ),
    optional(
        "--load-id", default=None, help="by default the request itself names the load"
    ),
)
def _ingest(
    store: TickStore,
    option_marks: str,
    underlying_marks: str,
    load_id: str | None,
    whole_days: bool,
    holiday_horizon: date | None,
    **grid: Any,
) -> str:
    """Ingest a date range for one fund from option and underlying marks."""
    request = LoadRequest(**grid)
    loaded_df = loading.ingest_marks(
        store,
        request.to_frame(store.spark),
        read_files(store.spark, option_marks, "option_marks"),
        read_files(store.spark, underlying_marks, "underlying_marks"),
        load_id or request.load_id,
        whole_days,
        holiday_horizon,
    )
    return f"loaded {loaded_df.count()} new rows"


@COMMANDS.add("load", STORE, FEED)
def _load(store: TickStore, feed: str) -> DataFrame:
    """Load a feed by batch and show the rejected batches."""
    batch_status_df = loading.load_batches(store, read_feed(store.spark, feed))
    return batch_status_df.where("status = 'rejected'").orderBy("batch_id")


@COMMANDS.add("load-rows", STORE, FEED)
def _load_rows(store: TickStore, feed: str) -> str:
    """Load a feed's valid rows and quarantine the invalid ones."""
    return f"loaded {len(loading.load_rows(store, read_feed(store.spark, feed)))} days"


@COMMANDS.add("reload", STORE, FEED)
def _reload(store: TickStore, feed: str) -> DataFrame:
    """Overwrite the stored ticks for each (fund, day) in a feed."""
    return corrections.reload_fund_days(
        store.ticks, filter_valid_rows(read_feed(store.spark, feed))
    )


@COMMANDS.add("upsert", STORE, FEED)
def _upsert(store: TickStore, feed: str) -> DataFrame:
    """Upsert the latest version of each quote in a feed."""
    outcomes_df = corrections.upsert_quotes(
        store.ticks, filter_valid_rows(read_feed(store.spark, feed))
    )
    return outcomes_df.groupBy("outcome").count()


@COMMANDS.add("remove-repeats", STORE, *OPTIONAL_DATE_RANGE)
def _deduplicate(store: TickStore, **days: date) -> DataFrame:
    """Deduplicate ticks, keeping one row per option and timestamp."""
    deduplicated_df = corrections.remove_repeats(store.ticks, **days)
    return deduplicated_df.selectExpr(
        "count(*) AS kept", "coalesce(sum(copies - 1), 0) AS removed"
    )


@COMMANDS.add("refresh", STORE, ROLLUP, *OPTIONAL_TIME_RANGE)
def _refresh(store: TickStore, rollup: str, **bounds: datetime) -> str:
    """Refresh a rollup for the full days within a UTC time range (default: all days)."""
    return f"refreshed {len(refresh.refresh(store, ROLLUPS[rollup], **bounds))} days"


@COMMANDS.add("reset-rollup", STORE, ROLLUP)
def _reset_rollup(store: TickStore, rollup: str) -> None:
    """Truncate a rollup, such as a stream-managed one, so that refreshes rebuild it."""
    refresh.reset(store, ROLLUPS[rollup])


@COMMANDS.add(
    "apply-policy",
    STORE,
    ROLLUP,
    AS_OF,
    optional("--start-offset", duration),
    optional("--end-offset", duration),
)
def _apply_policy(
    store: TickStore, rollup: str, as_of: datetime, **offsets: timedelta
) -> str:
    """Refresh the days covered by a rollup's refresh policy."""
    policy = replace(ROLLUPS[rollup].policy, **offsets)
    return f"refreshed {len(refresh.apply_policy(store, ROLLUPS[rollup], as_of, policy))} days"


@COMMANDS.add(
    "repair", STORE, AS_OF, boolean_flag("--every-day", "also compare unchanged days")
)
def _repair(store: TickStore, **options: Any) -> DataFrame:
    """Repair OHLC bars affected by late-arriving rows outside the refresh window."""
    return refresh.repair_drift(store, **options)


@COMMANDS.add("compact", STORE, TABLE, AS_OF, optional("--older-than", duration))
def _compact(store: TickStore, table: str, **options: Any) -> str:
    """Compact the old chunks of a table."""
    return f"compacted {len(compaction.compact(store.table(LAYOUTS[table]), **options))} chunks"


@COMMANDS.add("maintain", STORE, FEED, AS_OF)
def _maintain(
    store: TickStore, feed: str, as_of: datetime
) -> maintenance.MaintenanceReport:
    """Run maintenance once: load new feed rows, refresh both rollups and compact."""
    return maintenance.run_maintenance(store, read_feed(store.spark, feed), as_of)


@COMMANDS.add(
    "stream", STORE, FEED, required("--job", choices=FEED_STREAMS), optional("--every")
)
def _stream(store: TickStore, feed: str, job: str, **trigger: str) -> None:
    """Stream feed files from a directory; without --every, process available files and stop."""
    stream_df = stream_files(store.spark, feed, "pricing_feed")
    FEED_STREAMS[job](store, stream_df, **trigger).awaitTermination()
