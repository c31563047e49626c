"""Table layouts, rollup definitions and refresh policies for a tick store."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tickbook.functions.clock import ONE_DAY, ONE_MICROSECOND, as_utc
from tickbook.operators.bars import daily_bars, merge_bars
from tickbook.operators.rollups import opening_candidates, opening_rows
from tickbook.operators.sessions import SESSION_SCHEMA
from tickbook.operators.sketches import (
    SKETCH_SCHEMA,
    daily_option_sketches,
    merge_sketches,
)
from tickbook.schema import (
    BAR_SCHEMA,
    EXPIRY_SCHEMA,
    FEED_SCHEMA,
    OPENING_SCHEMA,
    OPTION_KEY,
    TICK_KEY,
    TICK_SCHEMA,
)
from tickbook.sources.layout import TableLayout

COMPACT_AFTER = timedelta(days=7)
MAINTENANCE_INTERVAL = timedelta(hours=12)


def whole_days(start: date | None, end: date | None) -> tuple[date | None, date | None]:
    """Return the half-open range of complete UTC days between ``start`` and ``end``."""
    first_day = start and (as_utc(start) - ONE_MICROSECOND).date() + ONE_DAY
    return first_day, end and as_utc(end).date()


@dataclass(frozen=True)
class RefreshPolicy:
    """A refresh window as offsets back from the run time; no start offset means all history."""

    start_offset: timedelta | None
    end_offset: timedelta

    def days(self, as_of: datetime) -> tuple[date | None, date]:
        """Return the half-open range of UTC days covered by a refresh at ``as_of``."""
        as_of = as_utc(as_of)
        start = None if self.start_offset is None else as_of - self.start_offset
        return whole_days(start, as_of - self.end_offset)


@dataclass(frozen=True)
class Rollup:
    """A materialized daily aggregate of the ticks."""

    layout: TableLayout
    build: Callable[[DataFrame], DataFrame]
    """Aggregates ticks into rollup rows."""
    merge: Callable[[DataFrame], DataFrame]
    """Merges partial aggregates built from different ticks into combined rollup rows."""
    policy: RefreshPolicy
    compact_after: timedelta | None = None
    candidates: Callable[[DataFrame], DataFrame] | None = None
    """Optional narrow pre-filter that drops ticks that cannot affect the result."""

    def build_in_bulk(self, ticks: DataFrame) -> DataFrame:
        """Run ``build`` after the optional pre-filter, which is faster for whole days of ticks."""
        return self.build(self.candidates(ticks) if self.candidates else ticks)

    @property
    def name(self) -> str:
        return self.layout.name


# Recent days are mostly queried by tick time and older days by expiry, so compaction re-sorts them.
TICKS = TableLayout(
    "raw_pricing",
    TICK_SCHEMA,
    time_column="time",
    sort_by=("fund", "time", "expiry_date", "strike"),
    compact_by=("fund", "expiry_date", "time", "strike"),
    by_fund=True,
    checked=True,
)

DAILY_OHLC = Rollup(
    TableLayout("daily_ohlc", BAR_SCHEMA, time_column="bucket", sort_by=("fund",)),
    build=daily_bars,
    merge=merge_bars,
    policy=RefreshPolicy(start_offset=timedelta(days=14), end_offset=timedelta(days=1)),
    compact_after=COMPACT_AFTER,
)

DAILY_OPEN_DATA = Rollup(
    TableLayout(
        "daily_open_data", OPENING_SCHEMA, "bucket", sort_by=OPTION_KEY, by_fund=True
    ),
    build=opening_rows,
    merge=opening_rows,
    policy=RefreshPolicy(start_offset=None, end_offset=timedelta(days=1)),
    candidates=opening_candidates,
)

DAILY_OPTION_SKETCHES = Rollup(
    TableLayout(
        "daily_option_sketches", SKETCH_SCHEMA, time_column="bucket", sort_by=("fund",)
    ),
    build=daily_option_sketches,
    merge=merge_sketches,
    policy=RefreshPolicy(start_offset=None, end_offset=timedelta(days=1)),
)

# Maintenance refreshes the first two rollups; the sketches are refreshed on demand.
MAINTAINED_ROLLUPS = (DAILY_OHLC, DAILY_OPEN_DATA)
ROLLUPS = {
    rollup.name: rollup for rollup in (*MAINTAINED_ROLLUPS, DAILY_OPTION_SKETCHES)
}

QUARANTINE = TableLayout(
    "quarantine",
    StructType([*FEED_SCHEMA, StructField("bad_columns", StringType())]),
    time_column="sent_at",
    sort_by=("row_id",),
)

REJECTED_BATCHES = TableLayout(
    "rejected_batches",
    StructType(
        [
            FEED_SCHEMA["batch_id"],
            FEED_SCHEMA["sent_at"],
            StructField("row_count", LongType()),
            StructField("bad_rows", LongType()),
            StructField("reason", StringType()),
        ]
    ),
    time_column="sent_at",
    sort_by=("batch_id",),
)

DROPPED_MARKS = TableLayout(
    "dropped_marks",
    StructType(
        [
            StructField("request_id", LongType()),
            StructField("mark_id", LongType()),
            TICK_SCHEMA["time"],
            TICK_SCHEMA["fund"],
            StructField("drop_reason", StringType()),
        ]
    ),
    time_column="time",
    sort_by=("request_id", "mark_id"),
)

MATCHED_MARKS = TableLayout(
    "matched_marks",
    StructType(
        [
            StructField("mark_id", LongType()),
            StructField("base_mark_id", LongType()),
            *(
                TICK_SCHEMA[n]
                for n in (*TICK_KEY, "expiry_date", "option_kind", "strike", "price")
            ),
            StructField("base_price", DoubleType()),
        ]
    ),
    time_column="time",
    sort_by=TICK_KEY,
)

LIVE_CHAINS = TableLayout(
    "live_chains",
    StructType([FEED_SCHEMA["row_id"], *TICK_SCHEMA]),
    time_column="time",
    sort_by=OPTION_KEY,
    by_fund=True,
)

LIVE_EXPIRIES = TableLayout(
    "live_expiries", EXPIRY_SCHEMA, "time", sort_by=TICK_KEY, by_fund=True
)

TICK_SESSIONS = TableLayout(
    "tick_sessions",
    SESSION_SCHEMA,
    time_column="last_time",
    sort_by=("fund", "first_time"),
)

LAYOUTS = {
    layout.name: layout
    for layout in (
        TICKS,
        *(rollup.layout for rollup in ROLLUPS.values()),
        *(QUARANTINE, REJECTED_BATCHES, DROPPED_MARKS),
        *(MATCHED_MARKS, LIVE_CHAINS, LIVE_EXPIRIES, TICK_SESSIONS),
    )
}
