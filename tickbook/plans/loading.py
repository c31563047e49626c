"""Exactly-once appends to the tick table.

Feed rows and marks are deduplicated against the table's ledger of ingested ids. All loaders share
the ledger, so any of them can be interrupted, retried or rerun on an extended input and will append
only the missing rows. Rows without ids are loaded a full day at a time under a load id.

Days are committed atomically and in order, in batches large enough to keep the cluster busy. An
interruption loses at most one batch of work.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.errors import ConstraintError
from tickbook.functions.clock import ONE_DAY, in_range, utc_day
from tickbook.functions.constraints import is_valid
from tickbook.operators.feed import validate_batches, with_bad_columns
from tickbook.operators.joins import broadcast_if_small
from tickbook.operators.marks import marks_on_grid, requested_ticks, tick_rows
from tickbook.plans.parallel import run_concurrently
from tickbook.schema import FEED_SCHEMA, TICK_KEY
from tickbook.sources.layout import DAYS_PER_COMMIT, get_chunk_days
from tickbook.sources.ledger import DedupLedger, append_new
from tickbook.sources.scratch import cached, materialize
from tickbook.sources.table import ChunkTable
from tickbook.sources.writing import (
    collect_distinct_days,
    create_empty_df,
    require_columns,
)
from tickbook.store import TickStore
from tickbook.tables import DROPPED_MARKS, QUARANTINE, REJECTED_BATCHES

log = logging.getLogger(__name__)

# A producer may reset its id sequence, but a redelivered row keeps its original sent_at.
FEED_ROWS = DedupLedger("feed_rows", ("row_id", "sent_at"))
BATCH_REPORTS = DedupLedger("batch_reports", ("batch_id", "sent_at", "row_count"))
MARKS = DedupLedger("marks", ("load_id", "request_id", "mark_id"))


class CheckedKeys(NamedTuple):
    """The ledger keys, time, fund and ``valid`` flag of feed rows, plus days covering all rows."""

    rows: DataFrame
    days: list[date]

    def where(self, condition: str) -> "CheckedKeys":
        return CheckedKeys(self.rows.where(condition), self.days)


@contextmanager
def checked_keys(feed: DataFrame) -> Iterator[CheckedKeys]:
    """Validate a feed in one pass and cache only the columns needed to identify new rows."""
    require_columns(feed.columns, FEED_SCHEMA.names)
    with cached(
        feed.select(*FEED_ROWS.keys, *TICK_KEY, is_valid().alias("valid"))
    ) as keys:
        day = utc_day(F.when(F.col("valid"), F.col("time")).otherwise(F.col("sent_at")))
        yield CheckedKeys(keys, collect_distinct_days(keys.where(day.isNotNull()), day))


def _filter_day_range(
    rows: DataFrame, time_col: str, days: Sequence[date]
) -> DataFrame:
    return rows.where(in_range(time_col, days[0], days[-1] + ONE_DAY))


def committed_days(table: ChunkTable, load_id: str) -> dict[date, int]:
    """Return the row count of each day that ``append_once`` has committed for a load."""
    entries = (
        (*key.rpartition(":"), count) for key, count in table.log().progress.items()
    )
    return {
        date.fromisoformat(day): n
        for name, _, day, n in entries
        if name == f"load:{load_id}"
    }


def append_once(
    table: ChunkTable,
    rows: DataFrame,
    load_id: str,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> list[date]:
    """Append the UTC days of ``rows`` that this load has not committed yet, and return those days.

    Rows without ids cannot be deduplicated against stored rows, so the load fails before writing
    anything if the input row count of a committed day has changed.
    """
    require_columns(rows.columns, table.layout.schema.names)
    time_col = table.layout.time_column
    base_log = table.log()
    committed = committed_days(table, load_id)
    counts = dict(rows.groupBy(utc_day(time_col)).count().collect())
    if None in counts:
        raise ConstraintError("a row has no time")
    if changed := [
        day for day, count in counts.items() if committed.get(day, count) != count
    ]:
        raise ConstraintError(
            f"the input of {load_id} has changed since it loaded {min(changed)}"
        )
    pending = sorted(counts.keys() - committed.keys())
    for days in batched(pending, days_per_commit):
        staged = table.stage(
            _filter_day_range(rows, time_col, days).where(utc_day(time_col).isin(*days))
        )
        base_log = table.commit(
            base_log, staged, progress={f"load:{load_id}:{d}": counts[d] for d in days}
        )
        log.info(
            "%s: committed %s to %s in %s",
            load_id,
            days[0],
            days[-1],
            table.layout.name,
        )
    return pending


def _append_by_days(
    table: ChunkTable,
    rows: DataFrame,
    ledger: DedupLedger,
    among: DataFrame,
    days_per_commit: int,
    keys: CheckedKeys | None = None,
) -> list[date]:
    """Call ``append_new`` for each batch of days.

    The days come from ``keys`` if given, otherwise from ``among``, which is cheaper to scan than
    ``rows``.
    """
    time_col = table.layout.time_column
    loaded_days = []
    all_days = (
        keys.days
        if keys
        else collect_distinct_days(among.dropna(subset=time_col), utc_day(time_col))
    )
    for days in batched(all_days, days_per_commit):
        batch_keys = _filter_day_range(keys.rows, time_col, days) if keys else None
        if commit := append_new(
            table, _filter_day_range(rows, time_col, days), ledger, batch_keys
        ):
            loaded_days += get_chunk_days(commit.chunks)
            log.info("committed %s to %s in %s", days[0], days[-1], table.layout.name)
    return loaded_days


def load_batches(
    store: TickStore, feed: DataFrame, days_per_commit: int = DAYS_PER_COMMIT
) -> DataFrame:
    """Load a feed's valid batches, rejecting in full any batch that contains an invalid row.

    Returns the validation result of every batch. Results for rejected batches are also written to
    ``rejected_batches``.
    """
    batch_results = materialize(validate_batches(feed), "batch-verdicts")
    rejected = batch_results.where(F.col("status") == "rejected")
    accepted = feed.join(
        broadcast_if_small(rejected.select("batch_id")), "batch_id", "left_anti"
    )
    reports_table = store.table(REJECTED_BATCHES)
    run_concurrently(
        store.spark,
        partial(
            _append_by_days, store.ticks, accepted, FEED_ROWS, feed, days_per_commit
        ),
        partial(
            _append_by_days,
            reports_table,
            rejected,
            BATCH_REPORTS,
            rejected,
            days_per_commit,
        ),
    )
    return batch_results


def load_valid_rows(
    store: TickStore,
    feed: DataFrame,
    days_per_commit: int = DAYS_PER_COMMIT,
    keys: CheckedKeys | None = None,
) -> list[date]:
    """Load valid feed rows into the tick table and return the days that received new rows.

    Pass the feed's ``checked_keys`` as ``keys`` if they are already computed.
    """
    require_columns(feed.columns, FEED_SCHEMA.names)
    valid_rows = feed.where(is_valid())
    valid_keys = keys and keys.where("valid")
    return _append_by_days(
        store.ticks, valid_rows, FEED_ROWS, feed, days_per_commit, valid_keys
    )


def load_rows(
    store: TickStore,
    feed: DataFrame,
    days_per_commit: int = DAYS_PER_COMMIT,
    keys: CheckedKeys | None = None,
) -> list[date]:
    """Load valid feed rows and write invalid ones intact to ``quarantine`` with failure reasons.

    Given the feed's ``checked_keys``, only the part of the feed that contains new rows is read.
    Returns the days that received new ticks in this run.
    """
    require_columns(feed.columns, FEED_SCHEMA.names)
    invalid_rows = with_bad_columns(feed.where(~is_valid()))
    quarantine = store.table(QUARANTINE)
    invalid_keys = keys and keys.where("NOT valid")
    days, _ = run_concurrently(
        store.spark,
        partial(load_valid_rows, store, feed, days_per_commit, keys),
        partial(
            _append_by_days,
            quarantine,
            invalid_rows,
            FEED_ROWS,
            feed,
            days_per_commit,
            invalid_keys,
        ),
    )
    return days


def ingest_marks(
    store: TickStore,
    requests: DataFrame,
    option_marks: DataFrame,
    underlying_marks: DataFrame,
    load_id: str,
    whole_days: bool = False,
    holiday_horizon: date | None = None,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> DataFrame:
    """Join marks to the requested grids, derive the remaining columns and append the rows.

    ``load_id`` identifies the set of requests; within it, each mark is ingested once per request.
    Commits contain full trading days, even when a session spans two UTC days. Invalid marks that
    match a grid are written to ``dropped_marks``. Returns the rows written by this run, read back
    from their files with their request and mark ids.

    ``whole_days`` also counts days in the volatility time. ``holiday_horizon`` skips holiday
    Fridays up to that date instead of up to each request's end date.
    """
    requested = requested_ticks(
        requests, option_marks, underlying_marks, holiday_horizon
    )
    ticks = materialize(requested, "ticks")
    written_paths = []
    for trading_days in batched(
        collect_distinct_days(ticks, F.col("trade_date")), days_per_commit
    ):
        # One day of padding is enough because every UTC offset is under 24 hours.
        days = (trading_days[0] - ONE_DAY, trading_days[-1] + ONE_DAY)
        batch_ticks = ticks.where(
            F.col("trade_date").between(trading_days[0], trading_days[-1])
        )
        with cached(
            marks_on_grid(batch_ticks, _filter_day_range(option_marks, "time", days))
        ) as on_grid:
            # count() populates the cache; otherwise both writes would read and join the marks.
            if not on_grid.count():
                continue
            valid = tick_rows(on_grid, whole_days).withColumn("load_id", F.lit(load_id))
            dropped = on_grid.dropna(subset="drop_reason").withColumn(
                "load_id", F.lit(load_id)
            )
            commit, _ = run_concurrently(
                store.spark,
                partial(append_new, store.ticks, valid, MARKS, cached_keys=valid),
                partial(
                    append_new,
                    store.table(DROPPED_MARKS),
                    dropped,
                    MARKS,
                    cached_keys=dropped,
                ),
            )
        written_paths += [store.ticks.folder(commit.write_id)] if commit else []
    schema = f"request_id bigint, mark_id bigint, {store.ticks.layout.schema.toDDL()}"
    if not written_paths:
        return create_empty_df(store.spark, schema)
    return store.spark.read.schema(schema).parquet(
        *written_paths, recursiveFileLookup=True
    )
