"""Incremental refresh of rollups from the tick table.

A rollup records the tick table version that each day reflects, so a refresh only processes chunks
changed by later commits. For append-only changes it reads just the new rows and merges them in, so
a single late tick does not trigger a scan of its whole day. Other changed chunks are rebuilt.

A rollup can instead be managed by a stream, whose rows need not be in the tick table. Such a rollup
is marked as stream-managed, is served as stored, and cannot be refreshed.
"""

from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.errors import StreamManagedRollupError
from tickbook.functions.clock import ONE_DAY, day_bucket, in_range
from tickbook.schema import BAR_SCHEMA
from tickbook.sources.commits import Commit, CommitLog, ChunksByCommit
from tickbook.sources.layout import (
    DAYS_PER_COMMIT,
    Chunk,
    between,
    batch_chunks_by_day,
    get_chunk_days,
)
from tickbook.sources.scans import TickSource, scan, scan_days
from tickbook.sources.scratch import cached, materialize
from tickbook.sources.table import ChunkTable
from tickbook.store import TickStore
from tickbook.tables import (
    DAILY_OHLC,
    DAILY_OPEN_DATA,
    RefreshPolicy,
    Rollup,
    whole_days,
)

WATERMARK_KEY = "reach"
STREAM_HANDOVER_KEY = "handed_over_at"
BUCKET_KEY = ["fund", "bucket"]


def _source_version(rollup: CommitLog, day: date) -> int:
    return rollup.progress.get(f"reflects:{day}", 0)


def source_version_progress(days: Iterable[date], version: int) -> dict[str, int]:
    """Build progress entries recording the tick table version that the given days reflect."""
    return {f"reflects:{day}": version for day in days}


def _watermark_from_log(rollup: CommitLog) -> date:
    return date.fromisoformat(rollup.progress.get(WATERMARK_KEY, date.min.isoformat()))


def get_watermark(store: TickStore, rollup: Rollup) -> date:
    """Return the date before which all days have been refreshed, initially ``date.min``."""
    return _watermark_from_log(store.table(rollup.layout).log())


def is_stream_managed(store: TickStore, rollup: Rollup) -> bool:
    """Return whether a stream manages the rollup, in which case its watermark is unbounded."""
    return get_watermark(store, rollup) == date.max


def stale_chunks(
    rollup: CommitLog, tick_log: CommitLog
) -> tuple[set[Chunk], set[Chunk]]:
    """Return tick chunks with changes missing from the rollup, and the subset rewritten since."""
    changed, rewritten = set(), set()
    for version, commit in enumerate(tick_log.commits, start=1):
        if not commit.bytes_before:
            affected = commit.chunks | commit.replaces
            changed |= {
                chunk
                for chunk in affected
                if version > _source_version(rollup, chunk[0])
            }
        rewritten |= changed & commit.replaces
    return changed, rewritten


def pending_work(
    rollup: CommitLog,
    tick_log: CommitLog,
    stale: set[Chunk],
    rewritten: set[Chunk],
    by_fund: bool,
) -> tuple[ChunksByCommit, set[Chunk], set[Chunk]]:
    """Return the tick chunks to read, the rollup chunks to merge into, and those to rebuild."""

    def to_rollup_chunk(chunk: Chunk) -> Chunk:
        return chunk if by_fund else (chunk[0], None)

    to_rebuild = {
        to_rollup_chunk(c)
        for c in stale
        if c in rewritten or not _source_version(rollup, c[0])
    }

    def is_new(chunk: Chunk, commit: Commit, version: int) -> bool:
        return (
            chunk in stale
            and version > _source_version(rollup, chunk[0])
            and not commit.bytes_before
        )

    to_read = {}
    for version, commit in enumerate(tick_log.commits, start=1):
        live = tick_log.live.get(commit, ())
        if needed := {
            c
            for c in live
            if to_rollup_chunk(c) in to_rebuild or is_new(c, commit, version)
        }:
            to_read[commit] = frozenset(needed)
    return to_read, set(map(to_rollup_chunk, stale)) - to_rebuild, to_rebuild


def _next_watermark(
    rollup: CommitLog, tick_log: CommitLog, start: date | None, end: date | None
) -> date:
    """Advance the watermark to the end of a refresh, unless that would skip unrefreshed days."""
    current = _watermark_from_log(rollup)
    if start is not None and between(tick_log.chunks, current, start):
        return current
    return max(
        current,
        end or max((day + ONE_DAY for day, _ in tick_log.chunks), default=current),
    )


def _require_refreshable_table(store: TickStore, rollup: Rollup) -> ChunkTable:
    if is_stream_managed(store, rollup):
        raise StreamManagedRollupError(
            f"a stream keeps {rollup.name}; reset it to rebuild it from ticks"
        )
    return store.table(rollup.layout)


def refresh(
    store: TickStore,
    rollup: Rollup,
    start: date | None = None,
    end: date | None = None,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> list[date]:
    """Refresh the full UTC days between ``start`` and ``end``, and return the days that changed.

    An interrupted refresh retains the batches of days it has already committed.
    """
    first_day, end_day = whole_days(start, end)
    table = _require_refreshable_table(store, rollup)
    base_log = table.log()
    tick_log = store.ticks.log()
    changed, rewritten = stale_chunks(base_log, tick_log)
    batches = list(
        batch_chunks_by_day(between(changed, first_day, end_day), days_per_commit)
    )
    for batch in batches:
        to_read, to_merge, to_rebuild = pending_work(
            base_log, tick_log, batch, rewritten, table.layout.by_fund
        )
        rows = rollup.build_in_bulk(store.ticks.read(to_read))
        if stored_chunks := base_log.holding(to_merge):
            rows = rollup.merge(rows.unionByName(table.read(stored_chunks)))
        batch_end = (
            end_day if batch is batches[-1] else get_chunk_days(batch)[-1] + ONE_DAY
        )
        watermark = _next_watermark(base_log, tick_log, first_day, batch_end)
        progress = {
            **source_version_progress(get_chunk_days(batch), tick_log.version),
            WATERMARK_KEY: watermark.isoformat(),
        }
        base_log = table.commit(
            base_log, table.stage(rows), to_merge | to_rebuild, progress
        )
    if (
        watermark := _next_watermark(base_log, tick_log, first_day, end_day)
    ) != _watermark_from_log(base_log):
        table.commit(base_log, progress={WATERMARK_KEY: watermark.isoformat()})
    return get_chunk_days(set().union(*batches))


def apply_policy(
    store: TickStore,
    rollup: Rollup,
    as_of: datetime,
    policy: RefreshPolicy | None = None,
) -> list[date]:
    """Refresh the days covered at ``as_of`` by ``policy``, defaulting to the rollup's policy."""
    return refresh(store, rollup, *(policy or rollup.policy).days(as_of))


def reset(store: TickStore, rollup: Rollup) -> None:
    """Truncate a rollup and switch it back to batch refresh. Its stream must be stopped first."""
    table = store.table(rollup.layout)
    base_log = table.log()
    progress = {
        **source_version_progress(get_chunk_days(base_log.chunks), 0),
        WATERMARK_KEY: date.min.isoformat(),
    }
    table.commit(base_log, replaces=base_log.chunks, progress=progress)


def merge_into(
    table: ChunkTable,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    progress: Mapping[str, Any],
) -> None:
    """Merge aggregated rows into a table, rewriting only the chunks whose values change."""
    base_log = table.log()
    with cached(updates):
        stored_chunks = (
            base_log.holding(table.layout.chunks_of(updates)) if base_log.live else {}
        )
        if not stored_chunks:
            table.commit(base_log, table.stage(updates), progress=progress)
            return
        stored = table.read(stored_chunks)
        with cached(
            merge_fn(updates.unionByName(stored)).select(stored.columns)
        ) as merged:
            changed = table.layout.chunks_of(merged.subtract(stored))
            staged = (
                table.stage(table.layout.within(merged, changed)) if changed else None
            )
            table.commit(base_log, staged, changed, progress)


def hand_over_to_stream(store: TickStore, rollup: Rollup) -> CommitLog:
    """Mark the rollup as stream-managed, after a final refresh so that no stored tick is missed.

    Returns the tick table's commit log as of the handover. Later calls return the same log.
    """
    table = store.table(rollup.layout)
    if not is_stream_managed(store, rollup):
        version = store.ticks.log().version
        refresh(store, rollup)
        table.commit(
            table.log(),
            progress={
                WATERMARK_KEY: date.max.isoformat(),
                STREAM_HANDOVER_KEY: version,
            },
        )
    return CommitLog(
        store.ticks.log().commits[: table.log().progress[STREAM_HANDOVER_KEY]]
    )


def merge_stream_ticks(
    store: TickStore, rollup: Rollup, ticks: DataFrame, progress: Mapping[str, Any]
) -> None:
    """Mark a rollup as stream-managed and merge ticks directly into it."""
    hand_over_to_stream(store, rollup)
    merge_into(store.table(rollup.layout), rollup.build(ticks), rollup.merge, progress)


def read_realtime(
    store: TickStore, rollup: Rollup, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read the rollup for the UTC days in ``[start, end)``.

    Days before the watermark are read from the stored table; the rest are aggregated from ticks.
    """
    table = store.table(rollup.layout)
    rollup_log = table.log()
    watermark = _watermark_from_log(rollup_log)
    materialized = table.read(
        rollup_log.holding(
            between(rollup_log.chunks, start, min(watermark, end or watermark))
        )
    )
    tail = rollup.build(
        scan(store.ticks, start=max(watermark, start or watermark), end=end)
    )
    return materialized.withColumn("materialized", F.lit(True)).unionByName(
        tail.withColumn("materialized", F.lit(False))
    )


def _refresh_action(policy: RefreshPolicy, as_of: datetime) -> Column:
    start, end = policy.days(as_of)
    return (
        F.when(~in_range("bucket", start, None), "too_old")
        .when(~in_range("bucket", None, end), "too_new")
        .otherwise("refresh")
    )


def changed_buckets(
    source: TickSource, feed_rows: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the (fund, day) buckets invalidated by new rows, with each rollup's refresh action."""
    bucket = day_bucket().alias("bucket")
    changed = feed_rows.groupBy("fund", bucket).agg(
        F.count("*").alias("new_rows"), F.max("sent_at").alias("last_sent_at")
    )
    stored_counts = scan_days(source, feed_rows).groupBy("fund", bucket).count()
    return changed.join(stored_counts, BUCKET_KEY, "left").select(
        *changed.columns,
        F.coalesce("count", F.lit(0)).alias("stored_rows"),
        _refresh_action(DAILY_OHLC.policy, as_of).alias("ohlc_action"),
        _refresh_action(DAILY_OPEN_DATA.policy, as_of).alias("open_data_action"),
    )


def _find_drifted_bars(expected_bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    def differs_from_stored(*columns: str) -> Column:
        stored = F.struct(*(F.col(f"stored.{name}") for name in columns))
        return ~F.struct(*columns).eqNullSafe(stored)

    stored_bars = stored_bars.select(*BUCKET_KEY, F.struct("*").alias("stored"))
    return (
        expected_bars.join(stored_bars, BUCKET_KEY, "left")
        .where(differs_from_stored(*BAR_SCHEMA.names))
        .select(
            *BAR_SCHEMA.names,
            F.coalesce("stored.observations", F.lit(0)).alias("stored_observations"),
            differs_from_stored("open", "high", "low", "close").alias("prices_changed"),
        )
    )


def repair_drift(
    store: TickStore, as_of: datetime, every_day: bool = False
) -> DataFrame:
    """Repair and return the OHLC bars whose ticks arrived too late for the refresh window.

    Only days whose ticks have changed since their last refresh are compared, unless ``every_day``
    is set. Days without drift are not rewritten.
    """
    table = _require_refreshable_table(store, DAILY_OHLC)
    base_log = table.log()
    tick_log = store.ticks.log()
    candidate_chunks = (
        tick_log.chunks if every_day else stale_chunks(base_log, tick_log)[0]
    )
    days = set(
        get_chunk_days(
            between(candidate_chunks, None, DAILY_OHLC.policy.days(as_of)[0])
        )
    )
    source_ticks = store.ticks.read(
        tick_log.holding(c for c in tick_log.chunks if c[0] in days)
    )
    stored_bars = table.read(base_log.holding((day, None) for day in days))
    drift = materialize(
        _find_drifted_bars(DAILY_OHLC.build(source_ticks), stored_bars), "drift"
    )
    if days:
        drifted_chunks = table.layout.chunks_of(drift)
        unchanged = table.read(base_log.holding(drifted_chunks)).join(
            drift, BUCKET_KEY, "left_anti"
        )
        repaired = unchanged.unionByName(drift.select(*BAR_SCHEMA.names))
        table.commit(
            base_log,
            table.stage(repaired),
            drifted_chunks,
            source_version_progress(days, tick_log.version),
        )
    return drift
