"""Streaming ingestion of the feed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickbook.plans.compaction import compact_crowded
from tickbook.plans.loading import load_rows
from tickbook.plans.parallel import run_concurrently
from tickbook.plans.refresh import refresh
from tickbook.store import TickStore
from tickbook.streaming.batches import MicroBatch, for_each_batch
from tickbook.tables import QUARANTINE, Rollup


def _load_batch(batch: MicroBatch, rollups: Sequence[Rollup]) -> None:
    """Load a batch, refresh rollups and compact. The shared loader ledger deduplicates replays."""
    store = batch.store
    load_rows(store, batch.rows)
    run_concurrently(
        store.spark, *(partial(refresh, store, rollup) for rollup in rollups)
    )
    for table in (store.ticks, store.table(QUARANTINE)):
        compact_crowded(table)


def ingest(
    store: TickStore,
    feed: DataFrame,
    every: str | None = None,
    rollups: Sequence[Rollup] = (),
) -> StreamingQuery:
    """Append valid rows to the tick table exactly once, however late, and quarantine invalid rows.

    The given ``rollups`` are refreshed after every micro-batch, so they stay consistent with the
    tick table, including the current day and late-arriving rows.
    """
    return for_each_batch(
        store, "ingest", feed, partial(_load_batch, rollups=rollups), every
    )
