"""Streaming rollups updated directly from the feed, without waiting for a refresh.

Rows may be weeks late, which is too long to hold groups in streaming state. The stored table acts
as the state instead: each micro-batch is aggregated and merged into only the affected chunks. From
its first batch on, the stream owns the rollup, and refreshes skip it.
"""

from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbook.functions.clock import ONE_MICROSECOND
from tickbook.functions.constraints import is_valid
from tickbook.operators.rollups import expiry_values
from tickbook.plans.loading import FEED_ROWS
from tickbook.plans.refresh import merge_stream_ticks, hand_over_to_stream, merge_into
from tickbook.schema import EXPIRY_SCHEMA, TICK_KEY
from tickbook.sources.ledger import exclude_loaded_rows
from tickbook.store import TickStore
from tickbook.streaming.batches import MicroBatch, for_each_batch
from tickbook.tables import DAILY_OHLC, DAILY_OPEN_DATA, LIVE_EXPIRIES

MAX_LATENESS = DAILY_OHLC.policy.start_offset
STATUS_COUNTS_KEY = "stream_verdicts"


def _merge_bars(batch: MicroBatch) -> None:
    store = batch.store
    with batch.first_seen(batch.rows, "row_id", "sent_at") as deduped_df:
        if not batch.is_in(store.table(DAILY_OHLC.layout)):
            counts = get_status_counts(store)
            counts.update(dict(deduped_df.groupBy("verdict").count().collect()))
            accepted_df = deduped_df.where(F.col("verdict") == "accepted")
            new_df = exclude_loaded_rows(
                store.ticks,
                hand_over_to_stream(store, DAILY_OHLC),
                FEED_ROWS,
                accepted_df,
            )
            merge_stream_ticks(
                store, DAILY_OHLC, new_df, {**batch.progress, STATUS_COUNTS_KEY: counts}
            )


def follow_daily_bars(
    store: TickStore,
    feed: DataFrame,
    every: str | None = None,
    max_lateness: timedelta = MAX_LATENESS,
) -> StreamingQuery:
    """Stream the feed into ``daily_ohlc``. Lateness is based on ``sent_at``, not arrival order."""
    lateness_micros = F.unix_micros("sent_at") - F.unix_micros("time")
    status = (
        F.when(~is_valid(), "invalid")
        .when(lateness_micros > max_lateness // ONE_MICROSECOND, "too_late")
        .otherwise("accepted")
    )
    classified_df = feed.select(
        "row_id", "sent_at", *TICK_KEY, "base_price", status.alias("verdict")
    )
    return for_each_batch(store, DAILY_OHLC.name, classified_df, _merge_bars, every)


def get_status_counts(store: TickStore) -> Counter[str]:
    """Return the ``accepted``, ``invalid`` and ``too_late`` row counts of ``follow_daily_bars``."""
    return Counter(
        store.table(DAILY_OHLC.layout).log().progress.get(STATUS_COUNTS_KEY, {})
    )


def _merge_opening_rows(batch: MicroBatch) -> None:
    if not batch.is_in(batch.store.table(DAILY_OPEN_DATA.layout)):
        merge_stream_ticks(batch.store, DAILY_OPEN_DATA, batch.rows, batch.progress)


def follow_opening_rows(
    store: TickStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream valid ticks into ``daily_open_data``.

    Duplicates cannot change the result, so no deduplication is needed.
    """
    valid_df = feed.where(is_valid())
    return for_each_batch(
        store, DAILY_OPEN_DATA.name, valid_df, _merge_opening_rows, every
    )


def _merge_expiries(batch: MicroBatch) -> None:
    table = batch.store.table(LIVE_EXPIRIES)
    if not batch.is_in(table):
        merge_into(table, expiry_values(batch.rows), expiry_values, batch.progress)


def follow_expiries(
    store: TickStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream the expiry-level values of every valid tick into ``live_expiries``."""
    valid_df = feed.where(is_valid()).select(*EXPIRY_SCHEMA.names)
    return for_each_batch(store, LIVE_EXPIRIES.name, valid_df, _merge_expiries, every)
