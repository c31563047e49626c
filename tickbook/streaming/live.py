"""Streaming jobs that maintain each fund's latest option chain and tick sessions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbook.functions.clock import as_utc, utc_day
from tickbook.functions.constraints import is_valid
from tickbook.operators.feed import deduplicate_feed
from tickbook.operators.rollups import latest_chains
from tickbook.operators.sessions import MAX_GAP, merge_sessions
from tickbook.schema import TICK_KEY
from tickbook.sources.layout import between
from tickbook.sources.writing import collect_distinct_days
from tickbook.store import TickStore
from tickbook.streaming.batches import MicroBatch, for_each_batch
from tickbook.tables import LIVE_CHAINS, TICK_SESSIONS


def _merge_chains(batch: MicroBatch) -> None:
    table = batch.store.table(LIVE_CHAINS)
    snapshot = table.log()
    if batch.is_in(table):
        return
    slots = {slot for _, slot in table.layout.chunks_of(batch.rows)}
    affected_chunks = {(day, slot) for day, slot in snapshot.chunks if slot in slots}
    chains = deduplicate_feed(
        latest_chains(
            batch.rows.unionByName(table.read(snapshot.holding(affected_chunks)))
        )
    )
    table.commit(snapshot, table.stage(chains), affected_chunks, batch.progress)


def follow_chains(
    store: TickStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the option chain for each fund's latest tick in ``live_chains``.

    Rows for the same tick are merged, a newer tick replaces the chain, and older ticks are ignored.
    """
    valid_df = feed.where(is_valid()).select(*LIVE_CHAINS.schema.names)
    return for_each_batch(store, LIVE_CHAINS.name, valid_df, _merge_chains, every)


def _to_partial_sessions(df: DataFrame, ticks: int, row_count: int) -> DataFrame:
    return df.select(
        "fund",
        F.col("time").alias("first_time"),
        F.col("time").alias("last_time"),
        F.lit(ticks).alias("ticks"),
        F.lit(row_count).alias("row_count"),
        F.col("sent_at").alias("last_sent_at"),
    )


def _merge_sessions(batch: MicroBatch, max_gap: timedelta) -> None:
    table = batch.store.table(TICK_SESSIONS)
    with (
        batch.first_seen(batch.rows, "row_id", "sent_at") as new_rows,
        batch.first_seen(new_rows, *TICK_KEY) as new_ticks,
    ):
        snapshot = table.log()
        days = [] if batch.is_in(table) else collect_distinct_days(new_rows, utc_day())
        if days:
            # Sessions are partitioned by end time, so those that ended earlier are pruned.
            affected_chunks = between(
                snapshot.chunks, (as_utc(days[0]) - max_gap).date(), None
            )
            existing_sessions = table.read(snapshot.holding(affected_chunks))
            partial_sessions = _to_partial_sessions(
                new_rows, ticks=0, row_count=1
            ).unionByName(_to_partial_sessions(new_ticks, ticks=1, row_count=0))
            sessions = merge_sessions(
                partial_sessions.unionByName(existing_sessions), max_gap
            )
            table.commit(
                snapshot, table.stage(sessions), affected_chunks, batch.progress
            )


def follow_sessions(
    store: TickStore,
    feed: DataFrame,
    every: str | None = None,
    max_gap: timedelta = MAX_GAP,
) -> StreamingQuery:
    """Maintain ``tick_sessions``. Late rows are always included and may merge two sessions."""
    valid_df = feed.where(is_valid()).select("row_id", "sent_at", *TICK_KEY)
    merge_batch = partial(_merge_sessions, max_gap=max_gap)
    return for_each_batch(store, TICK_SESSIONS.name, valid_df, merge_batch, every)
