"""Exactly-once micro-batch writes to stored tables, even when Spark replays a batch."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickbook.plans.compaction import compact_crowded
from tickbook.schema import FEED_SCHEMA
from tickbook.sources.layout import TableLayout
from tickbook.sources.scans import scan_near
from tickbook.sources.scratch import cached
from tickbook.sources.table import ChunkTable
from tickbook.store import TickStore

QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger, with the store bound to the streaming query's Spark session."""

    store: TickStore
    own: TickStore
    """State tables private to this stream, stored next to its checkpoint."""
    rows: DataFrame
    stream_id: str
    number: int

    @property
    def progress(self) -> dict[str, int]:
        """The progress marker to commit atomically with this batch's changes to a table."""
        return {self.stream_id: self.number}

    def is_in(self, table: ChunkTable) -> bool:
        """Return whether this batch has already been committed to ``table``."""
        return table.log().progress.get(self.stream_id, -1) >= self.number

    def append(self, table: ChunkTable, df: DataFrame) -> None:
        """Append ``df`` unless this batch is already committed, then compact small files."""
        snapshot = table.log()
        if not self.is_in(table):
            table.commit(snapshot, table.stage(df), progress=self.progress)
        compact_crowded(table)

    @contextmanager
    def first_seen(
        self, df: DataFrame, key: str, time_column: str
    ) -> Iterator[DataFrame]:
        """Yield ``df`` deduplicated on ``key`` and ``time_column``, within and across batches.

        Duplicates can arrive arbitrarily late, so no watermark could safely evict these keys from
        streaming state. They are stored in a ledger table partitioned by day, and each batch reads
        only its own time ranges. The ledger is written last, so a replay yields the same new rows.
        """
        keys = [key, time_column]
        schema = StructType([FEED_SCHEMA[name] for name in keys])
        ledger = self.own.table(
            TableLayout(f"seen_{key}", schema, time_column, sort_by=(time_column, key))
        )
        new_df = df.dropDuplicates(keys).join(scan_near(ledger, df), keys, "left_anti")
        with cached(new_df):
            yield new_df
            self.append(ledger, new_df)


def get_stream_path(store: TickStore, name: str) -> str:
    """Return the directory for a stream's checkpoint and state."""
    return f"{store.path}/streams/{name}"


def configure_stream_writer(
    writer: DataStreamWriter, stream_path: str, every: str | None
) -> DataStreamWriter:
    """Set the checkpoint location and trigger: the interval ``every``, or else ``availableNow``."""
    writer = writer.option("checkpointLocation", f"{stream_path}/checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    store: TickStore,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    every: str | None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, calling ``batch_handler`` on each micro-batch."""
    stream_path = get_stream_path(store, name)
    stores: list[TickStore] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        if not stores:
            stores.extend(TickStore(spark, path) for path in (store.path, stream_path))
        # A new checkpoint resets batch IDs and gets a new query ID, so track progress per query ID.
        stream_id = (
            f"stream:{name}:{spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)}"
        )
        with cached(batch_df):
            batch_handler(MicroBatch(*stores, batch_df, stream_id, batch_id))

    return configure_stream_writer(
        stream.writeStream.foreachBatch(process_batch), stream_path, every
    ).start()
