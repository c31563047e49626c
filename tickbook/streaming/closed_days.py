"""Streaming aggregation that emits each daily price bar once it is final."""

from datetime import timedelta
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbook.functions.clock import ONE_MICROSECOND
from tickbook.functions.numeric import floor_div
from tickbook.operators.bars import bar_columns
from tickbook.schema import BAR_SCHEMA
from tickbook.sources import files
from tickbook.sources.inputs import MAX_BATCH_BYTES, stream_files
from tickbook.sources.table import new_write_id
from tickbook.sources.writing import write_parquet, write_settings
from tickbook.store import TickStore
from tickbook.streaming.batches import configure_stream_writer, get_stream_path
from tickbook.streaming.rollups import MAX_LATENESS
from tickbook.tables import TICKS

CLOSED_BARS = "closed_bars"
# Staged ticks compress so well that size-based splitting would assign a whole period to one task.
# Spark also counts an open cost per file, so capping file size bounds the rows each task sorts.
ROWS_PER_FILE = 100_000


def emit_closed_bars(
    store: TickStore,
    ticks: DataFrame,
    every: str | None = None,
    max_lateness: timedelta = MAX_LATENESS,
) -> StreamingQuery:
    """Append each daily bar once, when the latest tick is ``max_lateness`` past the day's end.

    State holds one bar per fund and open day, and the watermark evicts it when the bar is emitted.
    Late ticks for a closed day are dropped, so use ``replay_history`` for out-of-order files.
    """
    bars = (
        ticks.withWatermark("time", f"{max_lateness // ONE_MICROSECOND} microseconds")
        .groupBy("fund", F.window("time", "24 hours"))
        .agg(*bar_columns("base_price"))
        .withColumn("bucket", F.col("window.start"))
        .select(*BAR_SCHEMA.names)
    )
    stream_path = get_stream_path(store, CLOSED_BARS)
    writer = configure_stream_writer(
        bars.writeStream.format("parquet"), stream_path, every
    )
    with write_settings(store.spark):
        return writer.start(f"{store.path}/{CLOSED_BARS}")


def _stage_history_by_period(
    store: TickStore, history: DataFrame, period: timedelta
) -> str:
    """Stage the three required history columns once, partitioned by period, and return the path."""
    stream_path = get_stream_path(store, CLOSED_BARS)
    manifest_path = f"{stream_path}/staged.json"
    source_hash = sha256(repr(sorted(history.inputFiles())).encode()).hexdigest()
    if not files.exists(store.spark, manifest_path):
        period_id = floor_div(F.unix_micros("time"), period // ONE_MICROSECOND).alias(
            "period"
        )
        prices = history.select("time", "fund", "base_price", period_id)
        write_id = new_write_id()
        write_parquet(
            prices,
            f"{stream_path}/{write_id}",
            "period",
            maxRecordsPerFile=ROWS_PER_FILE,
        )
        files.publish_json(
            store.spark, manifest_path, {"source": source_hash, "name": write_id}
        )
    manifest = files.read_json(store.spark, manifest_path)
    if manifest["source"] != source_hash:
        raise ValueError(
            "the store has replayed other history, and closed bars cannot change"
        )
    return f"{stream_path}/{manifest['name']}"


def replay_history(
    store: TickStore,
    history: DataFrame,
    max_lateness: timedelta = MAX_LATENESS,
    max_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Replay history through ``emit_closed_bars`` in event-time order, regardless of file order.

    History is split into periods of ``max_lateness``, processed one at a time. No tick falls behind
    the watermark, however a period is split into micro-batches, and state never holds more than two
    periods. An interrupted replay can be resumed, but only with the same input files.
    """
    spark = store.spark
    inbox = f"{get_stream_path(store, CLOSED_BARS)}/inbox"
    staged_paths = files.glob(
        spark, f"{_stage_history_by_period(store, history, max_lateness)}/period=*"
    )
    pending_periods = {int(path.rpartition("=")[2]): path for path in staged_paths}
    tick_stream = stream_files(spark, f"{inbox}/*", TICKS.name, max_bytes)
    query = emit_closed_bars(store, tick_stream, "0 seconds", max_lateness)
    try:
        query.processAllAvailable()
        for period_id in sorted(pending_periods):
            files.move(spark, pending_periods[period_id], f"{inbox}/{period_id}")
            # The first call may return based on a file listing taken before the move.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()


def read_closed_bars(store: TickStore) -> DataFrame:
    """Read the bars written by ``emit_closed_bars``."""
    return store.spark.read.schema(BAR_SCHEMA).parquet(f"{store.path}/{CLOSED_BARS}")
