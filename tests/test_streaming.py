"""Tests that streaming output is independent of batch boundaries, input order and restarts."""

import random
from functools import partial
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    parse_utc,
    make_feed_df,
    make_df,
    make_feed_row,
    make_tick,
    write_parquet,
)
from tests.compare import assert_same_rows, to_records, run_duckdb
from tests.faults import stopping_at
from tickbook.plans.compaction import compact_crowded
from tickbook.plans.loading import load_rows
from tickbook.plans.refresh import refresh
from tickbook.plans.sql import register_views, run_sql
from tickbook.queries import loading_sql, streams_sql
from tickbook.sources import files
from tickbook.sources.history import register_history
from tickbook.sources.inputs import input_path, read_files, read_ticks, stream_files
from tickbook.streaming import closed_days, ingest, live, marks, rollups
from tickbook.tables import (
    DAILY_OHLC,
    DAILY_OPEN_DATA,
    LIVE_CHAINS,
    LIVE_EXPIRIES,
    MATCHED_MARKS,
    QUARANTINE,
    ROLLUPS,
    TICK_SESSIONS,
    TICKS,
)


class FileStreamSource:
    """A directory-backed streaming source that reads one file per micro-batch."""

    def __init__(self, spark, base_dir: Path, name: str = "pricing_feed"):
        self.spark = spark
        self.folder = base_dir / name
        self.name = name
        self.folder.mkdir()

    def deliver(self, *batches):
        for rows in batches:
            write_parquet(
                self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
                rows,
                self.name,
            )
        return stream_files(self.spark, str(self.folder), self.name, max_bytes=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


FEED_JOBS = [
    (ingest.ingest, TICKS, loading_sql.VALID_FEED_ROWS),
    (rollups.follow_daily_bars, DAILY_OHLC.layout, streams_sql.STREAM_DAILY_OHLC),
    (rollups.follow_opening_rows, DAILY_OPEN_DATA.layout, streams_sql.STREAM_OPEN_DATA),
    (rollups.follow_expiries, LIVE_EXPIRIES, streams_sql.STREAM_EXPIRY_PRICING),
    (live.follow_chains, LIVE_CHAINS, streams_sql.STREAM_LATEST_SNAPSHOT),
    (live.follow_sessions, TICK_SESSIONS, streams_sql.STREAM_TICK_SESSIONS),
]


@pytest.mark.parametrize(
    ("job", "layout", "sql"), FEED_JOBS, ids=[j[1].name for j in FEED_JOBS]
)
def test_out_of_order_and_replayed_batches_produce_same_output(
    store, inbox, awkward_dir, job, layout, sql
):
    if layout is DAILY_OHLC.layout:
        register_history(store.ticks, input_path(awkward_dir, TICKS.name))
        refresh(store, DAILY_OHLC)
    feed = generate_edge_case_tables()["pricing_feed"]
    random.Random(7).shuffle(feed)
    # Fail after the second batch commits but before Spark checkpoints it, so it is replayed.
    has_handoff_commit = layout.name in ROLLUPS
    with stopping_at(layout.name, commit=1 + has_handoff_commit, after=True):
        job(store, inbox.deliver(feed[0::3], feed[1::3])).awaitTermination()
    job(store, inbox.deliver(feed[2::3] + feed[:50])).awaitTermination()
    assert_same_rows(store.table(layout).read(), run_duckdb(awkward_dir, sql))


@pytest.mark.parametrize("stop", [("quarantine", 0, False), ("raw_pricing", 0, True)])
def test_ingest_quarantines_each_invalid_row_once(store, inbox, stop):
    rows = [
        make_feed_row(1, make_tick()),
        make_feed_row(2, make_tick() | {"time": None}),
    ]
    with stopping_at(*stop):
        ingest.ingest(store, inbox.deliver(rows)).awaitTermination()
    ingest.ingest(store, inbox.deliver(rows)).awaitTermination()
    assert store.ticks.read().count() == 1
    assert [row.bad_columns for row in store.table(QUARANTINE).read().collect()] == [
        "time"
    ]


def test_ingest_deduplicates_after_compacting_small_files(store, inbox):
    rows = [make_feed_row(row_id, make_tick()) for row_id in range(3)]
    with patch.object(ingest, "compact_crowded", partial(compact_crowded, limit=2)):
        ingest.ingest(store, inbox.deliver(rows[:1], rows[1:2])).awaitTermination()
    assert [bool(write.bytes_before) for write in store.ticks.log().live] == [True]
    ingest.ingest(store, inbox.deliver(rows), rollups=[DAILY_OHLC]).awaitTermination()
    assert store.ticks.read().count() == 3
    assert store.table(DAILY_OHLC.layout).read().first().observations == 3


def test_running_stream_ingests_new_files_and_updates_views(spark, store, inbox):
    register_views(store)
    query = ingest.ingest(store, inbox.deliver(), every="100 milliseconds")
    try:
        inbox.deliver([make_feed_row(1, make_tick())])
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.ticks.read().count() == spark.table("expiry_pricing").count() == 1


def test_rejected_rows_are_counted_once(store, inbox):
    rows = [
        make_feed_row(1, make_tick("11-14 12:00"), sent_at="11-28 12:00"),
        make_feed_row(2, make_tick("11-14 12:00"), sent_at="11-28 12:00:00.000001"),
        make_feed_row(3, make_tick(option_kind="CALL")),
    ]
    rollups.follow_daily_bars(store, inbox.deliver(rows, rows)).awaitTermination()
    assert rollups.get_status_counts(store) == {
        "accepted": 1,
        "too_late": 1,
        "invalid": 1,
    }


def test_stream_backfills_stored_ticks_without_double_counting(store, inbox):
    rows = [
        make_feed_row(1, make_tick("11-27")),
        make_feed_row(2, make_tick("11-27")),
        make_feed_row(3, make_tick("11-28")),
    ]
    store.ticks.append(make_df([make_tick("11-01")]))
    load_rows(store, make_feed_df(rows[:1]))
    rollups.follow_daily_bars(store, inbox.deliver(rows)).awaitTermination()
    expected = DAILY_OHLC.build(make_df([make_tick("11-01"), *rows]))
    assert_same_rows(run_sql(store, "SELECT * FROM daily_ohlc"), expected)
    assert_same_rows(store.table(DAILY_OHLC.layout).read(), expected)


def test_late_tick_merges_sessions_across_midnight(store, inbox):
    def sessionize_batch(*rows):
        live.follow_sessions(store, inbox.deliver(rows)).awaitTermination()
        sessions = to_records(store.table(TICK_SESSIONS).read())
        return sorted(
            (s["first_time"], s["last_time"], s["ticks"], s["row_count"])
            for s in sessions
        )

    assert (
        len(
            sessionize_batch(
                make_feed_row(1, make_tick("11-06 23:55")),
                make_feed_row(2, make_tick("11-07 00:15")),
            )
        )
        == 2
    )
    merged = sessionize_batch(
        make_feed_row(3, make_tick("11-07 00:05")),
        make_feed_row(4, make_tick("11-07 00:15")),
    )
    assert merged == [(parse_utc("11-06 23:55"), parse_utc("11-07 00:15"), 3, 4)]


def test_bar_is_emitted_once_when_daily_window_closes(spark, store, tmp_path):
    source = FileStreamSource(spark, tmp_path, TICKS.name)

    def run_batch(*rows):
        query = closed_days.emit_closed_bars(store, source.deliver(rows))
        query.awaitTermination()
        bars = [
            (b["bucket"], b["observations"])
            for b in to_records(closed_days.read_closed_bars(store))
        ]
        return bars, query.lastProgress.stateOperators[0].numRowsTotal

    assert run_batch(make_tick("11-01 10:00"), make_tick("11-15 23:59:59.999999")) == (
        [],
        2,
    )
    assert run_batch(make_tick("11-01 11:00"), make_tick("11-16")) == (
        [(parse_utc("11-01"), 2)],
        2,
    )
    assert run_batch(make_tick("11-01 12:00"), make_tick("11-16 01:00")) == (
        [(parse_utc("11-01"), 2)],
        2,
    )


def test_interrupted_replay_of_unordered_history_emits_all_bars(
    spark, store, tmp_path, awkward_dir
):
    rows = generate_edge_case_tables()[TICKS.name]
    random.Random(3).shuffle(rows)
    for index in range(4):
        write_parquet(tmp_path / "history" / f"{index}.parquet", rows[index::4])
    history_df = read_files(spark, str(tmp_path / "history"), TICKS.name)
    move_effects = iter([files.move, Mock(side_effect=OSError("stopped"))])
    with patch.object(
        files, "move", lambda *args: next(move_effects)(*args)
    ), pytest.raises(OSError):
        closed_days.replay_history(store, history_df, max_bytes=1)
    closed_days.replay_history(store, history_df, max_bytes=1)
    expected = run_duckdb(awkward_dir, streams_sql.STREAM_CLOSED_DAYS)
    assert_same_rows(closed_days.read_closed_bars(store), expected)
    assert (
        len(
            list(
                Path(store.path).glob("streams/closed_bars/checkpoint/sources/0/[0-9]*")
            )
        )
        > 2
    )
    with pytest.raises(ValueError, match="other history"):
        closed_days.replay_history(store, read_ticks(spark, awkward_dir))


def test_replay_limits_rows_per_file_for_highly_compressible_data(spark, store):
    num_copies = 400_000
    duplicates_df = spark.range(num_copies, numPartitions=1).crossJoin(
        F.broadcast(make_df([make_tick("11-01")]))
    )
    closed_days.replay_history(
        store, duplicates_df.drop("id").unionByName(make_df([make_tick("11-30")]))
    )
    assert [
        bar.observations for bar in closed_days.read_closed_bars(store).collect()
    ] == [num_copies]
    replayed_df = read_files(
        spark, f"{store.path}/streams/closed_bars/inbox/*", TICKS.name
    )
    rows_per_file = replayed_df.groupBy(F.input_file_name()).count().collect()
    assert max(count for _, count in rows_per_file) < num_copies / 3


@pytest.mark.parametrize(
    "stop", [("matched_marks", 0, True), ("seen_prices", 0, False)]
)
def test_marks_join_exactly_once_regardless_of_arrival_order(
    spark, store, tmp_path, awkward_dir, stop
):
    tables = generate_edge_case_tables()
    sources = [
        FileStreamSource(spark, tmp_path, name)
        for name in ("option_marks", "underlying_marks")
    ]

    def run_batch(batch_index):
        streams = (
            source.deliver(tables[source.name][batch_index::2]) for source in sources
        )
        marks.match_marks(store, *streams).awaitTermination()

    with stopping_at(*stop):
        run_batch(0)
    run_batch(1)
    expected = run_duckdb(awkward_dir, streams_sql.STREAM_JOIN_MARKS)
    assert_same_rows(store.table(MATCHED_MARKS).read(), expected)
