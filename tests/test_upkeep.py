"""Tests for compaction, size reports and the maintenance job."""

from collections import Counter
from datetime import timedelta
from itertools import groupby
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    OTHER_SLOT_FUND,
    parse_utc,
    make_feed_df,
    make_df,
    parse_date,
    make_feed_row,
    get_fund_slot,
    make_tick,
    write_parquet,
)
from tests.compare import assert_same_rows
from tests.faults import stopping_at
from tests.plans import with_read_counter, executed_plan_nodes
from tickbook import TickStore
from tickbook.functions.sizes import format_size
from tickbook.operators import storage
from tickbook.plans import inventory
from tickbook.plans.compaction import compact, compact_crowded, stage_clustered
from tickbook.plans.loading import load_rows
from tickbook.plans.maintenance import run_maintenance
from tickbook.plans.refresh import refresh
from tickbook.plans.views import register_store_views
from tickbook.sources.history import register_history
from tickbook.sources.inputs import read_feed
from tickbook.tables import DAILY_OHLC, DAILY_OPEN_DATA, MAINTAINED_ROLLUPS, QUARANTINE

OLD_CHUNK = (parse_date("11-06"), get_fund_slot("AAA"))


def list_data_files(table, day):
    return [
        file
        for write, chunks in table.log().live.items()
        for folder, chunk in table.chunk_folders(write.write_id).items()
        if chunk in chunks and chunk[0] == parse_date(day)
        for file in Path(urlparse(folder).path).glob("*.parquet")
    ]


def total_file_bytes(table, day):
    return sum(file.stat().st_size for file in list_data_files(table, day))


def append_chain(table, time):
    rows = [
        make_tick(time, expiry_date=parse_date(expiry))
        for expiry in ("11-24", "11-17", "12-01")
    ]
    table.append(make_df(rows))
    return rows


def test_compaction_compresses_old_chunks_and_preserves_rows(store):
    table = store.ticks
    rows = [
        row
        for time in ("11-06", "11-06 09:00", "11-07")
        for row in append_chain(table, time)
    ]
    recent_files = list_data_files(table, "11-07")
    original_bytes = total_file_bytes(table, "11-06")

    assert compact(table, parse_utc("11-13 23:59:59")) == set()
    with stopping_at("raw_pricing"):
        compact(table, parse_utc("11-14"))
    assert_same_rows(table.read(), make_df(rows))
    assert compact(table, parse_utc("11-14")) == {OLD_CHUNK}
    assert compact(table, parse_utc("11-14")) == set()

    assert_same_rows(table.read(), make_df(rows))
    assert list_data_files(table, "11-07") == recent_files
    (compacted_file,) = list_data_files(table, "11-06")
    assert pq.read_metadata(compacted_file).row_group(0).column(0).compression == "ZSTD"
    assert len(list(groupby(pq.ParquetFile(compacted_file).read()["expiry_date"]))) == 3

    stats = storage.compression_stats(inventory.file_listing(store), "raw_pricing")
    old, new = stats.orderBy("chunk_day").collect()
    assert (old.before_bytes, old.after_bytes) == (
        original_bytes,
        compacted_file.stat().st_size,
    )
    assert (old.compression_status, new.compression_status) == (
        "Compressed",
        "Uncompressed",
    )
    assert (
        inventory.reclaimable_bytes(table)
        == original_bytes + compacted_file.stat().st_size
    )


def test_late_row_triggers_recompaction_of_its_chunk_only(store):
    table = store.ticks
    table.append(make_df([make_tick(), make_tick(fund=OTHER_SLOT_FUND)]))
    compact(table, parse_utc("12-01"))
    (before,) = table.log().holding([OLD_CHUNK])
    table.append(make_df([make_tick("11-06 20:00")]))
    assert compact(table, parse_utc("12-01")) == {OLD_CHUNK}
    (after,) = table.log().holding([OLD_CHUNK])
    assert after.bytes_before[OLD_CHUNK] > before.bytes_before[OLD_CHUNK]
    assert table.read().count() == 3


def make_large_chain(num_strikes):
    return [
        make_tick(strike=float(n), price=n / 7, delta=n / 3, vega=n / 9)
        for n in range(num_strikes)
    ]


def test_large_compacted_files_are_not_rewritten_until_late_rows_accumulate(
    spark, store
):
    table = store.ticks
    rows = []
    other_chunk = (parse_date("11-06"), get_fund_slot(OTHER_SLOT_FUND))

    def append_and_compact(new_rows):
        rows.extend(new_rows)
        table.append(make_df(new_rows))
        assert compact(table, parse_utc("12-01")) == {OLD_CHUNK, other_chunk}
        assert all(write.bytes_before for write in table.log().live)
        assert len(table.log().holding([other_chunk])) == 1
        register_store_views(store)
        assert spark.table("raw_pricing").count() == len(rows)
        assert TickStore.open(spark, store.path).ticks.read().count() == len(rows)
        return list(table.log().holding([OLD_CHUNK]))

    (large_write,) = append_and_compact(
        [*make_large_chain(10_000), make_tick(fund=OTHER_SLOT_FUND)]
    )
    for time in ("11-06 20:00", "11-06 21:00"):
        assert append_and_compact([make_tick(time), make_tick(time, OTHER_SLOT_FUND)])[
            1:
        ] == [large_write]
    assert_same_rows(table.read(), make_df(rows))
    (merged_write,) = append_and_compact(
        [*make_large_chain(4_000), make_tick(fund=OTHER_SLOT_FUND)]
    )
    assert merged_write.bytes_before[OLD_CHUNK] > large_write.bytes_before[OLD_CHUNK]


def test_highly_compressible_history_is_compacted_by_multiple_tasks(
    spark, store, tmp_path
):
    num_rows = 1_000_000
    history_path = str(tmp_path / "history")
    spark.range(num_rows).crossJoin(F.broadcast(make_df([make_tick()]))).drop(
        "id"
    ).write.parquet(history_path)
    register_history(store.ticks, history_path)
    assert compact(store.ticks, parse_utc("12-01")) == {OLD_CHUNK}
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(store.ticks, "11-06")
    ]
    assert sum(rows_per_file) == num_rows
    assert max(rows_per_file) < num_rows / 2


@pytest.mark.parametrize("crowd", [0, 12_000])
def test_only_oversized_chunks_are_range_partitioned(store, crowd):
    days = [f"10-{day:02d}" for day in range(1, 13)]
    rows = [
        make_tick(day, strike=float(n)) for day in days for n in range(50)
    ] + make_large_chain(crowd)
    store.ticks.append(make_df(rows))
    live_writes, num_tasks = store.ticks.log().live, 4
    rows_per_chunk = Counter(
        (row["time"].date(), get_fund_slot(row["fund"])) for row in rows
    )
    with patch.object(store.ticks, "write", wraps=store.ticks.write) as write_spy:
        staged = stage_clustered(store.ticks, live_writes, num_tasks, rows_per_chunk)
    store.ticks.commit(store.ticks.log(), staged, staged.chunks)

    repartitioned_df = write_spy.call_args.args[0]
    range_exchanges = (
        n
        for n in executed_plan_nodes(repartitioned_df, "Exchange")
        if "range" in n.outputPartitioning().toString()
    )
    assert (
        sum(
            node.metrics().apply("shuffleRecordsWritten").value()
            for node in range_exchanges
        )
        == crowd
    )
    partition_counts = (
        repartitioned_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert max(count for _, count in partition_counts) <= 1.2 * len(rows) / num_tasks
    assert [len(list_data_files(store.ticks, day)) for day in days] == [1] * len(days)
    assert_same_rows(store.ticks.read(), make_df(rows))


def test_interrupted_compaction_keeps_committed_days(store):
    rows = [make_tick(day) for day in ("11-06", "11-07", "11-08")]
    store.ticks.append(make_df(rows))
    with stopping_at("raw_pricing", commit=2):
        compact(store.ticks, parse_utc("12-01"), days_per_commit=1)
    assert compact(store.ticks, parse_utc("12-01")) == {
        (parse_date("11-08"), get_fund_slot("AAA"))
    }
    assert_same_rows(store.ticks.read(), make_df(rows))


def test_registered_history_is_measured_and_compacted_without_modifying_source(
    store, tmp_path
):
    rows = [make_tick("11-06"), make_tick("11-06", OTHER_SLOT_FUND), make_tick("11-30")]
    history_path = Path(write_parquet(tmp_path / "history.parquet", rows))
    content = history_path.read_bytes()
    register_history(store.ticks, str(history_path))
    size = storage.table_size(inventory.file_listing(store), "raw_pricing")
    assert size.first().total_bytes == len(content)

    store.ticks.append(make_df(rows[:1]))
    assert len(compact(store.ticks, parse_utc("12-01"))) == 2
    assert compact(store.ticks, parse_utc("12-01")) == set()
    assert_same_rows(store.ticks.read(), make_df(rows + rows[:1]))
    assert history_path.read_bytes() == content
    assert sorted(map(tuple, inventory.day_report(store.ticks).collect())) == [
        (
            parse_date("11-06"),
            2,
            3,
            2,
            3.0,
            True,
            total_file_bytes(store.ticks, "11-06"),
        ),
        (parse_date("11-30"), 1, 1, 1, 1.0, False, None),
    ]


def test_chunks_with_many_small_writes_are_compacted_regardless_of_age(store):
    rows = append_chain(store.ticks, "11-06") + append_chain(store.ticks, "11-07")
    assert compact_crowded(store.ticks, limit=2) == set()
    rows += append_chain(store.ticks, "11-06")
    assert compact_crowded(store.ticks, limit=2) == {OLD_CHUNK}
    assert len(store.ticks.log().live) == 2
    assert_same_rows(store.ticks.read(), make_df(rows))


def test_daily_open_data_can_be_compacted_on_demand(store):
    append_chain(store.ticks, "11-06")
    refresh(store, DAILY_OPEN_DATA)
    table = store.table(DAILY_OPEN_DATA.layout)
    before = table.read()
    assert compact(table, parse_utc("11-08"), timedelta(days=1)) == {OLD_CHUNK}
    assert_same_rows(table.read(), before)


def test_size_reports_count_only_committed_files(store):
    append_chain(store.ticks, "11-06")
    append_chain(store.ticks, "11-06")
    store.ticks.stage(make_df([make_tick()]))
    refresh(store, DAILY_OHLC)
    tick_bytes = total_file_bytes(store.ticks, "11-06")
    bar_bytes = total_file_bytes(store.table(DAILY_OHLC.layout), "11-06")

    assert sorted(map(tuple, inventory.daily_inventory(store).collect())) == [
        ("daily_ohlc", parse_date("11-06"), 1, 1, bar_bytes),
        ("raw_pricing", parse_date("11-06"), 6, 2, tick_bytes),
    ]
    listing = inventory.file_listing(store)
    assert storage.table_size(listing, "raw_pricing").first()[:2] == (2, tick_bytes)
    (size,) = storage.rollup_sizes(listing, inventory.rollup_views(store)).collect()
    assert tuple(size) == ("daily_ohlc", 1, bar_bytes, f"{bar_bytes} bytes")


def test_format_size_switches_units_at_ten_of_the_larger_unit(spark):
    expected = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10751: "10 kB",
        10752: "11 kB",
        -10752: "-11 kB",
        10485247: "10239 kB",
        10485248: "10 MB",
        10 * 2**50 + 2**49 - 1: "10 PB",
        2**63 - 1: "8192 PB",
    }
    sizes = spark.range(1).select(F.explode(F.lit(list(expected))).alias("size"))
    assert dict(sizes.select("size", format_size("size")).collect()) == expected


FEED = [
    make_feed_row(1, make_tick("11-20"), sent_at="11-29 06:00"),
    make_feed_row(1, make_tick("11-20"), sent_at="11-29 06:00"),
    make_feed_row(2, make_tick("11-27"), sent_at="11-27"),
    make_feed_row(3, make_tick(price=None), sent_at="11-27"),
    make_feed_row(
        4, make_tick("11-20", base_price=0.5), sent_at="11-29 06:00:00.000001"
    ),
]


def assert_rollups_are_current(store):
    for rollup in MAINTAINED_ROLLUPS:
        assert_same_rows(
            store.table(rollup.layout).read(), rollup.build(store.ticks.read())
        )


def test_maintenance_loads_refreshes_and_compacts(store):
    first_report = run_maintenance(store, make_feed_df(FEED), parse_utc("11-29 06:00"))
    assert first_report.loaded_days == 2
    assert first_report.refreshed_days == {"daily_ohlc": 2, "daily_open_data": 2}
    assert first_report.compacted_chunks == {
        "raw_pricing": 1,
        "daily_ohlc": 1,
        "daily_open_data": 0,
    }
    assert_same_rows(store.ticks.read(), make_df(FEED[1:3]))

    second_report = run_maintenance(store, make_feed_df(FEED), parse_utc("11-29 18:00"))
    assert second_report.compacted_chunks == first_report.compacted_chunks
    assert store.ticks.read().count() == 3
    assert_rollups_are_current(store)

    version = store.ticks.log().version
    assert (
        run_maintenance(store, make_feed_df(FEED), parse_utc("11-29 06:00"))
        == first_report
    )
    assert store.ticks.log().version == version


@pytest.mark.parametrize(
    "stop", [("quarantine", 0), ("daily_ohlc", 0), ("raw_pricing", 1)]
)
def test_maintenance_resumes_after_interruption(spark, store, stop):
    with stopping_at(*stop):
        run_maintenance(store, make_feed_df(FEED), parse_utc("11-29 06:00"))
    run_maintenance(
        TickStore.open(spark, store.path), make_feed_df(FEED), parse_utc("11-29 06:00")
    )
    assert_same_rows(store.ticks.read(), make_df(FEED[1:3]))
    assert store.table(QUARANTINE).read().count() == 1
    assert compact(store.ticks, parse_utc("11-29 06:00")) == set()
    assert_rollups_are_current(store)


def test_late_arriving_file_is_loaded_by_next_run(store):
    run_maintenance(store, make_feed_df(FEED[:1]), parse_utc("11-29 06:00"))
    run_maintenance(store, make_feed_df(FEED), parse_utc("11-29 18:00"))
    assert_same_rows(store.ticks.read(), make_df([*FEED[1:3], FEED[4]]))


def test_maintenance_does_not_duplicate_rows_from_another_loader(store):
    load_rows(store, make_feed_df(FEED))
    assert (
        run_maintenance(store, make_feed_df(FEED), parse_utc("11-29 18:00")).loaded_days
        == 0
    )
    assert load_rows(store, make_feed_df(FEED)) == []
    assert (store.ticks.read().count(), store.table(QUARANTINE).read().count()) == (
        3,
        1,
    )


def test_maintenance_scans_feed_once_and_rereads_only_new_rows(spark, store, tmp_path):
    old_rows = [
        make_feed_row(n, make_tick("11-28", price=n % 4 or None), sent_at="11-28")
        for n in range(20)
    ]
    new_rows = [
        make_feed_row(20, make_tick("11-28")),
        make_feed_row(21, make_tick("11-28", price=None)),
    ]
    load_rows(store, make_feed_df(old_rows))
    feed = read_feed(
        spark, write_parquet(tmp_path / "feed", old_rows + new_rows, "pricing_feed")
    )
    feed, read_counter = with_read_counter(feed, "batch_id")
    run_maintenance(store, feed, parse_utc("11-29 06:00"))
    assert read_counter.value == len(old_rows) + 2 * len(new_rows)
    assert (store.ticks.read().count(), store.table(QUARANTINE).read().count()) == (
        16,
        6,
    )


def test_maintenance_handles_empty_feed_null_keys_and_reused_batch_ids(store):
    initial_rows = [
        make_feed_row(None, make_tick("11-28", strike=1.0)),
        make_feed_row(2, make_tick("11-28", strike=2.0)),
        make_feed_row(None, make_tick("11-28", fund=None)),
        make_feed_row(2, make_tick() | {"time": None}),
        make_feed_row(3, make_tick("11-28")) | {"sent_at": None},
    ]
    later_rows = [
        make_feed_row(2, make_tick("11-29"), sent_at="11-29"),
        make_feed_row(4, make_tick("11-28"), sent_at="11-02"),
    ]
    for hour, feed in enumerate(([], initial_rows, initial_rows + later_rows * 2)):
        assert (
            run_maintenance(
                store, make_feed_df(feed), parse_utc(f"11-29 0{hour}")
            ).loaded_days
            == hour
        )
    assert_same_rows(store.ticks.read(), make_df(initial_rows[:2] + later_rows))
    assert_same_rows(
        store.table(QUARANTINE).read().drop("bad_columns"),
        make_feed_df(initial_rows[2:4]),
    )
