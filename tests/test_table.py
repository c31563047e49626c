"""Tests for table layout, constraints, commits and history registration."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward import EDGE_CASE_FUNDS
from tests.builders import (
    NAN,
    OTHER_SLOT_FUND,
    parse_utc,
    make_df,
    parse_date,
    get_fund_slot,
    make_tick,
    write_parquet,
)
from tests.compare import assert_same_rows
from tests.faults import disable_retry_backoff
from tests.plans import executed_plan_nodes, count_files_read
from tickbook import TickStore
from tickbook.errors import ConcurrentWriteError, ConstraintError, WriteFailedError
from tickbook.plans.inventory import unused_folders
from tickbook.schema import BAR_SCHEMA, TICK_COLUMNS, TICK_SCHEMA
from tickbook.sources import scratch
from tickbook.sources.history import register_history
from tickbook.sources.layout import fund_slot
from tickbook.sources.scans import scan
from tickbook.sources.table import ChunkTable
from tickbook.sources.writing import WRITE_SETTINGS
from tickbook.tables import DAILY_OHLC, TICKS


def test_new_store_is_empty_with_expected_schemas(spark, store):
    reopened = TickStore.open(spark, store.path)
    assert reopened.ticks.read().schema == TICK_SCHEMA
    assert reopened.ticks.read().count() == 0
    assert reopened.table(DAILY_OHLC.layout).read().schema == BAR_SCHEMA


def test_invalid_path_or_layout_raises(spark, store):
    with pytest.raises(FileNotFoundError):
        TickStore.open(spark, f"{store.path}-mistyped")
    with pytest.raises(ValueError, match="as a pattern"):
        TickStore.create(spark, f"{store.path}[1]")
    with pytest.raises(ConstraintError, match="other columns"):
        ChunkTable(spark, store.ticks.path, replace(TICKS, schema=BAR_SCHEMA))


def test_rows_round_trip_with_any_fund_name_or_column_order(store):
    ticks_df = make_df(
        [make_tick(fund=fund, price=NAN) for fund in EDGE_CASE_FUNDS] * 2
    )
    store.ticks.append(ticks_df.select(*reversed(TICK_COLUMNS)))
    assert_same_rows(store.ticks.read(), ticks_df)


def test_fund_slot_is_derived_from_name_checksum():
    slots_df = make_df([make_tick(fund=fund) for fund in EDGE_CASE_FUNDS]).select(
        "fund", fund_slot()
    )
    assert dict(slots_df.collect()) == {
        fund: get_fund_slot(fund) for fund in EDGE_CASE_FUNDS
    }


def test_scan_prunes_partitions_by_day_and_fund_slot(store):
    times = ("11-05 23:59:59.999999", "11-06", "11-06 23:59:59.999999", "11-07")
    store.ticks.append(
        make_df(
            make_tick(time, fund) for time in times for fund in ("AAA", OTHER_SLOT_FUND)
        )
    )
    result_df = scan(store.ticks, "AAA", parse_utc("11-06"), parse_utc("11-07"))
    (node,) = executed_plan_nodes(result_df, "Scan parquet")
    assert all(
        name in node.partitionFilters().toString()
        for name in ("chunk_day", "fund_slot")
    )
    assert count_files_read(result_df) == 1
    assert result_df.count() == 2


def test_write_includes_timestamp_statistics_and_restores_spark_config(spark, store):
    store.ticks.append(make_df([make_tick()]))
    (file,) = store.ticks.read().inputFiles()
    assert (
        pq.read_metadata(urlparse(file).path)
        .row_group(0)
        .column(0)
        .statistics.has_min_max
    )
    assert all(spark.conf.get(key) != value for key, value in WRITE_SETTINGS.items())


@pytest.mark.parametrize(
    ("fault", "reason"),
    [
        ({"vanna": None, "price": None}, "price,vanna"),
        ({"option_kind": "CALL"}, "option_kind"),
        ({"time": None}, "time"),
    ],
)
def test_invalid_row_aborts_entire_append(store, fault, reason):
    with pytest.raises(ConstraintError, match=f"null or invalid {reason}$"):
        store.ticks.append(make_df([make_tick(), make_tick() | fault]))
    assert not store.ticks.log().live
    assert not list(Path(store.path).rglob("*.parquet"))


def test_append_rejects_missing_column(store):
    with pytest.raises(ConstraintError, match="lacks the columns charm"):
        store.ticks.append(make_df([make_tick()]).drop("charm"))


def test_staged_rows_are_invisible_until_committed(store):
    staged = store.ticks.stage(make_df([make_tick()]))
    assert store.ticks.read().count() == 0
    assert unused_folders(store.ticks) == list(
        store.ticks.chunk_folders(staged.write_id)
    )
    store.ticks.commit(store.ticks.log(), staged)
    assert store.ticks.read().count() == 1
    assert unused_folders(store.ticks) == []


def test_reads_use_snapshot_isolation(store):
    store.ticks.append(make_df([make_tick(price=1.0)]))
    base_log = store.ticks.log()
    snapshot_df = store.ticks.read()
    store.ticks.commit(
        base_log, store.ticks.stage(make_df([make_tick(price=2.0)])), base_log.chunks
    )
    assert (snapshot_df.first().price, store.ticks.read().first().price) == (1.0, 2.0)


def test_rewrite_conflicts_with_concurrent_append(spark, store):
    store.ticks.append(make_df([make_tick(price=1.0)]))
    base_log = store.ticks.log()
    other_writer = TickStore.open(spark, store.path).ticks
    staged_rewrite = store.ticks.stage(make_df([make_tick(price=2.0)]))
    other_writer.append(make_df([make_tick(price=3.0)]))
    with pytest.raises(ConcurrentWriteError):
        store.ticks.commit(base_log, staged_rewrite, base_log.chunks)
    assert sorted(row.price for row in store.ticks.read().collect()) == [1.0, 3.0]


def test_commit_size_is_independent_of_table_size(store):
    large_batch = [
        make_tick(f"11-{day:02}", fund)
        for day in range(1, 11)
        for fund in EDGE_CASE_FUNDS
    ]
    for rows in ([make_tick()], large_batch, [make_tick()]):
        store.ticks.append(make_df(rows))
    _, first_commit, _, last_commit = sorted(
        Path(store.ticks.path).glob("commits/*.json")
    )
    assert first_commit.stat().st_size == last_commit.stat().st_size


def test_long_commit_log_is_read_completely_and_in_order(spark, store):
    for index in range(120):
        store.ticks.commit(store.ticks.log(), progress={"last": index})
    reloaded_log = TickStore.open(spark, store.path).ticks.log()
    assert [commit.progress["last"] for commit in reloaded_log.commits[1:]] == list(
        range(120)
    )


def test_concurrent_runs_of_same_job_conflict(store):
    base_log = store.ticks.log()
    store.ticks.commit(base_log, progress={"job": 1})
    with pytest.raises(ConcurrentWriteError):
        store.ticks.commit(base_log, progress={"job": 1})


@pytest.mark.parametrize("failures", [3, 4])
def test_failed_write_is_retried_three_times(store, failures):
    original_write = DataFrameWriter.parquet
    attempted_paths = []

    def flaky_write(writer, path, **options):
        attempted_paths.append(path)
        original_write(writer, path, **options)
        if len(attempted_paths) <= failures:
            raise OSError("the storage went away")

    with patch.object(DataFrameWriter, "parquet", flaky_write), disable_retry_backoff():
        if failures == 3:
            store.ticks.append(make_df([make_tick()]))
        else:
            with pytest.raises(
                WriteFailedError, match="write to raw_pricing in 4 attempts"
            ):
                store.ticks.append(make_df([make_tick()]))
    assert len(set(attempted_paths)) == 4
    assert store.ticks.read().count() == 4 - failures


def test_history_is_registered_once_without_copying(spark, tmp_path):
    rows = [
        make_tick("11-01"),
        make_tick("11-02"),
        make_tick("11-02", OTHER_SLOT_FUND),
        make_tick("11-03"),
    ]
    history_path = write_parquet(tmp_path / "history.parquet", rows)
    for _ in range(2):
        store = TickStore.create(spark, str(tmp_path / "store"), history_path)
    assert not Path(store.ticks.path, "data").exists()
    assert_same_rows(store.ticks.read(), make_df(rows))
    boundary_day_writes = store.ticks.log().holding(
        (parse_date(day), get_fund_slot("AAA")) for day in ("11-01", "11-03")
    )
    assert_same_rows(store.ticks.read(boundary_day_writes), make_df([rows[0], rows[3]]))


@pytest.mark.parametrize("fault", [{"rho": None}, {"option_kind": ""}])
def test_history_with_invalid_row_is_rejected(store, tmp_path, fault):
    with pytest.raises(ConstraintError, match=next(iter(fault))):
        register_history(
            store.ticks,
            write_parquet(
                tmp_path / "history.parquet", [make_tick(), make_tick() | fault]
            ),
        )
    assert not store.ticks.log().live


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert urlparse(file).path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_shared_checkpoint_dir(spark):
    with (
        patch.object(scratch, "CHECKPOINT_SETTING", "spark.tickbook.unset"),
        patch.object(spark.sparkContext, "getCheckpointDir", return_value=None),
        patch.object(spark.sparkContext, "master", "yarn"),
        pytest.raises(RuntimeError, match="all executors share"),
    ):
        scratch.new_scratch_path(spark, "anything")
