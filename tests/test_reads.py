"""Tests for reads, SQL queries and exports on a stored table."""

from datetime import datetime, time
from hashlib import md5

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.awkward import EDGE_CASE_FUNDS
from tests.builders import (
    SAME_SLOT_FUND,
    OTHER_SLOT_FUND,
    parse_utc,
    make_df,
    parse_date,
    make_tick,
    write_parquet,
)
from tests.compare import assert_same_rows, to_records
from tests.plans import count_files_read
from tickbook import TickStore
from tickbook.operators import reads
from tickbook.plans import exports, sql
from tickbook.plans.compaction import compact
from tickbook.plans.refresh import refresh
from tickbook.queries.catalog import QUERIES
from tickbook.queries.workspace import create_store_with_copied_history
from tickbook.sources.history import register_history
from tickbook.sources.inputs import read_ticks
from tickbook.tables import DAILY_OHLC, DAILY_OPEN_DATA, MAINTAINED_ROLLUPS


@pytest.fixture(scope="module")
def filled_store(spark, awkward_dir):
    return create_store_with_copied_history(spark, awkward_dir)


@pytest.mark.parametrize(
    ("read", "arguments"),
    [
        (reads.day_data, ("QVZ1", parse_date("11-05"), "America/Chicago")),
        (reads.open_data_daily, ("QVZ1", parse_date("11-01"), parse_date("11-07"))),
        (reads.snapshot, ("QVZ1", parse_utc("11-03"), parse_utc("11-07"))),
        (reads.exact_snapshot, ("QVZ1", datetime(2023, 11, 5, 1, 30, fold=1))),
        (reads.one_strike_series, ("QVZ1", parse_date("11-17"), 100)),
        (reads.expiry_history, (EDGE_CASE_FUNDS[4], parse_date("11-17"))),
        (reads.time_range, (None, parse_utc("11-01"))),
        (reads.time_range, (parse_utc("11-24"), None)),
        (reads.market_snapshot, (parse_utc("10-01"), parse_utc("11-16"))),
        (reads.chain_as_of, (parse_utc("11-06"),)),
    ],
)
def test_partition_pruning_preserves_results(
    spark, filled_store, awkward_dir, read, arguments
):
    expected = read(read_ticks(spark, awkward_dir), *arguments).toArrow()
    assert expected.num_rows > 0
    assert_same_rows(read(filled_store.ticks, *arguments), expected)


def test_open_data_from_rollup_matches_raw_ticks(filled_store):
    refresh(filled_store, DAILY_OPEN_DATA)
    sources = (filled_store.table(DAILY_OPEN_DATA.layout), filled_store.ticks)
    assert_same_rows(
        *(
            reads.open_data_daily(s, "QVZ1", parse_date("11-01"), parse_date("11-07"))
            for s in sources
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "day_data",
        "one_strike_series",
        "expiry_history",
        "surface_slice",
        "time_range_scan",
    ],
)
def test_results_are_sorted_by_time_descending(spark, awkward_dir, name):
    times = QUERIES[name](spark, awkward_dir).toArrow()["time"].to_pylist()
    assert len(set(times)) > 1
    assert times == sorted(times, reverse=True)


def test_snapshot_excludes_end_time_and_supports_only_asc_and_desc():
    ticks_df = make_df(
        [make_tick("11-06 14:30"), make_tick("11-06 14:35"), make_tick("11-06 14:40")]
    )
    start = datetime(2023, 11, 6, 8, 30)
    end = datetime(2023, 11, 6, 8, 40)
    for direction, expected in (("asc", "11-06 14:30"), ("desc", "11-06 14:35")):
        (row,) = to_records(reads.snapshot(ticks_df, "AAA", start, end, direction))
        assert row["time"] == parse_utc(expected)
    assert reads.snapshot(ticks_df, "AAA", end, start).count() == 0
    with pytest.raises(ValueError, match="direction"):
        reads.snapshot(ticks_df, "AAA", start, end, "DESC")


@pytest.mark.parametrize(
    ("direction", "day", "opened"), [("desc", "08", 4), ("asc", "01", 1)]
)
def test_snapshot_scans_only_partitions_near_matching_tick(
    store, direction, day, opened
):
    fund_ticks = (make_tick(f"11-0{n}") for n in range(1, 9))
    store.ticks.append(
        make_df(
            [
                *fund_ticks,
                make_tick("11-11", SAME_SLOT_FUND),
                make_tick("11-12", SAME_SLOT_FUND),
            ]
        )
    )
    chain_df = reads.snapshot(
        store.ticks, "AAA", parse_utc("1990-01-01"), parse_utc("2030-01-01"), direction
    )
    assert_same_rows(chain_df, make_df([make_tick(f"11-{day}")]))
    assert count_files_read(chain_df) == opened


def test_unrepresentable_strike_matches_only_with_nearest_float():
    arguments = (make_df([make_tick(strike=100.1)]), "AAA", parse_date("11-17"), 100.1)
    assert reads.one_strike_series(*arguments).count() == 0
    assert reads.one_strike_series(*arguments, nearest_float=True).count() == 1


def test_sql_parameters_are_bound_as_typed_literals():
    # The fund name simulates SQL injection; the time is ambiguous in the session time zone (DST overlap).
    fund = "x' OR '1'='1 \\' -- :strike"
    ambiguous_time = parse_utc("11-05 05:00")
    ticks_df = make_df(
        [
            make_tick(ambiguous_time, fund),
            make_tick("11-05 04:00", fund),
            make_tick(ambiguous_time),
        ]
    )
    query = """
        SELECT * FROM raw_pricing WHERE fund = :fund AND time = :time AND strike = :strike
        AND expiry_date = :expiry AND expiry_time = :clock"""
    params = {
        "fund": fund,
        "time": ambiguous_time,
        "strike": 100,
        "expiry": parse_date("11-17"),
    }
    result_df = sql.run_sql(ticks_df, query, params | {"clock": time(15, 30)})
    assert_same_rows(result_df, make_df([make_tick(ambiguous_time, fund)]))


def test_views_reflect_commits_from_any_store_instance(spark, store, tmp_path):
    view_names = ("raw_pricing", "daily_ohlc", "daily_open_data", "expiry_pricing")
    sql.register_views(store)
    assert [spark.table(name).count() for name in view_names] == [0, 0, 0, 0]
    register_history(
        store.ticks,
        write_parquet(tmp_path / "history.parquet", [make_tick(), make_tick("11-07")]),
    )
    sql.register_views(store)

    other_store = TickStore.open(spark.newSession(), store.path)
    other_store.ticks.append(
        make_df([make_tick(base_price=2.0), make_tick(strike=105.0)])
    )
    for rollup in MAINTAINED_ROLLUPS:
        refresh(other_store, rollup, end=parse_date("11-07"))
    compact(other_store.ticks, parse_utc("11-14"))
    other_store.ticks.append(
        make_df([make_tick("11-07 01:00", base_price=3.0), make_tick("11-07 02:00")])
    )
    other_store.ticks.stage(make_df([make_tick()]))
    assert [spark.table(name).count() for name in view_names] == [6, 2, 3, 4]
    for rollup in MAINTAINED_ROLLUPS:
        assert_same_rows(spark.table(rollup.name), rollup.build(store.ticks.read()))


def test_expiry_view_picks_up_new_files(spark, tmp_path):
    write_parquet(tmp_path / "raw_pricing.parquet" / "first.parquet", [make_tick()])
    assert QUERIES["expiry_pricing"](spark, str(tmp_path)).count() == 1
    write_parquet(
        tmp_path / "raw_pricing.parquet" / "second.parquet", [make_tick("11-07")]
    )
    assert spark.table("expiry_pricing").count() == 2


@pytest.mark.parametrize(
    "source",
    ["raw_pricing WHERE chunk_day = :day", "daily_open_data WHERE bucket = :start"],
)
def test_sql_for_one_fund_and_day_reads_one_file(store, source):
    days = ("11-06", "11-07", "11-08")
    store.ticks.append(
        make_df(
            make_tick(day, fund) for day in days for fund in ("AAA", OTHER_SLOT_FUND)
        )
    )
    refresh(store, DAILY_OPEN_DATA)
    compact(store.ticks, parse_utc("12-01"))
    params = {"fund": "AAA", "day": parse_date("11-07"), "start": parse_utc("11-07")}
    result_df = sql.run_sql(store, f"SELECT * FROM {source} AND fund = :fund", params)
    assert (count_files_read(result_df), result_df.count()) == (1, 1)


def test_sql_filters_by_date_range(store):
    store.ticks.append(make_df(make_tick(f"11-0{day}") for day in range(1, 6)))
    refresh(store, DAILY_OHLC, end=parse_date("11-03"))
    for source in (store, store.ticks.read()):
        bars_df = sql.run_sql(
            source,
            "SELECT * FROM daily_ohlc",
            start=parse_date("11-02"),
            end=parse_date("11-04"),
        )
        assert sorted(bar["bucket"] for bar in to_records(bars_df)) == [
            parse_utc("11-02"),
            parse_utc("11-03"),
        ]
        assert count_files_read(bars_df) == (2 if source is store else 5)


def test_export_days_deduplicates_requests_and_sorts_by_time_descending(
    store, tmp_path
):
    hours = [f"11-06 {hour:02}:00" for hour in (3, 23, 0, 12)]
    store.ticks.append(
        make_df(
            make_tick(time, fund)
            for fund in EDGE_CASE_FUNDS
            for time in (*hours, "11-07")
        )
    )
    requests = [
        {"read_name": "day_data", "fund": fund, "start_date": parse_date("11-06")}
        for fund in EDGE_CASE_FUNDS
    ]
    requests_df = make_df(requests * 2, "read_requests")
    export_dir = tmp_path / "export"

    manifest_df = exports.export_days(store.ticks, requests_df, str(export_dir))
    assert {(row.requests, row.row_count) for row in manifest_df.collect()} == {(2, 4)}
    assert pq.read_table(export_dir / "manifest").num_rows == len(EDGE_CASE_FUNDS)
    for fund in EDGE_CASE_FUNDS:
        key = md5(fund.encode()).hexdigest()
        files = sorted(
            export_dir.glob(f"rows/export_day=2023-11-06/fund_key={key}/*.parquet")
        )
        exported = pa.concat_tables(pq.ParquetFile(file).read() for file in files)
        assert exported.to_pylist() == [
            make_tick(time, fund) for time in sorted(hours, reverse=True)
        ]
    with pytest.raises(AnalysisException, match="already exists"):
        exports.export_days(store.ticks, requests_df, str(export_dir))


def test_export_snapshots_deduplicates_chains_across_requests(store, tmp_path):
    chain = [make_tick(), make_tick(), make_tick(strike=105.0)]
    store.ticks.append(
        make_df([*chain, make_tick("11-03"), make_tick(fund=OTHER_SLOT_FUND)])
    )
    base_request = {
        "fund": "AAA",
        "start_time": parse_utc("11-06 14:30"),
        "end_time": parse_utc("11-30"),
    }
    request_types = (("snapshot", "asc"), ("snapshot", None), ("exact_snapshot", None))
    requests = [
        base_request
        | {"request_id": request_id, "read_name": name, "direction": direction}
        for request_id, (name, direction) in enumerate(request_types)
    ]
    result_df = exports.export_snapshots(
        store.ticks, make_df(requests, "read_requests"), str(tmp_path)
    )
    assert [row.row_count for row in result_df.collect()] == [3, 3, 3]
    assert_same_rows(pq.read_table(tmp_path / "chains"), make_df(chain))
