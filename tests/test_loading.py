"""Tests that loads and corrections write each row exactly once, even after an interruption."""

import math
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NAN,
    SAME_SLOT_FUND,
    make_arrow_table,
    make_feed_df,
    make_df,
    parse_date,
    make_feed_row,
    get_fund_slot,
    make_tick,
    write_parquet,
)
from tests.compare import assert_same_rows, to_records
from tests.faults import stopping_at
from tests.plans import wide_shuffle_row_counts
from tickbook import LoadRequest, TickStore
from tickbook.errors import ConstraintError
from tickbook.operators import joins
from tickbook.operators.picks import collapse_repeats
from tickbook.plans import corrections, loading
from tickbook.session import session_settings
from tickbook.sources import ledger
from tickbook.sources.history import register_history
from tickbook.sources.inputs import read_feed
from tickbook.tables import DROPPED_MARKS, QUARANTINE, REJECTED_BATCHES

DAYS = ("11-06", "11-07", "11-08")


@pytest.mark.parametrize(
    ("commit", "after"), [(0, False), (1, False), (1, True), (2, True)]
)
def test_interrupted_load_resumes_from_last_commit(spark, store, commit, after):
    df = make_df([make_tick(day) for day in DAYS] * 2)
    with stopping_at("raw_pricing", commit, after):
        loading.append_once(store.ticks, df, "load", days_per_commit=1)

    table = TickStore.open(spark, store.path).ticks
    committed_days = [parse_date(day) for day in DAYS[: commit + after]]
    live_before = table.log().live
    assert list(loading.committed_days(table, "load")) == committed_days
    assert table.read().count() == 2 * len(committed_days)

    assert committed_days + loading.append_once(table, df, "load") == [
        parse_date(day) for day in DAYS
    ]
    assert_same_rows(table.read(), df)
    final_log = table.log()
    assert set(live_before) <= set(final_log.live)
    assert loading.append_once(table, df, "load") == []
    assert table.log() == final_log


def test_new_load_id_can_append_to_committed_day(store):
    for load_id in ("first", "second"):
        loading.append_once(store.ticks, make_df([make_tick()]), load_id)
    assert store.ticks.read().count() == 2


def test_append_once_rejects_changed_input_for_same_load_id(store):
    loading.append_once(store.ticks, make_df([make_tick()]), "load")
    with pytest.raises(ConstraintError, match="has changed since it loaded 2023-11-06"):
        loading.append_once(
            store.ticks, make_df([make_tick(), make_tick(), make_tick("11-07")]), "load"
        )
    assert store.ticks.read().count() == 1


FEED = [
    make_feed_row(1, make_tick(price=NAN), batch_id=1),
    make_feed_row(1, make_tick(price=NAN), batch_id=1),
    make_feed_row(2, make_tick(price=NAN), batch_id=1),
    make_feed_row(3, make_tick(fund=""), batch_id=2),
    make_feed_row(4, make_tick(option_kind=" put", vega=None), batch_id=2),
    make_feed_row(4, make_tick(option_kind=" put", vega=None), batch_id=2),
    make_feed_row(5, make_tick() | {"time": None}, batch_id=2),
]


def test_batch_with_invalid_row_is_rejected_and_reported(store):
    for _ in range(2):
        batch_results_df = loading.load_batches(store, make_feed_df(FEED))
    assert_same_rows(store.ticks.read(), make_df([make_tick(price=NAN)] * 2))
    assert sum(row.loaded_rows for row in batch_results_df.collect()) == 2
    (report,) = store.table(REJECTED_BATCHES).read().collect()
    assert (report.batch_id, report.row_count, report.bad_rows) == (2, 3, 2)
    assert report.reason == "time,option_kind,vega"


def test_each_row_is_either_loaded_or_quarantined_once(store):
    with stopping_at("quarantine"):
        loading.load_rows(store, make_feed_df(FEED))
    for _ in range(2):
        loading.load_rows(store, make_feed_df(FEED))
    assert_same_rows(store.ticks.read(), make_df(FEED[1:4]))
    quarantine_df = store.table(QUARANTINE).read()
    assert_same_rows(quarantine_df.drop("bad_columns"), make_feed_df(FEED[5:]))
    reasons = dict(quarantine_df.select("row_id", "bad_columns").collect())
    assert reasons == {4: "option_kind,vega", 5: "time"}


def test_each_commit_pushes_time_filter_down_to_feed_scan(
    spark, store, tmp_path, capsys
):
    rows = [make_feed_row(row_id, make_tick(day)) for row_id, day in enumerate(DAYS)]
    feed_df = read_feed(
        spark, write_parquet(tmp_path / "feed", rows * 2, "pricing_feed")
    )
    with patch.object(store.ticks, "write", wraps=store.ticks.write) as write_spy:
        loading.load_rows(store, feed_df, days_per_commit=2)
    assert_same_rows(store.ticks.read(), make_df(rows))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        write_spy.call_args.args[0].explain()
    assert "GreaterThanOrEqual(time,2023-11-0" in capsys.readouterr().out
    assert write_spy.call_count == 2


def test_incremental_load_appends_only_new_rows_with_either_loader(store):
    loading.load_batches(store, make_feed_df(FEED[:1]))
    loading.load_batches(store, make_feed_df(FEED[:3]))
    assert loading.load_rows(store, make_feed_df(FEED)) == [parse_date("11-06")]
    assert_same_rows(store.ticks.read(), make_df(FEED[1:4]))


def test_large_chunk_is_written_by_multiple_tasks_after_one_shuffle(store):
    rows = [make_feed_row(row_id, make_tick()) for row_id in range(200)]
    with (
        patch.object(ledger, "ROWS_PER_TASK", 50),
        patch.object(store.ticks, "write", wraps=store.ticks.write) as write_spy,
    ):
        loading.load_batches(store, make_feed_df(rows * 2))
    assert wide_shuffle_row_counts(write_spy.call_args.args[0]) == [400]
    assert len(store.ticks.read().inputFiles()) > 2
    assert_same_rows(store.ticks.read(), make_df(rows))


def test_feed_with_missing_column_is_rejected(spark, tmp_path):
    pq.write_table(
        make_arrow_table(FEED, "pricing_feed").drop_columns("theta"), tmp_path / "feed"
    )
    with pytest.raises(ConstraintError, match="lacks the columns theta"):
        read_feed(spark, str(tmp_path / "feed"))


def _make_mark(mark_id, time, **values):
    return make_tick(
        time,
        **{"mark_id": mark_id, "vol_clock": 1.0, "base_volatility": 20.0, **values},
    )


def _ingest(store, request, marks, prices, **options):
    prices = [
        make_tick(time, mark_id=n, base_price=price)
        for n, (time, price) in enumerate(prices)
    ]
    return loading.ingest_marks(
        store,
        request.to_frame(store.spark),
        make_df(marks, "option_marks"),
        make_df(prices, "underlying_marks"),
        request.load_id,
        **options,
    )


def test_ingest_derives_columns_and_reports_invalid_marks(store):
    open_time = "11-03 13:30"
    marks = [
        _make_mark(1, open_time, strike=2500.0),
        _make_mark(2, open_time, strike=2505.0),
        _make_mark(3, "11-03 13:31"),
        _make_mark(4, open_time, expiry_date=parse_date("11-03")),
        _make_mark(5, open_time, gamma=None),
        _make_mark(6, open_time, base_volatility=0.0),
        _make_mark(7, "11-03 13:35"),
    ]
    request = LoadRequest("AAA", parse_date("11-03"), parse_date("11-03"))
    prices = [(open_time, 1.0), (open_time, 3000.0)]
    loaded_df = _ingest(store, request, marks, prices)
    assert _ingest(store, request, marks, prices).count() == 0
    assert loaded_df.inputFiles() == store.ticks.read().inputFiles()

    assert_same_rows(store.ticks.read(), loaded_df.drop("request_id", "mark_id"))
    (row,) = loaded_df.collect()
    # The 10 November holiday is after the request's end date, so it still counts as an expiry.
    assert row.forward == 3300
    # Daylight saving time ends on 5 November; the extra hour is not counted.
    assert row.time_to_expiry == pytest.approx((14 * 24 + 7) / (365 * 24))
    assert row.vola_time_to_expiry == pytest.approx(7 / (252 * 24))
    assert row.strike_moneyness == pytest.approx(
        math.log(3300 / 2500) / math.sqrt(7 / (252 * 24))
    )
    assert row.basevol_moneyness == pytest.approx(row.strike_moneyness / 20)
    dropped = (
        store.table(DROPPED_MARKS).read().select("mark_id", "drop_reason").collect()
    )
    assert sorted(map(tuple, dropped)) == [
        (5, "null or invalid gamma"),
        (6, "no usable base_volatility"),
        (7, "no usable base_price"),
    ]


def test_trading_session_spanning_utc_midnight_is_committed_as_one_day(store):
    times = ("11-05 23:30", "11-06 06:00")
    request = LoadRequest(
        "AAA", parse_date("11-06"), parse_date("11-06"), tz="Asia/Tokyo"
    )
    _ingest(
        store,
        request,
        map(_make_mark, (1, 2), times),
        [(time, 100.0) for time in times],
    )
    (chunks,) = store.ticks.log().live.values()
    assert {day for day, _ in chunks} == {parse_date("11-05"), parse_date("11-06")}


def test_ingest_rerun_appends_late_arriving_marks(store):
    open_time = "11-03 13:30"
    request = LoadRequest("AAA", parse_date("11-03"), parse_date("11-03"))
    marks = [_make_mark(1, open_time), _make_mark(2, open_time, strike=105.0)]
    _ingest(store, request, marks[:1], [(open_time, 100.0)])
    assert _ingest(store, request, marks, [(open_time, 100.0)]).first().mark_id == 2
    assert store.ticks.read().count() == 2


def test_ingest_supports_whole_days_and_holiday_horizon_options(store):
    open_time = "11-03 13:30"
    request = LoadRequest("AAA", parse_date("11-03"), parse_date("11-03"))
    marks = [
        _make_mark(1, open_time),
        _make_mark(2, open_time, expiry_date=parse_date("11-10")),
    ]
    options = {"whole_days": True, "holiday_horizon": parse_date("12-31")}
    (row,) = _ingest(store, request, marks, [(open_time, 3000.0)], **options).collect()
    assert row.forward == 3000
    assert row.vola_time_to_expiry == pytest.approx((14 * 24 + 7) / (252 * 24))


STORED_TICKS = [
    make_tick(),
    make_tick(),
    make_tick(strike=105.0),
    make_tick(fund=SAME_SLOT_FUND),
    make_tick("11-07"),
]


@pytest.fixture(params=["written", "adopted"])
def table(request, store, tmp_path):
    if request.param == "written":
        store.ticks.append(make_df(STORED_TICKS))
    else:
        register_history(
            store.ticks, write_parquet(tmp_path / "history.parquet", STORED_TICKS)
        )
    return store.ticks


def test_reload_overwrites_only_matching_fund_days(table):
    new_rows = [make_tick("11-06 15:00", price=2.0), make_tick("11-08")]
    with stopping_at("raw_pricing"):
        corrections.reload_fund_days(table, make_df(new_rows))
    assert_same_rows(table.read(), make_df(STORED_TICKS))

    outcomes_df = corrections.reload_fund_days(table, make_df(new_rows))
    corrections.reload_fund_days(table, make_df(new_rows))
    assert_same_rows(table.read(), make_df(STORED_TICKS[3:] + new_rows))
    outcome_by_day = {
        row["chunk_day"]: row["outcome"] for row in to_records(outcomes_df)
    }
    assert outcome_by_day == {
        parse_date("11-06"): "replaced",
        parse_date("11-08"): "added",
    }


def test_upsert_keeps_latest_record_and_preserves_other_days(table):
    feed = [
        make_feed_row(9, make_tick(price=2.0), sent_at="11-27"),
        make_feed_row(1, make_tick(price=4.0), sent_at="11-28"),
        make_feed_row(2, make_tick(price=3.0), sent_at="11-28"),
        make_feed_row(3, make_tick(strike=NAN)),
    ]
    other_day_entries = table.log().holding(
        [(parse_date("11-07"), get_fund_slot("AAA"))]
    )
    outcomes_df = corrections.upsert_quotes(table, make_feed_df(feed))
    corrections.upsert_quotes(table, make_feed_df(feed))
    assert_same_rows(table.read(), make_df(STORED_TICKS[2:] + feed[2:]))
    assert sorted(row.outcome for row in outcomes_df.collect()) == [
        "inserted",
        "updated",
    ]
    assert (
        table.log().holding([(parse_date("11-07"), get_fund_slot("AAA"))])
        == other_day_entries
    )


@pytest.mark.parametrize("fits", [True, False])
def test_upsert_rewrites_only_chunks_with_updated_rows(table, fits):
    feed = [
        make_feed_row(1, make_tick(price=2.0)),
        make_feed_row(2, make_tick("11-07 15:00")),
    ]
    insert_only_chunks = [(parse_date("11-07"), get_fund_slot("AAA"))]
    (existing_entry,) = table.log().holding(insert_only_chunks)
    with (
        patch.object(joins, "fits_broadcast", return_value=fits),
        patch.object(table, "write", wraps=table.write) as write_spy,
    ):
        outcomes_df = corrections.upsert_quotes(table, make_feed_df(feed * 2))
    assert_same_rows(table.read(), make_df(STORED_TICKS[2:] + feed))
    assert sorted(row.outcome for row in outcomes_df.collect()) == [
        "inserted",
        "updated",
    ]
    assert write_spy.call_args.args[0].count() == 4
    assert existing_entry in table.log().holding(insert_only_chunks)
    assert not set(outcomes_df.inputFiles()) & set(
        table.read({existing_entry: existing_entry.chunks}).inputFiles()
    )


def test_upsert_with_empty_feed_or_null_key_leaves_table_unchanged(table):
    assert corrections.upsert_quotes(table, make_feed_df([])).count() == 0
    with pytest.raises(ConstraintError):
        corrections.upsert_quotes(
            table,
            make_feed_df(
                [make_feed_row(1, make_tick()), make_feed_row(2, make_tick(fund=None))]
            ),
        )
    assert_same_rows(table.read(), make_df(STORED_TICKS))


def test_correction_with_invalid_row_leaves_table_unchanged(table):
    with pytest.raises(ConstraintError):
        corrections.reload_fund_days(table, make_df([make_tick(delta=None)]))
    assert_same_rows(table.read(), make_df(STORED_TICKS))


def test_deduplication_keeps_one_intact_row_and_is_idempotent(store):
    min_row = make_tick(price=1.0, volatility=NAN, delta=-0.0)
    store.ticks.append(
        make_df(
            [min_row, min_row, make_tick(price=2.0, volatility=0.5), make_tick("11-07")]
        )
    )
    (deduped_row,) = corrections.remove_repeats(
        store.ticks, end=parse_date("11-07")
    ).collect()
    assert (
        deduped_row.copies,
        deduped_row.versions,
        math.copysign(1, deduped_row.delta),
    ) == (3, 2, -1)
    assert_same_rows(store.ticks.read(), make_df([min_row, make_tick("11-07")]))
    assert [
        row.copies for row in corrections.remove_repeats(store.ticks).collect()
    ] == [1, 1]


def test_deduplication_aggregates_only_duplicate_quotes(store):
    store.ticks.append(
        make_df([make_tick(), *(make_tick(strike=100.0 + step) for step in range(100))])
    )
    with (
        patch.object(
            corrections, "collapse_repeats", wraps=collapse_repeats
        ) as dedup_spy,
        patch.object(store.ticks, "write", wraps=store.ticks.write) as write_spy,
    ):
        assert corrections.remove_repeats(store.ticks).count() == 100
    assert dedup_spy.call_args.args[0].count() == 2
    assert wide_shuffle_row_counts(write_spy.call_args.args[0]) == [100]
