"""Tests that incremental rollup refreshes match a full rebuild and process only changed data."""

from dataclasses import replace
from datetime import date, timedelta
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    NAN,
    OTHER_SLOT_FUND,
    parse_utc,
    make_feed_df,
    make_df,
    parse_date,
    get_fund_slot,
    make_tick,
)
from tests.compare import assert_same_rows, to_records
from tests.faults import stopping_at
from tickbook.errors import StreamManagedRollupError
from tickbook.operators.sketches import distinct_options
from tickbook.plans import refresh
from tickbook.plans.compaction import compact
from tickbook.plans.corrections import reload_fund_days
from tickbook.plans.maintenance import run_maintenance
from tickbook.plans.sql import run_sql
from tickbook.sources.commits import Commit, CommitLog
from tickbook.tables import (
    DAILY_OHLC,
    DAILY_OPEN_DATA,
    DAILY_OPTION_SKETCHES,
    MAINTAINED_ROLLUPS,
    RefreshPolicy,
)


def observations(bars):
    return {f"{bar['bucket']:%m-%d}": bar["observations"] for bar in to_records(bars)}


def stored_observations(store):
    return observations(store.table(DAILY_OHLC.layout).read())


@pytest.mark.parametrize(
    ("as_of", "first", "end"),
    [
        ("12-01 06:00", "11-18", "11-30"),
        ("12-01", "11-17", "11-30"),
        ("11-30 23:59:59.999999", "11-17", "11-29"),
    ],
)
def test_refresh_policy_covers_only_full_days(as_of, first, end):
    assert DAILY_OHLC.policy.days(parse_utc(as_of)) == (
        parse_date(first),
        parse_date(end),
    )


@pytest.mark.parametrize("rollup", MAINTAINED_ROLLUPS, ids=lambda rollup: rollup.name)
def test_incremental_refresh_matches_full_rebuild(store, rollup):
    ticks = store.ticks

    def make_append_step(*rows):
        return lambda: ticks.append(make_df(rows))

    def compact_ticks():
        compact(ticks, parse_utc("12-01"))

    def reload_ticks():
        reload_fund_days(ticks, make_df([make_tick("11-06 16:00", base_price=3.0)]))

    change_batches = [
        [
            make_append_step(
                make_tick(),
                make_tick(base_price=2.0),
                make_tick("11-07"),
                make_tick(fund=OTHER_SLOT_FUND),
            )
        ],
        [
            make_append_step(make_tick("11-06 09:00", base_price=NAN)),
            make_append_step(make_tick("11-08"), make_tick(price=0.5)),
        ],
        [make_append_step(make_tick("11-06 08:00", base_price=9.0)), compact_ticks],
        [reload_ticks, make_append_step(make_tick("11-07", price=0.5))],
    ]
    for changes in change_batches:
        for apply_change in changes:
            apply_change()
        refresh.refresh(store, rollup)
        assert_same_rows(store.table(rollup.layout).read(), rollup.build(ticks.read()))


STEPS = st.tuples(
    st.sampled_from(["append", "rewrite", "compact", "refresh"]), st.integers(0, 1)
)


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(STEPS, max_size=25), st.booleans())
def test_every_row_is_counted_once_after_any_sequence_of_commits(steps, by_fund):
    day = parse_date("11-06")
    tick_log = CommitLog()
    rollup_log = CommitLog()
    rows_by_write_id, counted_rows = {}, []

    def get_rows(writes):
        return [row for write in writes for row in rows_by_write_id[write.write_id]]

    for index, (step, slot) in enumerate(steps):
        if step == "refresh":
            stale, rewritten = refresh.stale_chunks(rollup_log, tick_log)
            pending_writes, _, rebuilt_chunks = refresh.pending_work(
                rollup_log, tick_log, stale, rewritten, by_fund
            )
            retained_rows = [
                row
                for row in counted_rows
                if (day, row[0] if by_fund else None) not in rebuilt_chunks
            ]
            counted_rows = retained_rows + get_rows(pending_writes)
            rollup_log = CommitLog(
                (
                    Commit(
                        progress=refresh.source_version_progress(
                            [day], tick_log.version
                        )
                    ),
                )
            )
            assert sorted(counted_rows) == sorted(get_rows(tick_log.live))
            continue
        chunks = frozenset([(day, slot)])
        commit = Commit(str(index), chunks, frozenset() if step == "append" else chunks)
        rows_by_write_id[commit.write_id] = [(slot, index)]
        if step == "compact" and (existing_writes := tick_log.holding(chunks)):
            commit = replace(commit, bytes_before={(day, slot): 1})
            rows_by_write_id[commit.write_id] = get_rows(existing_writes)
        tick_log = CommitLog((*tick_log.commits, Commit.from_json(commit.to_json())))


def test_late_row_is_merged_without_rescanning_its_day(store):
    store.ticks.append(make_df([make_tick("11-06"), make_tick("11-07")]))
    refresh.refresh(store, DAILY_OHLC)
    compact(store.ticks, parse_utc("12-01"))
    bars_table = store.table(DAILY_OHLC.layout)
    processed_writes = store.ticks.log().live

    store.ticks.append(make_df([make_tick("11-06 10:00")]))
    with patch.object(store.ticks, "read", wraps=store.ticks.read) as read_spy:
        assert refresh.refresh(store, DAILY_OHLC) == [parse_date("11-06")]
    assert set(read_spy.call_args.args[0]).isdisjoint(processed_writes)
    assert stored_observations(store) == {"11-06": 2, "11-07": 1}
    assert bars_table.log().commits[-1].replaces == {(parse_date("11-06"), None)}


def test_late_row_rewrites_only_affected_open_data_slot(store):
    store.ticks.append(make_df([make_tick(), make_tick(fund=OTHER_SLOT_FUND)]))
    refresh.refresh(store, DAILY_OPEN_DATA)
    table = store.table(DAILY_OPEN_DATA.layout)
    store.ticks.append(make_df([make_tick("11-06 09:00")]))
    refresh.refresh(store, DAILY_OPEN_DATA)
    assert table.log().commits[-1].replaces == {
        (parse_date("11-06"), get_fund_slot("AAA"))
    }

    batch_df = make_df([make_tick("11-06 20:00"), make_tick("11-06", OTHER_SLOT_FUND)])
    refresh.merge_stream_ticks(store, DAILY_OPEN_DATA, batch_df, {})
    assert table.log().commits[-1].replaces == {
        (parse_date("11-06"), get_fund_slot(OTHER_SLOT_FUND))
    }


def test_interrupted_backfill_resumes_after_committed_days(store):
    store.ticks.append(make_df(make_tick(day) for day in ("11-06", "11-07", "11-08")))
    with stopping_at("daily_ohlc", commit=2):
        refresh.refresh(store, DAILY_OHLC, days_per_commit=1)
    assert refresh.get_watermark(store, DAILY_OHLC) == parse_date("11-08")
    assert refresh.refresh(store, DAILY_OHLC) == [parse_date("11-08")]
    assert stored_observations(store) == {"11-06": 1, "11-07": 1, "11-08": 1}


def test_compaction_does_not_invalidate_rollup(store):
    store.ticks.append(make_df([make_tick()]))
    refresh.refresh(store, DAILY_OHLC)
    version = store.table(DAILY_OHLC.layout).log().version
    compact(store.ticks, parse_utc("12-01"))
    assert refresh.refresh(store, DAILY_OHLC) == []
    assert store.table(DAILY_OHLC.layout).log().version == version


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_refresh_does_not_double_count(store, after):
    store.ticks.append(make_df([make_tick()]))
    refresh.refresh(store, DAILY_OHLC)
    store.ticks.append(make_df([make_tick()]))
    with stopping_at("daily_ohlc", after=after):
        refresh.refresh(store, DAILY_OHLC)
    refresh.refresh(store, DAILY_OHLC)
    assert stored_observations(store) == {"11-06": 2}


def test_refresh_cannot_overwrite_stream_managed_rollup(store):
    store.ticks.append(make_df([make_tick()]))
    refresh.refresh(store, DAILY_OHLC)
    refresh.merge_stream_ticks(
        store, DAILY_OHLC, make_df([make_tick("11-06 20:00"), make_tick("11-07")]), {}
    )
    store.ticks.append(make_df([make_tick("11-06 20:00")]))
    with pytest.raises(StreamManagedRollupError):
        refresh.refresh(store, DAILY_OHLC)
    run_maintenance(store, make_feed_df([]), parse_utc("11-10"))
    result_dfs = (
        refresh.read_realtime(store, DAILY_OHLC),
        run_sql(store, "SELECT * FROM daily_ohlc"),
    )
    assert list(map(observations, result_dfs)) == [{"11-06": 2, "11-07": 1}] * 2

    refresh.reset(store, DAILY_OHLC)
    refresh.refresh(store, DAILY_OHLC)
    assert stored_observations(store) == {"11-06": 2}


def test_realtime_read_includes_unmaterialized_days(store):
    store.ticks.append(
        make_df([make_tick("11-01"), make_tick("11-20"), make_tick("11-30")])
    )
    expected = {"11-01": 1, "11-20": 1, "11-30": 1}
    refresh.apply_policy(store, DAILY_OHLC, parse_utc("12-01 06:00"))
    assert stored_observations(store) == {"11-20": 1}
    assert refresh.get_watermark(store, DAILY_OHLC) == date.min
    assert observations(refresh.read_realtime(store, DAILY_OHLC)) == expected

    backfill_policy = RefreshPolicy(None, timedelta(days=1))
    assert refresh.apply_policy(
        store, DAILY_OHLC, parse_utc("12-01 06:00"), backfill_policy
    ) == [parse_date("11-01")]
    assert refresh.get_watermark(store, DAILY_OHLC) == parse_date("11-30")
    version = store.table(DAILY_OHLC.layout).log().version
    bars_df = refresh.read_realtime(store, DAILY_OHLC)
    assert observations(bars_df) == expected
    assert observations(bars_df.where("NOT materialized")) == {"11-30": 1}
    assert store.table(DAILY_OHLC.layout).log().version == version


def test_drift_before_refresh_window_is_repaired_once(store):
    store.ticks.append(
        make_df(
            [
                make_tick("11-01"),
                make_tick("11-01", OTHER_SLOT_FUND),
                make_tick("11-02"),
            ]
        )
    )
    refresh.refresh(store, DAILY_OHLC)
    bars_table = store.table(DAILY_OHLC.layout)
    unaffected_writes = bars_table.log().holding([(parse_date("11-02"), None)])
    store.ticks.append(make_df([make_tick("11-01"), make_tick("11-03")]))
    assert refresh.apply_policy(store, DAILY_OHLC, parse_utc("12-01")) == []

    drift = refresh.repair_drift(store, parse_utc("12-01")).orderBy("bucket").collect()
    assert [(b.stored_observations, b.prices_changed) for b in drift] == [
        (1, False),
        (0, True),
    ]
    assert_same_rows(bars_table.read(), DAILY_OHLC.build(store.ticks.read()))
    assert bars_table.log().holding([(parse_date("11-02"), None)]) == unaffected_writes
    assert refresh.repair_drift(store, parse_utc("12-01"), every_day=True).count() == 0


def test_sketches_merge_late_rows(store):
    for strikes in ((100.0, 105.0), (105.0, 110.0)):
        store.ticks.append(make_df(make_tick(strike=strike) for strike in strikes))
        refresh.refresh(store, DAILY_OPTION_SKETCHES)
    counts = distinct_options(
        store.table(DAILY_OPTION_SKETCHES.layout).read()
    ).collect()
    assert sorted(map(tuple, counts)) == [
        ("AAA", "2023-11-06", 4, 3),
        ("AAA", "all", 4, 3),
    ]
