"""Tests of the trading calendar against pandas and of grids against their documented sizes."""

from datetime import date, timedelta

import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import functions as F

from tests.builders import parse_utc, make_df, parse_date, make_tick
from tests.compare import to_records
from tickbook import LoadRequest
from tickbook.operators import grid
from tickbook.operators.marks import with_features


def test_holidays_match_pandas_over_100_years(spark):
    start_date = date(1971, 1, 1)
    end_date = date(2070, 12, 31)
    actual = dict(
        grid.holidays(
            LoadRequest("AAA", start_date, end_date).to_frame(spark)
        ).collect()
    )
    assert set(actual) == set(
        USFederalHolidayCalendar().holidays(start_date, end_date).date
    )
    assert actual[date(2021, 12, 31)] == date(2022, 1, 1)


@pytest.mark.parametrize("count", [1, 12, 47, 300])
def test_expiries_are_next_n_non_holiday_fridays(spark, count):
    start_date = date(2020, 6, 1)
    end_date = date(2022, 1, 31)
    holidays = set(USFederalHolidayCalendar().holidays(start_date, end_date).date)
    request_df = LoadRequest("AAA", start_date, end_date, num_expiries=count).to_frame(
        spark
    )
    for row in grid.with_expiries(grid.trading_days(request_df)).collect():
        future_dates = (
            row.trade_date + timedelta(days=n) for n in range(1, 7 * (count + 20))
        )
        fridays = [
            day for day in future_dates if day.weekday() == 4 and day not in holidays
        ]
        assert row.expiries == fridays[:count]


def test_default_contract_grid_has_911976_rows_per_day(spark):
    grid_df = grid.contract_grid(
        LoadRequest("AAA", parse_date("11-03"), parse_date("11-05")).to_frame(spark)
    )
    dimensions = ("time", "expiry_date", "strike", "option_kind")
    counts = grid_df.agg(
        F.count("*"), *(F.size(F.collect_set(name)) for name in dimensions)
    ).first()
    assert tuple(counts) == (911_976, 79, 12, 481, 2)


def test_sessions_use_local_time_across_dst_transition(spark):
    request = LoadRequest(
        "AAA", parse_date("11-03"), parse_date("11-06"), freq_seconds=86_400
    )
    ticks = to_records(grid.with_ticks(grid.sessions(request.to_frame(spark))))
    assert sorted(row["time"] for row in ticks) == [
        parse_utc("11-03 13:30"),
        parse_utc("11-06 14:30"),
    ]


@pytest.mark.parametrize(
    ("day", "clock", "expected"),
    [("04-28", "00:30:00", "04-27 22:30"), ("10-26", "23:30:00", "10-26 20:30")],
    ids=["skipped", "doubled"],
)
def test_dst_gap_and_overlap_use_pre_transition_offset(spark, day, clock, expected):
    request = LoadRequest(
        "AAA", parse_date(day), parse_date(day), clock, clock, tz="Africa/Cairo"
    )
    (row,) = to_records(grid.with_ticks(grid.sessions(request.to_frame(spark))))
    assert row["time"] == parse_utc(expected)


def test_volatility_time_to_expiry_optionally_includes_whole_days():
    marks_df = make_df([make_tick("11-15 20:30")]).selectExpr(
        "*", "1 AS vol_clock", "0 AS expiry_index"
    )
    for whole_days, expected_hours in ((False, 1), (True, 49)):
        years = (
            with_features(marks_df, whole_days=whole_days).first().vola_time_to_expiry
        )
        assert years == pytest.approx(expected_hours / (252 * 24))
