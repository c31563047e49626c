"""Tests comparing the numerical helpers and their jobs with reference implementations."""

import math
import random
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute import black_price_and_greeks, to_pandas, read_quotes_pandas, normal
from tests.builders import parse_utc, make_df, make_tick, write_parquet
from tests.compare import assert_same_rows, run_duckdb
from tickbook.functions.black import normal_cdf, solve_volatility
from tickbook.functions.isotonic import pool_adjacent_violators
from tickbook.operators.correlations import closest_peers
from tickbook.operators.prices import ewma_volatility
from tickbook.queries import options, prices_sql
from tickbook.schema import QUOTE_KEY
from tickbook.sources.inputs import read_ticks


def test_normal_cdf_is_accurate_to_double_precision(spark):
    x = F.col("id") / 10
    for point, value in spark.range(-450, 451).select(x, normal_cdf(x)).collect():
        assert value == pytest.approx(normal(point), rel=0, abs=1e-15)


def test_solver_recovers_volatility_near_and_far_from_the_money():
    strikes = (1, 50, 2000, 2999, 3000, 3001, 4000, 90_000)
    cases = product([3000], strikes, (1e-5, 0.003, 0.2, 2), (1.001, 8, 30, 150, 499.9))
    forward, strike, years, volatility = np.array(list(cases), dtype=float).T
    kinds = np.where(strike >= forward, "call", "put")
    cases = zip(kinds, forward, strike, years, volatility, strict=True)
    time_value = np.array([black_price_and_greeks(*case)["price"] for case in cases])
    solvable = time_value >= 0.005
    with np.errstate(all="ignore"):
        actual = solve_volatility(
            forward[solvable], strike[solvable], years[solvable], time_value[solvable]
        )
    assert solvable.sum() > 80
    np.testing.assert_allclose(actual, volatility[solvable], rtol=1e-9)


def solve_volatility_by_bisection(row) -> float:
    inputs = (row.forward, row.strike, row.time_to_expiry)
    if not all(0 < value < math.inf for value in (*inputs, row.price)):
        return math.nan

    def model_price(volatility):
        return black_price_and_greeks(row.option_kind, *inputs, volatility)["price"]

    exercise_value = (row.forward - row.strike) * (
        1 if row.option_kind == "call" else -1
    )
    low, high = 1.0, 500.0
    if row.price - max(exercise_value, 0) < 0.005 or not model_price(
        low
    ) <= row.price <= model_price(high):
        return math.nan
    while high - low > 1e-10:
        mid = (low + high) / 2
        low, high = (mid, high) if model_price(mid) < row.price else (low, mid)
    return low


def test_implied_volatility_matches_bisection(spark, data_dir):
    actual = to_pandas(options.implied_volatility(spark, data_dir)).sort_values(
        list(QUOTE_KEY)
    )
    quotes = read_quotes_pandas(data_dir)
    passthrough_cols = [*QUOTE_KEY, "volatility"]
    pd.testing.assert_frame_equal(
        actual[passthrough_cols].reset_index(drop=True), quotes[passthrough_cols]
    )
    expected = [solve_volatility_by_bisection(row) for row in quotes.itertuples()]
    assert 0 < np.isnan(expected).mean() < 0.9
    np.testing.assert_allclose(actual["implied_volatility"], expected, rtol=1e-8)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(-20, 20), min_size=1, max_size=12))
def test_pool_adjacent_violators_returns_least_squares_isotonic_fit(values):
    size = len(values)
    expected = [
        max(
            min(np.mean(values[i : j + 1]) for j in range(n, size))
            for i in range(n + 1)
        )
        for n in range(size)
    ]
    assert pool_adjacent_violators(np.array(values, float)) == pytest.approx(expected)


@pytest.mark.parametrize("decay", [0.94, 0.01, 0.9999])
def test_ewma_matches_recurrence_over_dense_ticks_and_long_gaps(decay):
    rng, time, history = random.Random(3), parse_utc("11-06"), []
    for i in range(9000):
        time += timedelta(milliseconds=rng.randint(1, 400) if i < 8500 else 5_000_000)
        history.append((time, float(rng.randint(95, 105))))
    variance, expected = None, []
    for (prev_time, prev_price), (curr_time, curr_price) in zip(
        history, history[1:], strict=False
    ):
        x = (
            math.log(curr_price / prev_price) ** 2
            * 31_536_000
            / (curr_time - prev_time).total_seconds()
        )
        variance = x if variance is None else decay * variance + (1 - decay) * x
        expected.append(100 * math.sqrt(variance))

    ticks = make_df(make_tick(time, base_price=price) for time, price in history)
    actual = to_pandas(ewma_volatility(ticks, decay)).sort_values("time")
    np.testing.assert_allclose(actual["ewma_volatility"], expected, rtol=1e-10)


@pytest.mark.parametrize("funds_per_block", [1, 7, 1000])
def test_closest_peers_match_reference_regardless_of_block_size(
    spark, tmp_path, funds_per_block
):
    rng, days = random.Random(5), range(14)
    closes = {
        f"F{n:02}": {day: rng.uniform(90, 110) for day in days} for n in range(20)
    }
    closes |= {f"TWIN{n}": closes["F00"] for n in range(7)}
    closes |= {
        f"GAP{n}": {day: 100.0 + day % 3 for day in rng.sample(days, 8)}
        for n in range(6)
    }
    closes["DOUBLING"] = {day: 2.0**day for day in days}
    closes["DOUBLING AT FIRST"] = {day: 2.0 ** min(day, 8) for day in days}
    closes["EARLY"] = {day: rng.uniform(90, 110) for day in range(8)}
    rows = (
        make_tick(parse_utc("11-01") + timedelta(days=day), fund, base_price=close)
        for fund, series in closes.items()
        for day, close in series.items()
    )
    write_parquet(tmp_path / "raw_pricing.parquet", rows)
    peers = closest_peers(
        read_ticks(spark, str(tmp_path)), funds_per_block=funds_per_block
    )
    assert_same_rows(peers, run_duckdb(str(tmp_path), prices_sql.FUND_CORRELATIONS))
