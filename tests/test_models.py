"""Tests of fits against reference solutions and trained models against held-out or synthetic data."""

import math
import random
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute import (
    black_price_and_greeks,
    filter_finite,
    to_pandas,
    read_quotes_pandas,
    read_ticks_pandas,
    filter_positive,
)
from tests.builders import NAN, parse_utc, make_df, parse_date, make_tick
from tests.compare import to_records
from tickbook.models.calibration import calibrate_surfaces, surface_volatility
from tickbook.models.factors import term_structure_factors
from tickbook.models.quotes import POSITIVE_COLUMNS, QuoteModel
from tickbook.models.regimes import FEATURES, RegimeModel
from tickbook.models.smile import fit_smiles
from tickbook.models.width import PREDICTORS, WidthModel
from tickbook.queries import models
from tickbook.schema import MEASURES, QUOTE_KEY, TICK_EXPIRY_KEY
from tickbook.sources.inputs import read_ticks
from tickbook.sources.scans import scan


def test_smile_fit_matches_numpy_polyfit(spark, data_dir):
    ticks_pdf = filter_positive(
        filter_finite(read_ticks_pandas(data_dir), "volatility"), "strike", "forward"
    )
    expected = {}
    for key, smile in ticks_pdf.groupby(list(TICK_EXPIRY_KEY)):
        if smile["strike"].nunique() >= 3:
            x = np.log(smile["forward"].max() / smile["strike"])
            y = smile["volatility"]
            c, b, a = np.polyfit(x, y, 2)
            fit = (a, b, c, math.sqrt(np.mean((y - a - b * x - c * x * x) ** 2)))
            expected[key] = [
                len(y),
                *(0 if abs(value) < 1e-4 else value for value in fit),
            ]
    actual = to_pandas(models.smile_fit(spark, data_dir)).set_index(
        list(TICK_EXPIRY_KEY)
    )
    assert len(actual) == len(expected) > 0
    for key, *fit in actual.itertuples():
        assert fit == pytest.approx(expected[key], rel=1e-7, abs=1e-7)


def test_smile_fit_is_numerically_stable_for_close_strikes_far_from_forward():
    strikes = (1000.0, 1000.125, 1000.25)
    volatilities = (20.0, 21.0, 23.0)
    rows = [
        make_tick(strike=k, volatility=v)
        for k, v in zip(strikes, volatilities, strict=True)
    ]
    x0, x1, x2 = (-math.log1p((strike - 1000) / 1000) for strike in strikes)
    fit = fit_smiles(make_df(rows)).first()
    assert fit.curvature == pytest.approx(
        (2 / (x2 - x1) - 1 / (x1 - x0)) / (x2 - x0), rel=1e-8
    )
    assert fit.rmse == 0


def test_factors_match_numpy_decomposition(spark, data_dir):
    ticks_pdf = filter_positive(
        read_ticks_pandas(data_dir).query("expiry_cycle == 'WEEKLY'"), "base_volatility"
    )
    previous_curves, curve_changes = {}, []
    for (fund, time), chain in ticks_pdf.groupby(["fund", "time"]):
        curve = np.log(
            chain.groupby("expiry_date")["base_volatility"].max().to_numpy()[:4]
        )
        session = fund, time.tz_convert("America/Chicago").date()
        if len(curve) == 4:
            curve_changes += (
                [curve - previous_curves[session]] if session in previous_curves else []
            )
            previous_curves[session] = curve
    covariance = np.cov(curve_changes, rowvar=False)

    actual = to_pandas(models.term_structure_factors(spark, data_dir))
    assert set(actual["moves"]) == {len(curve_changes)}
    variances = actual.groupby("factor")["variance"].first()
    np.testing.assert_allclose(variances, np.linalg.svd(covariance)[1], rtol=1e-8)
    np.testing.assert_allclose(actual["share"], actual["variance"] / covariance.trace())
    for factor, factor_pdf in actual.sort_values("expiry_index").groupby("factor"):
        eigenvector = factor_pdf["loading"].to_numpy()
        np.testing.assert_allclose(
            covariance @ eigenvector, variances[factor] * eigenvector, atol=1e-12
        )
        assert np.linalg.norm(eigenvector) == pytest.approx(1)
        assert max(eigenvector, key=abs) > 0


@pytest.mark.parametrize(
    ("levels", "factors"), [((20, 21), 0), ((20, 20, 20), 0), ((9, 12, 7), 1)]
)
def test_only_factors_with_variance_are_reported(levels, factors):
    rows = (
        make_tick(
            f"11-06 1{hour}:00",
            expiry_date=parse_date(f"12-0{expiry + 1}"),
            base_volatility=level,
        )
        for (hour, level), expiry in product(enumerate(levels), range(4))
    )
    loadings = [row.loading for row in term_structure_factors(make_df(rows)).collect()]
    assert loadings == pytest.approx([0.5] * 4 * factors)


def test_width_model_matches_least_squares_on_held_out_days(spark, data_dir, tmp_path):
    quotes_pdf = filter_finite(
        read_quotes_pandas(data_dir), *PREDICTORS, "market_width"
    ).assign(one=1.0)
    is_held_out = quotes_pdf["time"] >= models.TRAINING_END
    columns = [*PREDICTORS, "one"]
    train_pdf = quotes_pdf[~is_held_out]
    test_pdf = quotes_pdf[is_held_out]
    coefficients = np.linalg.lstsq(train_pdf[columns], train_pdf["market_width"])[0]

    path = str(tmp_path / "width.json")
    actual = to_pandas(models.market_width_model(spark, data_dir, model_path=path))
    predicted = actual.sort_values(list(QUOTE_KEY))["predicted_width"]
    np.testing.assert_allclose(
        predicted, np.maximum(test_pdf[columns] @ coefficients, 0), atol=1e-8
    )
    assert WidthModel.load(spark, path).intercept == pytest.approx(coefficients[-1])


def test_width_model_handles_empty_input_and_collinear_predictors():
    test_df = make_df(
        [make_tick(price=10.0, vega=20.0), make_tick(price=-10.0, vega=-20.0)]
    )
    train_rows = [
        make_tick(price=n, vega=2 * n, market_width=n / 2) for n in (1.0, 2.0, 4.0)
    ]
    for rows, expected in (([], [0, 0]), (train_rows, [5, 0])):
        predicted = WidthModel.fit(make_df(rows)).predict(test_df).collect()
        assert [row.predicted_width for row in predicted] == pytest.approx(expected)


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return np.square(points[:, None] - centroids).sum(axis=2)


def assert_good_regimes(daily_pdf: pd.DataFrame, starts: int) -> None:
    points = (daily_pdf[list(FEATURES)] / daily_pdf[list(FEATURES)].std()).to_numpy()
    regimes = daily_pdf["regime"].to_numpy()
    rng = np.random.default_rng(1)
    best_inertia = math.inf
    for _ in range(starts):
        distances = np.square(
            points[:, None] - rng.choice(points, 4, replace=False)
        ).sum(axis=2)
        for _ in range(25):
            distances = squared_distances(points, distances.argmin(axis=1))
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    distances = squared_distances(points, regimes)
    assert set(regimes) == {0, 1, 2, 3}
    assert daily_pdf.groupby("regime")["mean_volatility"].mean().is_monotonic_increasing
    assert distances[np.arange(len(points)), regimes].sum() <= 1.05 * best_inertia
    assert (distances.argmin(axis=1) == regimes).mean() >= 0.99


def test_regime_clusters_are_compact_ordered_and_deterministic(spark, data_dir):
    first_run, second_run = (
        to_pandas(models.volatility_regimes(spark, data_dir).orderBy("fund", "bucket"))
        for _ in "12"
    )
    assert_good_regimes(first_run, starts=200)
    assert first_run["regime"].equals(second_run["regime"])

    ticks_pdf = filter_positive(
        read_ticks_pandas(data_dir), "base_price", "base_volatility", "market_width"
    )
    ticks_pdf = ticks_pdf.assign(
        width=ticks_pdf["market_width"] / ticks_pdf["base_price"]
    )
    by_fund_day = ticks_pdf.groupby(["fund", ticks_pdf["time"].dt.floor("D")])
    price_range = np.log(
        by_fund_day["base_price"].max() / by_fund_day["base_price"].min()
    )
    expected = np.column_stack(
        [
            by_fund_day["base_volatility"].mean(),
            price_range,
            by_fund_day["width"].mean(),
        ]
    )
    np.testing.assert_allclose(first_run[list(FEATURES)], expected)


def test_regime_model_handles_large_input_with_outliers(spark):
    rng = np.random.default_rng(2)
    points = np.vstack([rng.normal(size=(30_000, 3)), rng.normal(60, size=(12, 3))])
    features_df = spark.createDataFrame(pd.DataFrame(points, columns=FEATURES))
    assert_good_regimes(
        to_pandas(RegimeModel.fit(features_df).assign(features_df)), starts=5
    )


@pytest.mark.parametrize(
    "volatilities", [(10, 10, 10), (10, 20, 20), (10, 10.0001, 10.0002, 90)]
)
def test_small_input_gets_one_regime_per_distinct_point(spark, volatilities):
    features_df = spark.createDataFrame(
        [(float(value), 0.1, 0.3) for value in volatilities], FEATURES
    )
    assignments = (
        RegimeModel.fit(features_df)
        .assign(features_df)
        .select("regime", "mean_volatility")
        .collect()
    )
    assert set(map(tuple, assignments)) == set(enumerate(sorted(set(volatilities))))


def ssvi_volatility(k, theta, rho, eta, years):
    z = eta * k / np.sqrt(theta * (1 + theta))
    return 100 * np.sqrt(
        theta / 2 * (1 + rho * z + np.sqrt((z + rho) ** 2 + 1 - rho**2)) / years
    )


def test_calibration_recovers_known_surface_with_event_variance():
    rho, eta, rows = -0.4, 0.9, []
    expiries = {week: (week / 52, 0.002 * (week >= 3)) for week in (1, 2, 3, 6)}
    for (week, (years, event_variance)), strike in product(
        expiries.items(), range(90, 112, 3)
    ):
        theta = 0.04 * years + event_variance
        values = {
            "expiry_date": parse_date("11-10") + timedelta(weeks=week),
            "time_to_expiry": years,
            "additional_event_variance": event_variance,
            "volatility": ssvi_volatility(
                math.log(strike / 100), theta, rho, eta, years
            ),
            # Bias the input at-the-money volatility by 1%; calibration must correct it from the quotes.
            "base_volatility": 1.01 * ssvi_volatility(0, theta, rho, eta, years),
        }
        rows.append(make_tick(strike=float(strike), forward=100.0, **values))
    fits = calibrate_surfaces(make_df(rows)).orderBy("expiry_date").collect()
    for fit, (years, event_variance) in zip(fits, expiries.values(), strict=True):
        assert (fit.skew_rho, fit.wing_eta) == pytest.approx((rho, eta), abs=0.03)
        assert fit.atm_variance == pytest.approx(
            0.04 * years + event_variance, rel=0.01
        )
        assert fit.event_variance == pytest.approx(event_variance)
        assert fit.rmse < 0.15


def test_calibrated_surfaces_are_arbitrage_free(spark, data_dir):
    surfaces_pdf = to_pandas(models.surface_calibration(spark, data_dir))
    assert np.isfinite(surfaces_pdf.select_dtypes("float")).all(axis=None)
    k = np.linspace(-0.6, 0.6, 61)
    for _, surface in surfaces_pdf.sort_values("time_to_expiry").groupby(
        ["fund", "time"]
    ):
        previous_expiry_prices = np.zeros_like(k)
        for fit in surface.itertuples():
            total_volatilities = ssvi_volatility(
                k, fit.atm_variance, fit.skew_rho, fit.wing_eta, 1
            )
            points = zip(np.exp(k), total_volatilities, strict=True)
            call_prices = np.array(
                [black_price_and_greeks("call", 1, x, 1, v)["price"] for x, v in points]
            )
            slopes = np.diff(call_prices) / np.diff(np.exp(k))
            assert (slopes <= 1e-12).all()
            assert (np.diff(slopes) >= -1e-9).all()
            assert (call_prices >= previous_expiry_prices - 1e-12).all()
            previous_expiry_prices = call_prices


def test_surfaces_generalize_to_held_out_strikes(spark, sample_dir):
    ticks_df = read_ticks(spark, sample_dir).where(~F.isnan("volatility"))
    is_held_out = F.pmod(F.hash("time", "strike"), F.lit(5)) == 0
    surfaces_df = calibrate_surfaces(ticks_df.where(~is_held_out))
    test_df = ticks_df.where(is_held_out).drop("forward", "time_to_expiry")
    model_mae, baseline_mae = (
        test_df.join(surfaces_df, list(TICK_EXPIRY_KEY))
        .agg(
            F.avg(F.abs(surface_volatility("strike") - F.col("volatility"))),
            F.avg(F.abs(F.col("base_volatility") - F.col("volatility"))),
        )
        .first()
    )
    assert model_mae < 0.3 * baseline_mae


def make_valid_quote(
    minute: int, strike: float, kind: str, forward: float, rng: random.Random
) -> dict:
    volatility = rng.uniform(24, 26)
    values = black_price_and_greeks(kind, forward, strike, 0.1, volatility)
    values["price"] += rng.uniform(-0.02, 0.02)
    return make_tick(
        parse_utc("11-06 14:30") + timedelta(minutes=minute),
        option_kind=kind,
        strike=strike,
        volatility=volatility,
        base_volatility=25.0,
        forward=forward,
        base_price=forward * math.exp(-0.003),
        rho=0.03,
        time_to_expiry=0.1,
        market_width=0.1,
        **values,
    )


def test_quote_model_flags_only_injected_faults(spark, tmp_path):
    rng = random.Random(4)
    rows = {
        (minute, strike, kind): make_valid_quote(
            minute, strike, kind, 100.0 + minute % 2, rng
        )
        for minute, strike, kind in product(
            range(60), (95.0, 100.0, 105.0), ("call", "put")
        )
    }
    # Faults to inject, as (minute, column, multiplier, expected finding).
    faults = [
        (3, "price", 10, "price"),
        (6, "delta", -1, "delta"),
        (9, "gamma", 3, "gamma"),
        (12, "vega", 100, "vega"),
        (15, "theta", 365, "theta"),
        (18, "base_price", 10, "forward"),
        (21, "base_volatility", 0.01, "volatility"),
        (24, "market_width", 100, "market_width"),
        (27, "charm", NAN, "impossible_value"),
        (30, "base_price", 0, "impossible_value"),
    ]
    for minute, column, multiplier, _ in faults:
        rows[minute, 100.0, "call"][column] *= multiplier
    stale_values = {
        column: rows[39, 100.0, "call"][column] for column in ("price", "volatility")
    }
    rows[40, 100.0, "call"] |= stale_values

    ticks_df = make_df(rows.values())
    path = str(tmp_path / "quotes.json")
    QuoteModel.fit(ticks_df).save(spark, path)
    flagged = to_records(QuoteModel.load(spark, path).flag(ticks_df))
    actual = [
        ((row["time"] - parse_utc("11-06 14:30")).seconds // 60, row["finding"])
        for row in flagged
    ]
    injected = [(minute, finding) for minute, _, _, finding in faults]
    assert sorted(actual) == [*injected, (40, "price"), (40, "stale")]


@pytest.mark.parametrize(
    ("strikes", "clock_runs", "first_flag"),
    [((95.0, 100.0), False, 21), ((100.0,), True, 23)],
)
def test_unchanged_chain_or_option_is_flagged_stale(strikes, clock_runs, first_flag):
    rng = random.Random(5)
    rows = {
        (minute, strike): make_valid_quote(minute, strike, "call", 100.0, rng)
        | {"time_to_expiry": 0.1 - minute / 525_600}
        for minute, strike in product(range(100), (95.0, 100.0))
    }
    # Simulate stale quotes by repeating their values while the forward also stays constant.
    for minute, strike in product(range(21, 40), strikes):
        updated_columns = ("time", "time_to_expiry") if clock_runs else ("time",)
        rows[minute, strike] = rows[20, strike] | {
            c: rows[minute, strike][c] for c in updated_columns
        }
    ticks_df = make_df(rows.values())
    flagged = to_records(QuoteModel.fit(ticks_df).flag(ticks_df))
    expected = product(range(first_flag, 40), strikes)
    assert {(row["time"], row["strike"], row["finding"]) for row in flagged} == {
        (rows[key]["time"], key[1], "stale") for key in expected
    }


def test_detects_faults_on_held_out_days_with_few_false_positives(spark, sample_dir):
    ticks_df = read_ticks(spark, sample_dir)
    model = QuoteModel.fit(scan(ticks_df, end=models.TRAINING_END))
    test_df = scan(ticks_df, start=models.TRAINING_END).where(
        "abs(delta) BETWEEN 0.1 AND 1"
    )
    # Corrupt one in ten quotes by halving its delta.
    is_corrupted = F.pmod(F.hash(*QUOTE_KEY), F.lit(10)) == 0
    corrupted_df = test_df.withColumn(
        "delta", F.col("delta") * F.when(is_corrupted, 0.5).otherwise(1)
    )

    def count_quotes(df):
        return dict(
            df.select(*QUOTE_KEY).distinct().groupBy(is_corrupted).count().collect()
        )

    flagged_counts = count_quotes(model.flag(corrupted_df))
    total_counts = count_quotes(corrupted_df)
    assert flagged_counts[True] == total_counts[True] > 100
    assert flagged_counts.get(False, 0) < 0.02 * total_counts[False]


def test_impossible_value_findings_match_invalid_quotes(spark, data_dir):
    ticks_pdf = read_ticks_pandas(data_dir)
    valid_pdf = filter_positive(
        filter_finite(ticks_pdf[ticks_pdf["price"] >= 0], *MEASURES), *POSITIVE_COLUMNS
    )
    expected = ticks_pdf.drop(valid_pdf.index).drop_duplicates(list(QUOTE_KEY))
    actual = to_pandas(
        models.bad_quote_detection(spark, data_dir).where("score IS NULL")
    )
    assert set(actual["finding"]) == {"impossible_value"}
    assert (
        len(actual) == len(expected) == len(actual.merge(expected, on=list(QUOTE_KEY)))
    )
