"""Detect anomalous quotes that pass the table's constraints.

Each check computes a residual that is small for valid rows, regardless of the fund's price level.
It compares the stored price and Greeks with those implied by the row's own volatility, the forward
with the base price and carry, or volatility and width with the at-the-money level. Normal ranges
are estimated from quantiles, which are robust to outliers in the training data.

A stale feed is internally consistent, so unchanged quotes are checked against their history.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.black import SQRT_TWO_PI, normal_cdf
from tickbook.functions.clock import day_bucket, seconds_between
from tickbook.functions.numeric import (
    INFINITY,
    double,
    finite_or_null,
    is_finite,
    is_positive,
)
from tickbook.models.saving import SavedModel
from tickbook.operators.picks import first_rows
from tickbook.schema import MEASURES, OPTION_KEY, QUOTE_KEY

# Minimum margin for each check, so that low-precision stored values do not cause false positives.
MIN_MARGINS = {
    "price": 1.0,
    "delta": 0.02,
    "gamma": 0.05,
    "vega": 0.05,
    "theta": 0.05,
    "forward": 0.005,
    "volatility": 0.5,
    "market_width": 0.25,
}
BASELINE_QUANTILES = (0.05, 0.95)
MARGIN_RANGE_MULTIPLIER = 3
# A run of unchanged quotes is stale once its probability of occurring by chance is below this.
STALE_RUN_FALSE_POSITIVE_RATE = 1e-5
# Maximum lag between an unchanged quote's time to expiry and its timestamp.
CLOCK_TOLERANCE_SECONDS = 30
POSITIVE_COLUMNS = (
    "strike",
    "volatility",
    "forward",
    "base_price",
    "time_to_expiry",
    "base_volatility",
    "market_width",
)


def _has_valid_values() -> Column:
    all_finite = F.greatest(*map(F.abs, ("strike", *MEASURES))) < INFINITY
    return all_finite & (F.least(*POSITIVE_COLUMNS) > 0) & (F.col("price") >= 0)


def _residuals(ticks: DataFrame) -> DataFrame:
    """Compute each check's residual per row. All are null if the row has an invalid value."""
    forward, years, width = map(double, ("forward", "time_to_expiry", "market_width"))
    stddev, d1 = F.col("deviation"), F.col("d")
    df = ticks.withColumn(
        "deviation",
        F.when(_has_valid_values(), double("volatility") * F.sqrt(years) / 100),
    ).withColumn(
        "d", F.ln(F.try_divide(forward, double("strike"))) / stddev + stddev / 2
    )
    is_put = (F.col("option_kind") == "put").cast("double")
    df = df.withColumns(
        {
            "hedge": normal_cdf(d1) - is_put,
            "exercise": normal_cdf(d1 - stddev) - is_put,
            "density": F.exp(-d1 * d1 / 2) / SQRT_TWO_PI,
        }
    )
    model_price = forward * F.col("hedge") - double("strike") * F.col("exercise")
    density = F.col("density")
    implied_move = forward * stddev
    residuals = {
        "price": (double("price") - model_price) / width,
        "delta": double("delta") - F.col("hedge"),
        "gamma": double("gamma") * implied_move - density,
        "vega": double("vega") * 100 / (forward * F.sqrt(years)) - density,
        "theta": -double("theta") * 365 * 2 * years / implied_move - density,
        "forward": F.ln(forward / double("base_price")) - double("rho") * years,
        "volatility": F.ln(double("volatility") / double("base_volatility")),
        "market_width": width / implied_move,
    }
    is_valid = stddev.isNotNull()
    residual_cols = (
        F.when(is_valid, value).alias(check) for check, value in residuals.items()
    )
    return df.select(*QUOTE_KEY, is_valid.alias("possible"), *residual_cols)


def _with_quote_history(ticks: DataFrame) -> DataFrame:
    """Add the previous same-day quote (``earlier``) and ticks since last change (``unchanged``)."""
    required_cols = (
        "price",
        "volatility",
        "delta",
        "forward",
        "time_to_expiry",
        "market_width",
    )
    option_window = Window.partitionBy(*OPTION_KEY, day_bucket()).orderBy("time")
    valid_ticks = ticks.where(is_finite(*required_cols) & is_positive("market_width"))
    history = first_rows(valid_ticks, QUOTE_KEY, required_cols).withColumns(
        {
            "earlier": F.lag(F.struct("time", *required_cols)).over(option_window),
            "step": F.row_number().over(option_window),
        }
    )
    is_unchanged = F.expr(
        "price <=> earlier.price AND volatility <=> earlier.volatility"
    )
    last_change = F.max(F.when(~is_unchanged, F.col("step"))).over(option_window)
    return history.withColumn("unchanged", F.col("step") - last_change)


def _fit_stale_run_threshold(ticks: DataFrame) -> int:
    """Estimate the run length limit from how often an updated quote repeats at the next tick."""
    history = _with_quote_history(ticks).where(F.col("step") > 1)
    repeats, changes = history.agg(
        *(F.count_if(F.col("unchanged") == n) for n in (1, 0))
    ).first()
    return max(
        1,
        int(
            math.log(STALE_RUN_FALSE_POSITIVE_RATE)
            / math.log((repeats + 1) / (repeats + changes + 2))
        ),
    )


@dataclass(frozen=True)
class QuoteModel(SavedModel):
    """Fitted thresholds for quote anomaly detection."""

    fences: dict[str, list[float]]
    """Lower and upper residual bounds for each check."""
    longest_run: int
    """Maximum number of consecutive ticks for which a quote may stay unchanged."""

    @classmethod
    def fit(cls, ticks: DataFrame) -> "QuoteModel":
        """Fit the thresholds, assuming that most of the ticks are valid."""
        quantile_exprs = (
            F.percentile_approx(finite_or_null(c), BASELINE_QUANTILES, 1000)
            for c in MIN_MARGINS
        )
        quantiles = _residuals(ticks).agg(*quantile_exprs).first()
        fences = {}
        for (check, min_margin), bounds in zip(
            MIN_MARGINS.items(), quantiles, strict=True
        ):
            low, high = bounds or (0.0, 0.0)
            margin = max(min_margin, MARGIN_RANGE_MULTIPLIER * (high - low))
            fences[check] = [low - margin, high + margin]
        return cls(fences, _fit_stale_run_threshold(ticks))

    def flag(self, ticks: DataFrame) -> DataFrame:
        """Return one row per anomalous quote and ``finding``, with a ``score`` above 1.

        A finding is the name of a check, ``stale``, or ``impossible_value`` (whose score is null).
        """
        findings = self._inconsistent(ticks).unionByName(self._stale(ticks))
        return findings.groupBy(*QUOTE_KEY, "finding").agg(
            F.max("score").alias("score")
        )

    def _score(self, check: str, residual: Column) -> Column:
        low, high = self.fences[check]
        return F.abs(residual - (low + high) / 2) / ((high - low) / 2)

    def _inconsistent(self, ticks: DataFrame) -> DataFrame:
        scores = {check: self._score(check, F.col(check)) for check in self.fences}
        score_map = F.map_from_arrays(F.lit(list(scores)), F.array(*scores))
        invalid_map = F.create_map(F.lit("impossible_value"), F.lit(None))
        findings = F.when(~F.col("possible"), invalid_map).when(
            F.greatest(*scores) > 1, score_map
        )
        scored = _residuals(ticks).withColumns(scores)
        flagged = scored.select(
            *QUOTE_KEY, F.explode(findings).alias("finding", "score")
        )
        return flagged.where(F.col("score").isNull() | (F.col("score") > 1))

    def _stale(self, ticks: DataFrame) -> DataFrame:
        """Flag unchanged quotes if the forward moved, time to expiry stalled or the run is long."""
        expected_change = double("earlier.delta") * (
            double("forward") - double("earlier.forward")
        )
        is_clock_stalled = F.col("time_to_expiry") >= F.col("earlier.time_to_expiry")
        lag_score = seconds_between("earlier.time", "time") / CLOCK_TOLERANCE_SECONDS
        score = F.greatest(
            self._score(
                "price", F.try_divide(-expected_change, double("market_width"))
            ),
            F.when(is_clock_stalled & (F.col("time_to_expiry") > 0), lag_score),
            F.col("unchanged") / self.longest_run,
        )
        unchanged = _with_quote_history(ticks).where(F.col("unchanged") > 0)
        stale = unchanged.select(
            *QUOTE_KEY, F.lit("stale").alias("finding"), score.alias("score")
        )
        return stale.where(F.col("score") > 1)
