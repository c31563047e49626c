"""Column expressions and an implied volatility solver for the undiscounted Black (1976) model.

Volatility is in percent, as in the tick table. Spark has no built-in normal CDF, so both the
expressions and the solver use Hart's (1968) rational approximation, accurate to about 1e-15.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickbook.functions.numeric import ColumnOrName, double, is_positive

# Serialize the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hart's coefficients for the upper tail of the normal distribution, highest power first.
TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
TAIL_CUTOFF = 40.0
SQRT_TWO_PI = math.sqrt(2 * math.pi)

VOLATILITY_RANGE = (1.0, 500.0)
MIN_TIME_VALUE = 0.005
TOLERANCE = 1e-12
MAX_ITERATIONS = 100


def _evaluate_polynomial(
    coefficients: Sequence[float], x: Column | np.ndarray
) -> Column | np.ndarray:
    value = coefficients[0]
    for coefficient in coefficients[1:]:
        value = value * x + coefficient
    return value


def normal_cdf(x: Column) -> Column:
    """Return the standard normal CDF at ``x``."""
    z = F.least(F.abs(x), F.lit(TAIL_CUTOFF))
    tail = (
        F.exp(-z * z / 2)
        * _evaluate_polynomial(TAIL_NUMERATOR, z)
        / _evaluate_polynomial(TAIL_DENOMINATOR, z)
    )
    return 0.5 + F.signum(x) * (0.5 - tail)


def intrinsic_value(underlying: ColumnOrName) -> Column:
    """Return each option's intrinsic value at the given underlying price."""
    call_exercise_value = double(underlying) - double("strike")
    return F.greatest(
        F.when(F.col("option_kind") == "call", call_exercise_value).otherwise(
            -call_exercise_value
        ),
        F.lit(0.0),
    )


def implied_volatility() -> Column:
    """Return the volatility implied by each option's ``price``.

    The result is null if there is no solution in ``VOLATILITY_RANGE``, if an input is not finite
    and positive, or if the price is too close to intrinsic value to determine volatility.
    """
    time_value = double("price") - intrinsic_value("forward")
    input_cols = ("forward", "strike", "time_to_expiry")
    solvable = is_positive(*input_cols, "price") & (time_value >= MIN_TIME_VALUE)
    solver_udf = F.pandas_udf(_solve_batch, DoubleType())
    return solver_udf(*map(double, input_cols), F.when(solvable, time_value))


def _solve_batch(
    forward: pd.Series, strike: pd.Series, years: pd.Series, time_value: pd.Series
) -> pd.Series:
    solvable = time_value.notna().to_numpy()
    volatility = np.full(len(solvable), np.nan)
    inputs = (
        values.to_numpy(float)[solvable]
        for values in (forward, strike, years, time_value)
    )
    with np.errstate(all="ignore"):
        volatility[solvable] = solve_volatility(*inputs)
    return pd.Series(volatility)


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    z = np.minimum(np.abs(x), TAIL_CUTOFF)
    tail = (
        np.exp(-z * z / 2)
        * _evaluate_polynomial(TAIL_NUMERATOR, z)
        / _evaluate_polynomial(TAIL_DENOMINATOR, z)
    )
    return np.where(x > 0, 1 - tail, tail)


def _normalized_time_value(
    abs_log_moneyness: np.ndarray, total_vol: np.ndarray
) -> np.ndarray:
    """Return the time value per unit of min(forward, strike), given ``|ln(forward / strike)|``."""
    d = total_vol / 2 - abs_log_moneyness / total_vol
    return _normal_cdf(d) - np.exp(abs_log_moneyness) * _normal_cdf(d - total_vol)


def solve_volatility(
    forward: np.ndarray, strike: np.ndarray, years: np.ndarray, time_value: np.ndarray
) -> np.ndarray:
    """Solve for implied volatility from time value, which is the same for calls and puts.

    Uses Newton's method on the log of the time value, which converges quickly even far from the
    money, and falls back to bisection when a step would leave the bracketing interval. Returns
    NaN where there is no solution in ``VOLATILITY_RANGE``.
    """
    abs_log_moneyness = np.abs(np.log(forward / strike))
    target = time_value / np.minimum(forward, strike)
    vol_scale = np.sqrt(years) / 100
    low, high = (bound * vol_scale for bound in VOLATILITY_RANGE)
    has_root = (_normalized_time_value(abs_log_moneyness, low) <= target) & (
        target <= _normalized_time_value(abs_log_moneyness, high)
    )
    initial_guess = np.fmax(
        SQRT_TWO_PI * target,
        abs_log_moneyness / np.sqrt(abs_log_moneyness - 2 * np.log(target)),
    )
    total_vol = np.where(has_root, np.clip(initial_guess, low, high), np.nan)

    active_idx = np.flatnonzero(has_root)
    for _ in range(MAX_ITERATIONS):
        if not active_idx.size:
            break
        curr_vol = total_vol[active_idx]
        active_moneyness = abs_log_moneyness[active_idx]
        value = _normalized_time_value(active_moneyness, curr_vol)
        too_low = value < target[active_idx]
        low[active_idx] = new_low = np.where(too_low, curr_vol, low[active_idx])
        high[active_idx] = new_high = np.where(too_low, high[active_idx], curr_vol)
        normalized_vega = (
            np.exp(-((curr_vol / 2 - active_moneyness / curr_vol) ** 2) / 2)
            / SQRT_TWO_PI
        )
        newton_vol = (
            curr_vol - np.log(value / target[active_idx]) * value / normalized_vega
        )
        next_vol = np.where(
            (new_low <= newton_vol) & (newton_vol <= new_high),
            newton_vol,
            (new_low + new_high) / 2,
        )
        total_vol[active_idx] = next_vol
        active_idx = active_idx[np.abs(next_vol - curr_vol) > TOLERANCE * curr_vol]
    return total_vol / vol_scale
