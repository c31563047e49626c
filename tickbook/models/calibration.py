"""Calibrate a smooth, arbitrage-free volatility surface for every tick.

The surface is SSVI (Gatheral and Jacquier, 2014). At ``k = ln(strike / forward)``, an expiry with
at-the-money (ATM) total variance ``theta`` has total variance ::

    w = theta / 2 * (1 + rho * z + sqrt((z + rho)**2 + 1 - rho**2))
    z = eta * k / sqrt(theta * (1 + theta))

All expiries of a tick share ``rho`` and ``eta``. There is no butterfly arbitrage if
``eta**2 * (1 + |rho|) <= 4``, and no calendar arbitrage if ``theta`` is non-decreasing in maturity.

Eliminating the square root gives ``y - 1 = a*u + b*u*u / y``, where ``y = w / theta``,
``u = z / eta``, ``a = rho * eta`` and ``4*b = eta**2 - a**2``. This is linear in the shape
parameters and quadratic in ``sqrt(theta)``, so both have closed-form solutions and the fit needs
only aggregations rather than a numerical optimizer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.numeric import (
    ColumnOrName,
    double,
    is_positive,
    positive_or_null,
)
from tickbook.schema import TICK_EXPIRY_KEY, TICK_KEY

PASSES = 2
MAX_RHO = 0.999
RIDGE = 1e-6

_EXPIRY_WITHIN_TICK = (
    *TICK_KEY,
    *(name for name in TICK_EXPIRY_KEY if name not in TICK_KEY),
)


def surface_variance(log_moneyness: Column) -> Column:
    """Return the total variance at ``ln(strike / forward)`` for a ``calibrate_surfaces`` row."""
    theta = F.col("atm_variance")
    rho = F.col("skew_rho")
    z = F.col("wing_eta") * log_moneyness / F.sqrt(theta * (1 + theta))
    return theta / 2 * (1 + rho * z + F.sqrt((z + rho) * (z + rho) + 1 - rho * rho))


def surface_volatility(strike: ColumnOrName) -> Column:
    """Return the volatility in percent at any strike for a ``calibrate_surfaces`` row."""
    variance = surface_variance(F.ln(double(strike) / F.col("forward")))
    return 100 * F.sqrt(variance / F.col("time_to_expiry"))


def _total_variance(volatility: Column) -> Column:
    return volatility * volatility / 10_000 * F.col("time_to_expiry")


def _calibration_points(ticks: DataFrame) -> DataFrame:
    """Return one row per listed strike, with expiry-level values and an initial ATM variance."""
    points = (
        ticks.where(is_positive("strike", "volatility", "forward", "time_to_expiry"))
        .groupBy(*TICK_EXPIRY_KEY, "strike")
        .agg(
            F.avg("volatility").alias("volatility"),
            F.max(double("forward")).alias("forward"),
            F.max(double("time_to_expiry")).alias("time_to_expiry"),
            F.max(double(positive_or_null("additional_event_variance"))).alias(
                "event_variance"
            ),
            F.max(double(positive_or_null("base_volatility"))).alias("base_volatility"),
        )
        .repartition(*TICK_KEY)
    )
    expiry_window = Window.partitionBy(*_EXPIRY_WITHIN_TICK)
    expiry_cols = ("forward", "time_to_expiry", "event_variance", "base_volatility")
    atm_vol = F.min_by("volatility", F.abs(F.col("strike") - F.col("forward"))).over(
        expiry_window
    )
    points = points.withColumns(
        {"nearest": atm_vol, **{c: F.max(c).over(expiry_window) for c in expiry_cols}}
    )
    return points.withColumns(
        {
            "k": F.ln(double("strike") / F.col("forward")),
            "w": _total_variance(F.col("volatility")),
            "atm_variance": _total_variance(F.coalesce("base_volatility", "nearest")),
        }
    )


def _fit_shape(points: DataFrame) -> DataFrame:
    """Fit each tick's shape with ATM variances fixed, and clamp it to the arbitrage-free region."""
    theta = F.col("atm_variance")
    y = F.col("w") / theta
    u = F.col("k") / F.sqrt(theta * (1 + theta))
    # Divide the equation by y to fit relative errors, so that the wings do not dominate.
    points = points.withColumns({"p": u / y, "q": u * u / (y * y), "r": (y - 1) / y})
    tick_window = Window.partitionBy(*TICK_KEY)
    pp, pq, qq, pr, qr = (
        F.sum(F.col(left) * F.col(right)).over(tick_window)
        for left, right in ("pp", "pq", "qq", "pr", "qr")
    )
    pp, qq = (total * (1 + RIDGE) + RIDGE for total in (pp, qq))
    b = F.greatest((pp * qr - pq * pr) / (pp * qq - pq * pq), F.lit(0.0))
    points = points.withColumns({"a": (pr - pq * b) / pp, "b": b})

    eta = F.sqrt(F.col("a") * F.col("a") + 4 * F.col("b"))
    rho = MAX_RHO * F.coalesce(F.try_divide("a", eta), F.lit(0.0))
    max_eta = 2 / F.sqrt(1 + F.abs(rho))
    return points.withColumns({"skew_rho": rho, "wing_eta": F.least(eta, max_eta)})


def _fit_levels(points: DataFrame) -> DataFrame:
    """Fit each expiry's ATM variance with the shape fixed, weighting near-the-money points most."""
    theta, w, rho, eta = map(F.col, ("atm_variance", "w", "skew_rho", "wing_eta"))
    k = F.col("k") / F.sqrt(1 + theta)
    linear = rho * eta * k
    quadratic = 1 + eta * eta * (1 - rho * rho) / 4 * k * k / w
    root = (F.sqrt(linear * linear + 4 * quadratic * w) - linear) / (2 * quadratic)
    weight = 1 / (1 + k * k / theta)
    expiry_window = Window.partitionBy(*_EXPIRY_WITHIN_TICK)
    new_theta = F.sum(weight * root * root).over(expiry_window) / F.sum(weight).over(
        expiry_window
    )
    return points.withColumn(
        "atm_variance", F.coalesce(positive_or_null(new_theta), theta)
    )


def _remove_calendar_arbitrage(points: DataFrame) -> DataFrame:
    """Make both event variance and ex-event variance non-decreasing in time to expiry.

    Event variance is subtracted first so that its jumps cannot mask a drop in ex-event variance.
    Drops are repaired with the closest fit: the mean of the upper and lower monotone envelopes.
    """
    tick_window = Window.partitionBy(*TICK_KEY)
    asc_window = tick_window.orderBy("time_to_expiry")
    desc_window = tick_window.orderBy(F.desc("time_to_expiry"))
    valid_event_var = F.when(
        F.col("event_variance") < F.col("atm_variance"), F.col("event_variance")
    )
    points = points.withColumn(
        "event_variance",
        F.coalesce(F.max(valid_event_var).over(asc_window), F.lit(0.0)),
    )
    ex_event_var = F.greatest(
        F.col("atm_variance") - F.col("event_variance"), F.lit(0.0)
    )
    monotone_var = (
        F.max(ex_event_var).over(asc_window) + F.min(ex_event_var).over(desc_window)
    ) / 2
    return points.withColumn("atm_variance", monotone_var + F.col("event_variance"))


def calibrate_surfaces(ticks: DataFrame, passes: int = PASSES) -> DataFrame:
    """Return the surface parameters and RMSE (in volatility points) for each tick and expiry.

    After aggregating to one row per listed strike, all steps share a single shuffle by tick.
    """
    points = _calibration_points(ticks)
    for _ in range(passes):
        points = _fit_levels(_fit_shape(points))
    param_cols = (
        "forward",
        "time_to_expiry",
        "atm_variance",
        "event_variance",
        "skew_rho",
        "wing_eta",
    )
    residual = surface_volatility("strike") - F.col("volatility")
    return (
        _remove_calendar_arbitrage(points)
        .groupBy(*TICK_EXPIRY_KEY)
        .agg(
            *(F.max(name).alias(name) for name in param_cols),
            F.count("*").alias("strikes"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
    )
