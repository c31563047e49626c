"""Fit a quadratic to the volatility smile for each tick and expiry."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.numeric import double, is_finite, is_positive
from tickbook.schema import TICK_EXPIRY_KEY

ZERO_TOLERANCE = 1e-4


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def fit_smiles(ticks: DataFrame) -> DataFrame:
    """Fit ``volatility = a + b*x + c*x*x`` by least squares, with ``x = ln(forward / strike)``.

    Rows are first aggregated to one weighted point per strike. The fit uses polynomials that are
    orthogonal on those points, because the normal equations are ill-conditioned when the strikes
    are close together and far from the forward.
    """
    points = (
        ticks.where(is_finite("volatility") & is_positive("strike", "forward"))
        .groupBy(*TICK_EXPIRY_KEY, "strike")
        .agg(
            F.count("*").alias("weight"),
            F.avg("volatility").alias("y"),
            F.var_pop("volatility").alias("scatter"),
            F.max("forward").alias("forward"),
        )
    )
    window = Window.partitionBy(*TICK_EXPIRY_KEY)
    weight, y, p1, p2 = map(F.col, ("weight", "y", "line", "bend"))

    def weighted_ratio(
        numerator: Column | int, denominator: Column | int = 1
    ) -> Column:
        return F.try_divide(
            F.sum(weight * numerator).over(window),
            F.sum(weight * denominator).over(window),
        )

    # Orthogonal basis: p1 (``line``) is x minus its mean, and p2 (``bend``) is the residual of
    # p1 squared after a linear fit.
    log_strike = F.ln(double("strike"))
    points = points.withColumns(
        {
            "line": weighted_ratio(log_strike) - log_strike,
            "at_the_money": weighted_ratio(log_strike)
            - F.ln(double(F.max("forward").over(window))),
            "level": weighted_ratio(y),
        }
    )
    y_centered = y - F.col("level")
    points = points.withColumns(
        {
            "spread": weighted_ratio(p1 * p1),
            "tilt": weighted_ratio(p1 * p1 * p1, p1 * p1),
            "slope": weighted_ratio(p1 * y_centered, p1 * p1),
        }
    )
    y_mean, slope, curvature, x_var, proj_coef, p1_atm = map(
        F.col, ("level", "slope", "curvature", "spread", "tilt", "at_the_money")
    )
    linear_residual = y_centered - slope * p1
    points = points.withColumn("bend", p1 * p1 - proj_coef * p1 - x_var)
    points = points.withColumn(
        "curvature", weighted_ratio(p2 * linear_residual, p2 * p2)
    )

    residual = linear_residual - curvature * p2
    atm_vol = (
        y_mean
        + slope * p1_atm
        + curvature * (p1_atm * p1_atm - proj_coef * p1_atm - x_var)
    )
    mse = F.sum(weight * (residual * residual + F.col("scatter"))) / F.sum(weight)
    fits = points.groupBy(*TICK_EXPIRY_KEY).agg(
        F.count("*").alias("strikes"),
        F.sum(weight).alias("points"),
        _zero_if_negligible(F.max(atm_vol)).alias("atm_volatility"),
        _zero_if_negligible(F.max(slope + curvature * (2 * p1_atm - proj_coef))).alias(
            "skew"
        ),
        _zero_if_negligible(F.max(curvature)).alias("curvature"),
        _zero_if_negligible(F.sqrt(mse)).alias("rmse"),
    )
    return fits.where(F.col("strikes") >= 3).drop("strikes")
