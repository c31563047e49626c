"""Validate and repair option prices using model-independent no-arbitrage conditions.

Quotes are deduplicated before the shuffle, so each curve has one row per listed strike
regardless of the number of stored rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.isotonic import isotonic_fit
from tickbook.functions.numeric import double, is_finite
from tickbook.operators.picks import ordering_measures, deduplicate_quotes
from tickbook.schema import CURVE_KEY, QUOTE_KEY, TICK_EXPIRY_KEY

PAIR_KEY = (*TICK_EXPIRY_KEY, "contract_type", "strike")
CONVEXITY_TOLERANCE = 0.004


def parity_breaks(ticks: DataFrame) -> DataFrame:
    """Return the call/put pairs that violate put-call parity.

    A pair is flagged if ``call - put`` differs from ``forward - strike`` by more than the sum of
    their half widths. One aggregation both deduplicates and pairs the sides, avoiding a self-join.
    """
    required_cols = ("price", "forward", "market_width")
    measures = F.struct(*ordering_measures(*required_cols))

    def select_quote(kind: str) -> Column:
        return F.min(F.when(F.col("option_kind") == kind, measures)).alias(kind)

    pairs = (
        ticks.where(is_finite("strike"))
        .groupBy(*PAIR_KEY)
        .agg(select_quote("call"), select_quote("put"))
    )
    is_valid = is_finite(
        *(f"{kind}.{name}" for kind in ("call", "put") for name in required_cols)
    )
    gap = (
        double("call.price")
        - double("put.price")
        - (double("call.forward") - double("strike"))
    )
    tolerance = (double("call.market_width") + double("put.market_width")) / 2
    return pairs.where(is_valid & (F.abs(gap) > tolerance)).select(
        *PAIR_KEY,
        F.col("call.price").alias("call_price"),
        F.col("put.price").alias("put_price"),
        gap.alias("gap"),
        tolerance.alias("allowance"),
    )


def _curve_points(ticks: DataFrame) -> DataFrame:
    return deduplicate_quotes(ticks, "price").where(is_finite("strike", "price"))


def strike_breaks(
    ticks: DataFrame, tolerance: float = CONVEXITY_TOLERANCE
) -> DataFrame:
    """Return prices that violate monotonicity (against the next lower strike) or convexity."""
    strike_window = Window.partitionBy(*CURVE_KEY).orderBy("strike")
    points = _curve_points(ticks).select(
        "*",
        double(F.lag("strike").over(strike_window)).alias("k0"),
        double(F.lag("price").over(strike_window)).alias("p0"),
        double(F.lead("strike").over(strike_window)).alias("k2"),
        double(F.lead("price").over(strike_window)).alias("p2"),
    )
    k, p, k0, p0, k2, p2 = map(double, ("strike", "price", "k0", "p0", "k2", "p2"))
    violates_monotonicity = F.when(F.col("option_kind") == "call", p > p0).otherwise(
        p < p0
    )
    convexity_error = p - (p0 * (k2 - k) + p2 * (k - k0)) / (k2 - k0)
    flagged = points.select(
        *QUOTE_KEY,
        "price",
        F.coalesce(violates_monotonicity, F.lit(False)).alias("wrong_slope"),
        F.coalesce(convexity_error > tolerance, F.lit(False)).alias("not_convex"),
    )
    return flagged.where(F.col("wrong_slope") | F.col("not_convex"))


def monotone_prices(ticks: DataFrame) -> DataFrame:
    """Add ``fitted_price`` by isotonic regression, so that calls fall and puts rise with strike."""
    # Order calls by descending strike so that both calls and puts fit a non-decreasing curve.
    sort_key = F.when(F.col("option_kind") == "call", -F.col("strike")).otherwise(
        F.col("strike")
    )
    point = F.struct(sort_key.alias("position"), "strike", "price")
    curves = (
        _curve_points(ticks)
        .groupBy(*CURVE_KEY)
        .agg(F.sort_array(F.collect_list(point)).alias("point"))
        .withColumn(
            "fitted_price", isotonic_fit(F.col("point.price").cast("array<double>"))
        )
    )
    fitted = curves.select(*CURVE_KEY, F.inline(F.arrays_zip("point", "fitted_price")))
    return fitted.select(*CURVE_KEY, "point.strike", "point.price", "fitted_price")
